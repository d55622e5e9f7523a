"""Statement filters: rdf:type statements, and statements whose object is a literal.

Filters are narrow transformations: no shuffle, and the predicate test runs
inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rdfscope.functions import terms
from rdfscope.functions.terms import COMPAT


def type_statements(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Keep only the rdf:type statements, repeats kept.

    compat: the predicate contains a match of the classic regular expression
    (dots match any character, case-sensitive); standard: it equals rdf:type.
    """
    test = terms.filter_type(mode)
    return triples.select("subject", "predicate", "object").filter(test("predicate"))


def remove_type_statements(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Drop the rdf:type statements; with :func:`type_statements` it partitions the input."""
    test = terms.filter_type(mode)
    return triples.select("subject", "predicate", "object").filter(~test("predicate"))


def drop_literal_objects(triples: DataFrame) -> DataFrame:
    """Keep statements whose object is not a literal: the input of the link graph."""
    return triples.select("subject", "predicate", "object").filter(~terms.is_literal("object"))

