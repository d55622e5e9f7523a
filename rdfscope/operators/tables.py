"""A dump as tables: for each class, its subjects as rows and their predicates as typed columns.

A column has a type of its own only if every object is a valid literal of
that type; otherwise it keeps whole terms. Where some subject has several
objects for a predicate, the column holds lists.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rdfscope.functions.terms import col, is_type_exact

# Spark type: the XML Schema datatype it stands for and what its values look like.
TYPED_LITERALS = {
    "bigint": ("integer", r"[+-]?[0-9]+"),
    "double": ("double", r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"),
    "date": ("date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
}


def typed_value(term: str | Column, value_type: str) -> Column:
    """The value of a literal as ``value_type``, null if it is not a valid one; for ``string``, the whole term."""
    if value_type == "string":
        return col(term)
    datatype, value = TYPED_LITERALS[value_type]
    literal = rf'\A"({value})"\^\^<http://www\.w3\.org/2001/XMLSchema#{datatype}>\z'
    return F.regexp_extract(col(term), literal, 1).try_cast(value_type)


def class_rows(triples: DataFrame) -> DataFrame:
    """``class, subject, cells``: the rows of all class tables.

    ``cells`` maps each predicate to its distinct ``objects`` in order, and to
    the first and last of their types by name. It is null for a subject about
    which only its classes are known.
    """
    types = triples.filter(is_type_exact("predicate")).select("subject", F.col("object").alias("class")).distinct()
    own = F.coalesce(*[F.when(typed_value("object", t).isNotNull(), F.lit(t)) for t in TYPED_LITERALS], F.lit("string"))
    values = triples.filter(~is_type_exact("predicate")).select("subject", "predicate", "object", own.alias("type"))
    cell = F.struct(F.sort_array(F.collect_set("object")).alias("objects"), F.min("type").alias("lowest_type"), F.max("type").alias("highest_type"))
    cells = values.groupBy("subject", "predicate").agg(cell.alias("cell"))
    rows = cells.groupBy("subject").agg(F.map_from_entries(F.collect_list(F.struct("predicate", "cell"))).alias("cells"))
    return types.join(rows, "subject", "left").select("class", "subject", "cells")


def class_columns(rows: DataFrame) -> DataFrame:
    """``class, predicate, filled, repeated, value_type``: the columns of all class tables.

    A class has one row with a null predicate if some subject has no other
    statements, so each class occurs.
    """
    cells = rows.select("class", F.explode_outer("cells").alias("predicate", "cell")).select("class", "predicate", "cell.*")
    lowest, highest = F.min("lowest_type"), F.max("highest_type")
    return cells.groupBy("class", "predicate").agg(
        F.count("objects").alias("filled"),
        F.coalesce(F.max(F.size("objects") > 1), F.lit(False)).alias("repeated"),
        F.when(lowest == highest, lowest).otherwise("string").alias("value_type"),
    )


def class_table(rows: DataFrame, columns: Iterable[Row], names: dict[str, str]) -> DataFrame:
    """The table of one class from its ``rows``: ``subject`` and a column for each of ``columns``, named by predicate."""

    def column(of: Row) -> Column:
        objects = F.col("cells")[of.predicate]["objects"]
        values = F.transform(objects, lambda term: typed_value(term, of.value_type)) if of.repeated else typed_value(objects[0], of.value_type)
        return values.alias(names[of.predicate])

    return rows.select("subject", *map(column, columns))


def short_names(terms: Iterable[str], taken: str = "") -> dict[str, str]:
    """A name for SQL for each term: the last part of its IRI, numbered where letter case alone would tell two apart."""
    names, used = {}, {taken}
    for term in sorted(terms):
        last = re.split(r"[/#:]", term.strip("<>/#"))[-1]
        name = part = re.sub(r"\W+", "_", last)[:60] or "unnamed"
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{part}_{number}"
        used.add(name.lower())
        names[term] = name
    return names
