"""Total orders over a dump, with gap-free positions.

Rows are range-partitioned on the sort key and sorted within partitions, so
partition i holds the i-th slice of the order and the part files of a write
concatenate, in name order, to the sorted dump. Positions 1..N come from the
distributed numbering in :mod:`rdfscope.operators.numbering`. Strings compare
by their UTF-8 bytes, so upper-case letters sort before lower-case ones.
Ties on the named key are broken by the remaining columns only to make the
result repeatable; their order is not part of the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rdfscope.operators.numbering import with_positions


def sort_triples(triples: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``position, subject, predicate, object`` ordered by subject, then predicate."""
    t = triples.select("subject", "predicate", "object")
    return with_positions(t, ["subject", "predicate", "object"], "position", num_partitions)


def sort_quads(quads: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``position, subject, predicate, object, context`` ordered by subject, predicate, object."""
    q = quads.select("subject", "predicate", "object", "context")
    return with_positions(q, ["subject", "predicate", "object", "context"], "position", num_partitions)
