"""Distributed gap-free numbering in sort order.

``row_number()`` over an unpartitioned window gives ids 1..N but runs in a
single task, and ``monotonically_increasing_id()`` alone leaves gaps. Here the
rows are range-partitioned on the sort key and sorted within partitions; each
row records its partition and its place in it, and that layout is written to
the reliable checkpoint folder once, because range bounds are sampled and
could differ between two evaluations. The per-partition row counts (one row
per partition, a size fixed by the partition count) are summed into offsets,
broadcast, and added to each row's local place.

One range shuffle of the data, one checkpoint write, one tiny aggregate: the
work spreads over all partitions whatever the key distribution, since range
bounds split a hot key prefix across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfscope.session import materialize

_PID = "_pid"
_LOCAL = "_local"
_OFFSET = "_offset"
# monotonically_increasing_id puts the partition index above the lower 33 bits.
_ROW_BITS = 33


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranged_layout(df: DataFrame, order: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with ``_pid`` and ``_local``, checkpointed.

    Partition ``_pid`` holds a contiguous slice of the sort order and
    ``_local`` is the 0-based place of the row inside it.
    """
    n = _partition_count(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)).alias(_LOCAL),
    )
    return materialize(ranged)


def partition_offsets(layout: DataFrame) -> DataFrame:
    """``_pid, _offset``: rows in all earlier partitions (one row per non-empty partition)."""
    counts = layout.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias(_OFFSET))


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: its 1-based place in ascending ``order``, exactly 1..N.

    Strings compare by their UTF-8 bytes. Ties get consecutive positions in
    an order that is open. The result does not depend on input order or
    partitioning.
    """
    layout = ranged_layout(df, order, num_partitions)
    offsets = partition_offsets(layout)
    # The offsets table has one row per partition, so broadcasting it is safe.
    numbered = layout.join(F.broadcast(offsets), _PID)
    position = (F.col(_OFFSET) + F.col(_LOCAL) + 1).alias(name)
    return numbered.select(position, *[c for c in df.columns])


def dense_ids(values: DataFrame, value_col: str, id_col: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``value_col`` 1..N in ascending order: ``id_col, value_col``."""
    distinct = values.select(value_col).distinct()
    return with_positions(distinct, [value_col], id_col, num_partitions)
