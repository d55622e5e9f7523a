"""Vectors in tables, and the comparison of query vectors with all rows in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 16, 1 << 13
LEAST_ROWS = 1 << 10  # in a block that is only made to keep all tasks busy
BLOCK = ["cell", "row_block", "query_block"]


def is_finite(vector: str) -> Column:
    """Whether an array column has components, all of them finite; null or false if one is null."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf"))


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of lists as matrices of the same width, short lists filled up with zeros."""
    columns = [column.combine_chunks() for column in columns]
    lengths = [np.diff(column.offsets.to_numpy()) for column in columns]
    width = max((own.max(initial=0) for own in lengths), default=0)
    filled = []
    for column, own in zip(columns, lengths, strict=True):
        matrix = np.zeros((len(own), width))
        matrix[np.arange(width) < own[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        filled.append(matrix)
    return filled


def first_of_each(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``scores`` its ``k`` highest allowed entries, ties to the lower column: row and column numbers."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, scores.min()), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def compare_in_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows and the queries of each ``cell``, block by block.

    Every query of a cell meets every row of that cell once. ``rows`` and
    ``queries`` have the columns ``cell`` and ``id``. A block has about
    65,536 rows and 8,192 queries at most, however large its cell is. Where
    that leaves tasks idle, blocks are smaller, down to 1,024 rows.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n_rows"))
    sizes = sizes.join(queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n_queries")), "cell").collect()  # one row for each cell
    even = -(-tasks // max(1, len(sizes)))
    grid = [(s.cell, max(min(even, -(-s.n_rows // LEAST_ROWS)), -(-s.n_rows // ROWS_PER_BLOCK)), -(-s.n_queries // QUERIES_PER_BLOCK)) for s in sizes]
    grid = F.broadcast(rows.sparkSession.createDataFrame(grid, "cell int, row_blocks long, query_blocks long"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side."""
        place = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).alias(f"{own}_block")
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return table.join(grid, "cell").select(*table.columns, place, others).repartition(tasks, *BLOCK).groupBy(*BLOCK)

    return dealt(rows, "row", "query").cogroup(dealt(queries, "query", "row")).applyInArrow(compare, schema)
