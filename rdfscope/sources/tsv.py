"""Tab-separated text, the storage format every job writes.

Rows are written as their fields joined by tabs, with no header, quoting or
escaping; a null field is written empty. Terms loaded by the term-aware
loaders never contain a tab (tabs become spaces on load), so such output
reads back unchanged. Writes fail when the target folder exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.sources.lines import read_lines, split_tab_triples

LINE_END = "\n"


def tsv_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``value`` column: the fields joined by tabs, nulls as empty fields."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as tab-separated lines into the new folder ``path``.

    Partitions are written as they are, so a range-partitioned, sorted frame
    gives part files that concatenate in name order to the sorted output.
    """
    tsv_text(df, columns or df.columns).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, column: str = "text") -> None:
    """Write one text column as lines into the new folder ``path``."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_tab_triples(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read tab-separated triples: ``subject, predicate, object`` split at the first two tabs.

    Only a line feed ends a line, as terms may hold carriage returns.
    """
    return split_tab_triples(read_lines(spark, path, LINE_END))


def count_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One row ``name``: the number of rows that one of the writers above put into ``path``."""
    return spark.read.text(path, lineSep=LINE_END).agg(F.count(F.lit(1)).cast("long").alias(name))
