"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"


def lines_df(spark: SparkSession, text_lines: list[str]) -> DataFrame:
    rows = [("dump.nt", i, line) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file string, offset long, line string")


def triples_df(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "subject string, predicate string, object string")


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def bag(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)
