"""A dump written as one table per class."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from rdfscope.operators import tables
from rdfscope.plans import jobs
from tests.helpers import lines_df

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
XSD = "http://www.w3.org/2001/XMLSchema#"


def test_each_class_becomes_a_typed_table(spark, scratch):
    text = [
        f"<a> {TYPE} <http://x/Ship> .", f"<b> {TYPE} <http://x/Ship> .", f"<c> {TYPE} <http://y/ship> .",
        f'<a> <http://x/built> "1912-04-02"^^<{XSD}date> .', f'<b> <http://x/built> "1931-02-28"^^<{XSD}date> .',
        f'<a> <http://x/decks> "9"^^<{XSD}integer> .', f'<a> <http://x/decks> "9"^^<{XSD}integer> .', f'<a> <http://x/decks> "-10"^^<{XSD}integer> .',
        f'<a> <http://x/Subject> "1.5e3"^^<{XSD}double> .', f'<b> <http://x/length> "1.5"^^<{XSD}double> .', '<a> <http://x/length> "long"@en .',
        '<d> <http://x/length> "no class" .',
    ]
    out = f"{scratch}/tables"
    found = {(r["class"], r.predicate): (r.filled, r.repeated, r.value_type) for r in jobs.class_tables_job(lines_df(spark, text), out).collect()}
    ship = "<http://x/Ship>"
    assert found == {
        (ship, "<http://x/built>"): (2, False, "date"), (ship, "<http://x/decks>"): (1, True, "bigint"),
        (ship, "<http://x/Subject>"): (1, False, "double"), (ship, "<http://x/length>"): (2, False, "string"),
    }
    assert sorted(os.listdir(f"{out}/tables")) == ["Ship", "ship_2"]
    rows = {r.subject: r for r in spark.read.parquet(f"{out}/tables/Ship").collect()}
    assert rows["<a>"].built == datetime.date(1912, 4, 2) and sorted(rows["<a>"].decks) == [-10, 9]
    assert rows["<a>"].Subject_2 == 1500.0 and rows["<b>"].decks is None and rows["<b>"].length == f'"1.5"^^<{XSD}double>'
    assert [tuple(r) for r in spark.read.parquet(f"{out}/tables/ship_2").collect()] == [("<c>",)]
    assert spark.read.parquet(f"{out}/columns").count() == 4


def test_only_valid_literals_have_a_type_of_their_own(spark):
    cases = {
        ("9223372036854775807", "integer"): True, ("9223372036854775808", "integer"): False, (" 1", "integer"): False, ("1.0", "integer"): False,
        (".5", "double"): True, ("5.", "double"): True, ("INF", "double"): False, ("1e", "double"): False,
        ("2024-02-29", "date"): True, ("2023-02-29", "date"): False, ("2024-2-9", "date"): False,
    }
    types = {datatype: name for name, (datatype, _) in tables.TYPED_LITERALS.items()}
    terms = spark.createDataFrame([(f'"{value}"^^<{XSD}{datatype}>', datatype) for value, datatype in cases], "term string, datatype string")
    valid = F.coalesce(*[F.when(F.col("datatype") == d, tables.typed_value("term", t).isNotNull()) for d, t in types.items()])
    assert [r[0] for r in terms.select(valid).collect()] == list(cases.values())
