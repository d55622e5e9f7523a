"""Line grammar, term-aware loaders and splitting readers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rdfscope.sources import lines as L
from rdfscope.sources.tsv import read_tab_triples, write_tsv
from tests.fixtures import MIXED
from tests.helpers import lines_df

LONG = '"' + "word \\n" * 150000 + '"'

ACCEPTED = [
    ("<a>\t<p>\t<o> .", "<o>"),
    ('<a> <p> "x\ty" .', '"x y"'),
    ('<a> <p> "say \\"hi\\" ." .', '"say \\"hi\\" ."'),
    ('<a> <p> "end\\\\" .', '"end\\\\"'),
    ('<a> <p> "" .', '""'),
    ('<a> <p> "café"@fr-CA .', '"café"@fr-CA'),
    ("<a>  <p>  _:b .", "_:b"),
    ("<a> <p> _:b. # trailing", "_:b"),
    ('<a> <p> "1"^^<http://www.w3.org/2001/XMLSchema#integer>.', '"1"^^<http://www.w3.org/2001/XMLSchema#integer>'),
    (f"<a> <p> {LONG} .", LONG),
]
REJECTED = [
    "<a> <p> .",
    "<a> <p> <o> <g> .",
    '<a> <p> "open .',
    "",
    "@prefix e: <http://e/> .",
    "<a> <p> <o>",
    '"x" <p> <o> .',
    "<a> <p> <o> .\r",
]


def test_accepted_lines_keep_exact_terms(spark):
    rows = L.load_ntriples(lines_df(spark, [line for line, _ in ACCEPTED]), keep=("offset",)).collect()
    got = {r.offset: r.object for r in rows}
    assert got == {i: obj for i, (_, obj) in enumerate(ACCEPTED)}
    assert len(got[len(ACCEPTED) - 1]) == 1_050_002


def test_rejected_lines_are_dropped_and_quarantined(spark):
    df = lines_df(spark, REJECTED)
    assert L.load_ntriples(df).count() == 0
    assert sorted(r.line for r in L.rejected_lines(df).collect()) == sorted(REJECTED)


def test_mixed_dump_counts(spark):
    df = lines_df(spark, MIXED)
    assert L.load_ntriples(df).count() == 15
    assert L.rejected_lines(df).count() == 3


def test_every_line_is_loaded_or_rejected(spark, data_root):
    nt = spark.read.parquet(f"{data_root}/sf0.001/nt_lines.parquet")
    loaded = L.load_ntriples(nt, keep=("file", "offset")).select("file", "offset")
    rejected = L.rejected_lines(nt).select("file", "offset")
    assert loaded.count() + rejected.count() == nt.count()
    assert loaded.join(rejected, ["file", "offset"]).count() == 0


def test_nquads_optional_graph(spark):
    text = [
        "<s> <p> <o> <g> .",
        '<s> <p> "a b"@en _:g .',
        "<s> <p> <o> .",
        "<s> <p> <o> <g1> <g2> .",
        "<s>\t<p> <o> <g> .",
    ]
    rows = L.load_nquads(lines_df(spark, text), keep=("offset",)).orderBy("offset").collect()
    assert [(r.offset, r.object, r.context) for r in rows] == [
        (0, "<o>", "<g>"),
        (1, '"a b"@en', "_:g"),
        (2, "<o>", None),
        (4, "<o>", "<g>"),
    ]


def test_split_readers_keep_raw_fields(spark):
    tabs = lines_df(spark, ['<b>\t<p>\t"x y" .', "<a>\t<q>\t<m>\textra\t", "<a>\t\t"])
    rows = L.split_tab_triples(tabs, keep=("offset",)).orderBy("offset").collect()
    assert [(r.subject, r.predicate, r.object) for r in rows] == [
        ("<b>", "<p>", '"x y" .'),
        ("<a>", "<q>", "<m>\textra\t"),
        ("<a>", "", ""),
    ]
    quads = lines_df(spark, ['<a> <p> "x y" <g> .', "<a>  <p> <o> <g> ."])
    rows = L.split_nquads(quads, keep=("offset",)).orderBy("offset").collect()
    assert [(r.subject, r.predicate, r.object, r.context) for r in rows] == [
        ("<a>", "<p>", '"x', 'y" <g> .'),
        ("<a>", "", "<p>", "<o> <g> ."),
    ]


def test_short_lines_fail_the_split(spark):
    with pytest.raises(PySparkException):
        L.split_tab_triples(lines_df(spark, ["<a>\t<p> <o>"])).select("subject").collect()
    with pytest.raises(PySparkException):
        L.split_nquads(lines_df(spark, ["<a> <p>"])).count()


def test_tsv_round_trip(spark, scratch):
    rows = [("<a>", "<p>", '"x y"'), ("_:b", "<p>", "<o>"), ("<a>", "<p>", '"x y"')]
    df = spark.createDataFrame(rows, "subject string, predicate string, object string")
    write_tsv(df, f"{scratch}/out")
    back = read_tab_triples(spark, f"{scratch}/out").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    with pytest.raises(PySparkException):
        write_tsv(df, f"{scratch}/out")


def test_read_lines_from_text_files(spark, scratch):
    path = f"{scratch}/dump.nt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(MIXED) + "\n")
    lines = L.read_lines(spark, path)
    assert lines.count() == len(MIXED)
    assert L.load_ntriples(lines).filter(F.col("predicate") == "<http://e/knows>").count() == 6
