"""Jobs write what they return, in order, and refuse to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException

from rdfscope.plans import jobs
from tests.fixtures import MIXED
from tests.helpers import lines_df


def _read_parts(path):
    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().split("\n")[:-1])
    return out


def test_sort_tab_triples_job_writes_sorted_parts(spark, scratch):
    text = ['<b>\t<p>\t"x y" .', "<a>\t<q>\t<m> .", "<a>\t<p>\t<z> .", "<a>\t<p>\t<m> .",
            "<a>\t<p>\t<m> .", "_:n\t<p>\t<a> .", "<B>\t<p>\t<a> ."]
    out = f"{scratch}/sorted"
    result = jobs.sort_tab_triples_job(lines_df(spark, text), out)
    written = _read_parts(out)
    assert [tuple(w.split("\t", 2)) for w in written] == [
        (r.subject, r.predicate, r.object) for r in result.orderBy("position").collect()
    ]
    keys = [tuple(w.split("\t")[:2]) for w in written]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    assert [w.split("\t")[0] for w in written][:1] == ["<B>"]
    with pytest.raises(PySparkException):
        jobs.sort_tab_triples_job(lines_df(spark, text), out)


def test_sort_job_fails_before_writing_on_short_line(spark, scratch):
    out = f"{scratch}/never"
    with pytest.raises(PySparkException):
        jobs.sort_tab_triples_job(lines_df(spark, ["<a>\t<p>\t<o>", "<a> <p> <o>"]), out)
    assert not os.path.exists(out)


def test_sort_nquads_standard_writes_empty_context(spark, scratch):
    text = ["<b> <p> <o> <g> .", "<a> <p> <o> .", '<a> <p> "x y" <g> .']
    out = f"{scratch}/quads"
    jobs.sort_nquads_standard_job(lines_df(spark, text), out)
    assert _read_parts(out) == ['<a>\t<p>\t"x y"\t<g>', "<a>\t<p>\t<o>\t", "<b>\t<p>\t<o>\t<g>"]


def test_statistics_report_files(spark, scratch):
    out = f"{scratch}/stats"
    stats = jobs.statistics_report_job(lines_df(spark, MIXED), out).collect()[0]
    assert stats.triples == 15
    assert _read_parts(f"{out}/stat") == [
        "AvgIn :2.4", "AvgOut :2.0", "ntriples :15", "blanknode :2", "literal :4",
        "uri :9", "entity :5", "subject :6", "object :12", "class :3",
    ]
    assert len(_read_parts(f"{out}/prop")) == 5
    assert len(_read_parts(f"{out}/sub")) == 6


def test_structure_report_files(spark, scratch):
    out = f"{scratch}/structure"
    rows = jobs.structure_report_job(lines_df(spark, MIXED), out).collect()
    assert len(rows) == 3
    assert float(_read_parts(f"{out}/coherence")[0]) == pytest.approx(14 / 27)
    assert sorted(_read_parts(f"{out}/structure"))[0].startswith("<http://e/Agent>\t1.0\t2")


def test_metis_graph_file(spark, scratch):
    out = f"{scratch}/metis"
    jobs.metis_export_job(lines_df(spark, MIXED), out)
    graph_file = _read_parts(f"{out}/graph")
    assert graph_file == ["10 11", "5", "7", "4 5 6", "3 5 9", "1 3 4", "3", "2", "8", "4", ""]
    assert _read_parts(f"{out}/adjacency") == graph_file[1:]
    assert len(_read_parts(f"{out}/links")) == 11


def test_remove_types_job(spark, scratch):
    out = f"{scratch}/untyped"
    rows = jobs.remove_type_statements_job(lines_df(spark, MIXED), out).collect()
    assert len(rows) == 10
    assert all(len(line.split("\t")) == 3 for line in _read_parts(out))
