"""Carriage returns in terms, other time zones, unfinished writes, and results that must not depend on the plan."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rdfscope.operators import filters, graph, profile, structure
from rdfscope.plans import jobs
from rdfscope.session import materialize
from rdfscope.sources import lines as line_sources
from tests.helpers import TYPE, lines_df, rows_of, triples_df

RETURNS = [
    '<http://e/a\rb> <http://e/p> "one\rtwo" .',
    "<http://e/a\rb> <http://e/p> <http://e/c> .",
    f"<http://e/d> {TYPE} <http://e/K> .",
]


def test_jobs_keep_carriage_returns(spark, scratch):
    lines = lines_df(spark, RETURNS)
    triples = line_sources.load_ntriples(lines)
    assert rows_of(jobs.tsv_export_roundtrip(triples, f"{scratch}/tsv")) == rows_of(triples)
    assert rows_of(jobs.remove_type_statements_job(lines, f"{scratch}/untyped")) == rows_of(filters.remove_type_statements(triples))
    assert rows_of(jobs.statistics_report_job(lines, f"{scratch}/report")) == rows_of(profile.dataset_stats(triples))
    size = graph.graph_size(triples).first()
    header = jobs.metis_export_job(lines, f"{scratch}/metis").filter("line_no = 0").first()
    assert header.text == f"{size.vertices} {size.edges}"


@pytest.mark.parametrize("job", [
    jobs.sort_nquads_standard_job, jobs.remove_type_statements_job, jobs.quarantine_rejected_lines,
    jobs.statistics_report_job, jobs.structure_report_job, jobs.metis_export_job,
])
def test_jobs_refuse_an_existing_folder(spark, scratch, job):
    lines = lines_df(spark, RETURNS)
    job(lines, f"{scratch}/out")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        job(lines, f"{scratch}/out")


def test_case_runs_do_not_depend_on_exchange_reuse(spark):
    rng = random.Random(5)
    subjects = sorted({"".join(rng.choice("abAB") for _ in range(9)) for _ in range(30_000)})
    pairs = spark.createDataFrame([("<p>", s) for s in subjects], "predicate string, subject string")
    expected = sum(a.lower() == b.lower() for a, b in zip(subjects, subjects[1:], strict=False))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        merges = profile.case_run_merges(pairs, 200)
        assert [r.merges for r in merges.collect()] == [expected]
        assert "Python" not in merges._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_final_sigma_folds_like_any_other(spark):
    triples = triples_df(spark, [("<http://e/ΟΔΟΣ>", "<p>", "<o>"), ("<http://e/οδοσ>", "<p>", "<o>")])
    assert [r.spellings for r in profile.case_colliding_subjects(triples).collect()] == [["<http://e/ΟΔΟΣ>", "<http://e/οδοσ>"]]


def test_type_coverage_needs_one_aggregate(spark):
    rows = [(f"<s{i}>", TYPE, "<T>") for i in range(3)] + [("<s0>", "<p>", "1"), ("<s0>", "<q>", "2"), ("<s1>", "<p>", "3")]
    coverage = structure.type_coverage(triples_df(spark, rows))
    assert rows_of(coverage) == [("<T>", 0.5, 5, 4)]
    assert "Join" not in coverage._jdf.queryExecution().executedPlan().toString()


def test_links_are_encoded_once(spark):
    triples = triples_df(spark, [("<a>", "<p>", "<b>"), ("<b>", "<p>", "<a>"), ("<c>", "<p>", "<c>"), ("<c>", "<p>", '"x"')])
    pairs = graph.encoded_neighbors(triples, materialize(graph.node_ids(triples)))
    assert rows_of(pairs) == [(1, 2), (2, 1), (3, 3)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2
    assert rows_of(filters.drop_literal_objects(triples)) == rows_of(triples.limit(3))


def test_parts_follow_communities(spark):
    """Four invented communities of 40, densely linked inside, with a few links between them."""
    rng = random.Random(3)
    member = lambda group: f"<n{rng.randrange(40):02d}-{group}>"
    links = [(member(g), "<p>", member(g)) for g in range(4) for _ in range(400)]
    links += [(member(g), "<p>", member((g + 1) % 4)) for g in range(4) for _ in range(5)]
    triples = triples_df(spark, links)
    parts = {r.node: r.part for r in graph.partition_kway(triples, 4).collect()}
    sizes = [list(parts.values()).count(part) for part in range(4)]
    assert max(sizes) - min(sizes) <= 3
    crossing = {(s, o) for s, _, o in links if parts[s] != parts[o]}
    place = {node: i for i, node in enumerate(random.Random(1).sample(sorted(parts), len(parts)))}
    scattered = {(s, o) for s, _, o in links if place[s] % 4 != place[o] % 4}
    assert len(crossing) < len(scattered) / 4


def wave(spark, landing: str, name: str, lines: list[str], time: str) -> None:
    rows = spark.createDataFrame([(name, i, line, time) for i, line in enumerate(lines)], "file string, offset long, line string, t string")
    rows.select("file", "offset", "line", F.to_timestamp("t").alias("file_time")).write.parquet(f"{landing}/{name}")
