"""Sketch accuracy against exact counts, and the queries that have no reference SQL."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from rdfscope.operators import graph
from rdfscope.plans import catalog
from rdfscope.sources import lines as L


def test_predicate_distinct_estimates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.predicate: r for r in catalog.predicate_stats_standard(spark, folder).collect()}
    est = {r.predicate: r for r in catalog.approx_predicate_distincts(spark, folder).collect()}
    assert set(est) == set(exact)
    for p, e in est.items():
        x = exact[p]
        assert e.triples == x.triples
        for got, want in ((e.subjects_est, x.subjects), (e.objects_est, x.objects)):
            if want <= 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def test_vocabulary_estimates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = catalog.approx_vocabulary_sizes(spark, folder).collect()[0]
    t = catalog.triples_table(spark, folder)
    exact = (
        t.select("subject").distinct().count(),
        t.select("object").distinct().count(),
        catalog.distinct_classes_standard(spark, folder).count(),
    )
    for got, want in zip((est.subjects_est, est.objects_est, est.classes_est), exact):
        assert abs(got - want) <= max(0.03 * want, 0) or got == want
    assert est.triples == t.count()


def test_degree_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    degrees = sorted(r.degree for r in catalog.adjacency_lists_standard(spark, folder).collect())
    n = len(degrees)
    for row in catalog.approx_degree_quantiles(spark, folder).collect():
        if row.q == 1.0:
            assert row.degree == degrees[-1]
            continue
        lo, hi = bisect.bisect_left(degrees, row.degree), bisect.bisect_right(degrees, row.degree)
        target = row.q * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_raw_quad_sort_job(spark, data_root):
    folder = f"{data_root}/sf0.001"
    result = catalog.sort_nquads_job(spark, folder).orderBy("position").collect()
    assert [r.position for r in result] == list(range(1, len(result) + 1))
    keys = [(r.subject.encode(), r.predicate.encode(), r.object.encode()) for r in result]
    assert keys == sorted(keys)
    assert len(result) == spark.read.parquet(f"{folder}/nq_lines.parquet").count()


def test_quad_graph_export_matches_loaded_triples(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = {r.line_no: r.text for r in catalog.graph_export_nquads(spark, folder).collect()}
    triples = L.load_nquads(spark.read.parquet(f"{folder}/nq_lines.parquet")).select("subject", "predicate", "object")
    size = graph.graph_size(triples, "standard").collect()[0]
    assert lines[0] == f"{size.vertices} {size.edges}"
    assert sorted(lines) == list(range(0, size.vertices + 1))
    degrees = sum(len(t.split()) for k, t in lines.items() if k > 0)
    assert degrees == 2 * size.edges
    assert triples.filter(F.col("subject").isNull()).count() == 0
