"""Plan shape: one regular-expression pass per line, pruned scans, no Python in the core plans."""

from __future__ import annotations

from rdfscope.operators import graph, profile, structure
from rdfscope.plans import catalog
from rdfscope.sources import lines as L


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_matches_each_line_once(spark, data_root):
    nt = spark.read.parquet(f"{data_root}/sf0.001/nt_lines.parquet")
    plan = _plan(L.load_ntriples(nt).groupBy("predicate").count())
    assert plan.count("regexp_replace(") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(catalog.distinct_subjects(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<subject:string>" in plan


def test_core_plans_stay_in_the_jvm(spark, data_root):
    t = catalog.triples_table(spark, f"{data_root}/sf0.001")
    for df in (
        profile.predicate_stats(t, "standard"),
        profile.dataset_stats(t, "standard"),
        structure.type_coverage(t),
        graph.graph_size(t, "standard"),
        graph.distinct_links(t),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_no_single_task_window_over_vertices(spark, data_root):
    t = catalog.triples_table(spark, f"{data_root}/sf0.001")
    plan = _plan(graph.node_ids(t))
    assert "Window [row_number()" not in plan
