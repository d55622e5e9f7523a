"""Repeated steps over all vertices never send a table of vertices through the driver."""

from __future__ import annotations

import pytest

from rdfscope.operators import density, ranking
from rdfscope.plans import jobs
from rdfscope.session import Workspace


@pytest.fixture()
def stored_plans(monkeypatch):
    """The plan of each intermediate table, in the order in which they are written."""
    plans, store = [], Workspace.store

    def recorded(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(self, df)

    monkeypatch.setattr(Workspace, "store", recorded)
    return plans


def _links(spark):
    pairs = [(a, b) for a in range(6) for b in range(a)] + [(6, 0), (7, 6)]
    return spark.createDataFrame([(f"<http://x/{a}>", "<http://x/p>", f"<http://x/{b}>") for a, b in pairs], "subject string, predicate string, object string")


@pytest.mark.parametrize("operator", [density.link_core_numbers, ranking.pagerank])
def test_rounds_merge_their_joins(spark, stored_plans, operator):
    assert operator(_links(spark)).count() == 8
    rounds = stored_plans[3:]
    assert rounds and not any("BroadcastHashJoin" in plan for plan in rounds)


def test_parts_are_merged_with_their_statements(spark, scratch, stored_plans):
    lines = _links(spark).selectExpr("concat_ws(' ', subject, predicate, object, '.') AS line")
    assert jobs.partition_dump_job(lines, f"{scratch}/parts", 2).count() == 17
    communities, placed = stored_plans[3:11], stored_plans[-1]
    assert all("SortMergeJoin" in plan for plan in communities)
    assert not any("BroadcastHashJoin" in plan for plan in [*communities, placed])
