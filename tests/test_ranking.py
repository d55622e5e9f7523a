"""PageRank rounds do not move the links."""

from __future__ import annotations

from rdfscope.operators import ranking


def test_links_are_shuffled_once_for_all_rounds(spark):
    links = ranking._laid_out(spark.range(100).selectExpr("id AS src", "id + 1 AS dst", "0.5D AS share"))
    weights = spark.range(100).selectExpr("id", "1.0D AS weight", "1.0D AS arrived")
    plan = ranking._sent(links, weights.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    links.unpersist()
    of_links = plan.split("InMemoryTableScan")[0]
    assert "Join" in of_links and "Exchange" not in of_links
