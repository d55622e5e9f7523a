"""PageRank of a dump's resources."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.operators.graph import node_ids
from rdfscope.session import Workspace


def _laid_out(links: DataFrame) -> DataFrame:
    """``links`` partitioned by source and kept so; the plans of joins on ``src`` know that once it is computed."""
    laid_out = links.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK)
    laid_out.count()
    return laid_out


def _sent(links: DataFrame, weights: DataFrame) -> DataFrame:
    """``id, weight, arrived``: what each link passes on of the weight that arrived at its source."""
    sent = links.join(weights.filter("arrived > 0").select(F.col("id").alias("src"), "arrived").hint("merge"), "src")
    return sent.select(F.col("dst").alias("id"), F.lit(0.0).alias("weight"), (F.col("arrived") * F.col("share")).alias("arrived"))


def pagerank(triples: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``node, score``: PageRank of every vertex over the distinct links to IRI objects; scores add up to 1.

    A vertex without outgoing links spreads its score over all vertices. That
    adds the same amount everywhere, so it only scales the solution: each
    vertex starts with weight 1, rounds pass on what arrived in the round
    before, and the sums are scaled at the end. Vertices that nothing reached
    take no part in a round. Rounds end when no vertex still gains more than
    ``tolerance`` of its weight. The links are laid out by source once, so a
    round shuffles only weights and what they pass on. Joins are merged, so that
    no round sends the weights through the driver.
    """
    work = Workspace(triples.sparkSession, "pagerank")
    ids = node_ids(triples)
    pairs = triples.filter(terms.is_iri("object")).select("subject", "object").distinct()
    pairs = pairs.join(ids.select(F.col("node").alias("subject"), F.col("id").alias("src")), "subject")
    pairs = work.store(pairs.join(ids.select(F.col("node").alias("object"), F.col("id").alias("dst")), "object").select("src", "dst"))
    shares = pairs.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = _laid_out(work.store(pairs.join(shares, "src")))
    weights = work.store(ids.select("id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("arrived")))
    gain = 1.0
    while gain > tolerance:
        both = weights.select("id", "weight", F.lit(0.0).alias("arrived")).unionByName(_sent(links, weights))
        summed = both.groupBy("id").agg((F.sum("weight") + F.sum("arrived")).alias("weight"), F.sum("arrived").alias("arrived"))
        after = work.store(summed)
        work.drop(weights)
        weights = after
        gain, total = weights.agg(F.coalesce(F.max(F.col("arrived") / F.col("weight")), F.lit(0.0)), F.sum("weight")).first()
    links.unpersist()
    return weights.join(ids.hint("merge"), "id").select("node", (F.col("weight") / F.lit(total)).alias("score"))
