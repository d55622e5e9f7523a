"""How densely a dump's resources are linked: triangles, cores and reach of every vertex.

Links have no direction, repeats and self-loops do not count, and vertices and
ids are those of :func:`rdfscope.operators.graph.adjacency_lists` in standard mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfscope.functions.terms import STANDARD
from rdfscope.operators.graph import encoded_neighbors, node_ids
from rdfscope.session import Workspace


def _stored_graph(triples: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """All vertices with their degree, and both directions of every link."""
    ids = node_ids(triples)
    links = work.store(encoded_neighbors(triples, ids, STANDARD))
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return work.store(ids.select("id").join(degrees, "id", "left").fillna(0, "degree")), links


def link_clustering(triples: DataFrame) -> DataFrame:
    """``id, triangles, clustering``: how many pairs of a vertex's neighbours are linked, and their share of all pairs.

    Links point to the end with more neighbours. Then even a hub has few links
    that start at it, at most the square root of twice their number, and every
    triangle is found once, from its least linked corner.
    """
    work = Workspace(triples.sparkSession, "clustering")
    vertices, links = _stored_graph(triples, work)
    rank = F.struct("degree", "id")
    ends = links.join(vertices.select(F.col("id").alias("src"), rank.alias("from")), "src").join(vertices.select(F.col("id").alias("dst"), rank.alias("to")), "dst")
    upward = work.store(ends.filter(F.col("from") < F.col("to")).select("src", "dst", F.col("to.degree").alias("degree")))
    second = upward.select("src", F.col("dst").alias("top"), F.col("degree").alias("top_degree"))
    corners = upward.join(second, "src").filter(F.struct("degree", "dst") < F.struct("top_degree", "top"))
    closing = upward.select(F.col("src").alias("dst"), F.col("dst").alias("top"))
    triangles = corners.join(closing, ["dst", "top"]).select(F.explode(F.array("src", "dst", "top")).alias("id"))
    counted = vertices.join(triangles.groupBy("id").agg(F.count(F.lit(1)).alias("triangles")), "id", "left").fillna(0, "triangles")
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return counted.select("id", "triangles", F.when(F.col("degree") > 1, F.col("triangles") / pairs).otherwise(0.0).alias("clustering"))


def link_core_numbers(triples: DataFrame) -> DataFrame:
    """``id, core``: the largest k for which a vertex is in a set whose members each have k neighbours in it.

    Every vertex starts with its degree. In each round it takes the largest k
    for which k of its neighbours have k or more, until nothing changes.
    Neighbours are counted by value first, so a hub's list is never collected.
    Values never rise; the vertices that changed last tell who must look again.
    Joins are merged: a table of all vertices may look small enough on disk to
    be sent through the driver, and would be in every round.
    """
    work = Workspace(triples.sparkSession, "cores")
    vertices, links = _stored_graph(triples, work)
    cores = work.store(vertices.select("id", F.col("degree").alias("core"), F.lit(True).alias("changed")))
    downward = Window.partitionBy("id").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    while cores.filter("changed AND core > 0").limit(1).count():
        again = links.join(cores.filter("changed").select(F.col("id").alias("dst")).hint("merge"), "dst", "left_semi").select(F.col("src").alias("id")).distinct()
        peers = links.join(cores.select(F.col("id").alias("dst"), F.col("core").alias("value")).hint("merge"), "dst").select(F.col("src").alias("id"), "value")
        values = peers.join(again.hint("merge"), "id", "left_semi").join(cores.select("id", "core").hint("merge"), "id")
        values = values.groupBy("id", F.least("value", "core").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        reached = values.withColumn("n", F.sum("n").over(downward)).groupBy("id").agg(F.max(F.least("value", "n")).alias("now"))
        core = F.coalesce("now", "core")
        after = work.store(cores.join(reached.hint("merge"), "id", "left").select("id", core.alias("core"), (core < F.col("core")).alias("changed")))
        work.drop(cores)
        cores = after
    return cores.select("id", "core")


def _with_hubs(known: list[bytes]) -> Column:
    """Each row's sketch merged with those of ``known`` at the places that its ``hubs`` list."""
    if not known:
        return F.col("sketch")
    sketches = F.array(*map(F.lit, known))
    return F.aggregate("hubs", F.col("sketch"), lambda merged, place: F.hll_union(merged, F.get(sketches, place)))


def link_reach(triples: DataFrame, most_links: int = 3, log_size: int = 12, most_hubs: int = 1000) -> DataFrame:
    """``id, links, vertices_est``: about how many vertices lie within 1 to ``most_links`` links, the vertex itself included.

    Each vertex keeps one sketch of what it reaches and merges those of its
    neighbours in every round. Sketches have a bounded size and a standard
    error of ``1.04 / sqrt(2 ** log_size)``, 1.6 % by default.

    What lies behind a hub would fill the sketch of everything around it. So
    the ``most_hubs`` vertices with most neighbours pass on no sketch: the
    others list which hubs they meet and after how many links, and merge the
    hubs' own sketches, which every task has, only for the estimate.
    """
    work = Workspace(triples.sparkSession, "reach")
    vertices, links = _stored_graph(triples, work)
    top = vertices.orderBy(F.desc("degree"), "id").limit(most_hubs).agg(F.collect_list("id").alias("ids"))
    hubs = work.store(top.select(F.posexplode("ids").alias("place", "id")))
    itself = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("int").alias("place"))
    to_hubs = links.join(F.broadcast(hubs.withColumnRenamed("id", "dst")), "dst", "left")
    steps = work.store(to_hubs.select("src", "dst", "place").unionByName(itself))

    met = steps.groupBy(F.col("src").alias("id")).agg(F.hll_sketch_agg("dst", F.lit(log_size)).alias("sketch"), F.collect_list("place").alias("hubs"))
    reached = work.store(met)
    found = reached.select("id", F.lit(1).cast("long").alias("links"), F.hll_sketch_estimate("sketch").alias("vertices_est"))
    own, known = F.col("sketch"), []
    for n in range(2, most_links + 1):
        # Place p + k * count stands for hub p after k + 1 links, with what it reaches in the links that are left.
        of_hubs = reached.join(F.broadcast(hubs), "id").select("place", own.alias("sketch")).collect()
        count, known = len(of_hubs), [row.sketch for row in sorted(of_hubs)] + known
        passed = steps.filter("place IS NULL").join(reached.withColumnRenamed("id", "dst"), "dst")
        listed = F.when(F.col("src") == F.col("dst"), F.filter("hubs", lambda p: p < count)).otherwise(F.transform("hubs", lambda p: p + count))
        listed = F.filter(listed, lambda p: p < len(known))  # a hub at the last link is in the sketch
        all_listed = F.array_distinct(F.flatten(F.collect_set(listed)))
        merged = passed.groupBy(F.col("src").alias("id")).agg(F.hll_union_agg("sketch").alias("sketch"), all_listed.alias("hubs"))
        own = _with_hubs(known)
        if n < most_links:
            reached = merged = work.store(merged)
        estimates = work.store(merged.select("id", F.lit(n).cast("long").alias("links"), F.hll_sketch_estimate(own).alias("vertices_est")))
        found = found.unionByName(estimates)
    return found
