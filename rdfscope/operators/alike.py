"""Nodes that a dump describes alike: blank nodes of two releases, and subjects of the same structure.

Nodes start in one group. A round tells apart the nodes of a group whose
descriptions differ, where a description names other nodes by their group.
Rounds end when no group falls apart, which leaves the fewest groups
possible. A node's description is never collected: it is the sum of its
statements' hashes, so a hub with millions of statements is combined before
the shuffle. Two 64-bit sums make a chance collision as unlikely as that of a
128-bit hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.session import Workspace


def _descriptions(rows: DataFrame) -> DataFrame:
    """``node, first, second``: two independent sums of the hashes of each node's rows."""
    rest = [c for c in rows.columns if c != "node"]
    hashes = (F.xxhash64(F.lit(seed), *rest).cast("decimal(20,0)") for seed in (1, 2))
    return rows.groupBy("node").agg(*(F.sum(h).alias(name) for h, name in zip(hashes, ("first", "second"), strict=True)))


def alike_groups(nodes: DataFrame, facts: DataFrame, links: DataFrame, counted: bool) -> DataFrame:
    """``node, group`` for every ``node``; two share a group if their facts are the same and their links lead to the same groups.

    ``facts`` has ``node`` and ``fact``, ``links`` has ``node``, ``link`` and
    ``peer``, which is a node as well. Facts and links may be of any type. With
    ``counted``, nodes must also have each of them equally often.
    """
    work = Workspace(nodes.sparkSession, "alike")
    links = work.store(links)

    def refined(groups: DataFrame, described: DataFrame) -> DataFrame:
        described = _descriptions(described if counted else described.distinct())
        own = F.concat_ws(" ", "group", F.col("first").cast("string"), F.col("second").cast("string"))
        return work.store(groups.join(described, "node", "left").select("node", F.md5(own.cast("binary")).alias("group")))

    def count(groups: DataFrame) -> int:
        return groups.select("group").distinct().count()

    groups = refined(nodes.distinct().withColumn("group", F.lit("")), facts)
    before, now = 0, count(groups)
    while now > before:
        peers = groups.select(F.col("node").alias("peer"), F.col("group").alias("peer_group"))
        after = refined(groups, links.join(peers, "peer").select("node", "link", "peer_group"))
        work.drop(groups)
        groups, before, now = after, now, count(after)
    return groups


def matched_blank_nodes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """``node, old_node, candidates`` for every blank node of the ``newer`` release.

    Blank nodes of both releases form groups that occur in the same triples,
    whatever their labels are. ``candidates`` counts the older nodes of the
    group; ``old_node`` is the older node if the group has exactly one of
    each release. Repeated triples and contexts make no difference.
    """
    triples = ["subject", "predicate", "object"]
    older, newer = (table.select(triples).distinct().withColumn("is_new", F.lit(new)) for table, new in ((older, False), (newer, True)))
    uses = older.unionByName(newer).select(
        "is_new", F.inline(F.array(
            F.struct(F.col("subject").alias("term"), F.lit("subject").alias("position"), "predicate", F.col("object").alias("other")),
            F.struct(F.col("object").alias("term"), F.lit("object").alias("position"), "predicate", F.col("subject").alias("other")),
        )),
    )
    node, use = F.struct("is_new", "term").alias("node"), F.struct("position", "predicate")
    uses = uses.filter(terms.is_blank("term"))
    facts = uses.filter(~terms.is_blank("other")).select(node, F.struct(use, "other").alias("fact"))
    links = uses.filter(terms.is_blank("other")).select(node, use.alias("link"), F.struct("is_new", F.col("other").alias("term")).alias("peer"))
    groups = alike_groups(uses.select(node), facts, links, counted=True).select("node.*", "group")
    of_group = groups.groupBy("group").agg(
        F.count_if(~F.col("is_new")).alias("candidates"),
        F.count_if("is_new").alias("n_new"),
        F.min(F.when(~F.col("is_new"), F.col("term"))).alias("old"),
    )
    only = (F.col("candidates") == 1) & (F.col("n_new") == 1)
    return groups.filter("is_new").join(of_group, "group").select(F.col("term").alias("node"), F.when(only, F.col("old")).alias("old_node"), "candidates")


def _with_targets(triples: DataFrame) -> DataFrame:
    """Distinct triples with ``kind``: what the object counts as, see :func:`alike_subjects`."""
    triples = triples.select("subject", "predicate", "object").distinct()
    subjects = triples.select(F.col("subject").alias("object"), F.lit("subject").alias("described")).distinct()
    other = F.when(terms.is_literal("object"), "literal").otherwise("resource")
    kind = F.when(terms.is_type_exact("predicate"), "class").otherwise(F.coalesce("described", other))
    return triples.join(subjects, "object", "left").select("subject", "predicate", "object", kind.alias("kind"))


def alike_subjects(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The subjects of a dump in groups of the same structure, and the graph of these groups.

    Subjects share a group if they have the same classes and if their other
    predicates lead to the same groups, to literals and to undescribed
    resources alike; how often does not matter. The first table has
    ``subject``, ``representative`` (the smallest subject of the group) and
    ``members``. The second has each group's ``representative``, ``predicate``,
    ``kind`` and ``target`` once: the class, the representative of the group
    that the predicate leads to, or null for a literal or another resource.
    """
    work = Workspace(triples.sparkSession, "alike-subjects")
    triples = work.store(_with_targets(triples))
    node = F.col("subject").alias("node")
    own = F.when(F.col("kind") == "class", F.col("object"))
    facts = triples.filter("kind <> 'subject'").select(node, F.struct("predicate", "kind", own.alias("target")).alias("fact"))
    links = triples.filter("kind = 'subject'").select(node, F.col("predicate").alias("link"), F.col("object").alias("peer"))
    groups = alike_groups(triples.select(node), facts, links, counted=False)
    of_group = groups.groupBy("group").agg(F.min("node").alias("representative"), F.count(F.lit(1)).alias("members"))
    members = work.store(groups.join(of_group, "group").select(F.col("node").alias("subject"), "representative", "members"))

    # All members lead to the same targets, so one of each group tells the whole graph.
    shown = triples.join(members.filter("subject = representative").select("subject"), "subject")
    leads_to = members.select(F.col("subject").alias("object"), F.lit("subject").alias("kind"), F.col("representative").alias("group"))
    target = F.coalesce("group", own).alias("target")
    graph = shown.join(leads_to, ["object", "kind"], "left").select(F.col("subject").alias("representative"), "predicate", "kind", target).distinct()
    return members, graph
