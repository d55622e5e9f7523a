"""The link graph of a dump and its export as METIS adjacency lists.

Vertices are the distinct subjects plus the distinct objects that are IRIs
(starting '<'); literals and blank-node objects are not vertices unless they
also occur as subjects. Vertex ids are 1..V in ascending byte order of the
term. Two vertices are neighbours when a statement has one as subject and
the other as IRI object, in either direction; the predicate is ignored.

- ``mode='compat'`` keeps self-loops (a vertex is its own neighbour), and
  the METIS header counts distinct directed subject/object pairs whose
  object is not a literal, blank nodes included.
- ``mode='standard'`` drops self-loops and counts distinct unordered pairs,
  which is half the sum of degrees, as METIS requires.

Plans deduplicate links before encoding, encode each unordered pair once and
mirror the ids afterwards, so the two dictionary joins see half the rows.
Hub vertices (classes, popular resources) make skewed join keys; the joins
are plain equi-joins that adaptive execution splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.functions.terms import COMPAT, STANDARD, check_mode
from rdfscope.operators.combine import one_row
from rdfscope.operators.components import component_labels
from rdfscope.operators.numbering import dense_ids, with_positions
from rdfscope.session import Workspace


def symmetric_links(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """``src, dst`` rows: an IRI object gives (s, o) and (o, s), any other object (s, null).

    Repeats are kept, so every subject stays a vertex even without links. In
    standard mode a self-loop gives (s, null) instead of two (s, s) rows.
    """
    s, o = F.col("subject"), F.col("object")
    link = terms.is_iri(o)
    if check_mode(mode) == STANDARD:
        link = link & (o != s)
    both = F.array(F.struct(s.alias("src"), o.alias("dst")), F.struct(o.alias("src"), s.alias("dst")))
    alone = F.array(F.struct(s.alias("src"), F.lit(None).cast("string").alias("dst")))
    return triples.select(F.inline(F.when(link, both).otherwise(alone)))


def vertices(triples: DataFrame) -> DataFrame:
    """Distinct vertex terms: ``node``."""
    subjects = triples.select(F.col("subject").alias("node"))
    objects = triples.filter(terms.is_iri("object")).select(F.col("object").alias("node"))
    return subjects.unionByName(objects).distinct()


def node_ids(triples: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``id, node``: vertices numbered 1..V without gaps in ascending byte order."""
    return dense_ids(vertices(triples), "node", "id", num_partitions)


def unordered_links(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Distinct neighbour pairs ``a <= b`` (terms); ``a == b`` only for compat self-loops."""
    s, o = F.col("subject"), F.col("object")
    links = triples.filter(terms.is_iri(o))
    if check_mode(mode) == STANDARD:
        links = links.filter(o != s)
    return links.select(F.least(s, o).alias("a"), F.greatest(s, o).alias("b")).distinct()


def encoded_neighbors(triples: DataFrame, ids: DataFrame, mode: str = COMPAT) -> DataFrame:
    """``src, dst`` id pairs, one row per ordered neighbour pair (self-loops once)."""
    pairs = unordered_links(triples, mode)
    a_ids = ids.select(F.col("node").alias("a"), F.col("id").alias("a_id"))
    b_ids = ids.select(F.col("node").alias("b"), F.col("id").alias("b_id"))
    enc = pairs.join(a_ids, "a").join(b_ids, "b").select("a_id", "b_id")
    there = F.struct(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))
    back = F.struct(F.col("b_id").alias("src"), F.col("a_id").alias("dst"))
    return enc.select(F.inline(F.when(F.col("a_id") == F.col("b_id"), F.array(there)).otherwise(F.array(there, back))))


def encoded_links(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every row of :func:`symmetric_links` with terms replaced by ids: ``src_id, dst_id``.

    Rows with a null ``dst`` (a vertex without a link on that statement)
    bypass the second join, so the null key never forms a skewed partition
    and no row is lost.
    """
    if ids is None:
        ids = node_ids(triples)
    links = symmetric_links(triples, COMPAT)
    src_ids = ids.select(F.col("node").alias("src"), F.col("id").alias("src_id"))
    dst_ids = ids.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
    with_src = links.join(src_ids, "src")
    linked = with_src.filter(F.col("dst").isNotNull()).join(dst_ids, "dst").select("src_id", "dst_id")
    unlinked = with_src.filter(F.col("dst").isNull()).select("src_id", F.lit(None).cast("long").alias("dst_id"))
    return linked.unionByName(unlinked)


def adjacency_lists(triples: DataFrame, mode: str = COMPAT, ids: DataFrame | None = None) -> DataFrame:
    """``id, neighbors, degree``: per vertex its distinct neighbour ids ascending and their count.

    A vertex without neighbours gets an empty array. The neighbour array of
    a hub vertex is one row of the result and must fit in an executor.
    """
    if ids is None:
        ids = node_ids(triples)
    pairs = encoded_neighbors(triples, ids, mode)
    lists = pairs.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    joined = ids.join(lists, ids["id"] == lists["src"], "left")
    neighbors = F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>"))
    return joined.select("id", neighbors.alias("neighbors"), F.size(neighbors).cast("long").alias("degree"))


def distinct_links(triples: DataFrame) -> DataFrame:
    """Distinct directed ``subject, object`` pairs among statements whose object is not a literal."""
    return triples.filter(~terms.is_literal("object")).select("subject", "object").distinct()


def graph_size(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """One row ``vertices, edges`` for the METIS header.

    compat: edges are the distinct directed non-literal pairs. standard:
    distinct unordered pairs of different neighbours, half the degree sum.
    """
    v = vertices(triples).agg(F.count(F.lit(1)).alias("vertices"))
    if check_mode(mode) == COMPAT:
        e = distinct_links(triples).agg(F.count(F.lit(1)).alias("edges"))
    else:
        e = unordered_links(triples, STANDARD).agg(F.count(F.lit(1)).alias("edges"))
    return one_row(v, e).select(
        F.coalesce(F.col("vertices"), F.lit(0)).cast("long").alias("vertices"),
        F.coalesce(F.col("edges"), F.lit(0)).cast("long").alias("edges"),
    )


def metis_lines(
    triples: DataFrame, mode: str = COMPAT, ids: DataFrame | None = None, edges: DataFrame | None = None
) -> DataFrame:
    """The METIS graph file as ``line_no, text`` rows.

    Line 0 is the header ``"V E"``; line k is the neighbour ids of vertex k,
    ascending and joined by single spaces, empty for an isolated vertex. An
    empty dump gives only ``"0 0"``. ``V`` is counted from the id table and
    ``edges`` may pass a one-row ``edges`` count already computed elsewhere.
    """
    if ids is None:
        ids = node_ids(triples)
    adjacency = adjacency_lists(triples, mode, ids)
    body = adjacency.select(
        F.col("id").alias("line_no"), F.array_join(F.col("neighbors").cast("array<string>"), " ").alias("text")
    )
    if edges is None:
        links = distinct_links(triples) if check_mode(mode) == COMPAT else unordered_links(triples, STANDARD)
        edges = links.agg(F.count(F.lit(1)).alias("edges"))
    size = one_row(ids.agg(F.count(F.lit(1)).alias("vertices")), edges)
    header = size.select(
        F.lit(0).cast("long").alias("line_no"),
        F.concat_ws(" ", F.col("vertices").cast("string"), F.col("edges").cast("string")).alias("text"),
    )
    return header.unionByName(body)


def vertex_degrees(triples: DataFrame) -> DataFrame:
    """``node, degree``: distinct neighbours other than itself, for every vertex."""
    pairs = unordered_links(triples, STANDARD)
    ends = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    counted = ends.groupBy("node").agg(F.count(F.lit(1)).alias("_d"))
    joined = vertices(triples).join(counted, "node", "left")
    return joined.select("node", F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("degree"))


def degree_distribution(triples: DataFrame) -> DataFrame:
    """``degree, vertices``: how many vertices have each undirected degree, 0 included."""
    return vertex_degrees(triples).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_hub_vertices(triples: DataFrame, k: int = 100, ids: DataFrame | None = None) -> DataFrame:
    """Vertices whose degree rank (1 + vertices of strictly greater degree) is at most ``k``.

    Ranks come from the degree distribution, a table with one row per degree
    value, so no window runs over all vertices; ties at the boundary are all kept.
    """
    degrees = vertex_degrees(triples)
    dist = degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("degree").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = dist.select("degree", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("long").alias("rank"))
    top = degrees.join(ranks.filter(F.col("rank") <= k), "degree")
    if ids is None:
        ids = node_ids(triples)
    return top.join(ids, "node").select("id", "node", "degree", "rank")


def approx_degree_quantiles(
    triples: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999, 1.0), accuracy: int = 10000
) -> DataFrame:
    """``q, degree``: approximate quantiles of the undirected degree; q = 1.0 is the exact maximum.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, with rank error at most ``1/accuracy`` of the vertex count.
    """
    degrees = vertex_degrees(triples)
    inner = [p for p in probabilities if p < 1.0]
    summary = degrees.agg(
        F.percentile_approx("degree", inner, accuracy).alias("_qs"),
        F.max("degree").alias("_max"),
        F.count(F.lit(1)).alias("_n"),
    )
    entries = [F.struct(F.lit(float(p)).alias("q"), F.get(F.col("_qs"), i).alias("degree")) for i, p in enumerate(inner)]
    if 1.0 in probabilities:
        entries.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("degree")))
    rows = summary.filter(F.col("_n") > 0).select(F.inline(F.array(*entries)))
    return rows.select("q", F.col("degree").cast("long").alias("degree"))


def isolated_vertices(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``id, node`` of vertices with no neighbour (self-loops count as a neighbour)."""
    if ids is None:
        ids = node_ids(triples)
    pairs = unordered_links(triples, COMPAT)
    linked = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    return ids.join(linked, "node", "left_anti").select("id", "node")


def node_degrees(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``id, node, out_degree, in_degree`` over distinct directed IRI links; a self-loop adds 1 to both."""
    if ids is None:
        ids = node_ids(triples)
    links = triples.filter(terms.is_iri("object")).select("subject", "object").distinct()
    out_deg = links.groupBy(F.col("subject").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = links.groupBy(F.col("object").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    joined = ids.join(out_deg, "node", "left").join(in_deg, "node", "left")
    return joined.select(
        "id", "node",
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce(F.col("in_degree"), F.lit(0)).cast("long").alias("in_degree"),
    )


def reciprocal_links(triples: DataFrame) -> DataFrame:
    """Unordered pairs of different terms linked in both directions: ``node_a < node_b``."""
    links = (
        triples.filter(terms.is_iri("object") & (F.col("object") != F.col("subject")))
        .select("subject", "object").distinct()
    )
    forward = links.filter(F.col("subject") < F.col("object")).select(
        F.col("subject").alias("node_a"), F.col("object").alias("node_b")
    )
    backward = links.filter(F.col("subject") > F.col("object")).select(
        F.col("object").alias("node_a"), F.col("subject").alias("node_b")
    )
    return forward.join(backward, ["node_a", "node_b"])


def class_link_counts(triples: DataFrame) -> DataFrame:
    """Per (source_class, target_class): links between their instances and distinct linked pairs.

    Links are non-type statements with an IRI object; classes come from
    exact rdf:type statements. Links are first counted per distinct
    (subject, object), which shrinks the rows entering the two class joins.
    """
    is_type = terms.is_type_exact("predicate")
    typed = triples.filter(is_type).select(F.col("subject").alias("term"), F.col("object").alias("class")).distinct()
    links = (
        triples.filter(~is_type & terms.is_iri("object"))
        .groupBy("subject", "object").agg(F.count(F.lit(1)).alias("_n"))
    )
    src = typed.select(F.col("term").alias("subject"), F.col("class").alias("source_class"))
    dst = typed.select(F.col("term").alias("object"), F.col("class").alias("target_class"))
    joined = links.join(src, "subject").join(dst, "object")
    return joined.groupBy("source_class", "target_class").agg(
        F.sum("_n").cast("long").alias("links"),
        F.count(F.lit(1)).alias("links_distinct"),
    )


def connected_components(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``id, component, size``: component is the smallest vertex id reachable, itself included."""
    if ids is None:
        ids = node_ids(triples)
    links = encoded_neighbors(triples, ids, STANDARD).filter(F.col("src") < F.col("dst"))
    found = component_labels(links)
    labels = ids.join(found, ids["id"] == found["node"], "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def _votes(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, label, n``: how many neighbours of each vertex carry each label."""
    near = links.join(labels.select(F.col("id").alias("dst"), "label").hint("merge"), "dst")
    return near.groupBy(F.col("src").alias("id"), "label").agg(F.count(F.lit(1)).alias("n"))


def _takes_turn(round_number: int, of_four: int) -> Column:
    """So many quarters of the vertices, others each round: neighbours that all move at once would only trade places."""
    return F.pmod(F.xxhash64("id", F.lit(round_number)), F.lit(4)) < of_four


def _adopted(links: DataFrame, labels: DataFrame, round_number: int) -> DataFrame:
    """Labels after some vertices took the most common one among their neighbours.

    Among equals a hash decides, as the smallest label would flood the graph.
    """
    order = F.struct("n", F.xxhash64("label", F.lit(round_number)).alias("order"), "label")
    leading = _votes(links, labels).groupBy("id").agg(F.max(order).alias("best"))
    taken = F.when(_takes_turn(round_number, 3), F.col("best.label"))
    return labels.join(leading.hint("merge"), "id", "left").select("id", F.coalesce(taken, F.col("label")).alias("label"))


def _swapped(links: DataFrame, parts: DataFrame, round_number: int) -> DataFrame:
    """Parts after vertices traded places so that both sides have more neighbours in their own part.

    As many vertices move from one part to another as the other way, those
    that gain most first, so the sizes do not change.
    """
    votes = _votes(links, parts).join(parts.withColumnRenamed("label", "own").hint("merge"), "id")
    here = F.coalesce(F.max(F.when(F.col("label") == F.col("own"), F.col("n"))), F.lit(0))
    best = F.max(F.when(F.col("label") != F.col("own"), F.struct("n", "label")))
    wishes = votes.groupBy("id", "own").agg(best.alias("best"), here.alias("here"))
    gain = F.col("best.n") - F.col("here")
    wishes = wishes.filter((gain > 0) & _takes_turn(round_number, 2)).select("id", "own", F.col("best.label").alias("to"), gain.alias("gain"))
    wishes = with_positions(wishes, ["own", "to", F.desc("gain"), "id"], "place")
    # One row for each pair of parts: how many vertices want to move, and the place before the first of them.
    pairs = wishes.groupBy("own", "to").agg(F.count(F.lit(1)).alias("n"), (F.min("place") - 1).alias("before"))
    offers = pairs.select(F.col("to").alias("own"), F.col("own").alias("to"), F.col("n").alias("offers"))
    limits = pairs.join(F.broadcast(offers), ["own", "to"]).select("own", "to", (F.col("before") + F.col("offers")).alias("last"))
    moves = wishes.join(F.broadcast(limits), ["own", "to"]).filter(F.col("place") <= F.col("last")).select("id", "to")
    return parts.join(moves.hint("merge"), "id", "left").select("id", F.coalesce("to", "label").alias("label"))


def partition_kway(triples: DataFrame, k: int, ids: DataFrame | None = None, rounds: int = 8) -> DataFrame:
    """``id, node, part``: ``k`` parts of equal size, give or take one slice's rounding, with few links between them.

    Label propagation first finds communities: vertices take the label most
    common among their neighbours. The vertices in order of community are cut
    into ``k`` equal slices, and vertices then trade places between slices
    where both sides gain. Each step runs ``rounds`` times. Joins with a table
    of all vertices are merged, so that none is sent through the driver.
    """
    if ids is None:
        ids = node_ids(triples)
    work = Workspace(triples.sparkSession, "partition")
    links = work.store(encoded_neighbors(triples, ids, STANDARD))
    labels = work.store(ids.select("id", F.col("id").alias("label")))

    def repeated(step, state: DataFrame) -> DataFrame:
        for round_number in range(rounds):
            after = work.store(step(links, state, round_number))
            work.drop(state)
            state = after
        return state

    communities = repeated(_adopted, labels)
    capacity = max(-(-ids.count() // k), 1)
    slices = with_positions(communities, ["label", "id"], "_place").select("id", F.floor((F.col("_place") - 1) / capacity).alias("label"))
    parts = repeated(_swapped, work.store(slices))
    return parts.join(ids.hint("merge"), "id").select("id", "node", F.col("label").alias("part"))
