"""Types from a vocabulary, PageRank, and dumps that are merged or split."""

from __future__ import annotations

import glob
import math
from collections import Counter

import numpy as np
import pytest

from rdfscope.operators import graph, profile, ranking, vocabulary
from rdfscope.plans import catalog, jobs
from rdfscope.sources.lines import load_ntriples, read_lines
from tests.helpers import TYPE, lines_df, rows_of, triples_df


def test_types_follow_subclass_cycles_and_long_chains(spark):
    chain = [(f"<c{n}>", vocabulary.SUBCLASS_OF, f"<c{n + 1}>") for n in range(9)]
    declared = triples_df(spark, [*chain, ("<c9>", vocabulary.SUBCLASS_OF, "<c8>"), ("<p>", vocabulary.DOMAIN, "<c7>")])
    found = vocabulary.inferred_types(triples_df(spark, [("<a>", TYPE, "<c0>"), ("<b>", "<p>", '"x"')] * 2), declared)
    expected = [("<a>", f"<c{n}>", n == 0) for n in range(10)] + [("<b>", f"<c{n}>", False) for n in (7, 8, 9)]
    assert rows_of(found) == sorted(expected, key=repr)


def exact_pagerank(links: set[tuple[str, str]], nodes: list[str]) -> dict[str, float]:
    size, place = len(nodes), {node: n for n, node in enumerate(nodes)}
    moves = np.zeros((size, size))
    for a, b in links:
        moves[place[b], place[a]] = 1
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.maximum(sums, 1), 1 / size)
    return dict(zip(nodes, np.linalg.solve(np.eye(size) - 0.85 * moves, np.full(size, 0.15 / size)), strict=True))


def test_pagerank_matches_exact_solution(spark):
    rng = np.random.default_rng(3)
    links = {(f"<{a}>", f"<{b}>") for a, b in rng.integers(0, 30, (50, 2)) ** 2 // 30} | {("<loop>", "<loop>"), ("<0>", "<loop>")}
    rows = [(a, "<p>", b) for a, b in links] + [("<alone>", "<p>", '"x"'), ("<0>", "<q>", "<loop>")]
    exact = exact_pagerank(links, sorted({"<alone>"} | {end for link in links for end in link}))
    scores = {r.node: r.score for r in ranking.pagerank(triples_df(spark, rows)).collect()}
    assert scores.keys() == exact.keys()
    assert all(scores[node] == pytest.approx(exact[node], rel=1e-3) for node in exact)
    assert sum(scores.values()) == pytest.approx(1)
    assert ranking.pagerank(triples_df(spark, [])).count() == 0


def test_merged_dump_loads_as_the_same_statements(spark, scratch):
    dumps = [["<a> <p> <b> .", "<a> <p> <b> . # again", "no statement"], ["<a> <p> <b> <g> ."], ["<a>\t<p>\t<b>", '<a>\t<p>\t"x y"@en', "<a>\t<p>\t_:n ."]]
    merged = jobs.merge_dumps_job(*(lines_df(spark, dump) for dump in dumps), f"{scratch}/merged")
    assert rows_of(merged) == [("<a>", "<p>", '"x y"@en', 1), ("<a>", "<p>", "<b>", 4), ("<a>", "<p>", "_:n", 1)]
    assert rows_of(load_ntriples(read_lines(spark, f"{scratch}/merged", "\n"))) == rows_of(merged.drop("occurrences"))


def test_each_graph_has_the_measures_of_its_own_statements(spark):
    rows = [("<a>", TYPE, "<C>", "<g>"), ("<a>", "<p>", "<b>", "<g>"), ("<a>", "<p>", '"x"', None), ("<b>", "<p>", "_:n", None)]
    quads = spark.createDataFrame(rows, "subject string, predicate string, object string, context string")
    measured = profile.graph_dataset_stats(quads, profile.graph_predicate_stats(quads))
    for context in ("<g>", None):
        alone = quads.filter(quads.context.eqNullSafe(context))
        assert rows_of(measured.filter(measured.context.eqNullSafe(context)).drop("context")) == rows_of(profile.dataset_stats(alone, "standard"))


def test_dump_in_balanced_parts_with_few_cut_links(spark, data_root, scratch):
    lines = catalog.table(spark, f"{data_root}/sf0.01", "nt_lines")
    rows = jobs.partition_dump_job(lines, f"{scratch}/parts").collect()
    triples = load_ntriples(lines)
    assert len(rows) == triples.count()
    part = {(r.subject, r.part) for r in rows} | {(r.object, r.object_part) for r in rows if r.object_part is not None}
    ids = {r.node: r.id for r in graph.node_ids(triples).collect()}
    assert len(part) == len(ids)
    part = dict(part)
    assert max(Counter(part.values()).values()) <= math.ceil(1.1 * len(ids) / 8)
    links = {frozenset((r.subject, r.object)) for r in rows if r.object.startswith("<") and r.object != r.subject}
    cut, by_id = (sum(len({place(end) for end in link}) > 1 for link in links) for place in (part.get, lambda end: ids[end] % 8))
    assert cut <= 0.8 * by_id
    written = {path.rsplit("=", 1)[1] for path in glob.glob(f"{scratch}/parts/part=*")}
    assert written == {str(r.part) for r in rows}
