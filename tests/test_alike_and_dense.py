"""Alike nodes, patterns, cores and reach against brute force over small made-up graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from rdfscope.operators import alike, density, graph, patterns
from rdfscope.plans import catalog, jobs
from rdfscope.session import Workspace
from tests.helpers import TYPE, rows_of, triples_df


def stable_groups(nodes, describe):
    """Split groups until all members of each have the same description; the plain way."""
    group = dict.fromkeys(nodes, 0)
    while True:
        numbers = {}
        after = {n: numbers.setdefault((group[n], describe(n, group)), len(numbers)) for n in nodes}
        if len(set(after.values())) == len(set(group.values())):
            return after
        group = after


def blank_releases(seed):
    """Two made-up releases whose blank nodes form chains, loops and copies, relabelled and partly changed."""
    rng = random.Random(seed)
    older = set()
    for n in range(30):
        older.add((f"_:a{n}", "<p>", rng.choice([f"_:a{rng.randrange(30)}", f'"{rng.randrange(6)}"', f"<x{rng.randrange(4)}>"])))
        older.add((rng.choice([f"<x{rng.randrange(4)}>", f"_:a{rng.randrange(30)}"]), rng.choice(["<p>", "<q>"]), f"_:a{n}"))
    names = {f"_:a{n}": f"_:r{m}" for n, m in enumerate(rng.sample(range(100), 30))}
    newer = {tuple(names.get(t, t) for t in triple) for triple in older}
    return sorted(older), sorted(set(rng.sample(sorted(newer), len(newer) - 4)) | {("_:fresh", "<q>", '"new"')})


def expected_matches(older, newer):
    triples = [(new, *triple) for new, table in ((0, older), (1, newer)) for triple in table]
    nodes = {(t[0], t[i]) for t in triples for i in (1, 3) if t[i].startswith("_:")}

    def describe(node, group):
        other = lambda new, term: group[new, term] if term.startswith("_:") else term
        uses = [("s", p, other(new, o)) for new, s, p, o in triples if (new, s) == node]
        return frozenset(Counter(uses + [("o", p, other(new, s)) for new, s, p, o in triples if (new, o) == node]).items())

    group = stable_groups(sorted(nodes), describe)
    found = []
    for new, term in nodes:
        if new:
            members = [n for n in nodes if group[n] == group[new, term]]
            old = [n[1] for n in members if not n[0]]
            found.append((term, old[0] if len(old) == 1 and len(members) == 2 else None, len(old)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_blank_nodes_match_by_description(spark, seed):
    older, newer = blank_releases(seed)
    found = alike.matched_blank_nodes(triples_df(spark, older * 2), triples_df(spark, newer))
    want = expected_matches(older, newer)
    assert rows_of(found) == want
    assert any(row[1] for row in want)


def test_renamed_release_keeps_contexts_and_takes_older_labels(spark, scratch):
    quads = "subject string, predicate string, object string, context string"
    older = spark.createDataFrame([("_:rr1", "<p>", '"a"', None)], quads)
    newer = spark.createDataFrame([("_:x", "<p>", '"a"', "<g>"), ("_:rr1", "<p>", "_:y", None), ("<s>", "<p>", "_:x", None)], quads)
    jobs.match_blank_nodes_job(older, newer, f"{scratch}/same")
    lines = {r.value for r in spark.read.text(f"{scratch}/same").collect()}
    assert lines == {'_:rrr-x <p> "a" <g> .', "_:rrr-rr1 <p> _:rrr-y .", "<s> <p> _:rrr-x ."}
    jobs.match_blank_nodes_job(older, newer.limit(1), f"{scratch}/matched")
    assert [r.value for r in spark.read.text(f"{scratch}/matched").collect()] == ['_:rr1 <p> "a" <g> .']


def test_same_resources_get_their_smallest_name(spark, scratch):
    same = "<http://www.w3.org/2002/07/owl#sameAs>"
    rows = [
        ("<b>", same, "<c>", "<g>"), ("<d>", same, "<c>", None), ("_:a", same, "<d>", None), ("<x>", same, "<x>", None), ("<x>", same, '"text"', None),
        ("<c>", "<p>", "<d>", None), ("<b>", "<p>", "_:a", None), ("<b>", "<p>", "<d>", "<g>"), ("<e>", "<b>", '"<b>"', "<b>"),
    ]
    schema = "subject string, predicate string, object string, context string"
    merged = jobs.merge_same_resources_job(spark.createDataFrame(rows, schema), f"{scratch}/names")
    want = [("<b>", "<p>", "<b>", None), ("<b>", "<p>", "<b>", "<g>"), ("<e>", "<b>", '"<b>"', "<b>"), ("<x>", same, '"text"', None)]
    assert rows_of(merged) == sorted(want, key=repr)
    assert rows_of(spark.read.parquet(f"{scratch}/names").select("node", "name")) == [("<c>", "<b>"), ("<d>", "<b>"), ("_:a", "<b>")]
    assert rows_of(jobs.merge_same_resources_job(merged, f"{scratch}/again")) == rows_of(merged)


@pytest.mark.parametrize("seed", [4, 5])
def test_subjects_are_grouped_by_structure(spark, seed):
    rng = random.Random(seed)
    triples = [(f"<s{rng.randrange(40)}>", rng.choice(["<p>", "<q>"]), rng.choice([f"<s{rng.randrange(60)}>", '"x"', '"y"'])) for _ in range(45)]
    triples += [(f"<s{rng.randrange(40)}>", TYPE, f"<s{rng.randrange(3)}>") for _ in range(20)] + triples[:5]
    subjects = sorted({s for s, _, _ in triples})

    def target(p, o, group):
        return ("class", o) if p == TYPE else ("subject", group[o]) if o in group else ("literal" if o[0] == '"' else "resource", None)

    group = stable_groups(subjects, lambda n, group: frozenset((p, *target(p, o, group)) for s, p, o in triples if s == n))
    names = {g: min(s for s in subjects if group[s] == g) for g in group.values()}
    members, summary = alike.alike_subjects(triples_df(spark, triples))
    assert rows_of(members) == sorted((s, names[group[s]], list(group.values()).count(group[s])) for s in subjects)
    named = {s: names[g] for s, g in group.items()}
    assert rows_of(summary) == sorted({(named[s], p, *target(p, o, named)) for s, p, o in triples}, key=repr)


def test_patterns_of_any_shape_match_all_assignments(spark):
    rng = random.Random(6)
    triples = [tuple(rng.choice(["<a>", "<b>", "<c>", "<d>"]) for _ in range(3)) for _ in range(25)]
    known, terms = set(triples), ["<a>", "<b>", "<c>", "<d>"]
    for pattern in (
        [("?x", "<a>", "?y"), ("?y", "?p", "?x")],
        [("?x", "?x", "?y")],
        [("?x", "<a>", "<b>"), ("?y", "<b>", "?z")],
        [("?x", "?p", "?y"), ("?y", "?p", "?z"), ("?z", "?p", "?x"), ("?x", "<b>", "?w")],
    ):
        names = sorted({term for triple in pattern for term in triple if term[0] == "?"})
        values = (dict(zip(names, chosen, strict=True)) for chosen in product(terms, repeat=len(names)))
        want = [tuple(v.values()) for v in values if all(tuple(v.get(t, t) for t in triple) in known for triple in pattern)]
        found = patterns.pattern_matches(triples_df(spark, triples), pattern)
        assert rows_of(found.select(*(name[1:] for name in names))) == sorted(want)


def neighbours(spark, triples):
    return {r.id: set(r.neighbors) for r in graph.adjacency_lists(triples_df(spark, triples), "standard").collect()}


def test_cores_and_reach_match_brute_force(spark):
    rng = random.Random(7)
    links = [(f"<{rng.randrange(60)}>", "<p>", f"<{int(rng.random() ** 2 * 60)}>") for _ in range(150)]
    links += [(f"<k{a}>", "<p>", f"<k{b}>") for a in range(6) for b in range(6)] + [("<alone>", "<p>", '"x"'), ("<hub>", "<p>", "<k0>")]
    near = neighbours(spark, links)

    cores, left, k = {}, {v: set(n) for v, n in near.items()}, 0
    while left:
        low = [v for v, n in left.items() if len(n) <= k]
        if not low:
            k += 1
        for v in low:
            cores[v] = k
            for peer in left.pop(v):
                left[peer].discard(v) if peer in left else None
    assert rows_of(density.link_core_numbers(triples_df(spark, links * 2))) == sorted(cores.items(), key=repr)

    reached, want = {v: {v} for v in near}, []
    for n in (1, 2, 3):
        reached = {v: own.union(*(near[peer] for peer in own)) for v, own in reached.items()}
        want += [(v, n, len(own)) for v, own in reached.items()]
    assert rows_of(density.link_reach(triples_df(spark, links))) == sorted(want, key=repr)  # sketches of few values are exact


@pytest.mark.parametrize("most_hubs", [0, 3, 20])
def test_reach_is_the_same_with_any_number_of_hubs(spark, most_hubs):
    rng = random.Random(8)
    links = [(f"<{rng.randrange(80)}>", "<p>", f"<{int(rng.random() ** 3 * 80)}>") for _ in range(110)] + [("<alone>", "<p>", '"x"')]
    near = neighbours(spark, links)
    reached, want = {v: {v} for v in near}, []
    for n in (1, 2, 3, 4):
        reached = {v: own.union(*(near[peer] for peer in own)) for v, own in reached.items()}
        want += [(v, n, len(own)) for v, own in reached.items()]
    assert rows_of(density.link_reach(triples_df(spark, links), most_links=4, most_hubs=most_hubs)) == sorted(want, key=repr)


def test_what_lies_behind_a_hub_is_not_passed_on(spark, monkeypatch):
    """A star with a tail at each tip: stored sketches stay small however many tips there are."""
    stored, store = [], Workspace.store

    def recorded(self, df):
        stored.append(store(self, df))
        return stored[-1]

    monkeypatch.setattr(Workspace, "store", recorded)
    links = [link for k in range(600) for link in ((f"<tip{k}>", "<p>", "<hub>"), (f"<tail{k}>", "<p>", f"<tip{k}>"))]
    found = density.link_reach(triples_df(spark, links), most_hubs=1)
    within_two = [table for table in stored if "sketch" in table.columns][-1]
    assert within_two.selectExpr("percentile(hll_sketch_estimate(sketch), 0.9)").first()[0] < 10
    assert 570 < found.filter("links = 2").selectExpr("percentile(vertices_est, 0.9)").first()[0] < 640


def test_empty_dumps_give_no_rows(spark):
    nothing = triples_df(spark, [])
    tables = [alike.matched_blank_nodes(nothing, nothing), *alike.alike_subjects(nothing), patterns.value_inclusions(nothing)]
    tables += [density.link_clustering(nothing), density.link_core_numbers(nothing), density.link_reach(nothing)]
    assert [table.count() for table in tables] == [0] * len(tables)


def test_estimated_reach_of_a_dump_is_close(spark, data_root):
    folder = f"{data_root}/sf0.01"
    near = {r.id: set(r.neighbors) for r in catalog.adjacency_lists_standard(spark, folder).collect()}
    errors, reached = [], {v: {v} for v in near}
    found = {(r.id, r.links): r.vertices_est for r in catalog.link_reach(spark, folder).collect()}
    for n in (1, 2, 3):
        reached = {v: own.union(*(near[peer] for peer in own)) for v, own in reached.items()}
        errors += [abs(found[v, n] - len(own)) / len(own) for v, own in reached.items()]
    assert len(errors) == len(found) and max(errors) < 0.15
    assert sorted(errors)[len(errors) * 95 // 100] < 0.05
