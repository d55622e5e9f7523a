"""Keys of classes against a search of all property sets in small made-up dumps."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from rdfscope.operators.keys import class_keys
from tests.helpers import TYPE, triples_df


def expected_keys(triples):
    found = set()
    for name in {o for _, p, o in triples if p == TYPE}:
        members = {s for s, p, o in triples if (p, o) == (TYPE, name)}
        values = {}
        for s, p, o in triples:
            if s in members and p != TYPE:
                values.setdefault(s, {}).setdefault(p, set()).add(o)
        predicates = sorted({p for own in values.values() for p in own})
        keys = []
        for size in range(1, len(predicates) + 1):
            for tried in combinations(predicates, size):
                if any(set(key) <= set(tried) for key in keys):
                    continue
                if not any(all(a.get(p, set()) & b.get(p, set()) for p in tried) for a, b in combinations(values.values(), 2)):
                    keys.append(tried)
        for key in keys:
            if n := sum(all(p in own for p in key) for own in values.values()):
                found.add((name, key, n))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_keys_match_a_search_of_all_sets(spark, seed):
    rng = random.Random(seed)
    triples = [(f"<s{s}>", TYPE, f"<C{c}>") for s, c in product(range(18), range(3)) if rng.random() < 0.5]
    for s, p in product(range(18), range(5)):
        triples += [(f"<s{s}>", f"<p{p}>", f'"{rng.randrange(2 + p)}"') for _ in range(rng.choice([0, 1, 1, 1, 2]))]
    rows = class_keys(triples_df(spark, triples + triples[:9])).collect()
    assert len(rows) == len({(r["class"], tuple(r.predicates)) for r in rows})
    expected = expected_keys(triples)
    assert {(r["class"], tuple(r.predicates), r.instances) for r in rows} == expected
    assert any(len(key) > 2 for _, key, _ in expected)


def test_a_single_instance_and_odd_rows(spark):
    triples = [("<a>", TYPE, "<One>"), ("<a>", "<p>", '"1"'), ("<a>", "<q>", '"1"'), ("<b>", TYPE, "<Bare>"), ("<a>", None, "<x>"), (None, "<p>", '"1"')]
    rows = class_keys(triples_df(spark, triples)).collect()
    assert sorted((r["class"], r.predicates, r.instances) for r in rows) == [("<One>", ["<p>"], 1), ("<One>", ["<q>"], 1)]
    assert class_keys(triples_df(spark, triples).limit(0)).count() == 0
