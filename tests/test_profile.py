"""Predicate profiles and dataset measures on hand-made dumps."""

from __future__ import annotations

import random

import pytest

from rdfscope.operators import profile
from rdfscope.operators.profile import case_run_merges
from rdfscope.sources import lines as L
from tests.fixtures import CASES, MIXED
from tests.helpers import TYPE, lines_df, rows_of


@pytest.fixture(scope="module")
def mixed(spark):
    return L.load_ntriples(lines_df(spark, MIXED)).cache()


@pytest.fixture(scope="module")
def cases(spark):
    return L.load_ntriples(lines_df(spark, CASES)).cache()


def test_predicate_profile_compat(mixed):
    got = rows_of(profile.predicate_stats(mixed, "compat"))
    assert got == sorted(
        [
            ("<http://e/age>", 1, 1, 1, 0, 1, 0),
            ("<http://e/home>", 1, 1, 1, 0, 1, 0),
            ("<http://e/knows>", 3, 5, 6, 2, 0, 4),
            ("<http://e/name>", 1, 2, 2, 0, 2, 0),
            (TYPE, 4, 3, 5, 0, 0, 5),
        ],
        key=repr,
    )


def test_dataset_measures_both_modes(mixed):
    compat = profile.dataset_stats(mixed, "compat").collect()[0].asDict()
    assert compat == dict(avg_in=2.4, avg_out=2.0, triples=15, blank_nodes=2, literals=4, uris=9,
                          entities=5, subjects=6, objects=12, classes=3)
    standard = profile.dataset_stats(mixed, "standard").collect()[0].asDict()
    assert (standard["literals"], standard["uris"], standard["entities"]) == (3, 10, 4)


def test_case_runs_and_type_tests(cases):
    compat = {r.predicate: r.subjects for r in profile.predicate_stats(cases, "compat").collect()}
    standard = {r.predicate: r.subjects for r in profile.predicate_stats(cases, "standard").collect()}
    assert (compat["<http://e/p>"], compat["<http://e/q>"]) == (1, 3)
    assert (standard["<http://e/p>"], standard["<http://e/q>"]) == (2, 3)
    assert [r["class"] for r in profile.distinct_classes(cases, "compat").collect()] == ["<http://e/C2>"]
    assert profile.distinct_classes(cases, "standard").count() == 0
    assert profile.dataset_stats(cases, "compat").collect()[0].entities == 1
    assert profile.dataset_stats(cases, "standard").collect()[0].entities == 0


def test_empty_dump(spark):
    empty = L.load_ntriples(lines_df(spark, ["# nothing", ""]))
    assert profile.predicate_stats(empty).count() == 0
    row = profile.dataset_stats(empty).collect()[0].asDict()
    assert row["avg_in"] != row["avg_in"] and row["avg_out"] != row["avg_out"]
    assert [row[k] for k in ("triples", "entities", "subjects", "objects", "classes")] == [0, 0, 0, 0, 0]


def _runs_by_hand(rows):
    by_predicate = {}
    for p, s in set(rows):
        by_predicate.setdefault(p, []).append(s)
    out = {}
    for p, subjects in by_predicate.items():
        ordered = sorted(subjects, key=lambda x: x.encode("utf-8"))
        out[p] = 1 + sum(1 for a, b in zip(ordered, ordered[1:]) if a.lower() != b.lower())
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_case_runs_match_brute_force(spark, partitions):
    rng = random.Random(partitions)
    # Made-up subjects with letter-case variants that sort apart or together.
    stems = ["<http://e/" + "".join(rng.choice("abAB") for _ in range(3)) + ">" for _ in range(40)]
    rows = [(rng.choice(["<p1>", "<p2>", "<p3>"]), rng.choice(stems)) for _ in range(400)]
    pairs = spark.createDataFrame(list(set(rows)), "predicate string, subject string")
    merges = {r.predicate: r.merges for r in case_run_merges(pairs, partitions).collect()}
    distinct = {}
    for p, s in set(rows):
        distinct[p] = distinct.get(p, 0) + 1
    got = {p: n - merges.get(p, 0) for p, n in distinct.items()}
    assert got == _runs_by_hand(rows)


def test_kind_counts_add_up(spark, data_root):
    from rdfscope.plans import catalog

    stats = catalog.predicate_stats(spark, f"{data_root}/sf0.001")
    for row in stats.collect():
        assert row.blank_nodes + row.literals + row.uris == row.triples
