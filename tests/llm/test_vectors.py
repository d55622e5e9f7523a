"""Hard negatives and nearest neighbours against brute force over small tables of random vectors."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rdfscope.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives, packed_products, whole_numbers
from rdfscope.llm.nearest_neighbours import balanced_parts, embedding_neighbours, nearest_neighbours, neighbour_graph, trained_router

SCHEMA = "id long, label int, vector array<float>, cell string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Random vectors of few levels, so that many scores tie, and the odd rows that take no part."""
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.randrange(-4, 5) / 8 for _ in range(6)]) for i in range(300)]
    rows += [(i, 1, rows[0][2]) for i in range(300, 340)]
    odd = [(400, None, rows[1][2]), (401, 1, None), (402, 1, [0.5, None]), (403, 1, [float("nan")] * 6), (404, 1, [float("inf")] * 6), (405, 1, []), (None, 1, rows[2][2])]
    return rows, odd


def expected_negatives(rows, asked, positives=5, negatives=10):
    found = []
    whole = {i: [int(np.floor(x * 256)) for x in vector] for i, _, vector in rows}
    for anchor, label, _ in rows:
        if anchor not in asked:
            continue
        scores = sorted((-sum(map(int.__mul__, whole[anchor], whole[i])), i, own == label) for i, own, _ in rows)
        for positive_score, positive, _ in [s for s in scores if s[2] and s[1] != anchor][:positives]:
            near = [s for s in scores if not s[2] and 30 * -positive_score <= 100 * -s[0] <= 90 * -positive_score]
            found += [(anchor, positive, rank, i, -positive_score, -score) for rank, (score, i, _) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [1, 300, 1 << 20, 1 << 40])
def test_packed_products_are_exact_for_all_sizes_of_components(largest):
    rng = np.random.default_rng(1)
    a, b = (whole_numbers(rng.integers(-largest, largest + 1, (n, 7)).astype(float), 1) for n in (4, 9))
    assert (packed_products(a, b) == a.astype(object) @ b.astype(object).T).all()


def test_hard_negatives_match_brute_force(spark, vectors):
    rows, odd = vectors
    everything = table(spark, rows + odd)
    found = mine_hard_negatives(everything, everything.filter("id % 20 = 0 or id > 400"))
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, set(range(0, 340, 20)))


def test_repeated_anchors_count_once_and_repeated_rows_each_time(spark):
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [0.9, 0.1]), (3, 1, [0.5, 0.0]), (3, 1, [0.5, 0.0])]
    both = table(spark, rows + rows[:1])
    found = mine_hard_negatives(both, both.filter("id = 1"))
    assert [(r.positive_id, r.rank, r.negative_id) for r in found.orderBy("rank").collect()] == [(2, 1, 3), (2, 2, 3)]


def test_empty_tables_have_no_negatives_and_no_neighbours(spark):
    nothing = table(spark, [])
    assert mine_hard_negatives(nothing, nothing).count() == 0
    assert nearest_neighbours(nothing, nothing).count() == 0


def test_neighbours_match_brute_force_when_all_partitions_are_visited(spark, vectors):
    rows, odd = vectors
    everything = table(spark, [*rows, rows[5], *odd, (406, 1, [0.0] * 6)])
    found = nearest_neighbours(everything, everything.filter("id % 20 = 0"), k=7, recall=1.1)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    known = {i: vector for i, _, vector in [*rows, odd[0]] if any(vector)}  # a label is not needed here
    for query in [*range(0, 340, 20), 400]:
        scores = sorted((-sum(x * y for x, y in zip(known[query], vector, strict=True)), i) for i, vector in known.items() if i != query)
        assert got.pop(query) == [(i, -score) for score, i in scores[:7]]
    assert not got


def test_few_partitions_find_most_neighbours_of_grouped_vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16)) * 3
    grouped = (centres[:, None] + rng.standard_normal((40, 50, 16)) / 2).reshape(-1, 16)
    parts = balanced_parts(neighbour_graph(grouped, 10), 4)
    assert set(np.bincount(parts)) == {125}
    assert trained_router(grouped, 4, 10, 0.97).visits <= 4


def test_queries_over_the_embeddings_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").filter("label is not null and embedding is not null").orderBy("vec_id").collect()
    labelled = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding) for r in rows]
    found = embedding_hard_negatives(spark, folder)
    assert sorted(map(tuple, found.collect())) == expected_negatives(labelled, {r.vec_id for r in rows if r.vec_id % 100 == 0})

    known = np.array([r.embedding for r in rows], float)
    products = np.round(known @ known.T, 12)
    near = {(r.query_id, r.vec_id) for r in embedding_neighbours(spark, folder).filter(F.col("rank") <= 20).collect()}
    nearest = {(r.vec_id, rows[j].vec_id) for i, r in enumerate(rows) if r.vec_id % 20 == 0 for j in [j for j in np.argsort(-products[i], kind="stable") if j != i][:20]}
    assert len(near & nearest) >= 0.9 * len(nearest) == 0.9 * len(near)
