"""Nearest neighbours by learned partitions.

A bounded sample of the vectors forms a graph that links each vector to its
nearest ones. The graph is halved again and again along its weakest links,
which gives partitions of equal size. A small classifier learns in which
partitions the neighbours of a vector lie. It places every row of the table in
one partition and sends each query to its most probable partitions, whose
rows are all compared with the query.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfscope.llm.vectors import compare_in_blocks, first_of_each, is_finite, matrices
from rdfscope.session import Workspace

QUERIES_AT_ONCE = 64


class Router(NamedTuple):
    """A classifier with one hidden layer, and how many partitions each query visits."""

    hidden: np.ndarray
    output: np.ndarray
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector the log odds of all partitions; shorter and longer vectors are brought to the trained width."""
        width = len(self.hidden) - 1
        known = np.zeros((len(vectors), width + 1))
        known[:, : min(width, vectors.shape[1])] = vectors[:, :width]
        known[:, :width] /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-300)
        known[:, width] = 1
        return np.maximum(known @ self.hidden, 0) @ self.output


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The numbers of the ``k`` other vectors with the largest inner product, for each vector."""
    linked = []
    for start in range(0, len(vectors), 256):
        products = vectors[start : start + 256] @ vectors.T
        products[np.arange(len(products)), start + np.arange(len(products))] = -np.inf
        linked.append(np.argpartition(products, -k, axis=1)[:, -k:])
    return np.concatenate(linked)


def balanced_parts(linked: np.ndarray, levels: int) -> np.ndarray:
    """Cut a graph into ``2 ** levels`` parts of equal size with few links between them.

    Each part is halved at the median of its slowest-mixing vector, to which
    averaging over neighbours leads.
    """
    n = len(linked)
    parts = np.zeros(n, np.int64)
    sources = np.repeat(np.arange(n), linked.shape[1])
    rng = np.random.default_rng(7)
    for _ in range(levels):
        inside = parts[sources] == parts[linked.ravel()]
        a, b = sources[inside], linked.ravel()[inside]
        degree = np.bincount(a, minlength=n) + np.bincount(b, minlength=n) + 1.0
        mass = np.bincount(parts, degree)
        place = rng.standard_normal(n)
        for _ in range(60):
            place -= (np.bincount(parts, place * degree) / mass)[parts]
            spread = np.bincount(a, place[b], n) + np.bincount(b, place[a], n) + place
            place = place + spread / degree
            place /= np.sqrt(np.bincount(parts, place**2) + 1e-300)[parts]
        order = np.lexsort((place, parts))
        size = np.bincount(parts)
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n) - (np.cumsum(size) - size)[parts[order]]
        parts = parts * 2 + (rank * 2 >= size[parts])
    return parts


def trained_router(vectors: np.ndarray, levels: int, k: int, recall: float, units: int = 128, passes: int = 30) -> Router:
    """Partition a sample and learn to route; a tenth of the sample tells how many partitions a query must visit."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    k = min(k, len(vectors) - 1)
    if k < 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), np.zeros((1, 1)), 1)
    linked = neighbour_graph(vectors, k)
    parts = balanced_parts(linked, levels)
    n_parts = 1 << levels
    shares = np.zeros((len(vectors), n_parts))
    np.add.at(shares, (np.arange(len(vectors))[:, None], parts[linked]), 1 / (k + 1))
    shares[np.arange(len(vectors)), parts] += 1 / (k + 1)

    rng = np.random.default_rng(7)
    known = np.hstack([vectors / lengths, np.ones((len(vectors), 1))])
    weights = [rng.standard_normal((known.shape[1], units)) * 1.4 / np.sqrt(2), np.zeros((units, n_parts))]
    mean, square, step = [0.0, 0.0], [0.0, 0.0], 0
    held_out = np.arange(len(vectors)) % 10 == 9
    learning = np.flatnonzero(~held_out)
    for _ in range(passes):
        for some in np.array_split(rng.permutation(learning), -(-len(learning) // 256)):
            active = np.maximum(known[some] @ weights[0], 0)
            odds = active @ weights[1]
            chances = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (chances / chances.sum(axis=1, keepdims=True) - shares[some]) / len(some)
            slopes = [known[some].T @ (error @ weights[1].T * (active > 0)), active.T @ error]
            step += 1
            for i, slope in enumerate(slopes):  # Adam
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                weights[i] -= 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)

    router = Router(*weights, 1)
    scores = router.scores(vectors)
    home = scores.argmax(axis=1)
    asked = np.flatnonzero(held_out) if held_out.any() else np.arange(len(vectors))
    rank = np.argsort(np.argsort(-scores[asked], axis=1), axis=1)  # of each partition, for each query
    needed = np.bincount(np.take_along_axis(rank, home[linked[asked]], axis=1).ravel(), minlength=n_parts)
    return router._replace(visits=int(np.searchsorted(np.cumsum(needed), recall * needed.sum()) + 1))


def learn(levels: int, k: int, recall: float):
    """Task function: the vectors of a sample to one row with the router learned from them."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample := [batch for batch in batches if len(batch)]:
            router = trained_router(matrices(pa.Table.from_batches(sample)["vector"])[0], levels, k, recall)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(router))])], names=["router"])

    return fit


def place_rows(router: Router, visits: int):
    """Task function: ``id, vector`` with the ``visits`` most probable partitions as ``cell``, one row for each."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (vectors,) = matrices(pa.chunked_array([batch["vector"]]))
            cells = np.argsort(-router.scores(vectors), axis=1, kind="stable")[:, :visits]
            again = batch.take(pa.array(np.repeat(np.arange(len(batch)), cells.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel().astype(np.int32)), *again.columns], names=["cell", "id", "vector"])

    return place


def find_nearest(k: int):
    """Block function: for each query the ``k`` nearest other rows."""
    names = ["query_id", "id", "score"]

    def find(rows: pa.Table, queries: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        row_vectors, query_vectors = matrices(rows["vector"], queries["vector"])
        ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy()
        # Matrix products add in an order that depends on a row's place. They
        # only select; the few rows near the limit are scored alike everywhere.
        slack = 1e-12 * np.linalg.norm(row_vectors, axis=1).max(initial=0)
        for start in range(0, len(asked) if len(ids) else 0, QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            products = np.where(asked[some, None] == ids, -np.inf, query_vectors[some] @ row_vectors.T)
            least = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(products), -np.inf)
            least = least - slack * np.linalg.norm(query_vectors[some], axis=1)
            query, row = np.nonzero((products >= least[:, None]) & (products > -np.inf))
            exact = np.full(products.shape, -np.inf)
            exact[query, row] = (query_vectors[some][query] * row_vectors[row]).sum(axis=1)
            query, row = first_of_each(exact, exact > -np.inf, k)
            found.append(pa.table([pa.array(asked[some][query]), pa.array(ids[row]), pa.array(exact[query, row])], names=names))
        return pa.concat_tables(found) if found else pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64())], names=names)

    return find


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, sample: int = 8192, levels: int = 5, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest inner product found for each query.

    Both tables have ``id`` and ``vector``. A query is never its own
    neighbour; ties go to the smaller id. The partitions and the classifier
    are learned from at most ``sample`` rows, those with the smallest hashes;
    every row is indexed. A query visits as many partitions as it takes to
    find the share ``recall`` of the neighbours within the sample: a few where
    vectors form groups, most of them where they point in all directions.

    Rows take no part if their id or vector is null, or if the vector is
    empty, zero or has a null, infinite or undefined component. A shorter
    vector counts as filled up with zeros. Rows with the same id and vector
    count once. Empty tables give no rows.
    """
    vector = F.col("vector").cast("array<double>")
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    rows, queries = (table.select(F.col("id").cast("long").alias("id"), vector.alias("vector")).filter(usable).distinct() for table in (rows, queries))
    # Of copies of one vector, no query can find more than the first k others.
    copies = Window.partitionBy("vector").orderBy("id")
    work = Workspace(rows.sparkSession, "nearest-neighbours")
    rows = work.store(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))

    sampled = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector")
    learned = sampled.coalesce(1).mapInArrow(learn(levels, k, recall), "router binary").first()
    router = Router(*pickle.loads(learned.router)) if learned else Router(np.zeros((1, 1)), np.zeros((1, 1)), 1)
    schema = "cell int, id long, vector array<double>"
    placed = work.store(rows.mapInArrow(place_rows(router, 1), schema))
    asked = work.store(queries.mapInArrow(place_rows(router, router.visits), schema))
    found = compare_in_blocks(placed, asked, find_nearest(k), "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of the ``embeddings`` table in ``folder`` for every twentieth vector."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, rows.filter("id % 20 = 0")).withColumnRenamed("id", "vec_id")
