"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are rounded to whole numbers, so scores are exact. Several rows share
one multiplication (Kronecker packing): their components, shifted to be
positive, lie in separate bit fields of one wide integer, which is multiplied
once by each component of the anchor. The sum of these products has the
scores of all packed rows in its fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfscope.llm.vectors import compare_in_blocks, first_of_each, is_finite, matrices

ANCHORS_AT_ONCE = 64
EXACT_BITS = 53  # whole numbers below 2**53 stay exact in a double, and matrix products of doubles are fast
LONGEST = (1 << 63) - 1


def whole_numbers(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """Components times ``scale``, rounded down; Python's integers where 64 bits could overflow."""
    scaled = np.floor(vectors * scale)
    if np.abs(scaled).max(initial=0) < 1 << 21:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled.flat], object).reshape(scaled.shape)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``rows``, both of whole numbers."""
    n, width = rows.shape
    low_anchor, low_row = anchors.min(initial=0), rows.min(initial=0)
    shifted, fields = anchors - low_anchor, rows - low_row
    bits = max(1, int(width * int(shifted.max(initial=0)) * int(fields.max(initial=0))).bit_length())
    per_integer = max(1, EXACT_BITS // bits)
    kind = np.float64 if bits <= EXACT_BITS else object
    fields = np.concatenate([fields, np.zeros((-n % per_integer, width), fields.dtype)])
    packed = sum(fields[i::per_integer] << (bits * i) for i in range(per_integer))
    sums = shifted.astype(kind) @ packed.astype(kind).T
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    scores = np.stack([sums >> (bits * i) & ((1 << bits) - 1) for i in range(per_integer)], axis=2)
    scores = scores.reshape(len(anchors), -1)[:, :n]
    return scores + low_row * anchors.sum(axis=1)[:, None] + low_anchor * rows.sum(axis=1) - width * low_anchor * low_row


def scored(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Some anchors at a time, their scores with all rows, and whether the row has the anchor's label."""
    row_vectors, anchor_vectors = map(whole_numbers, matrices(rows["vector"], anchors["vector"]))
    row_labels, anchor_labels = rows["label"].to_numpy(), anchors["label"].to_numpy()
    for start in range(0, len(anchors) if len(rows) else 0, ANCHORS_AT_ONCE):
        some = slice(start, start + ANCHORS_AT_ONCE)
        yield anchors.slice(start, ANCHORS_AT_ONCE), packed_products(anchor_vectors[some], row_vectors), anchor_labels[some, None] == row_labels


def as_long(scores: np.ndarray) -> pa.Array:
    return pa.array(np.clip(scores, -LONGEST - 1, LONGEST).astype(np.int64))


def find_positives(k: int):
    """Block function: for each anchor the ``k`` highest other rows of its label."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        ids = rows["id"].to_numpy()
        for some, scores, same in scored(rows, anchors):
            own = some["id"].to_numpy()
            anchor, row = first_of_each(scores, same & (own[:, None] != ids), k)
            found.append(pa.table([pa.array(own[anchor]), pa.array(ids[row]), as_long(scores[anchor, row])], names=["id", "positive_id", "positive_score"]))
        return pa.concat_tables(found) if found else pa.table({name: pa.array([], pa.int64()) for name in ("id", "positive_id", "positive_score")})

    return find


def find_negatives(k: int, low: int, high: int):
    """Block function: for each anchor and positive the ``k`` highest rows of another label within the band."""
    names = ["anchor_id", "place", "negative_id", "negative_score"]

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        ids = rows["id"].to_numpy()
        for some, scores, same in scored(rows, anchors):
            own, of_anchor = some["id"].to_numpy(), some["positive_scores"].to_pylist()
            for place in range(max(map(len, of_anchor))):
                have = np.flatnonzero([len(x) > place for x in of_anchor])
                positive = [of_anchor[i][place] for i in have]
                least = np.array([-(-low * x // 100) for x in positive], scores.dtype)[:, None]
                most = np.array([high * x // 100 for x in positive], scores.dtype)[:, None]
                near = scores[have]
                anchor, row = first_of_each(near, ~same[have] & (near >= least) & (near <= most), k)
                places = np.full(len(row), place)
                found.append(pa.table([pa.array(own[have[anchor]]), pa.array(places), pa.array(ids[row]), as_long(near[anchor, row])], names=names))
        return pa.concat_tables(found) if found else pa.table({name: pa.array([], pa.int64()) for name in names})

    return find


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives among ``rows``, ranked from 1.

    Both tables have ``id``, ``label`` and ``vector``. A component counts as
    the whole number below 256 times its value, a score is the inner product
    with the anchor; higher scores come first, then smaller ids. Positives are
    an anchor's first ``positives`` other rows of its label. Its negatives are
    the first ``negatives`` rows of other labels whose score is at least
    ``low`` and at most ``high`` percent of the positive's score, so a positive
    with a score below 0 has none.

    Rows take no part if their id, label or vector is null, or if the vector is
    empty or has a null, infinite or undefined component. A shorter vector
    counts as filled up with zeros. A repeated row is found as often as it
    occurs; of anchors that share an id one counts. Scores beyond 64 bits are
    returned as the nearest long. Empty tables give no rows.
    """
    columns = [F.lit(0).alias("cell"), F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")]
    rows, anchors = (table.select(columns).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("vector")) for table in (rows, anchors))
    anchors = anchors.groupBy("cell", "id").agg(F.min(F.struct("label", "vector")).alias("row")).select("cell", "id", "row.*")

    found = compare_in_blocks(rows, anchors, find_positives(positives), "id long, positive_id long, positive_score long")
    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best) - 1).filter(F.col("place") < positives)
    in_order = F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score")))
    found = found.groupBy("id").agg(in_order.alias("positives"))  # a few for each anchor

    asked = anchors.join(found, "id").select("cell", "id", "label", "vector", F.col("positives.positive_score").alias("positive_scores"))
    mined = compare_in_blocks(rows, asked, find_negatives(negatives, low, high), "anchor_id long, place long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= negatives)
    positive = F.element_at("positives", (F.col("place") + 1).cast("int"))
    return mined.join(found.withColumnRenamed("id", "anchor_id"), "anchor_id").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", "negative_id", positive["positive_score"].alias("positive_score"), "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives from the ``embeddings`` table in ``folder`` for every hundredth vector.

    Each seventh vector gets the next label first, so that some neighbours differ in label only.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, rows.filter("id % 100 = 0"))
