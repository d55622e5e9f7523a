"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its word shingles. Its MinHash signature is read in
many orders (trees), each starting at another place of the signature;
documents that agree on the first values of an order lie next to each other
in it. Agreement on the first ``DEPTH`` values in any order puts two
documents in one region. A region that is small is compared as a whole, on
the full shingle sets. A large one is sorted by its members' signatures in
several orders and compared in overlapping windows: there a pair must share a
longer prefix the denser its surroundings are. Most of a large family is one
component after that. What the windows left apart from it is then compared,
block by block, with everything that agrees with it in some order, so no
document of a large region is compared with less than one of a small region.

Documents with equal shingle sets are one class from the start, so thousands
of copies cost no more than one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfscope.llm.words import LOWER_CASE, shingle_hashes, slices, split_words
from rdfscope.operators.components import component_labels
from rdfscope.operators.numbering import ranged_layout
from rdfscope.session import Workspace

TREES, DEPTH = 32, 8
"""A pair of similarity 0.85 shares its first 8 values in one of 32 orders with probability 0.99996."""

CLEANING = {"percent": 80, "trees": 48, "depth": 7}
"""For cleaning a corpus: a pair of similarity 0.8 shares its first 7 values in one of 48 orders with probability 0.99998."""


def sketcher(size: int, trees: int = TREES, depth: int = DEPTH):
    """Task function: ``doc_id, text_key, text`` to the set's size, hash, tree prefixes and signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(20_240_501)
        factors = rng.integers(0, 1 << 31, trees * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = rng.integers(0, 1 << 32, trees * depth, dtype=np.uint32)
        powers = rng.integers(0, 1 << 62, depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in slices(batches, "text"):
            hashes, starts = shingle_hashes(split_words(batch["text"], LOWER_CASE), size)
            sizes, keys = np.zeros(len(batch), np.int64), [None] * len(batch)
            least = np.full((len(batch), trees * depth), 0xFFFFFFFF, np.uint32)
            for i in range(len(batch)):
                own = np.unique(hashes[starts[i] : starts[i + 1]])
                if not len(own):
                    continue
                sizes[i] = len(own)
                keys[i] = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                short = own.astype(np.uint32)
                for at in range(0, len(short), 512):  # a part and its products stay in the processor's cache
                    products = short[at : at + 512, None] * factors + shifts
                    np.minimum(least[i], products.min(axis=0), out=least[i])
            prefixes = (least.reshape(-1, trees, depth) * powers).sum(axis=2, dtype=np.uint64)
            prefixes += np.arange(trees, dtype=np.uint64)  # equal values in other orders mean nothing
            flat = pa.array(prefixes.ravel().view(np.int64))
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * trees)
            signature = pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, flat), signature],
                names=["doc_id", "text_key", "n_shingles", "set_id", "prefixes", "signature"],
            )

    return sketch


def linker(size: int, percent: int):
    """Task function: the documents of one cell to links that join those of ``percent`` similarity or more."""

    def link(cell: pa.Table) -> pa.Table:
        ids, first = np.unique(cell["set_id"].to_numpy(), return_index=True)
        texts = cell["text"].combine_chunks().take(pa.array(first))
        hashes, starts = shingle_hashes(split_words(texts, LOWER_CASE), size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
        sizes = np.array([len(s) for s in sets])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        values, postings = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(postings, kind="stable")]
        begin = np.concatenate([[0], np.cumsum(np.bincount(postings, minlength=len(values)))])
        root = np.arange(len(sets))
        for i in range(len(sets)):
            own = postings[edges[i] : edges[i + 1]]
            lengths = begin[own + 1] - begin[own]
            before = np.cumsum(lengths) - lengths
            at = np.repeat(begin[own] - before, lengths) + np.arange(lengths.sum())
            common = np.bincount(owners[at], minlength=len(sets))
            near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
            joined = np.unique(root[near])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        linked = root != np.arange(len(sets))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return link


def _cells(members: DataFrame, cell_size: int, n_bytes: int = TREES * DEPTH) -> DataFrame:
    """``cell, set_id, doc_id, text_key``: what is compared together, of at most about ``cell_size`` shingles.

    A region beyond that size is sorted by signature, of ``n_bytes``, in 8
    orders and cut into windows that overlap by half.
    """
    columns = ["set_id", "doc_id", "text_key"]
    small = members.filter(F.col("region_size") <= cell_size).select(F.struct("component", F.lit(-1).alias("order"), F.lit(-1).cast("long").alias("part")).alias("cell"), *columns)
    turn = F.posexplode(F.array(*[
        F.concat(F.expr(f"substring(signature, {at + 1}, {n_bytes})"), F.expr(f"substring(signature, 1, {at})")) for at in range(0, n_bytes, n_bytes // 8)
    ])).alias("order", "_turned")
    large = members.filter(F.col("region_size") > cell_size).select("component", "n_shingles", *columns, turn)
    layout = ranged_layout(large, ["component", "order", "_turned", "set_id"])
    so_far = F.sum("n_shingles").over(Window.partitionBy("_pid").orderBy("_local"))
    totals = layout.groupBy("_pid").agg(F.sum("n_shingles").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.floor((F.col("_before") + F.col("_so_far")) / F.lit(cell_size / 2))
    placed = layout.withColumn("_so_far", so_far).join(F.broadcast(totals.select("_pid", before.alias("_before"))), "_pid")
    windows = placed.select("component", "order", F.explode(F.array(part, part + 1)).alias("part"), *columns)
    return small.unionByName(windows.select(F.struct("component", "order", "part").alias("cell"), *columns))


def _cells_across(sets: DataFrame, labels: DataFrame, cell_size: int) -> DataFrame:
    """``cell, set_id, doc_id, text_key``: what shares a tree prefix but is in different components of ``labels``.

    Of the sets with one prefix, those outside its largest component are dealt
    into blocks, and so are all of them; each pair of blocks is a cell.
    """
    component = F.coalesce("component", "set_id").alias("component")
    placed = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("set_id", "doc_id", "text_key", "n_shingles", component, F.explode("prefixes").alias("prefix"))
    parts = placed.groupBy("prefix", "component").agg(F.sum("n_shingles").alias("n"))
    shared = parts.groupBy("prefix").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).filter("n > main.n")
    blocks = shared.select(
        "prefix",
        F.col("main.component").alias("main"),
        F.ceil(2 * F.col("n") / cell_size).alias("n_all"),
        F.ceil(2 * (F.col("n") - F.col("main.n")) / cell_size).alias("n_apart"),
    )

    def cells(apart: Column, block: Column) -> Column:
        return F.struct("prefix", apart.alias("apart"), block.alias("block"))

    place = F.xxhash64("set_id")
    with_all = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_apart") - 1), lambda i: cells(i, F.pmod(place, "n_all")))
    itself = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_all") - 1), lambda i: cells(F.pmod(place, "n_apart"), i))
    own = F.when(F.col("component") == F.col("main"), with_all).otherwise(F.array_union(with_all, itself))
    return placed.join(blocks, "prefix").select(F.explode(own).alias("cell"), "set_id", "doc_id", "text_key")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 85, cell_size: int = 1_000_000, trees: int = TREES, depth: int = DEPTH
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Words are separated by ASCII white space and A to Z are lower-cased. Two
    documents are linked when their sets of ``size``-word shingles have
    ``100 * intersection >= percent * union``; a lower ``percent`` needs more
    ``trees`` or less ``depth`` to meet all such pairs. ``component_id`` is the
    smallest ``doc_id`` reachable over links, and ``kept`` says that it is the
    document's own. A null, empty or blank text has no shingles and is linked
    with nothing. Rows with a null ``doc_id`` count as copies without a name:
    they are kept only if their component has no other id. An empty table
    gives an empty result.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")
    sketches = work.store(texts.mapInArrow(
        sketcher(size, trees, depth), "doc_id long, text_key string, n_shingles long, set_id long, prefixes array<long>, signature binary"
    ))
    one = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n_shingles", "prefixes", "signature")
    sets = sketches.filter("set_id is not null").groupBy("set_id").agg(F.min(one).alias("one")).select("set_id", "one.*")
    sets = work.store(sets)

    prefixes = sets.select("set_id", F.explode("prefixes").alias("prefix"))
    shared = prefixes.groupBy("prefix").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low < high")
    regions = component_labels(prefixes.join(shared.select("prefix", "low"), "prefix").select("set_id", "low"))
    members = work.store(sets.drop("prefixes").join(regions.withColumnRenamed("node", "set_id"), "set_id"))
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("region_size"))
    members = members.join(sizes, "component")

    def links(cells: DataFrame) -> DataFrame:
        same = (F.col("c.doc_id").eqNullSafe(F.col("t.doc_id"))) & (F.col("c.text_key") == F.col("t.text_key"))
        compared = texts.alias("t").join(cells.alias("c"), same).select("c.cell", "c.set_id", "t.text")
        compared = compared.groupBy("cell", "set_id").agg(F.first("text").alias("text"))
        return compared.groupBy("cell").applyInArrow(linker(size, percent), "a long, b long")

    labels = work.store(component_labels(links(_cells(members, cell_size, trees * depth))))
    large = sets.join(members.filter(F.col("region_size") > cell_size), "set_id", "left_semi")
    across = work.store(_cells_across(large, labels, cell_size))  # its size, often none, decides how the texts are joined
    return _labelled(sketches, component_labels(labels.select("node", "component").union(links(across))))


def _labelled(sketches: DataFrame, labels: DataFrame) -> DataFrame:
    """Name every component after its smallest document."""
    classes = sketches.groupBy("set_id").agg(F.min("doc_id").alias("low"))
    classes = classes.filter("set_id is not null").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    group = F.coalesce("component", "set_id")
    names = classes.groupBy(group.alias("component")).agg(F.min("low").alias("component_id"))
    named = classes.select("set_id", group.alias("component")).join(names, "component").select("set_id", "component_id")
    component: Column = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept")
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that of the smallest ``doc_id``.

    Documents are linked from a similarity of 0.8 on. Rows with equal
    ``doc_id`` and text are one document. One with a null ``doc_id`` stays
    only if its component has no other id, and then alone.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), **CLEANING)
    components = found.select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = keyed.select("key", "row.doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = components.join(ids, "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
