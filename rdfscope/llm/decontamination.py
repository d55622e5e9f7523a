"""Find passages of benchmarks in training documents with a positional inverted index.

The index is stored as a table with a row for each slice of documents: its
terms, and for each term the positions of all its uses. A benchmark item is
sent to the slices that have the rarest words of one of its phrases, so a word
that every document has stays spread over all slices. Within a slice a phrase
starts from the positions of its rarest word; the positions of the next
rarest, each moved by its place in the phrase, thin them out until only true
occurrences are left. Items and documents meet in joins and never pass
through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.words import LETTERS_AND_DIGITS, slices, split_words
from rdfscope.session import Workspace

INDEX = "slice string, doc_ids array<long>, n_words array<long>, terms array<string>, n_uses array<int>, positions binary"
RARE, NEAR = 5, 4
"""A phrase is near if so many (``NEAR``) of its ``RARE`` rarest words are; of fewer different words, all must be."""
FOUND = "slice string, place int, spans array<struct<start:long,end:long>>, items array<string>, near_items array<string>"


def indexer(gap: int):
    """Task function: ``doc_id, text`` to index rows; ``gap`` free positions keep phrases from crossing documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 32 << 20):
            words = split_words(batch["text"], LETTERS_AND_DIGITS)
            order = np.argsort(words.codes, kind="stable")
            positions = (order + gap * words.owners[order]).astype("<i4")
            uses = np.bincount(words.codes, minlength=len(words.vocabulary))
            columns = [[uuid.uuid4().hex], [batch["doc_id"].to_pylist()], [words.counts], [words.vocabulary.to_pylist()], [uses], [positions.tobytes()]]
            kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[column.split()[0] for column in INDEX.split(", ")])

    return index


def item_words(text: Column) -> Column:
    """The words of a text, as the index has them."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def phrases(words: list[str], uses: dict[str, int], window: int) -> Iterator[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Every phrase of an item with its rarest different words, by their ``uses`` in the whole corpus."""
    for start in range(max(len(words) - window, 0) + 1):
        phrase = tuple(words[start : start + window])
        yield phrase, tuple(sorted(set(phrase), key=lambda word: (uses[word], word))[:RARE])


def needed(rare: tuple[str, ...]) -> int:
    """How many of a phrase's rarest words must be near each other."""
    return NEAR if len(rare) == RARE else len(rare)


def signposts(window: int):
    """Task function: items to the words that a slice must have, one of them at least, to hold a phrase."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in (item for batch in batches for item in batch.to_pylist()):
            found = {word for _, rare in phrases(item["words"], dict(item["uses"]), window) for word in rare[: len(rare) - needed(rare) + 1]}
            yield pa.RecordBatch.from_arrays([pa.array([item["item"]] * len(found), pa.string()), pa.array(found, pa.string())], names=["item", "term"])

    return lead


def occurrences(uses: list[np.ndarray]) -> np.ndarray:
    """Where a phrase starts, from the sorted positions of each of its words."""
    rarest = sorted(range(len(uses)), key=lambda i: len(uses[i]))
    starts = uses[rarest[0]] - rarest[0]
    for i in rarest[1:]:
        if not len(starts):
            break
        at = np.searchsorted(uses[i], starts + i)
        at[at == len(uses[i])] = 0
        starts = starts[uses[i][at] == starts + i]
    return starts


def close_by(uses: list[np.ndarray], at_least: int, window: int) -> np.ndarray:
    """Where ``at_least`` of the words, given rarest first, stand less than ``window`` words from one of the rarest.

    As one word may be missing, the second rarest is looked around as well.
    """
    if sum(len(own) > 0 for own in uses) < at_least:
        return uses[0][:0]
    places = np.concatenate(uses[: len(uses) - at_least + 1])
    near = np.zeros(len(places), np.int64)
    for own in filter(len, uses):
        at = np.searchsorted(own, places - window + 1)
        near += (at < len(own)) & (own[np.minimum(at, len(own) - 1)] < places + window)
    return places[near >= at_least]


def searcher(window: int):
    """Task function: index rows, each with ``sent`` items, to what their documents have in common with these."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in ((batch, row) for batch in batches for row in range(len(batch))):
            terms = batch["terms"][row].values
            positions = np.frombuffer(batch["positions"][row].as_buffer(), "<i4").astype(np.int64)
            ends = np.cumsum(batch["n_uses"][row].values.to_numpy(), dtype=np.int64)
            counts = batch["n_words"][row].values.to_numpy()
            first = np.cumsum(counts) - counts + window * np.arange(len(counts))

            owners: dict[tuple[str, ...], set[str]] = {}
            rarest: dict[tuple[str, ...], tuple[str, ...]] = {}
            for item in batch["sent"][row].as_py():
                for phrase, rare in phrases(item["words"], dict(item["uses"]), window):
                    owners.setdefault(phrase, set()).update(item["ids"])
                    rarest[phrase] = rare
            words = sorted({word for phrase in owners for word in phrase})
            at = pc.fill_null(pc.index_in(pa.array(words, pa.string()), terms), -1).to_pylist()
            lists = {word: positions[:0] if t < 0 else positions[(ends[t - 1] if t else 0) : ends[t]] for word, t in zip(words, at, strict=True)}

            steps = np.zeros(counts.sum() + window * (len(counts) + 1) + 1, np.int64)
            exact: dict[int, set[str]] = {}
            near: dict[int, set[str]] = {}
            for phrase, items in owners.items():
                rare = rarest[phrase]
                near_places = close_by([lists[word] for word in rare], needed(rare), window)
                uses = [lists[word] for word in phrase]
                starts = occurrences(uses) if all(map(len, uses)) else positions[:0]
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + len(phrase), -1)
                for found, places in ((exact, starts), (near, near_places)):
                    for doc in np.unique(np.searchsorted(first, places, "right") - 1).tolist():
                        found.setdefault(doc, set()).update(items)
            edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
            spans: dict[int, list[dict[str, int]]] = {}
            for start, end in edges.reshape(-1, 2).tolist():
                spans.setdefault(int(np.searchsorted(first, start, "right")) - 1, []).append({"start": start, "end": end})
            rows = [
                {"slice": batch["slice"][row].as_py(), "place": doc, "spans": spans.get(doc, []), "items": sorted(exact.get(doc, ())), "near_items": sorted(near.get(doc, ()))}
                for doc in sorted(exact.keys() | near.keys())
            ]
            yield pa.RecordBatch.from_pylist(rows, FOUND_SCHEMA)

    return search


FOUND_SCHEMA = pa.schema([
    ("slice", pa.string()),
    ("place", pa.int32()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
    ("near_items", pa.list_(pa.string())),
])


def covered(spans: Column) -> Column:
    """How many words lie in any of the ``spans``, which may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], so_far["end"]), F.lit(0))
        return F.struct((so_far["n"] + more).alias("n"), F.greatest(so_far["end"], span["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), zero, add, lambda total: total["n"])


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = 1_000_000) -> DataFrame:
    """``doc_id, n_words, n_hit, items, near_items`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of letters, digits and characters beyond ASCII, A to Z
    lower-cased. Every ``window`` consecutive words of an item are a phrase;
    an item with fewer, but not none, is one phrase. ``n_hit`` counts the
    document's words inside any occurrence of any phrase, ``items`` are the
    ids of the items with an occurrence, as sorted strings. ``near_items``
    are those with a phrase of whose five rarest words, by their uses in all
    of ``docs``, four stand close together in any order (all words of a phrase
    that has fewer). Null texts have no words; an item with a null id marks words
    but is not listed. Repeated documents each have their row, and repeated
    items count once. An empty table of documents gives an empty result, an
    empty table of items no hits. A slice meets about ``block_words`` words of
    the items at a time.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = work.store(texts.mapInArrow(indexer(window), INDEX))

    wanted = items.select(F.col("item_id").cast("string").alias("id"), item_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    wanted = wanted.groupBy("words").agg(F.collect_set("id").alias("ids")).withColumn("item", F.sha2(F.array_join("words", " "), 256))
    terms = wanted.select("item", F.explode(F.array_distinct("words")).alias("term"))
    used = index.select("slice", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("n_uses").alias("n"))))
    used = work.store(used.join(terms.select("term").distinct(), "term", "left_semi").select("slice", "term", "n"))
    uses = terms.join(used.groupBy("term").agg(F.sum("n").alias("n")), "term", "left")
    uses = uses.groupBy("item").agg(F.map_from_entries(F.collect_list(F.struct("term", F.coalesce("n", F.lit(0))))).alias("uses"))
    wanted = work.store(wanted.join(uses, "item"))

    n_words = wanted.agg(F.sum(F.size("words"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item"), F.lit(n_words // block_words + 1)).alias("block")
    lead = wanted.select("item", "words", "uses").mapInArrow(signposts(window), "item string, term string")
    routes = lead.join(used, "term").select("slice", "item").distinct()
    sent = routes.join(wanted, "item").groupBy("slice", block).agg(F.collect_list(F.struct("words", "ids", "uses")).alias("sent"))

    found = index.drop("doc_ids").join(sent.drop("block"), "slice").mapInArrow(searcher(window), FOUND)
    found = found.groupBy("slice", "place").agg(*[F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "items", "near_items")])
    rows = index.select("slice", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"))
    none = F.array().cast("array<string>")
    return rows.join(found, ["slice", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"),
        "doc.n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        *[F.coalesce(F.array_sort(F.array_distinct(name)), none).alias(name) for name in ("items", "near_items")],
    )


def corpus_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table, both in ``folder``."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"),
    )
