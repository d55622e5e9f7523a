"""Identify the languages of a text, span by span.

Each word gets a score per language from the letter sequences in it. The
script of its first letter narrows the languages that come into question. A
Viterbi search then labels all words of a text at once: changing the language
between two words costs a penalty, so a stray look-alike does not open a span
while a quoted sentence does.

Letter sequences are counted over all labelled training texts into a fixed
number of hash buckets, which bounds the model whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.words import LOWER_CASE, Words, mixed, slices, split_words, symbol_windows

UNDETERMINED = "und"
BUCKET_BITS = 18
SWITCH_PENALTY = 12.0

SCRIPT_STARTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x1100, 0x1E00, 0x1F00, 0x2E80, 0x3040, 0x3100, 0xAC00, 0xD7B0])
"""First code points of: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai and Lao, Hangul letters,
Latin additions, Greek additions, Han radicals, Kana, Han, Hangul syllables, others."""

SCRIPTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 0, 1, 9, 10, 9, 8, 11])
"""Script number of each range."""

PREDICTION = "doc_id long, held_out boolean, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"


class LanguageScores(NamedTuple):
    """Log probability of each bucket per language, and which languages use a script."""

    languages: list[str]
    buckets: np.ndarray
    scripts: np.ndarray


def word_scripts(vocabulary: pa.StringArray) -> np.ndarray:
    """Script number of each word's first letter, -1 without a letter."""
    scripts = np.where(pc.match_substring_regex(vocabulary, "[A-Za-z]").to_numpy(zero_copy_only=False), 0, -1)
    for i in np.flatnonzero(~pc.string_is_ascii(vocabulary).to_numpy(zero_copy_only=False)):
        letter = next((c for c in vocabulary[i].as_py() if c.isalpha()), None)
        scripts[i] = -1 if letter is None else SCRIPTS[np.searchsorted(SCRIPT_STARTS, ord(letter), "right") - 1]
    return scripts


def _buckets(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    windows, starts = symbol_windows(vocabulary, np.arange(256), 4, 8)
    return (mixed(windows.astype(np.uint64)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), starts


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``lang, text`` to uses of each bucket and, below zero, of each script."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], LOWER_CASE)
        buckets, starts = _buckets(words.vocabulary)
        scripts = word_scripts(words.vocabulary)
        lettered = scripts >= 0
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        for language in set(languages):
            uses = np.bincount(words.codes[np.repeat(languages == language, words.counts)], minlength=len(scripts)) * lettered
            n = np.bincount(buckets, np.repeat(uses, np.diff(starts)), 1 << BUCKET_BITS).astype(np.int64)
            by_script = np.bincount(scripts[lettered], uses[lettered], SCRIPTS.max() + 1).astype(np.int64)
            keys = np.concatenate([np.flatnonzero(n), -1 - np.flatnonzero(by_script)])
            counts = np.concatenate([n[n > 0], by_script[by_script > 0]])
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], names=["lang", "key", "n"])


def train(texts: DataFrame, least_share: float = 0.01) -> LanguageScores:
    """Scores from all rows of ``texts`` (``lang``, ``text``) that have a ``lang``.

    A language comes into question for a script that at least ``least_share``
    of its training words are written in. What reaches Spark's driver is at
    most one count per language and bucket.
    """
    counts = texts.filter("lang is not null").select("lang", "text").mapInArrow(count_buckets, "lang string, key long, n long")
    found = counts.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    buckets = np.zeros((1 << BUCKET_BITS, len(languages)))
    scripts = np.zeros((SCRIPTS.max() + 1, len(languages)))
    for column, language in enumerate(languages):
        own = found[found["lang"] == language]
        keys, n = own["key"].to_numpy(), own["n"].to_numpy()
        buckets[keys[keys >= 0], column] = n[keys >= 0]
        scripts[-1 - keys[keys < 0], column] = n[keys < 0]
    total = buckets.sum(axis=0)
    buckets = np.log((buckets + 0.01 * total / total.max(initial=1)) / (total * (1 + 0.01 * len(buckets) / total.max(initial=1))))
    used = scripts >= least_share * np.maximum(scripts.sum(axis=0), 1)
    return LanguageScores(languages, buckets.astype(np.float32), used | ~used.any(axis=1, keepdims=True))


def score_words(model: LanguageScores, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Per word, a score for each language, and whether it has a letter."""
    buckets, starts = _buckets(vocabulary)
    scripts = word_scripts(vocabulary)
    sums = np.add.reduceat(model.buckets[buckets], starts[:-1]) if len(vocabulary) else np.zeros((0, len(model.languages)))
    sums -= sums.max(axis=1, keepdims=True)
    # One odd word must not outweigh a sentence.
    scores = np.where(model.scripts[scripts], np.maximum(sums, -10), -20)
    return np.where((scripts >= 0)[:, None], scores, 0).astype(np.float32), scripts >= 0


def label_words(words: Words, scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language number of every word: the labelling of each text with the best sum of scores less penalties.

    All texts advance together, the longest first, so that step ``t`` works
    on those that have a word ``t``.
    """
    order = np.argsort(-words.counts, kind="stable")
    starts, counts = words.starts[:-1][order], words.counts[order]
    n_languages = scores.shape[1]
    came_from = np.zeros((len(words.codes), n_languages), np.uint8 if n_languages < 256 else np.uint32)
    own = np.arange(n_languages)
    longest = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(longest), "left")  # texts with more than t words
    best = np.zeros((len(counts), n_languages), np.float32)
    for t in range(longest):
        now = best[: active[t]]
        at = starts[: active[t]] + t
        if t:
            leader = now.argmax(axis=1)
            switched = now[np.arange(len(now)), leader][:, None] - penalty
            change = switched > now
            came_from[at] = np.where(change, leader[:, None], own)
            np.maximum(now, switched, out=now)
        now += scores[words.codes[at]]
    labels = np.zeros(len(words.codes), np.int64)
    state = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = came_from[at, state[: active[t]]]
    return labels


def predictor(model: LanguageScores):
    """Task function: ``doc_id, held_out, text`` to the prediction and its spans."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], LOWER_CASE)
            n, size = len(model.languages), len(batch)
            lettered = np.zeros(len(words.codes), bool)
            labels = np.zeros(len(words.codes), np.int64)
            if n:
                scores, with_letter = score_words(model, words.vocabulary)
                lettered, labels = with_letter[words.codes], label_words(words, scores)
            votes = np.bincount((words.owners * max(n, 1) + labels)[lettered], minlength=size * max(n, 1)).reshape(size, -1)
            total = votes.sum(axis=1)
            winner = np.where(total > 0, votes.argmax(axis=1), n)
            share = votes.max(axis=1) / np.maximum(total, 1)

            begins = np.ones(len(labels), bool)
            begins[1:] = (np.diff(labels) != 0) | (np.diff(words.owners) != 0)
            first = np.flatnonzero(begins) if n else np.zeros(0, np.int64)
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(names[labels[first]], pa.string()),
                    pa.array(first - words.starts[words.owners[first]]),
                    pa.array(np.diff(np.append(first, len(labels))) if len(first) else first),
                ],
                names=["lang", "first_word", "n_words"],
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(words.owners[first], minlength=size))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(names[winner], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                names=["doc_id", "held_out", "lang_pred", "score", "spans"],
            )

    return predict


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, spans`` for every row of ``docs`` (``doc_id``, ``lang``, ``text``).

    Rows where ``held_out`` is false and ``lang`` is not null are learned
    from. ``lang_pred`` is the language of most words that have a letter,
    ``score`` their share; ties go to the first in alphabetical order. A null
    text, one without a letter, and every text when no row has a label are
    ``und`` with score 0. ``spans`` are runs of words in one language.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "lang", "text")
    model = train(rows.filter(~F.col("held_out")))
    return rows.select("doc_id", "held_out", "text").mapInArrow(predictor(model), PREDICTION)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the ``documents`` table in ``folder``; a fixed quarter of it is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)


def _scores_or_none(model: LanguageScores, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`score_words`, with a last column for none of the languages: letter sequences as likely as any other."""
    buckets, starts = _buckets(vocabulary)
    scripts = word_scripts(vocabulary)
    none = -np.log(2) * BUCKET_BITS * np.diff(starts)
    sums = np.add.reduceat(model.buckets[buckets], starts[:-1]) if len(vocabulary) else np.zeros((0, len(model.languages)))
    sums = np.where(model.scripts[scripts], sums, -np.inf)
    scores = np.column_stack([sums, none])
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -10)
    return np.where((scripts >= 0)[:, None], scores, 0).astype(np.float32), scripts >= 0


def word_counter(model: LanguageScores):
    """Task function: ``source, text`` to ``source, language, words``, summed over the texts at hand."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], LOWER_CASE)
            scores, lettered = _scores_or_none(model, words.vocabulary)
            labels, owners = label_words(words, scores), words.owners
            sources = batch["source"].dictionary_encode("encode")
            cells = sources.indices.to_numpy()[owners] * len(names) + labels
            found, n = np.unique(cells[lettered[words.codes]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [sources.dictionary.take(pa.array(found // len(names))), names.take(pa.array(found % len(names))), pa.array(n)],
                names=["source", "language", "words"],
            )

    return count


def language_mix(docs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """``source, language, words`` for every source of ``docs`` (``source``, ``lang``, ``text``) and each of ``languages`` and ``und``.

    A word is a run of characters without white space that has a letter. It
    counts for the language of the passage around it, whatever the row's
    ``lang``; that column only says which texts each language is learned from.
    Passages in none of the languages are ``und``. Null is a source of its
    own; repeated rows count each time; a null or empty text has no words.
    """
    model = train(docs.filter(F.col("lang").isin(*languages)))
    rows = docs.select("source", F.regexp_replace("text", r"(?U)\s", " ").alias("text"))
    counts = rows.mapInArrow(word_counter(model), "source string, language string, words long")
    names = F.explode(F.array(*map(F.lit, [*languages, UNDETERMINED]))).alias("language")
    none = docs.select("source").distinct().select("source", names, F.lit(0).cast("long").alias("words"))
    return counts.unionByName(none).groupBy("source", "language").agg(F.sum("words").alias("words"))


def corpus_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of German, English, Spanish and French each source of the ``documents`` table in ``folder`` holds."""
    return language_mix(spark.read.parquet(f"{folder}/documents.parquet"), ["de", "en", "es", "fr"])
