"""Log probability of texts under a unigram model of subword pieces.

A word can be cut into pieces of a vocabulary in many ways. Its probability is
the sum over all of them, which one forward pass over the word's positions
gives in log space. A word that the training texts have is one more piece of
its own, weighted by its count; what the counts leave over for new words, as
much as there are distinct ones, is shared out by the vocabulary's pieces.
Pieces do not cross words, so a text's probability is the product over its
words, and each distinct word is worked out once for the whole corpus.

The vocabulary is an existing one. Its file ranks pieces but gives no
probabilities, so these are estimated by expectation maximisation over all
distinct training words, starting from the ranks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.words import LOWER_CASE, gathered, slices, split_words
from rdfscope.session import Workspace

WORD_START = "▁"
FREQUENT = 500_000
"""So many of the most frequent words, at most, go to every task; the others are joined with the texts that have them."""

LONG_WORD = 200
"""Words beyond this many characters are worked out one by one, edge by edge; it changes their cost, not their probability."""

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Beginnings of pieces by length: sorted hashes, and the piece's number or -2 where only longer ones begin so; and each piece's log probability."""

    hashes: dict[int, np.ndarray]
    numbers: dict[int, np.ndarray]
    log_p: np.ndarray
    log_byte: float


def _hash_step(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ characters) * _FACTOR
    return mixed ^ (mixed >> np.uint64(31))


def index_pieces(pieces: list[str]) -> Pieces:
    """An index of ``pieces`` in order of rank, with probabilities that fall as one over the rank."""
    by_length: dict[int, dict[int, int]] = {}
    for number, piece in enumerate(pieces):
        value = np.zeros(1, np.uint64)
        for length, character in enumerate(piece, 1):
            value = _hash_step(value, np.uint64(ord(character)))
            known = by_length.setdefault(length, {})
            known.setdefault(int(value[0]), -2)
        known[int(value[0])] = number
    hashes, numbers = {}, {}
    for length, known in by_length.items():
        hashes[length] = np.array(sorted(known), np.uint64)
        numbers[length] = np.array([known[h] for h in sorted(known)])
    p = 1 / (10 + np.arange(len(pieces)))
    return Pieces(hashes, numbers, np.log(p / p.sum()), -math.log(256 * max(len(pieces), 1)))


Edge = tuple[int, int, np.ndarray, np.ndarray]


def find(pieces: Pieces, length: int, values: np.ndarray) -> np.ndarray:
    """The number of each piece of ``length`` characters by hash; -2 where only longer pieces begin so, -1 where none does."""
    known = pieces.hashes.get(length)
    if known is None:
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, pieces.numbers[length][at], -1)


def lattice(pieces: Pieces, characters: np.ndarray) -> list[Edge]:
    """``start, end, rows, numbers``: where pieces lie in words of one length, a row of ``characters`` each.

    A character that no piece stands for has the number -1: it is spelled in bytes.
    A word is followed from each start only as long as some piece begins like it.
    """
    edges = []
    columns = np.ascontiguousarray(characters.T)
    for start in range(len(columns)):
        rows, value = np.arange(len(characters)), np.zeros(len(characters), np.uint64)
        for end in range(start + 1, len(columns) + 1):
            value = _hash_step(value, columns[end - 1][rows])
            numbers = find(pieces, end - start, value)
            if end == start + 1:
                edges.append((start, end, rows, np.where(numbers < 0, -1, numbers)))
            elif (whole := numbers >= 0).any():
                edges.append((start, end, rows[whole], numbers[whole]))
            begun = numbers != -1
            rows, value = rows[begun], value[begun]
            if not len(rows):
                break
    return edges


def forward(pieces: Pieces, edges: list[Edge], shape: tuple[int, int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log probability of every beginning of each word over all its segmentations, and the edges' own."""
    sums = np.full((shape[0], shape[1] + 1), -np.inf)
    sums[:, 0] = 0
    weights: list[np.ndarray] = []
    for start, end, rows, numbers in edges:  # in order of their start, so what leads to it is complete
        weight = edge_weights(pieces, numbers)
        sums[rows, end] = np.logaddexp(sums[rows, end], sums[rows, start] + weight)
        weights.append(weight)
    return sums, weights


def long_lattice(pieces: Pieces, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, numbers`` of the pieces in one word, ordered by start, as ``lattice`` has them."""
    value = np.zeros(len(characters), np.uint64)
    found = []
    for length in range(1, min(max(pieces.hashes, default=1), len(characters)) + 1):
        value = _hash_step(value[: len(characters) - length + 1], characters[length - 1 :])
        numbers = find(pieces, length, value)
        starts = np.flatnonzero(numbers >= 0)
        found.append((starts, starts + length, numbers[starts]))
        if length == 1:
            rest = np.flatnonzero(numbers < 0)
            found.append((rest, rest + 1, np.full(len(rest), -1)))
    starts, ends, numbers = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], numbers[order]


def long_forward(size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log probability of every beginning of one word of ``size`` characters; edges come in order of their start."""
    sums = [-math.inf] * (size + 1)
    sums[0] = 0.0
    for at in range(0, len(starts), 100_000):  # so many edges are Python numbers at a time
        part = slice(at, at + 100_000)
        for start, end, weight in zip(starts[part].tolist(), ends[part].tolist(), weights[part].tolist(), strict=True):
            new, old = sums[start] + weight, sums[end]
            high, low = (new, old) if new > old else (old, new)
            sums[end] = high + math.log1p(math.exp(low - high))
    return np.array(sums)


def edge_weights(pieces: Pieces, numbers: np.ndarray) -> np.ndarray:
    return np.where(numbers < 0, 4 * pieces.log_byte, pieces.log_p[numbers])


def long_word_uses(pieces: Pieces, characters: np.ndarray) -> np.ndarray:
    """How often each piece is used in one long word, all segmentations weighted by probability."""
    size = len(characters)
    starts, ends, numbers = long_lattice(pieces, characters)
    weights = edge_weights(pieces, numbers)
    before = long_forward(size, starts, ends, weights)
    back = np.argsort(-ends, kind="stable")
    after = long_forward(size, size - ends[back], size - starts[back], weights[back])[::-1]
    share = np.exp(before[starts] + weights + after[ends] - before[-1])
    return np.bincount(numbers[numbers >= 0], share[numbers >= 0], len(pieces.log_p))


def log_probabilities(pieces: Pieces, characters: np.ndarray) -> np.ndarray:
    """Log probability of each word of one length, a row of ``characters`` each, over all its segmentations."""
    size = characters.shape[1]
    if size <= LONG_WORD:
        return forward(pieces, lattice(pieces, characters), characters.shape)[0][:, -1]
    edges = (long_lattice(pieces, word) for word in characters)
    return np.array([long_forward(size, starts, ends, edge_weights(pieces, numbers))[-1] for starts, ends, numbers in edges])


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their positions in ``words`` and their characters after a word start."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    text = "".join(words.take(pa.array(order)).to_pylist())
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    done = 0
    for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
        size = int(length) * int(count)
        own = characters[:size].reshape(count, length)
        characters = characters[size:]
        starts = np.full((count, 1), ord(WORD_START), np.uint64)
        yield order[done : done + count], np.hstack([starts, own])
        done += count


def expected_uses(pieces: Pieces):
    """Task function: ``word`` to how often each piece is used, all segmentations weighted by probability."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(pieces.log_p))
        for batch in gathered(batches, "word"):
            for _, characters in by_length(batch["word"]):
                if characters.shape[1] > LONG_WORD:
                    for word in characters:
                        uses += long_word_uses(pieces, word)
                    continue
                edges = lattice(pieces, characters)
                sums, weights = forward(pieces, edges, characters.shape)
                after = np.full(sums.shape, -np.inf)
                after[:, -1] = 0
                for (start, end, rows, numbers), weight in zip(reversed(edges), reversed(weights), strict=True):
                    onward = after[rows, end] + weight
                    after[rows, start] = np.logaddexp(after[rows, start], onward)
                    share = np.exp(sums[rows, start] + onward - sums[rows, -1])
                    known = numbers >= 0
                    uses += np.bincount(numbers[known], share[known], len(uses))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

    return count


def word_scorer(pieces: Pieces, total: int, new: int):
    """Task function: ``word, n`` to the same and the word's log probability.

    ``total`` is the sum of all counts and ``new`` the weight that words without a count have together.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "word"):
            log_p = np.zeros(len(batch))
            for rows, characters in by_length(batch["word"]):
                log_p[rows] = log_probabilities(pieces, characters)
            n = batch["n"].to_numpy(zero_copy_only=False)
            counted = np.where(n > 0, np.log(np.maximum(n, 1)), -np.inf)
            log_p = np.logaddexp(counted, math.log(new) + log_p) - math.log(total + new)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(log_p)], names=["word", "n", "log_p"])

    return score


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``held_out, text`` to each distinct word and its uses in training texts, which may be none."""
    for batch in slices(batches, "text", 32 << 20):
        words = split_words(batch["text"], LOWER_CASE)
        training = ~np.repeat(batch["held_out"].to_numpy(zero_copy_only=False).astype(bool), words.counts)
        size = len(words.vocabulary)
        used = np.flatnonzero(np.bincount(words.codes, minlength=size))
        n = np.bincount(words.codes[training], minlength=size)
        yield pa.RecordBatch.from_arrays([words.vocabulary.take(pa.array(used)), pa.array(n[used])], names=["word", "n"])


PARTS = "doc_row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_p double, word string, uses long"


def text_scorer(frequent):
    """Task function: ``doc_row, doc_id, held_out, text`` to parts of its sums.

    A text gives one row with the sums over its frequent words, and one for
    each other word in it.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        known_words = table["word"].combine_chunks()
        n, log_p = table["n"].to_numpy(), table["log_p"].to_numpy()
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], LOWER_CASE)
            at = pc.fill_null(pc.index_in(words.vocabulary, known_words), -1).to_numpy(zero_copy_only=False)
            here = at >= 0

            def summed(values: np.ndarray, at=at, here=here, words=words) -> np.ndarray:
                of_word = np.zeros(len(at))
                of_word[here] = values[at[here]]
                sums = np.concatenate([[0], np.cumsum(of_word[words.codes])])
                return sums[words.starts[1:]] - sums[words.starts[:-1]]

            size = len(batch)
            texts = {
                "n_tokens": pa.array(words.counts + 1),
                "n_known": pa.array(summed(np.ones(len(n))).astype(np.int64)),
                "log_counts": pa.array(summed(np.log10(n + 1.0))),
                "log_p": pa.array(summed(log_p)),
                "word": pa.nulls(size, pa.string()),
                "uses": pa.nulls(size, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in ("doc_row", "doc_id", "held_out")} | texts)

            rare = ~here[words.codes]
            pairs, uses = np.unique(words.owners[rare] << 32 | words.codes[rare], return_counts=True)
            blank = [pa.nulls(len(pairs), kind) for kind in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            rows = batch["doc_row"].take(pa.array(pairs >> 32))
            spelled = words.vocabulary.take(pa.array(pairs & 0xFFFFFFFF))
            yield pa.RecordBatch.from_arrays([rows, *blank, spelled, pa.array(uses)], names=[part.split()[0] for part in PARTS.split(", ")])

    return score


def least_frequent_count(words: DataFrame, most: int) -> int:
    """The smallest count above 0 that at most ``most`` of the ``words`` reach."""
    by_count = words.filter("n > 0").groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toPandas()
    few = by_count["n"][by_count["words"].cumsum() <= most]
    return int(few.min()) if len(few) else int(by_count["n"].max() + 1) if len(by_count) else 1


def fit_pieces(words: DataFrame, vocabulary: list[str], rounds: int) -> Pieces:
    """Probabilities of the pieces after ``rounds`` of expectation maximisation over the distinct ``words``."""
    pieces = index_pieces(vocabulary)
    for _ in range(rounds):
        found = words.mapInArrow(expected_uses(pieces), "piece long, uses double")
        found = found.groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(len(vocabulary), 0.01)
        uses[found["piece"]] += found["uses"]
        pieces = pieces._replace(log_p=np.log(uses / uses.sum()))
    return pieces


def score_texts(docs: DataFrame, held_out: Column, vocabulary: list[str], rounds: int = 2) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Words are separated by ASCII white space, A to Z lower-cased; each text
    ends in an end token, which counts. ``score`` is the text's log10
    probability under this model; ``base_score`` that of whole words with
    one added to each count. Only rows where ``held_out`` is false are
    learned from. A null text is an empty one, of the end alone. Without
    training rows ``n_known`` is 0 and the pieces keep their first
    probabilities. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "subword-likelihood")
    texts = docs.select(F.monotonically_increasing_id().alias("doc_row"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    counts = texts.select("held_out", "text").mapInArrow(count_words, "word string, n long")
    words = work.store(counts.groupBy("word").agg(F.sum("n").alias("n")))
    ends = texts.filter(~F.col("held_out")).count()
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, size = in_words + ends, distinct + (ends > 0)

    pieces = fit_pieces(words.filter("n > 0").select("word"), vocabulary, rounds)
    new = max(distinct, 1)
    log_end = math.log(max(ends, 1) / (total + new))
    scored = work.store(words.mapInArrow(word_scorer(pieces, total, new), "word string, n long, log_p double"))
    is_frequent = F.col("n") >= least_frequent_count(words, FREQUENT)
    frequent = docs.sparkSession.sparkContext.broadcast(scored.filter(is_frequent).toArrow())
    parts = work.store(texts.mapInArrow(text_scorer(frequent), PARTS))

    rare = parts.filter("word is not null").select("doc_row", "word", "uses").join(scored.filter(~is_frequent), "word")
    rare = rare.select(
        "doc_row",
        *[F.lit(None).cast(kind).alias(name) for name, kind in (("doc_id", "long"), ("held_out", "boolean"), ("n_tokens", "long"))],
        F.when(F.col("n") > 0, F.col("uses")).otherwise(0).alias("n_known"),
        (F.col("uses") * F.log10(F.col("n") + 1)).alias("log_counts"),
        (F.col("uses") * F.col("log_p")).alias("log_p"),
    )
    sums = parts.filter("word is null").drop("word", "uses").unionByName(rare).groupBy("doc_row").agg(
        *[F.max(name).alias(name) for name in ("doc_id", "held_out", "n_tokens")], *[F.sum(name).alias(name) for name in ("n_known", "log_counts", "log_p")]
    )
    base = F.col("log_counts") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(total + size + 1)
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        ((F.col("log_p") + log_end) / math.log(10)).alias("score"),
    )


def read_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece file in order of rank, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [model.id_to_piece(i) for i in numbers]


def corpus_likelihood(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score the ``documents`` table in ``folder`` with the pieces of ``piece_bpe_32k.model``; a fixed seventh is held out.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = read_pieces(str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, pieces)
