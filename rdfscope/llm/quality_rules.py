"""Reject documents whose text is not plausible prose in their own language.

Two kinds of rules apply. Counting rules reject texts that are too short or
mostly repeat themselves. The rest are judged by the perplexity of a
character n-gram model of their language: text far above the usual perplexity
is noise, text far below it is a formula filled in again and again.

Two models with Kneser-Ney discounts explain a text, each language for itself.
One runs over the characters of each word, in 64 classes. There are at most
2**24 different 4-grams of them a language, so this model goes to every task
as a sorted array.

The other runs over whole words: a word costs less where other texts have it
after the same word more often than chance would, and more where they do not,
so words in disorder stand out. Nearly every word of a corpus brings a new
pair, so no task could hold this model. Instead the hashed pairs of all texts
are dealt out to bins. A bin has every use of its pairs, counts them, leaves
out what a text itself contributes, and returns one sum for each text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.subword_likelihood import least_frequent_count
from rdfscope.llm.words import Words, filled, hash_words, mixed, slices, split_words, symbol_windows
from rdfscope.session import Workspace

ORDER, CLASS_BITS = 4, 6
COMMON_WORDS = 400_000
"""So many of the most frequent words, at most, have their own count when chance is estimated; rarer ones have that of the rarest of these."""

GRAM_BINS = 128
BIN_PAIRS = 1 << 20
"""About so many pairs of words are counted at a time."""

GROUP_SLICES = 8
"""So many slices of the texts, at most, hand over their pairs together: a pair that several of them have is then sent once."""

USE = np.dtype([("key", "<u4"), ("text", "<u4"), ("expected", "u1"), ("before", "u1")])
"""One use of a pair of words: 32 bits of the pair's hash, its text's number, its ``expected_bytes``, and five bits of the hash of the word before it."""

NO_LANGUAGE = "und"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _character_classes() -> np.ndarray:
    """Class of each byte: 0 white space, a to z, one class each for capitals and digits, then signs and bytes above 127."""
    classes = np.full(256, 35, np.int64)
    classes[[9, 10, 11, 12, 13, 32]] = 0
    classes[97:123] = np.arange(1, 27)
    classes[65:91] = 27
    classes[48:58] = 28
    for number, signs in enumerate([b".,;:", b"'\"()[]{}-", b"!?", b"#*$%&", b"|<>", b"/=@_+~^\\`"], 29):
        classes[list(signs)] = number
    classes[128:] = 36 + np.arange(128) * 28 // 128
    return classes


CLASSES = _character_classes()
LETTERS = (np.arange(64) >= 1) & (np.arange(64) <= 27) | (np.arange(64) >= 36)
FOREIGN_COST = 2.0
"""What a word costs on top when another language's model explains it better, as in a quotation."""


class LanguageModel(NamedTuple):
    """Sorted n-grams with their log probability; for others, a weight per context times that of the n-gram without its first symbol."""

    grams: np.ndarray
    log_p: np.ndarray
    log_weight: np.ndarray
    log_lower: np.ndarray
    bits: int


def _discounts(counts: np.ndarray) -> np.ndarray:
    """How much is taken off counts of 0, 1, 2 and 3 or more, from how many there are of each."""
    n = np.array([np.count_nonzero(counts == k) for k in range(5)], float)
    if not n[1:].all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.85])


def kneser_ney(grams: np.ndarray, counts: np.ndarray, order: int = ORDER, bits: int = CLASS_BITS) -> LanguageModel:
    """The model of one language from its distinct n-grams of ``order`` symbols and their counts."""
    size = 1 << bits
    ascending = np.argsort(grams)
    grams, counts = grams[ascending], counts[ascending].astype(float)
    # Below the highest order, an n-gram counts once for every different class before it.
    extended = [np.bincount(grams % size ** (order - 1), minlength=size ** (order - 1))]
    while len(extended) < order - 1:
        extended.append((extended[-1].reshape(size, -1) > 0).sum(axis=0))
    lower = np.full(size, 1 / size)
    for seen in reversed(extended):
        table = seen.reshape(-1, size)
        taken = _discounts(seen)[np.minimum(table, 3)]
        total = table.sum(axis=1, keepdims=True)
        weight = np.where(total > 0, taken.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
        lower = ((table - taken) / np.maximum(total, 1) + weight * np.resize(lower, table.shape)).ravel()
    context = grams // size
    taken = _discounts(counts)[np.minimum(counts, 3).astype(int)]
    total = np.bincount(context, counts, size ** (order - 1))
    weight = np.where(total > 0, np.bincount(context, taken, size ** (order - 1)) / np.maximum(total, 1), 1)
    p = (counts - taken) / total[context] + weight[context] * lower[grams % size ** (order - 1)]
    return LanguageModel(grams, *(np.log(np.maximum(x, 1e-12)).astype(np.float32) for x in (p, weight, lower)), bits)


def log_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Log probability of each window's last symbol after the ones before it."""
    at = np.minimum(np.searchsorted(model.grams, windows), len(model.grams) - 1)
    other = model.log_weight[windows >> model.bits] + model.log_lower[windows % len(model.log_lower)]
    return np.where(model.grams[at] == windows, model.log_p[at], other)


def _per_word(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each word's ``values``, where word ``i`` has those from ``starts[i]`` on."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=float)])
    return sums[starts[1:]] - sums[starts[:-1]]


def _per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum over each text's words of ``values``, given per vocabulary entry."""
    sums = np.concatenate([[0], np.cumsum(values[words.codes])])
    return sums[words.starts[1:]] - sums[words.starts[:-1]]


class Vocabulary(NamedTuple):
    """Sorted keys of a language's common words with the log of their counts, the log count of all its words, and the bins of its pairs."""

    keys: np.ndarray
    log_n: np.ndarray
    log_total: float
    first_bin: int
    bins: int


def word_keys(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each word's hash, which are enough to tell common words apart."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64)


def log_counts(vocabulary: Vocabulary, keys: np.ndarray) -> np.ndarray:
    """Log count of each word by its key; a word that is not common counts like the rarest that is."""
    if not len(vocabulary.keys):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
    return np.where(vocabulary.keys[at] == keys, vocabulary.log_n[at], vocabulary.log_n.min())


def by_bin(bins: np.ndarray, number: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts entries by their bin, and where each bin then lies that has any."""
    order = np.argsort(bins, kind="stable")
    edges = np.searchsorted(bins[order], np.arange(number + 1))
    return order, [(int(i), slice(int(edges[i]), int(edges[i + 1]))) for i in np.flatnonzero(np.diff(edges))]


def deal_pairs(words: Words, languages: np.ndarray, usable: np.ndarray, vocabularies: dict[str, Vocabulary]) -> Iterator[tuple[int, np.ndarray]]:
    """``bin, uses`` of all pairs of neighbouring words in the ``usable`` texts; the bin has the bits of a pair's hash that ``USE`` lacks."""
    hashes, owners = hash_words(words.vocabulary), words.owners
    for language in set(languages[usable]):
        known = vocabularies[language]
        log_n = log_counts(known, word_keys(hashes))
        own = usable & (languages == language)
        second = np.flatnonzero(own[owners[1:]] & (owners[1:] == owners[:-1])) + 1
        left, right = words.codes[second - 1], words.codes[second]
        pairs = mixed(mixed(hashes[left]) * np.uint64(3) + hashes[right])
        uses = np.empty(len(pairs), USE)
        uses["key"] = pairs.astype(np.uint32)
        uses["text"] = owners[second]
        uses["expected"] = expected_bytes(log_n[left] + log_n[right] - known.log_total)
        uses["before"] = np.where(owners[second - 2] == owners[second], hashes[words.codes[second - 2]] % np.uint64(32), 0)
        order, places = by_bin((pairs >> np.uint64(32)).astype(np.int64) % known.bins, known.bins)
        uses = uses[order]
        for number, part in places:
            yield known.first_bin + number, uses[part]


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The last ``width`` bits of each number below 2**32, without gaps."""
    return np.packbits(np.unpackbits(values.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :])


def unpack_bits(packed: np.ndarray, size: int, width: int) -> np.ndarray:
    """The ``size`` numbers that ``pack_bits`` has packed."""
    bits = np.zeros((size, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(packed, count=size * width).reshape(size, width)
    return np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)


def pack_uses(uses: np.ndarray, n_texts: int) -> bytes:
    """The uses that some of ``n_texts`` texts have of one bin's pairs, in any order, in few bytes.

    A pair's key and what chance expects of it are there once. Keys ascend, so
    their high bits are written as steps: a one for each key, after a zero for
    each number that was passed (Elias-Fano coding).
    """
    pairs = uses["key"].astype(np.uint64) << np.uint64(8) | uses["expected"]  # keys alone may be equal by accident
    order = np.argsort(pairs)
    uses, pairs = uses[order], pairs[order]
    new = np.append(True, pairs[1:] != pairs[:-1])
    keys = uses["key"][new]
    high = len(keys).bit_length()
    steps = np.zeros(len(keys) + (1 << high), bool)
    steps[(keys >> (32 - high)) + np.arange(len(keys))] = True
    places = pack_bits(uses["text"] * 32 + uses["before"], (32 * n_texts - 1).bit_length())
    expected = np.frombuffer(pa.compress(uses["expected"][new].tobytes(), "zstd", asbytes=True), np.uint8)
    parts = [np.packbits(new), np.packbits(steps), pack_bits(keys, 32 - high), places, expected]
    return np.array([len(uses), n_texts, *map(len, parts)], "<u4").tobytes() + np.concatenate(parts).tobytes()


def unpack_uses(packed: pa.Buffer) -> tuple[np.ndarray, int]:
    """What ``pack_uses`` was given, by ascending key."""
    size, n_texts, *lengths = np.frombuffer(packed, "<u4", 7).tolist()
    new, steps, low, places, expected = np.split(np.frombuffer(packed, np.uint8, offset=28), np.cumsum(lengths[:-1]))
    pair = np.cumsum(np.unpackbits(new, count=size), dtype=np.int64) - 1
    n_keys = int(pair[-1]) + 1
    high = n_keys.bit_length()
    keys = (np.flatnonzero(np.unpackbits(steps)) - np.arange(n_keys)) << (32 - high) | unpack_bits(low, n_keys, 32 - high)
    places = unpack_bits(places, size, (32 * n_texts - 1).bit_length())
    uses = np.empty(size, USE)
    uses["key"], uses["text"], uses["before"] = keys[pair], places // 32, places % 32
    uses["expected"] = np.frombuffer(pa.decompress(expected.tobytes(), n_keys, "zstd"), np.uint8)[pair]
    return uses, n_texts


def expected_bytes(log_expected: np.ndarray) -> np.ndarray:
    """Logs between -64 and 63 in steps of a half, a byte each."""
    return np.clip(np.rint(2 * log_expected) + 128, 0, 255).astype(np.uint8)


def _uses_of_same(values: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which]


def fit_of_pairs(keys: np.ndarray, texts: np.ndarray, expected: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each text, the log of how much likelier than by chance its pairs are after all other texts, summed up.

    Every use of a pair is one entry: its key, its text's number, its
    ``expected_bytes`` and five bits of the hash of the word before it. Uses after
    the same word do not count for each other, so that copied passages do not
    explain one another.
    """
    order = np.argsort(keys.astype(np.uint64) << np.uint64(32) | texts.astype(np.uint64))
    keys, texts, expected, before = keys[order], texts[order], expected[order], before[order].astype(np.int64)
    new_key = np.append(True, keys[1:] != keys[:-1])
    pair, own = np.cumsum(new_key) - 1, np.cumsum(new_key | np.append(True, texts[1:] != texts[:-1])) - 1
    counts, own_counts = np.bincount(pair), np.bincount(own)
    others = counts[pair] - own_counts[own]
    shared = np.flatnonzero(others)
    others[shared] += _uses_of_same(own[shared] << 8 | before[shared]) - _uses_of_same(pair[shared] << 8 | before[shared])
    taken = _discounts(counts)
    unseen = taken[np.minimum(counts, 3)].sum() / len(keys)
    seen = (others - taken[np.minimum(others, 3)]) / np.exp((expected.astype(float) - 128) / 2)
    return np.bincount(texts, np.log(np.maximum(unseen + seen, 1e-12)))


def measure(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The counts that the rules use, per text."""
    lines = pc.split_pattern(filled(texts), "\n")
    coded = lines.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    with_word = pc.match_substring_regex(coded.dictionary, "[^ \t\n\v\f\r]").to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    again = pd.Series(owner * max(len(coded.dictionary), 1) + code).duplicated().to_numpy() & with_word[code]

    codes, owners = mixed(words.codes.astype(np.uint64) + np.uint64(1)), words.owners
    three = mixed(mixed(codes[:-2] + owners[2:].astype(np.uint64)) * np.uint64(3) + codes[1:-1]) * np.uint64(5) + codes[2:]
    repeated = owners[:-2] == owners[2:]  # windows within one text
    repeated[repeated] = pd.Series(mixed(three[repeated])).duplicated(keep=False).to_numpy()
    marked = np.zeros(len(codes), bool)
    for k in range(3 if len(three) else 0):
        marked[k : k + len(repeated)] |= repeated
    size = len(texts)
    return {
        "n_words": words.counts,
        "word_chars": _per_text(words, pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)),
        "n_symbols": _per_text(words, pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]").to_numpy(zero_copy_only=False)),
        "n_dup_lines": np.bincount(owner[again], minlength=size),
        "n_repeat_words": np.bincount(owners[marked], minlength=size),
    }


def fails_counting_rules(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated runs of three."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending numbers below 2**32 as compressed gaps, the bytes of equal weight together."""
    gaps = np.diff(values, prepend=0).astype("<u4")
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_ascending(packed: pa.Buffer, size: int) -> np.ndarray:
    """The ``size`` numbers that ``pack_ascending`` has packed."""
    gaps = np.frombuffer(pa.decompress(packed, 4 * size, "zstd"), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<u4").ravel(), dtype=np.int64)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``lang, text`` to counts of character 4-grams and words in the texts that pass the counting rules, packed by bin."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        usable = ~fails_counting_rules(measure(batch["text"], words))
        windows, starts = symbol_windows(words.vocabulary, CLASSES, ORDER, CLASS_BITS)
        grams, which = np.unique(windows, return_inverse=True)
        keys = word_keys(hash_words(words.vocabulary))
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        for language in set(languages[usable]):
            own = np.repeat(usable & (languages == language), words.counts)
            uses = np.bincount(words.codes[own], minlength=len(words.vocabulary))
            n = np.bincount(which, np.repeat(uses, np.diff(starts)), len(grams)).astype(np.int64)
            for order, found, times in ((ORDER, grams[n > 0], n[n > 0]), (1, keys[uses > 0], uses[uses > 0])):
                ascending = np.argsort(found)
                sorting, places = by_bin(found[ascending] % GRAM_BINS, GRAM_BINS)
                found, times = found[ascending][sorting] // GRAM_BINS, times[ascending][sorting].astype(np.uint32)
                columns = {
                    "lang": pa.array([language] * len(places), pa.string()),
                    "order": pa.array([order] * len(places), pa.int32()),
                    "bin": pa.array([number for number, _ in places], pa.int32()),
                    "size": pa.array([part.stop - part.start for _, part in places], pa.int32()),
                    "grams": pa.array([pack_ascending(found[part]) for _, part in places], pa.binary()),
                    "n": pa.array([pa.compress(times[part].tobytes(), "zstd", asbytes=True) for _, part in places], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)


def add_counts(packed: pa.Table) -> pa.Table:
    """All rows of ``count_grams`` for one bin to ``lang, order, gram, n``."""
    sizes = packed["size"].to_pylist()
    grams = [unpack_ascending(part.as_buffer(), size) for part, size in zip(packed["grams"], sizes, strict=True)]
    times = [np.frombuffer(pa.decompress(part.as_buffer(), 4 * size, "zstd"), np.uint32) for part, size in zip(packed["n"], sizes, strict=True)]
    found, which = np.unique(np.concatenate(grams), return_inverse=True)
    n = np.bincount(which, np.concatenate(times)).astype(np.int64)
    lang, order = (pa.repeat(packed[name][0], len(found)) for name in ("lang", "order"))
    return pa.table({"lang": lang, "order": order, "gram": found * GRAM_BINS + packed["bin"][0].as_py(), "n": n})


PARTS = "slices long, bin long, uses binary, fits binary, texts binary"


def judge(models: dict[str, LanguageModel], vocabularies: dict[str, Vocabulary]):
    """Task function: ``doc_id, lang, text`` to ``PARTS``, for every few slices of the texts.

    One row has ``texts``: their measures, their letters and what their
    spelling costs. The others have the ``uses`` of one bin's pairs each.
    Signs and digits add to the cost but not to the letters, so that noise between words is not averaged away.
    """

    def measured(batch: pa.RecordBatch, words: Words, measures: dict[str, np.ndarray], failed: np.ndarray) -> pa.RecordBatch:
        windows, starts = symbol_windows(words.vocabulary, CLASSES, ORDER, CLASS_BITS)
        grams, which = np.unique(windows, return_inverse=True)
        letters = np.maximum(_per_text(words, _per_word(LETTERS[windows & ((1 << CLASS_BITS) - 1)], starts)), 1)
        spelling = np.full(len(batch), np.nan)
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        costs = {language: -_per_word(log_probabilities(model, grams)[which], starts) for language, model in models.items()}
        foreign = np.min([*costs.values()], axis=0) + FOREIGN_COST if costs else None
        for language in set(languages) & set(models):
            own = languages == language
            spelling[own] = _per_text(words, np.minimum(costs[language], foreign))[own]
        columns = {name: pa.array(measures[name].astype(np.int64)) for name in MEASURES}
        columns |= {"base_failed": pa.array(failed), "letters": pa.array(letters), "spelling": pa.array(spelling)}
        rest = {name: batch[name] for name in batch.schema.names if name != "text"}
        return pa.RecordBatch.from_pydict(rest | columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, group in enumerate(batched(slices(batches, "text"), GROUP_SLICES), TaskContext.get().partitionId() << 32):
            texts, dealt, n_texts = [], defaultdict(list), 0
            for batch in group:
                words = split_words(batch["text"])
                measures = measure(batch["text"], words)
                failed = fails_counting_rules(measures)
                texts.append(measured(batch, words, measures, failed))
                for place, uses in deal_pairs(words, batch["lang"].to_numpy(zero_copy_only=False), ~failed, vocabularies):
                    uses["text"] += n_texts
                    dealt[place].append(uses)
                n_texts += len(batch)
            with pa.BufferOutputStream() as sink:
                with pa.ipc.new_stream(sink, texts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(pa.concat_batches(texts))
                yield _part(number, number, texts=sink.getvalue().to_pybytes())
            for place in list(dealt):
                yield _part(number, place, uses=pack_uses(np.concatenate(dealt.pop(place)), n_texts))

    return score


def _part(number: int, place: int, uses: bytes | None = None, fits: bytes | None = None, texts: bytes | None = None) -> pa.RecordBatch:
    columns = [pa.array([number]), pa.array([place]), *(pa.array([value], pa.binary()) for value in (uses, fits, texts))]
    return pa.RecordBatch.from_arrays(columns, names=["slices", "bin", "uses", "fits", "texts"])


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``PARTS`` in order of their bins to the same, with ``fit_of_pairs`` of each text as ``fits`` in place of the uses."""
    fits: dict[int, np.ndarray] = {}
    rows = (row for batch in batches for row in zip(*(batch[name] for name in ("slices", "bin", "uses", "texts")), strict=True))
    for _, own in groupby(rows, lambda row: row[1].as_py()):
        found, edges, numbers = [], [0], []
        for number, place, packed, texts in own:
            if texts.is_valid:
                yield _part(number.as_py(), place.as_py(), texts=texts.as_py())
                continue
            uses, n_texts = unpack_uses(packed.as_buffer())
            uses["text"] += edges[-1]
            found.append(uses)
            edges.append(edges[-1] + n_texts)
            numbers.append(number.as_py())
        if found:
            uses = np.concatenate(found)
            fit = fit_of_pairs(uses["key"], uses["text"], uses["expected"], uses["before"])
            fit = np.append(fit, np.zeros(edges[-1] - len(fit)))
            for number, start, end in zip(numbers, edges, edges[1:], strict=False):
                fits[number] = fits.get(number, 0) + fit[start:end]
    for number, fit in fits.items():
        yield _part(number, number, fits=fit.astype(np.float32).tobytes())


def log_perplexities(parts: pa.Table) -> pa.Table:
    """The rows of ``count_pairs`` for the same slices to its texts' measures and log perplexity per letter."""
    texts = pa.ipc.open_stream(parts["texts"].drop_null()[0].as_buffer()).read_all()
    fit = sum(np.frombuffer(part.as_buffer(), np.float32).astype(float) for part in parts["fits"].drop_null())
    surprise = (texts["spelling"].to_numpy() - fit) / texts["letters"].to_numpy()
    return texts.drop(["letters", "spelling"]).append_column("log_perplexity", pa.array(surprise))


def quality_verdicts(docs: DataFrame, spread: float = 6.0) -> DataFrame:
    """``doc_id, lang``, the measures, ``base_failed``, ``log_perplexity`` and ``kept`` for every row of ``docs``.

    A language's band reaches ``spread`` times the distance between the
    quartiles of its documents' log perplexity, below the lower quartile and
    above the upper one. Documents that fail a counting rule neither train
    the model nor set the band. Null ``lang`` is a language of its own. A
    null or blank text has no words and fails. A language whose documents all
    fail has no band and keeps nothing; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = texts.select("lang", "text").mapInArrow(count_grams, "lang string, order int, bin int, size int, grams binary, n binary")
    work = Workspace(docs.sparkSession, "quality")
    counted = work.store(counts.groupBy("lang", "order", "bin").applyInArrow(add_counts, "lang string, order int, gram long, n long"))
    models, vocabularies, bins = {}, {}, 0
    words = counted.filter(F.col("order") == 1)
    words = words.filter(F.col("n") >= least_frequent_count(words, COMMON_WORDS)).select("lang", "gram", F.log("n").cast("float").alias("log_n")).toArrow()
    for lang, own in counted.filter(F.col("order") == ORDER).select("lang", "gram", "n").toPandas().groupby("lang"):
        models[lang] = kneser_ney(own["gram"].to_numpy(), own["n"].to_numpy())
        total = own["n"][own["gram"] % (1 << CLASS_BITS) == 0].sum()  # each word has one space after it
        common = words.filter(pc.field("lang") == lang).sort_by("gram")
        vocabularies[lang] = Vocabulary(common["gram"].to_numpy(), common["log_n"].to_numpy(), float(np.log(total)), bins, int(total // BIN_PAIRS + 1))
        bins += vocabularies[lang].bins
    work.drop(counted)

    measured = ", ".join(f"{name} long" for name in MEASURES)
    schema = f"doc_id long, lang string, {measured}, base_failed boolean, log_perplexity double"
    parts = texts.mapInArrow(judge(models, vocabularies), PARTS).repartition("bin").sortWithinPartitions("bin")
    judged = work.store(parts.mapInArrow(count_pairs, PARTS).groupBy("slices").applyInArrow(log_perplexities, schema))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = judged.filter(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"))
    margin = spread * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01))
    bands = bands.select("lang", (F.col("q")[0] - margin).alias("low"), (F.col("q")[1] + margin).alias("high"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.join(F.broadcast(bands), "lang", "left").withColumn("kept", ~F.col("base_failed") & inside)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every row of the ``documents`` table in ``folder``."""
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    return verdicts.select("doc_id", *MEASURES, "base_failed", "kept", "lang", "log_perplexity", "low", "high")
