"""Split columns of text into words inside Arrow tasks, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LOWER_CASE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
"""Byte table that lower-cases A to Z."""

LETTERS_AND_DIGITS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER_CASE)
"""Byte table that also turns every other ASCII character into a space."""

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: text ``i`` has ``vocabulary[codes[starts[i]:starts[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def translate(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Map the bytes of all texts through ``table``, which must leave bytes above 127 alone."""
    _, offsets, data = texts.buffers()
    mapped = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pa.StringArray.from_buffers(len(texts), offsets, mapped, None, 0, texts.offset)


def filled(texts: pa.Array) -> pa.StringArray:
    """``texts`` as strings, null as the empty text."""
    return pc.fill_null(texts.cast(pa.string()), "")


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Words between runs of space, tab, line feed, vertical tab, form feed and carriage return."""
    texts = filled(texts)
    lists = pc.ascii_split_whitespace(translate(texts, table) if table else texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.index(coded.dictionary, "").as_py()  # before leading and after trailing space
    if blank >= 0:
        real = codes != blank
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[real], minlength=len(counts))
        codes = codes[real]
    return Words(coded.dictionary, codes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits may be used."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_words(vocabulary: pa.StringArray) -> np.ndarray:
    """A 64-bit hash for each entry, equal in every process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text of fewer words, but not none, has one: that of all its words.
    """
    hashes = np.concatenate([hash_words(words.vocabulary)[words.codes], np.zeros(size, np.uint64)])
    total, counts = len(words.codes), words.counts
    values = np.zeros(total, np.uint64)
    for k in range(size):
        values = values * _MIX + hashes[k : total + k]
    ends = np.repeat(words.starts[1:], counts)
    whole = np.arange(total) + size <= ends
    for n in range(1, size):
        first = words.starts[:-1][counts == n]
        values[first] = n
        for k in range(n):
            values[first] = values[first] * _MIX + hashes[first + k]
        whole[first] = True
    each = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mixed(values[whole]), np.concatenate([[0], np.cumsum(each)])


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` has at most about ``max_bytes`` in each; one text is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def gathered(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Join small batches until ``column`` has about ``max_bytes``, so that work done once for each batch is done less often."""
    waiting, size = [], 0
    for batch in slices(batches, column, max_bytes):
        waiting.append(batch)
        size += pc.sum(pc.binary_length(batch[column])).as_py() or 0
        if size >= max_bytes:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def symbol_windows(vocabulary: pa.StringArray, symbols: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``order`` byte symbols that end in each byte of a word or in the space after it.

    ``symbols`` maps bytes to numbers of ``bits`` bits. Before a word's first
    byte there are spaces. Also returns where each word's runs begin.
    """
    lengths = pc.binary_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.frombuffer(pc.binary_join(pa.array([vocabulary.to_pylist()]), " ")[0].as_buffer(), np.uint8) if len(vocabulary) else np.zeros(0, np.uint8)
    stream = symbols[np.append(text, 32)[: starts[-1]]].astype(np.int64)
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths + 1)
    windows = stream.copy()
    for back in range(1, order):
        before = np.concatenate([np.full(back, symbols[32]), stream[:-back]])[: len(stream)]
        windows |= np.where(place >= back, before, symbols[32]) << (bits * back)
    return windows, starts
