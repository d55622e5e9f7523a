"""Pack documents into fixed-length training sequences, similar documents next to each other.

Each document becomes a bag of hashed token features, projected to a few
dimensions with random signs. Its place on a Hilbert curve through that space
is its sort key: near on the curve means similar in content. The table is
range-sorted by that key, and each partition fills its sequences from its
stretch of the curve.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rdfscope.llm.words import LOWER_CASE, filled, slices, split_words
from rdfscope.session import Workspace

DIMENSIONS, BITS = 4, 12
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whose whole coordinates have ``bits`` bits.

    Skilling's transform: undo the curve's turns from the highest bit down,
    then read the coordinates' bits in turn as a Gray code.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        low = q - one
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        turn ^= np.where((x[-1] & q) != 0, q - one, np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | ((axis >> np.uint64(bit)) & one)
    return key.astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all ``i``, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def lower_case(texts: pa.Array) -> pa.StringArray:
    """``texts`` with A to Z in lower case, except before a combining mark, with which a capital must be composed first."""
    texts = filled(texts)
    _, offsets, data = texts.buffers()
    raw = data.to_pybytes() if data else b""
    lower = raw.translate(LOWER_CASE)
    if b"\xcc" in raw or b"\xcd" in raw:  # first bytes of U+0300 to U+037F
        before, after = np.frombuffer(raw, np.uint8), np.frombuffer(lower, np.uint8).copy()
        marked = np.flatnonzero((before[1:] == 0xCC) | (before[1:] == 0xCD))
        after[marked] = before[marked]
        lower = after.tobytes()
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(lower), None, 0, texts.offset)


def word_encoder(tokenizer_json: str):
    """A function from lower-case words to all their token ids and to how many each has.

    The ids are those that the words get within a text.

    The vocabulary splits at white space, so a word's ids do not depend on
    its neighbours. Printable words skip the normaliser and the splitter,
    whose effect on them is composed lower case, one pattern and one
    character for each byte; the library's own steps take the rest.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    model, normalizer, splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
    find_parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow above 255
    hidden = (byte for byte in range(256) if byte not in set(shown))
    letters = {byte: 256 + n for n, byte in enumerate(hidden)}

    def parts_of(word: str) -> list[str]:
        if not word.isprintable() or "\u03a3" in word:  # a capital sigma's lower case depends on its place
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(word))]
        parts = find_parts(word if word.isascii() else normalize("NFC", word).lower())
        return [part if part.isascii() else part.encode().decode("latin-1").translate(letters) for part in parts]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, n_parts = [], []
        for word in words:
            if word.isalpha() and word.isascii():
                parts.append(word)
                n_parts.append(1)
            else:
                own = parts_of(word)
                parts += own
                n_parts.append(len(own))
        coded = pa.array(parts, pa.string()).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        known = [[token.id for token in model.tokenize(part)] for part in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter(chain.from_iterable(known), np.uint32, sizes.sum())
        before = np.concatenate([[0], np.cumsum(sizes[codes])])
        edges = before[np.concatenate([[0], np.cumsum(n_parts, dtype=np.int64)])]
        return flat[ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])], np.diff(edges)

    return encode


def encoder(tokenizer_json: str, end_id: int, stored: str):
    """Task function: ``doc_id, text`` to token ids of type ``stored``, ending in ``end_id``, and place on the curve."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_to_ids = word_encoder(tokenizer_json)
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (DIMENSIONS, 1 << 16))
        for batch in slices(batches, "text"):
            words = split_words(lower_case(batch["text"]))
            flat, lengths = words_to_ids(words.vocabulary.to_pylist())
            flat, lengths = np.append(flat, np.uint32(end_id)), np.append(lengths, 1)
            codes = np.insert(words.codes, words.starts[1:], len(lengths) - 1)  # an end after each text
            tokens = flat[ragged((np.cumsum(lengths) - lengths)[codes], lengths[codes])]
            ends = np.cumsum(lengths[codes])[words.starts[1:] + np.arange(len(batch))]
            edges = np.concatenate([[0], ends])
            features = (tokens * np.uint32(0x9E3779B1)) >> np.uint32(16)
            sums = np.stack([np.add.reduceat(sign[features], edges[:-1]) for sign in signs], axis=1)
            # Sums of random signs grow with the square root of the length.
            spread = np.tanh(sums / np.sqrt(np.diff(edges))[:, None] / 4)
            cells = np.clip((spread + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
            rows = [tokens[a:b].astype(stored).tobytes() for a, b in pairwise(edges)]
            places = pa.array(hilbert_keys(cells, BITS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], places, pa.array(rows, pa.binary())], names=["doc_id", "place", "ids"])

    return encode


def packer(length: int, stored: str):
    """Task function: documents in order to pieces that fill this partition's own sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: deque[tuple] = deque()  # pieces of the sequence that is not full yet
        tokens, rows = 0, []

        def fill(size: int) -> None:
            """Cut the first ``size`` waiting tokens off as one sequence."""
            nonlocal sequence, tokens
            offset = 0
            while offset < size:
                doc_id, start, ids, total = waiting.popleft()
                own = ids[: size - offset]
                rows.append((doc_id, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), total, sequence, offset))
                offset += len(own)
                if len(own) < len(ids):
                    waiting.appendleft((doc_id, start + len(own), ids[len(own) :], total))
            sequence, tokens = sequence + 1, tokens - size

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=PIECES.replace(" long", "").split(", "))

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                own = np.frombuffer(ids, stored)
                waiting.append((doc_id, 0, own, len(own)))
                tokens += len(own)
                while tokens >= length:
                    fill(length)
            if rows:
                yield flushed()
        for bit in reversed(range(length.bit_length())):  # what is left fills sequences of a power of two each
            if tokens >> bit & 1:
                fill(1 << bit)
        if rows:
            yield flushed()

    return pack


def id_type(tokenizer_json: str) -> str:
    """The smallest stored type that holds every token id."""
    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) in sequences of at most ``length`` tokens, without padding.

    Each document is its token ids and then ``end_id``; every id lies in
    exactly one piece. ``start`` counts the document's ids before the piece,
    ``offset`` the tokens before it in its sequence. A partition's last
    tokens fill shorter sequences whose lengths are powers of two. A null
    text is an empty one, of ``end_id`` alone. Rows that share a ``doc_id``,
    null included, are packed one by one. An empty table gives no pieces.
    """
    stored = id_type(tokenizer_json)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Range bounds are sampled: without the stored table each text would be encoded twice.
    encoded = Workspace(docs.sparkSession, "packing").store(
        texts.mapInArrow(encoder(tokenizer_json, end_id, stored), "doc_id long, place long, ids binary")
    )
    # Copies share their place; the id and a hash spread them over partitions.
    order = ["place", "doc_id", F.xxhash64("ids")]
    along = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    return along.mapInArrow(packer(length, stored), PIECES)


def corpus_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the ``documents`` table in ``folder`` with the vocabulary ``word_bpe_49k.json``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), word_vocabulary(tokenizer_dir))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The file ``word_bpe_49k.json``, read once on Spark's driver and sent along with the tasks."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
