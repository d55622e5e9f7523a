"""Align the tokens of two vocabularies over the same texts.

Both tokenizers cut a text's bytes into tokens. Merging the two lists of token
ends shows which tokens overlap, and where both end together. The merge is
divided by merge paths: along diagonals of the grid of both lists, binary
searches find the places where the merge has done a whole multiple of a fixed
number of steps. The pieces between them are equal work and independent, so
all of them advance side by side, step by step; groups of tokens that
cross a border between pieces are put together afterwards.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rdfscope.session import Workspace

STEPS = 64
BYTES_AT_ONCE = 8 << 20
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

# From one space that follows other characters to the next: neither vocabulary has tokens across such a border.
PARTS = re.compile(r" \s*+\S++(?:[^\S ]\s*+\S++)*+(?:\s++\Z)?|\s++\Z")

# Byte-level vocabularies split texts so before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merged_ends(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping pairs of tokens, given where the tokens of two divisions of the same bytes end.

    Returns for each pair, in order, the token's number in ``a``, that in
    ``b`` and the number of their group; groups end where both lists have an end.
    """
    n_a, n_b, never = len(a_ends), len(b_ends), np.iinfo(np.int64).max
    a_starts, b_starts = (np.concatenate([[0], ends]) for ends in (a_ends, b_ends))
    a_ends, b_ends = (np.append(ends, never) for ends in (a_ends, b_ends))

    diagonals = np.arange(0, n_a + n_b, steps)
    low, high = np.maximum(0, diagonals - n_b), np.minimum(diagonals, n_a)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        a_first = a_ends[middle] <= b_ends[diagonals - 1 - middle]
        low, high = np.where(open_ & a_first, middle + 1, low), np.where(open_ & ~a_first, middle, high)

    i, j = low, diagonals - low
    places, ends = np.zeros((2, len(diagonals), steps), np.int32), np.zeros((2, len(diagonals), steps), bool)
    for step in range(steps):
        a_end, b_end = a_ends[i], b_ends[j]
        overlap = (i < n_a) & (j < n_b) & (a_starts[i] < b_end) & (b_starts[j] < a_end)
        places[:, :, step], ends[:, :, step] = (i, j), (overlap, overlap & (a_end == b_end))
        a_first = a_end <= b_end
        i, j = np.minimum(i + a_first, n_a), j + ~a_first

    (i, j), (found, closed) = places, ends
    own = np.cumsum(closed, axis=1) - closed  # groups that a piece has closed so far
    earlier = np.cumsum(closed.sum(axis=1)) - closed.sum(axis=1)
    group = own + earlier[:, None]
    return i[found], j[found], group[found]


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, whose entries write one character for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow above 255
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    values = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(values[c] for c in entry) if values.keys() >= set(entry) else entry.encode() for entry in entries]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a piece vocabulary."""
    entries = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(entries)]


class Aligned(NamedTuple):
    """Texts as parts: text ``i`` has the parts ``codes[starts[i]:starts[i + 1]]``, and none if it can't be aligned."""

    codes: np.ndarray
    starts: np.ndarray
    n_a: np.ndarray  # of each part, as the next ones
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # of all parts in order: id in A, then id in B below 32 bits
    tokens: tuple[np.ndarray, ...]  # the ids of all parts in A and in B, and what merging their ends gave


def joined(pieces: pa.StringArray, ends: np.ndarray) -> pa.StringArray:
    """Strings of consecutive ``pieces``, the last of each at ``ends - 1``."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)[np.concatenate([[0], ends])]
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets.astype(np.int32).tobytes()), pieces.buffers()[2])


def group_texts(aligned: Aligned) -> pa.StringArray:
    """For each part ``a1,a2|b1;`` for each of its groups."""
    a_ids, b_ids, a, b, group = aligned.tokens
    a_group, b_group = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_group[a], b_group[b] = group, group
    a_until, b_until = np.cumsum(np.bincount(a_group)), np.cumsum(np.bincount(b_group))
    a_numbers, b_numbers = np.arange(len(a_ids)), np.arange(len(b_ids))
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[a_numbers + np.concatenate([[0], b_until])[a_group]] = a_numbers
    order[b_numbers + a_until[b_group]] = len(a_ids) + b_numbers
    after_a = np.where(a_numbers + 1 == a_until[a_group], "|", ",")
    after_b = np.where(b_numbers + 1 == b_until[b_group], ";", ",")
    ids = pa.array(np.concatenate([a_ids, b_ids])).cast(pa.string())
    return joined(pc.binary_join_element_wise(ids, pa.array(np.concatenate([after_a, after_b])), "").take(pa.array(order)), np.cumsum(aligned.n_a + aligned.n_b))


def flat_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in order, and how many each entry has."""
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.int64, counts.sum()), counts


def is_plain(part: str) -> bool:
    """Whether a part has Latin letters only and ends in none of the white space that the next part could add to."""
    return not part[-1].isspace() and (part.isascii() or max(part) < "\u0250")


def aligner(tokenizer: Tokenizer, pieces: SentencePieceProcessor):
    """A function from texts to their alignment; each distinct part of the texts is encoded and merged once."""
    a_bytes, b_bytes = byte_level_tokens(tokenizer), piece_tokens(pieces)
    a_sizes, b_sizes = (np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (a_bytes, b_bytes))
    apart = not any(re.search(r"\S\x20", token.decode(errors="replace")) for token in (*a_bytes, *b_bytes))
    special = tokenizer.get_added_tokens_decoder()
    ranks = {token: i for i, token in enumerate(a_bytes) if i not in special}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encoded_a(parts: list[str], n_plain: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n_plain`` parts are encoded as one text, which gives the same ids in less time."""
        ids = np.array(plain.encode_ordinary("".join(parts[:n_plain])), np.int64)
        until = np.cumsum(np.fromiter((len(part.encode()) for part in parts[:n_plain]), np.int64, n_plain))
        counts = np.diff(np.searchsorted(np.cumsum(a_sizes[ids]), until, "right"), prepend=0)
        others, their_counts = flat_ids([tokenizer.encode(part, add_special_tokens=False).ids for part in parts[n_plain:]])
        return np.concatenate([ids, others]), np.concatenate([counts, their_counts])

    def encoded_b(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        some = [flat_ids(pieces.encode([part[1:] for part in parts[i : i + 8192]], num_threads=1)) for i in range(0, len(parts), 8192)]
        return tuple(np.concatenate([np.zeros(0, np.int64), *each]) for each in zip(*some, strict=True)) if some else flat_ids([])

    def spelled(parts: list[str], tokens: list[bytes], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whether the tokens of each part have exactly its bytes."""
        if b"".join(map(tokens.__getitem__, ids.tolist())) == "".join(parts).encode():
            return np.ones(len(parts), bool)
        edges = np.concatenate([[0], np.cumsum(counts)])
        return np.array([b"".join(tokens[i] for i in ids[x:y]) == part.encode() for part, x, y in zip(parts, edges, edges[1:], strict=False)], bool)

    def align(texts: list[str | None]) -> Aligned:
        tokenizer.encode_special_tokens = True
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        split = ((PARTS.findall(f" {text}") if apart else [f" {text}"]) if text else [] for text in texts)
        coded = [np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)) for own in split]
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        parts = list(numbers)
        harder = ~np.fromiter(map(is_plain, parts), bool, len(parts))
        order = np.argsort(harder, kind="stable")
        parts = [parts[i] for i in order]
        codes = np.argsort(order)[np.concatenate([np.zeros(0, np.int32), *coded])]

        a_ids, n_a = encoded_a(parts, len(parts) - harder.sum())
        b_ids, n_b = encoded_b(parts)
        same = spelled(parts, a_bytes, a_ids, n_a) & spelled(parts, b_bytes, b_ids, n_b)
        if not same.all():
            owners, whole = np.repeat(np.arange(len(texts)), counts), np.ones(len(texts), bool)
            whole[owners[~same[codes]]] = False
            codes, counts = codes[whole[owners]], np.where(whole, counts, 0)
            a_ids, b_ids = a_ids[np.repeat(same, n_a)], b_ids[np.repeat(same, n_b)]
            n_a, n_b = n_a * same, n_b * same

        a, b, group = merged_ends(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]))
        part = np.repeat(np.arange(len(parts)), n_a)[a]
        last = np.flatnonzero(np.diff(group, append=-1))
        return Aligned(
            codes, np.concatenate([[0], np.cumsum(counts)]), n_a, n_b,
            np.bincount(part[last], minlength=len(parts)), np.bincount(part, minlength=len(parts)),
            a_ids[a] << 32 | b_ids[b], (a_ids, b_ids, a, b, group),
        )

    return align


def per_text(values: np.ndarray, aligned: Aligned) -> np.ndarray:
    """For each text the sum over its parts."""
    return np.diff(np.concatenate([[0], np.cumsum(values[aligned.codes])])[aligned.starts])


def count_links(align):
    """Group function: how often each pair of ids is linked in the texts of a group."""

    def count(docs: pa.Table) -> pa.Table:
        aligned = align(docs["text"].to_pylist())
        times = np.repeat(np.bincount(aligned.codes, minlength=len(aligned.n_a)), aligned.n_links)
        pairs, places = np.unique(aligned.links, return_inverse=True)
        links = np.bincount(places, times, len(pairs)).astype(np.int64)
        own = links > 0  # not of texts that can't be aligned
        return pa.table([docs["part"].slice(0, 1).take(pa.array(np.zeros(own.sum(), np.int64))), pa.array(pairs[own]), pa.array(links[own])], names=["part", "pair", "links"])

    return count


def describe(align):
    """Group function: the alignment of each document, given the counts of all pairs in its group."""

    def per_document(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        aligned = align(docs["text"].to_pylist())
        pairs = pairs.sort_by("pair")
        known, counts, best = (np.append(pairs[name].to_numpy(), 0) for name in ("pair", "links", "best"))
        places = np.searchsorted(known[:-1], aligned.links)
        places[known[places] != aligned.links] = len(known) - 1  # only in texts that can't be aligned
        ends = np.cumsum(aligned.n_links)
        of_part = [np.diff(np.concatenate([[0], np.cumsum(x[places])])[np.concatenate([[0], ends])]) for x in (best, counts)]
        numbers = [per_text(x, aligned) for x in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links, *of_part)]
        groups = pc.ascii_rtrim(joined(group_texts(aligned).take(pa.array(aligned.codes)), aligned.starts[1:]), ";")
        return pa.table([docs["doc_id"], *map(pa.array, numbers), groups], names=RESULT.replace(" long", "").replace(" string", "").split(", "))

    return per_document


def align_tokens(docs: DataFrame, tokenizer: Tokenizer, pieces: SentencePieceProcessor) -> DataFrame:
    """How the tokens of a byte-level vocabulary A and a piece vocabulary B overlap in each text of ``docs``.

    Each text is encoded with a space before it. ``n_a`` and ``n_b`` count its
    tokens, ``n_links`` the overlapping pairs of one token each, ``n_groups`` the
    stretches between places where tokens of both end. ``groups`` lists them:
    ``a1,a2|b1;a3|b2,b3``, ids of A before those of B. ``count_sum`` adds
    up how often each link's pair of ids is linked in all texts; ``n_best``
    counts the links whose pair is the most frequent one of its id in B.

    A null or empty text has no tokens, nor has one that the tokens of A or
    B don't spell exactly. Rows that share a ``doc_id``, null included, are
    aligned one by one. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "token-alignment")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.floor(F.rand(7) * (size // BYTES_AT_ONCE + 1)).alias("part")
    texts = work.store(docs.select(part, F.col("doc_id").cast("long").alias("doc_id"), "text"))
    align = aligner(tokenizer, pieces)

    counted = work.store(texts.groupBy("part").applyInArrow(count_links(align), "part long, pair long, links long"))
    totals = work.store(counted.groupBy("pair").agg(F.sum("links").alias("links")))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
    most = totals.groupBy(b_id).agg(F.max("links").alias("most"))  # at most one row for each id of B
    rated = totals.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    pairs = counted.select("part", "pair").join(rated, "pair")
    return texts.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(describe(align), RESULT)


def corpus_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align ``byte_bpe_50k.json`` with ``piece_bpe_32k.model`` over the ``documents`` table in ``folder``.

    The groups are returned as their SHA-256 digest. ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizers = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    a = Tokenizer.from_str((tokenizers / "byte_bpe_50k.json").read_text())
    b = SentencePieceProcessor(model_proto=(tokenizers / "piece_bpe_32k.model").read_bytes())
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), a, b)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
