"""Token alignment against a plain merge of both token lists over whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rdfscope.llm.token_alignment import align_tokens, byte_level_tokens, corpus_token_alignment, merged_ends, piece_tokens


@pytest.fixture(scope="module")
def vocabularies():
    folder = Path(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))


def expected(vocabularies, texts):
    """Per text what :func:`align_tokens` returns, from whole texts and sets of byte positions."""
    a_vocabulary, b_vocabulary = vocabularies
    a_bytes, b_bytes = byte_level_tokens(a_vocabulary), piece_tokens(b_vocabulary)
    links, groups, sizes = [], [], []
    for text in texts:
        a = a_vocabulary.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_vocabulary.encode(text) if text else []
        if not text or not b"".join(a_bytes[i] for i in a) == f" {text}".encode() == b"".join(b_bytes[i] for i in b):
            a, b = [], []
        ends = [list(np.cumsum([len(token[i]) for i in ids], dtype=int)) for token, ids in ((a_bytes, a), (b_bytes, b))]
        own, found, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            until = [ends[0].index(end) + 1, ends[1].index(end) + 1]
            own.append("|".join(",".join(map(str, ids[n:m])) for ids, n, m in zip((a, b), at, until, strict=True)))
            for i in range(at[0], until[0]):
                for j in range(at[1], until[1]):
                    starts = ends[0][i - 1] if i else 0, ends[1][j - 1] if j else 0
                    if max(starts) < min(ends[0][i], ends[1][j]):
                        found.append((a[i], b[j]))
            at = until
        links.append(found)
        groups.append(own)
        sizes.append((len(a), len(b)))
    counts = Counter(link for found in links for link in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [
        (*size, len(own), len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found), ";".join(own))
        for size, own, found in zip(sizes, groups, links, strict=True)
    ]


@pytest.mark.parametrize("steps", [1, 3, 64])
def test_pieces_of_any_length_give_the_same_merge(steps):
    rng = random.Random(steps)
    for _ in range(50):
        total = rng.randint(1, 60)
        a, b = (np.array(sorted({total, *rng.sample(range(1, total + 1), rng.randint(0, total - 1))})) for _ in range(2))
        i, j, group = merged_ends(a, b, steps)
        spans = [list(zip([0, *ends[:-1]], ends, strict=True)) for ends in (a, b)]
        want = [(x, y) for x, (s, e) in enumerate(spans[0]) for y, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        both = sorted(set(a) & set(b))
        assert list(zip(i, j, strict=True)) == want
        assert list(group) == [np.searchsorted(both, min(a[x], b[y])) for x, y in want]


def test_odd_texts_match_a_plain_merge(spark, vocabularies):
    rng = random.Random(2)
    letters = [*"aeionst    \n\t", "▁", "é", "é", "漢", "𝒳", " ", "​", "'s", "12", "...", "<s>", "<0x41>", "<|endoftext|>"]
    texts = [None, "", " ", " \n ", "\0", "ab" * 30_000, *("".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(400))]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, part string")
    got = [tuple(row)[1:] for row in align_tokens(docs, *vocabularies).orderBy("doc_id").collect()]
    assert got == expected(vocabularies, texts)


def test_repeated_and_null_ids_are_aligned_one_by_one(spark, odd_docs, no_docs, vocabularies):
    found = align_tokens(odd_docs, *vocabularies)
    assert found.count() == odd_docs.count()
    assert len({tuple(row) for row in found.filter("doc_id = 5").collect()}) == 1
    assert align_tokens(no_docs, *vocabularies).count() == 0


def test_query_over_the_documents_table(spark, data_root, vocabularies):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    want = expected(vocabularies, [row.text for row in rows])
    found = corpus_token_alignment(spark, folder).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(row.doc_id, *own[:6], hashlib.sha256(own[6].encode()).hexdigest() if own[0] else "") for row, own in zip(rows, want, strict=True)]
