"""Line dedup, near duplicates, decontamination, quality rules and packing against plain computations."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tests.llm.conftest import documents, prose
from tokenizers import Tokenizer

from rdfscope.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules


def test_boilerplate_goes_only_where_it_repeats(spark, odd_docs, no_docs):
    menu = "Home | About"
    texts = [f"{menu}\n{prose(i, 9)}\n\nend {i}" for i in range(8)] + [f"{menu}\nother site"] + ["copied page\nline two"] * 9 + [menu, f"{menu} ", f"{menu} "]
    hosts = ["a"] * 8 + ["b"] + ["a"] * 12
    rows = line_dedup.drop_boilerplate(documents(spark, texts, source=hosts), max_ratio=0.5).orderBy("doc_id").collect()
    assert [r.n_lines_dropped for r in rows] == [1] * 8 + [0] * 10 + [1, 0, 0]
    assert rows[0].text == texts[0].removeprefix(menu + "\n")
    assert [r.text for r in rows[8:18]] == texts[8:18]  # another site, a copied page
    assert [r.text for r in rows[18:]] == ["", *texts[19:]]  # a page of nothing but the menu goes, unless it is copied itself
    result = line_dedup.drop_boilerplate(odd_docs)
    assert result.columns == [*odd_docs.columns, "n_lines_dropped"] and result.count() == odd_docs.count()
    assert line_dedup.drop_boilerplate(no_docs).count() == 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def components(texts: list[str | None], percent: int = 85) -> list[int]:
    sets, low = [shingles(t) for t in texts], list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if own and 100 * len(own & sets[j]) >= percent * len(own | sets[j]) and low[i] != low[j]:
                a, b = sorted((low[i], low[j]))
                low = [a if x == b else x for x in low]
    return low


@pytest.mark.parametrize("cell_size", [1_000_000, 3_000, 400])
def test_near_duplicates_match_all_pairs(spark, cell_size):
    texts: list[str | None] = [None, "", "two words", "Two  WORDS", "two words more"]
    for family in range(4):
        words = prose(family, 120 + 40 * family).split()
        for copy in range(12):
            changed = words.copy()
            for k in range(copy % 4):
                changed[(37 * copy + 29 * k) % len(words)] = f"new{copy}x{k}"
            texts.append(" ".join(changed))
    rows = near_duplicates.near_duplicates(documents(spark, texts), cell_size=cell_size).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(shingles(t)) for t in texts]
    expected = components(texts)
    assert [r.component_id for r in rows] == expected
    assert [r.kept for r in rows] == [i == low for i, low in enumerate(expected)]


def test_what_windows_left_apart_meets_in_a_cell(spark):
    prefixes = {i: [i % 2, 10 + i % 3, 100 + i] for i in range(40)}
    labels = {i: 0 if i < 25 else i for i in prefixes}  # one large component, and sets on their own
    sets = spark.createDataFrame([(i, i, "k", 10, own) for i, own in prefixes.items()], "set_id long, doc_id long, text_key string, n_shingles long, prefixes array<long>")
    linked = spark.createDataFrame([(i, 0) for i in range(25)], "node long, component long")
    cells: dict[tuple, set[int]] = {}
    for row in near_duplicates._cells_across(sets, linked, 100).collect():
        cells.setdefault(tuple(row.cell), set()).add(row.set_id)
    met = {(a, b) for members in cells.values() for a in members for b in members}
    assert met >= {(a, b) for a in prefixes for b in prefixes if labels[a] != labels[b] and set(prefixes[a]) & set(prefixes[b])}
    assert max(map(len, cells.values())) < 25  # blocks, not whole groups
    assert near_duplicates._cells_across(sets.filter("set_id < 25"), linked, 100).count() == 0


def test_near_duplicates_take_odd_rows(odd_docs, no_docs):
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.select("doc_id").collect()) == [0, 1, 2, 3, 4, 5, 7, 8]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_cleaning_keeps_one_of_similar_and_of_unnamed_texts(spark):
    words = prose(70, 104).split()
    similar = " ".join([*words[:50], "new", "word", "here", *words[53:]])  # 93 of 107 shingles are common
    less = " ".join([*words[:30], "new", *words[31:60], "word", *words[61:]])  # 90 of 110, which is 0.818
    assert 0.8 < len(shingles(less) & shingles(" ".join(words))) / len(shingles(less) | shingles(" ".join(words))) < 0.85
    unnamed = prose(71, 100)
    rows = [(3, " ".join(words)), (2, less), (4, similar), (None, " ".join(words)), (None, unnamed), (None, unnamed), (None, unnamed + " end"), (5, prose(72, 90)), (5, prose(73, 90))]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 2, 5, 5]


def test_benchmark_passages_are_found_whole(spark, odd_docs, no_docs):
    item, short = prose(50, 14), "alpha beta"
    words = item.split()
    texts = [
        f"Intro, {item.upper()}. {prose(51, 5)}",
        " ".join(words[:9]) + " cut " + " ".join(words[9:]),
        "Alpha-BETA and alpha... beta",
        " ".join(reversed(words)),
        None,
    ]
    items = spark.createDataFrame([("10", item), ("9", short), ("8", None), ("7", "?!"), ("9", short), (None, "gamma delta")], "item_id string, text string")
    rows = decontamination.benchmark_matches(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"]) for r in rows] == [(14, ["10"]), (0, []), (4, ["9"]), (0, []), (0, [])]
    assert rows[3].near_items == ["10"]
    assert decontamination.benchmark_matches(odd_docs, items).count() == odd_docs.count()
    assert decontamination.benchmark_matches(no_docs, items).count() == 0
    assert {r.n_hit for r in decontamination.benchmark_matches(odd_docs, items.limit(0)).collect()} == {0}


def test_passages_with_a_replaced_word_are_near_in_any_partitioning(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(10)] + ["one two far", "ten " * 5, None]
    items = spark.createDataFrame([("1", " ".join(words))], "item_id string, text string")
    for docs in (documents(spark, texts[:1]), documents(spark, texts).repartition(1), documents(spark, texts).repartition(9)):
        rows = decontamination.benchmark_matches(docs, items).orderBy("doc_id").collect()
        assert [(r.n_hit, r.near_items) for r in rows] == [(0, ["1"] if i < 10 else []) for i in range(len(rows))]


def test_matches_do_not_depend_on_blocks(spark):
    items = spark.createDataFrame([(str(i), prose(i % 4, 30)) for i in range(6)], "item_id string, text string")
    texts = [f"{prose(9, i)} {prose(i, 12 + i)} {prose(i + 1, 11)}" for i in range(6)]
    windows = {i: {tuple(w[k : k + 10]) for k in range(21)} for i in range(6) if (w := prose(i % 4, 30).split())}
    for block_words in (1_000_000, 40):
        rows = decontamination.benchmark_matches(documents(spark, texts), items, block_words=block_words).orderBy("doc_id").collect()
        for row, text in zip(rows, texts, strict=True):
            words = text.split()
            starts = {k: {str(i) for i, own in windows.items() if tuple(words[k : k + 10]) in own} for k in range(len(words) - 9)}
            hit = {k + j for k, found in starts.items() if found for j in range(10)}
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(set().union(*starts.values())))


def test_quality_measures_and_verdicts(spark, odd_docs, no_docs):
    noise = " ".join(f"{w}#%&" for w in prose(900, 100).split())
    repeated = "\n".join(["one two three four"] * 20)
    texts = [prose(i, 100 + i) for i in range(60)] + [noise, repeated, "a | b\n\na | b", None]
    rows = quality_rules.quality_verdicts(documents(spark, texts, lang=["en"] * len(texts))).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:60]) and not any(r.kept for r in rows[60:])
    assert [r.base_failed for r in rows[60:]] == [False, True, True, True]
    measures = [tuple(r[name] for name in quality_rules.MEASURES) for r in rows[61:]]
    assert measures == [(80, 300, 0, 19, 80), (6, 6, 2, 1, 6), (0, 0, 0, 0, 0)]
    assert quality_rules.quality_verdicts(odd_docs).count() == odd_docs.count()
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 64**4, 5_000) % (5 * 64**3))
    model = quality_rules.kneser_ney(grams, rng.integers(1, 9, len(grams)))
    for context in (int(grams[0]) // 64, int(grams[99]) // 64, 64**3 - 1):
        p = np.exp(quality_rules.log_probabilities(model, context * 64 + np.arange(64)))
        assert abs(p.sum() - 1) < 1e-4


def test_packing_places_every_token_once(odd_docs, no_docs):
    vocabulary = packing.word_vocabulary(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    docs = odd_docs.filter("doc_id is null or doc_id != 5")
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs.collect()}
    pieces = packing.pack_documents(docs, vocabulary, length=256).toPandas()
    for doc_id, own in ids.items():
        mine = pieces[pieces["doc_id"].isna()] if doc_id is None else pieces[pieces["doc_id"] == doc_id]
        mine = mine.sort_values("start")
        assert mine["length"].sum() == len(own) and (mine["doc_tokens"] == len(own)).all()
        assert [zlib.crc32(own[p.start : p.start + p.length].tobytes()) for p in mine.itertuples()] == mine["ids_crc32"].tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        total = int(sequence["length"].sum())
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_words_encode_alone_as_within_a_text():
    vocabulary = packing.word_vocabulary(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    text = "don't ΟΔΟΣ ΟΔΟΣ. été x y ½ 12km <|endoftext|> ﬁn 한국 a‍b \x1f! ÀÉ, İstanbul 'S"
    ids, _ = packing.word_encoder(vocabulary)([w.translate({c: c + 32 for c in range(65, 91)}) for w in text.split(" ")])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 2)
    assert sorted(keys) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
