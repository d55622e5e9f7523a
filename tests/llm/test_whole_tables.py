"""Queries over whole tables of text against plain computations with the patterns they state."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.conftest import documents, prose
from tokenizers import Tokenizer

from rdfscope.llm import main_text, packing, personal_data, quality_rules, secrets
from rdfscope.llm.words import split_words


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w in set(windows) if len(words) > 3 and windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
    repeated = {i + k for i, window in enumerate(windows) if window in often for k in range(3)}
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_of_all_documents(spark, folder, texts):
    rows = quality_rules.corpus_quality(spark, folder).collect()
    assert {r.doc_id: tuple(r[name] for name in quality_rules.MEASURES) for r in rows} == {i: plain_measures(text) for i, text in texts.items()}


def test_repeats_do_not_depend_on_the_text_before():
    for before in ("x one two", "", "a b c d"):
        texts = pa.array([before, "three one two three and", "one two three"])
        assert quality_rules.measure(texts, split_words(texts))["n_repeat_words"].tolist() == [0, 0, 0]


def test_words_in_disorder_have_a_higher_perplexity(spark):
    rng = random.Random(1)
    short, long = prose(1, 8).split(), prose(2, 2000).split()
    texts = [" ".join(f"{rng.choice(short)} {rng.choice(long)}" for _ in range(200)) for _ in range(80)]  # made-up prose, every other word a common one
    mixed = [" ".join(rng.sample(own.split(), 400)) for own in texts[:5]]
    rows = quality_rules.quality_verdicts(documents(spark, texts + mixed, lang=["en"] * 85)).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:80]) and not any(r.base_failed for r in rows)
    assert min(r.log_perplexity for r in rows[80:]) > max(r.log_perplexity for r in rows[:80])


def test_order_is_judged_by_whole_words(spark):
    rng = random.Random(2)
    lexicon = sorted(set(prose(3, 6000).split()))[:1500]
    followers = {word: rng.sample(lexicon, 12) for word in lexicon}  # made-up grammar: each word has twelve others that may follow
    texts = []
    for _ in range(80):
        words = [rng.choice(lexicon)]
        while len(words) < 400:
            words.append(rng.choice(followers[words[-1]]))
        texts.append(" ".join(words))
    mixed = [" ".join(rng.sample(own.split(), 400)) for own in texts[:5]]
    rows = quality_rules.quality_verdicts(documents(spark, texts + mixed, lang=["en"] * 85)).orderBy("doc_id").collect()
    assert all(b.log_perplexity > a.log_perplexity + 0.2 for a, b in zip(rows, rows[80:], strict=False))


def test_pairs_count_only_from_other_texts_after_other_words():
    uses = [(7, 0, 1), (7, 1, 2), (8, 0, 1), (8, 0, 2), (9, 1, 1), (9, 2, 1), (6, 3, 1)]  # key, text, word before
    keys, texts, before = np.array(uses).T
    chance = quality_rules.expected_bytes(np.full(len(uses), -3.0))
    fit = quality_rules.fit_of_pairs(keys, texts, chance, before)
    unseen = fit[3]
    assert np.allclose(fit - unseen * np.bincount(texts), [fit[1] - 2 * unseen, fit[1] - 2 * unseen, 0, 0]) and fit[1] > 2 * unseen + 1


def test_uses_of_pairs_are_packed_small_and_whole():
    rng = np.random.default_rng(4)
    for size, n_texts in ((1, 1), (3, 70_000), (30_000, 5_000)):
        uses = np.zeros(size, quality_rules.USE)
        uses["key"] = rng.integers(0, 1 << 32, size)[rng.integers(0, size, size) // 2]
        uses["text"], uses["before"] = rng.integers(0, n_texts, size), rng.integers(0, 32, size)
        uses["expected"] = 100 + uses["key"] % 24
        uses["expected"][: size // 100] = 90  # other pairs that have the same key
        packed = quality_rules.pack_uses(uses, n_texts)
        found, texts = quality_rules.unpack_uses(pa.py_buffer(packed))
        assert texts == n_texts and sorted(found.tolist()) == sorted(uses.tolist())
    assert len(packed) < 4.5 * size


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    assign = re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
    found = [("assign", *m.span()) for m in assign if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_open_secrets_of_all_documents(spark, folder, texts):
    assert {r.doc_id: r.base_sha256 for r in secrets.corpus_secrets(spark, folder).collect()} == {i: digest(plain_secrets(t)) for i, t in texts.items()}


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) < 256 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_common_personal_data_of_all_documents(spark, folder, texts):
    found = personal_data.corpus_personal_data(spark, folder).collect()
    assert {r.doc_id: r.base_sha256 for r in found} == {i: digest(plain_personal_data(t)) for i, t in texts.items()}


@pytest.mark.parametrize(("text", "kind"), [  # made up for the test
    ("SSN 078-05-1120", "ssn"), ("Passport no. X1234567", "passport"), ("account number 12345678", "account"), ("Konto-Nr.: 12 345 678", "account"),
    ("his social security number is 078051120", "ssn"), ("078-05-1120", None), ("order number 12345678", None), ("SSN 000-05-1120", None),
    ("the passport OFFICIAL", None), ("on account of 12 reasons", None),
])
def test_identifiers_need_a_word_that_announces_them(text, kind):
    assert [k for k, _, _ in personal_data.find_in_text(text, personal_data.anchors())] == ([kind] if kind else [])


@pytest.mark.parametrize("name", ["a/", "user_", "path/to-some/", "abc_efg_"])
@pytest.mark.parametrize("around", ["{}", "\x1b[31mred\x1b[0m {}\xa0and more words after it"])
def test_secrets_in_base64_after_a_name(name, around):
    secret = base64.b64encode(around.format("password=made-up-4711").encode()).decode()
    assert any(kind == "assign" and layer for kind, _, _, layer in secrets.find_in_text(f"see {name}{secret} there"))


@pytest.mark.parametrize(("inside", "text"), [
    ("<svg/>an icon", "an icon"), ("<svg a=1 />an icon<svg><text>x</text></svg>", "an icon"), ("<span data-x=don't>it</span> isn't", "it isn't"),
    ("one <img src='a>b'> two <picture><source srcset=x><img src=y></picture> three", "one two three"), ("new <x-mark a=\"1>0\">word</x-mark>s", "new words"),
    ("a<hr>b", "a\nb"),
])
def test_blocks_keep_all_their_text(inside, text):
    _, found = main_text.parse(f"<main><p>Before</p><p>{inside}</p><p>After</p></main>")
    assert "\n".join(run for _, run in found) == f"Before\n{text}\nAfter"


def test_capitals_are_composed_before_they_are_lowered():
    vocabulary = packing.word_vocabulary(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(vocabulary)
    text = "T\u0308 t\u0308 A\u0308B e\u0301 X\u0301Y PLAIN"
    words = split_words(packing.lower_case(pa.array([None, text])))
    ids, sizes = packing.word_encoder(vocabulary)(words.vocabulary.to_pylist())
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    assert [i for code in words.codes for i in parts[code]] == tokenizer.encode(text, add_special_tokens=False).ids
