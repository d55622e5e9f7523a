"""Words per source and language, passage by passage."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from rdfscope.llm import language_id

LANGUAGES = ["de", "en", "es", "fr"]


def n_words(text: str) -> int:
    return sum(any(c.isalpha() for c in word) for word in re.split(r"\s+", text))


def test_passages_count_for_their_own_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("text is not null")
    rows = docs.select("lang", "text").orderBy("doc_id").collect()
    # Made up for the test: texts of one language followed by one of another, all labelled as the first.
    mixed = [(a.lang, b.lang, a.text, b.text) for a, b in zip(rows, rows[1:], strict=False) if a.lang != b.lang]
    cyrillic = "Это предложение написано совсем другими буквами и повторяется " * 5
    texts = [("mixed", a, f"{first} {second}") for a, _, first, second in mixed] + [("other", "en", cyrillic), ("none", "en", None), (None, "en", "12 34")]
    truth = Counter({("other", "und"): n_words(cyrillic)})
    for a, b, first, second in mixed:
        truth["mixed", a] += n_words(first)
        truth["mixed", b] += n_words(second)
    made = spark.createDataFrame(texts, "source string, lang string, text string")
    plain = docs.select(F.lit("plain").alias("source"), "lang", "text")
    found = {(r.source, r.language): r.words for r in language_id.language_mix(made.union(plain), LANGUAGES).collect()}
    assert len(found) == 5 * 5
    total = sum(n for (source, _), n in truth.items() if source == "mixed")
    assert sum(n for (source, _), n in found.items() if source == "mixed") == total
    for language in [*LANGUAGES, "und"]:
        assert abs(found["mixed", language] - truth["mixed", language]) < 0.02 * total
        assert found["other", language] == truth["other", language]
        assert found["none", language] == found[None, language] == 0


def test_odd_rows_have_counts(odd_docs, no_docs):
    counts = language_id.language_mix(odd_docs, LANGUAGES).groupBy("source").agg(F.sum("words").alias("n"), F.count("*").alias("rows")).collect()
    words = Counter()
    for row in odd_docs.collect():
        words[row.source] += n_words(row.text or "")
    assert {r.source: (r.n, r["rows"]) for r in counts} == {source: (n, 5) for source, n in words.items()}
    assert language_id.language_mix(no_docs, LANGUAGES).count() == 0
