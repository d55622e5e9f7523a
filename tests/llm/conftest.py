"""Small tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, _host string"


def prose(seed: int, words: int) -> str:
    """Invented words; those of one seed are always the same."""
    rng = random.Random(seed)
    syllables = ["an", "ber", "co", "di", "el", "fan", "gor", "hi", "is", "lu", "men", "to"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, a null id, and columns named like inner ones."""
    texts = [(1, prose(1, 80)), (2, None), (3, ""), (4, " \n\t "), (5, prose(5, 80)), (5, prose(5, 80)), (None, prose(6, 80)), (7, prose(7, 200_000)), (8, "é ß\u0000 𝒳\r\nx")]
    rows = [(i, text, "en" if i != 5 else None, None if i == 7 else "a.example", 0, "k", "h") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def documents(spark, texts: list[str | None], **columns):
    rows = [(i, text, *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in columns)]))
