"""Find personal data by its anchors.

An Aho-Corasick automaton runs over each text once and reports anchors: at
signs, URL schemes, digits, and words that announce an identifier. From an anchor a parser of its own expands to
both sides as far as the characters allow and validates what it finds: the
parts of an address, the check digits of a card or account number, the length
of a phone number. Text without anchors costs one pass and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.secrets import count_of, span_list
from rdfscope.llm.words import filled

KINDS = ["email", "ip", "card", "phone", "iban", "login", "ssn", "passport", "account"]
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind: string, start: long, end: long>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NUMBER_CHARACTERS = frozenset("0123456789 ().+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBER_STRETCH = re.compile(r"[0-9\x20().+-]+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
LOGIN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")

# Words that announce an identifier in English, German, Spanish and French, by what they announce.
CUES = {
    "ssn": ["ssn", "social security", "sozialversicherungsnummer", "seguridad social", "sécurité sociale"],
    "passport": ["passport", "reisepass", "passnummer", "pasaporte", "passeport"],
    "account": ["account", "acct", "konto", "kontonummer", "cuenta", "compte"],
}
# What may stand between such a word and the identifier.
LINK = r"(?:[\x20-]?(?:number|num|no|nummer|nr|número|numéro|núm|n°|nº)\b)?[.:#]{0,2}\x20?(?:(?:is|ist|lautet|es|est)\x20)?#?"
IDENTIFIERS = {
    "ssn": re.compile(LINK + r"((?!000|666|9)[0-9]{3}([\x20-]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})(?![0-9])", re.IGNORECASE),
    "passport": re.compile(LINK + r"((?=[A-Z0-9]*[0-9]{5})[A-Z0-9]{7,9})(?![A-Za-z0-9])"),
    "account": re.compile(LINK + r"([0-9](?:[\x20-]?[0-9]){5,16})(?![0-9])", re.IGNORECASE),
}

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_byte(digits: str) -> bool:
    """Whether the number is at most 255; zeros before it do not count."""
    short = digits.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right: every second digit from the right counts double, by its digit sum."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether the country and check digits, moved to the end, leave 1 when divided by 97."""
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def email_at(text: str, at: int, after: int) -> Span | None:
    """The address around the at sign in ``at`` that begins in ``after`` or later."""
    start = at
    while start > after and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return domain and ("email", start, domain.end())


def numbers_around(text: str, at: int, after: int) -> tuple[int, list[Span]]:
    """The end of the stretch of number characters around ``at``, and what is valid in it."""
    start = at
    while start > after and text[start - 1] in NUMBER_CHARACTERS:
        start -= 1
    end = NUMBER_STRETCH.match(text, start).end()
    found = [("ip", *m.span()) for m in IP.finditer(text, start, end) if all(is_byte(part) for part in m[0].split("."))]
    for m in CARD.finditer(text, start, end):
        digits = digits_of(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text, start, end) if 9 <= len(digits_of(m[0])) <= 15]
    return end, found


def anchors() -> ahocorasick.Automaton:
    """An automaton over the anchors; each says which parser takes it."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "number")
    automaton.add_word("@", "email")
    automaton.add_word("://", "login")
    for kind, cues in CUES.items():
        for cue in cues:
            for spelling in {cue, cue.capitalize(), cue.title(), cue.upper()}:
                automaton.add_word(spelling, kind)
    automaton.make_automaton()
    return automaton


def find_in_text(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All personal data in ``text``, by kind and then start."""
    found: list[Span] = []
    email_end = number_end = iban_end = 0
    for at, parser in automaton.iter(text):
        if parser == "email":
            if email := email_at(text, at, email_end):
                email_end = email[2]
                found.append(email)
        elif parser == "login":
            start = at - 2
            while start and text[start - 1].isalnum() and text[start - 1].isascii():
                start -= 1
            if login := LOGIN.match(text, start):
                found.append(("login", *login.span()))
        elif parser in IDENTIFIERS:
            if identifier := IDENTIFIERS[parser].match(text, at + 1):
                found.append((parser, *identifier.span(1)))
        else:
            if at >= number_end:
                number_end, numbers = numbers_around(text, at, number_end)
                found += numbers
            if at >= max(iban_end, 2) and "A" <= text[at - 1] <= "Z" and (iban := IBAN.match(text, at - 2)) and is_iban(iban[0]):
                iban_end = iban.end()
                found.append(("iban", *iban.span()))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``doc_id, text`` to the spans of its personal data."""
    automaton = anchors()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_in_text(text.as_py(), automaton)] for text in filled(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Kinds are email, ip, card and phone, bank accounts (iban), URLs with a
    user's password (login), and what a word before it announces: social
    security, passport and account numbers (ssn, passport, account). Spans count code points, the end exclusive, and
    come by kind and then start; spans of different kinds may overlap. Null
    and empty texts have none. Repeated rows give repeated results, and an
    empty table an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scan_batches, f"doc_id long, spans {SPANS}")


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table in ``folder``: counts and a digest of the four common kinds, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    counts = [count_of(base, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
