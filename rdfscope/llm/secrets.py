"""Find credentials in texts, also where they are wrapped in encodings.

Each text is the first of its layers. A layer is scanned for secrets. With its
percent and Unicode escapes decoded it is a layer again, as one text, so a
name in clear meets its escaped value; so is the content of every base64
stretch, wrapped into lines or not, compressed or not. Layers are taken depth
first, so only one of each depth is in memory, and they come to an end because
one that was seen before is not taken again. Each layer knows where its parts come from: a
secret found below the surface is reported at the encoded stretch of the
original text that hides it, with what belongs to it in clear.
"""

from __future__ import annotations

import binascii
import bz2
import re
import zlib
from base64 import b64decode
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.words import filled

KINDS = ["assign", "access", "hex"]
SPANS = "array<struct<kind: string, start: long, end: long, layer: long>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPED = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
CODE_UNIT = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
JOINT = re.compile(r"[/_-](?=[A-Za-z0-9+/_-]{16})")
"""Signs of base64 that may as well stand between a name or path and the data after it."""
HEADERS = (b"\x28\xb5\x2f\xfd", b"\x1f\x8b", b"\x78", b"BZh")
UNPRINTABLE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\ufffd]")

NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
WITHIN_CHARACTER = bytes(range(0x80, 0xC0))
"""Bytes that continue a character of UTF-8."""

CHUNK, OVERLAP = 64 << 20, 8 << 20
"""Unpacked data is read in chunks of so many bytes, each after so many last characters of the one before."""


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """``kind, start, end`` of the secrets that stand openly in ``text``."""
    if ":" in text or "=" in text:
        for found in ASSIGN.finditer(text):
            if len(found[2]) >= 6:
                yield "assign", *found.span()
    for found in ACCESS.finditer(text):
        yield "access", *found.span()
    for found in HEX.finditer(text):
        yield "hex", *found.span()


def expanded(data: bytes) -> Iterator[bytes]:
    """The content of compressed ``data`` in chunks; nothing if it is not compressed or breaks off in the first one."""
    if data[:4] == b"\x28\xb5\x2f\xfd":
        with zstandard.ZstdDecompressor().stream_reader(data) as reader:
            while chunk := reader.read(CHUNK):
                yield chunk
        return
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        machine = zlib.decompressobj(47)  # either header
    elif data[:3] == b"BZh":
        machine = bz2.BZ2Decompressor()
    else:
        return
    chunk = machine.decompress(data, CHUNK)
    while not machine.eof:
        after = machine.decompress(getattr(machine, "unconsumed_tail", b""), CHUNK)
        if not after and not machine.eof:
            if len(chunk) < CHUNK:
                return
            break
        yield chunk
        chunk = after
    yield chunk


def is_text(text: str) -> bool:
    """Whether at most a tenth of ``text`` is control characters, as in coloured terminal output."""
    return text.isprintable() or 10 * len(UNPRINTABLE.findall(text)) <= len(text)


def readable(chunks: Iterator[bytes]) -> Iterator[str]:
    """Those of ``chunks`` that are text, each after the end of the one before."""
    decoder, end = getincrementaldecoder("utf-8")(), ""
    for chunk in chunks:
        try:
            text = end + decoder.decode(chunk, final=len(chunk) < CHUNK)
        except UnicodeDecodeError:
            decoder.reset()
            end = ""
            continue
        known = is_text(text)
        end = text[-OVERLAP:] if known else ""
        if text and known:
            yield text


def contents(data: bytes) -> Iterator[tuple[str, bool]]:
    """The text in ``data``, and whether it was compressed."""
    packed = False
    try:
        for text in readable(expanded(data)):
            packed = True
            yield text, True
    except (zlib.error, OSError, EOFError, zstandard.ZstdError):
        pass
    if not packed:
        yield from ((text, False) for text in readable(iter([data])))


class Part(NamedTuple):
    """A part of a layer from ``at`` on, and the stretch of the layer above that it comes from."""

    at: int
    start: int
    end: int
    decoded: bool


class Layer(NamedTuple):
    """A text and the parts that it was made of; the original text has none."""

    text: str
    parts: list[Part]
    above: Layer | None
    depth: int

    def origin(self, start: int, end: int) -> tuple[int, int] | None:
        """Where ``start`` to ``end`` stands in the original text; null if nothing of it was decoded in this layer."""
        layer = self
        while layer.above:
            first, last = (layer.parts[bisect_right(layer.parts, at, key=lambda part: part.at) - 1] for at in (start, end - 1))
            if first is last and not first.decoded:
                return None
            start = first.start if first.decoded else first.start + start - first.at
            end = last.end if last.decoded else last.start + end - last.at
            layer = layer.above
        return start, end

    def secrets(self) -> Iterator[tuple[str, int, int]]:
        """What stands openly in the text, and in each decoded part if it is read alone."""
        yield from scan(self.text)
        for part, after in zip(self.parts, [*self.parts[1:], None], strict=True) if len(self.parts) > 1 else ():
            if part.decoded:
                for kind, start, end in scan(self.text[part.at : after.at if after else None]):
                    yield kind, part.at + start, part.at + end


def unescape(layer: Layer) -> Layer | None:
    """``layer`` with the escapes in its words decoded; null if it has none."""
    if not ESCAPED.search(layer.text):
        return None
    texts, parts, size, done = [], [], 0, 0
    for word in re.finditer(r"\S+", layer.text):
        if ESCAPED.search(word[0]):
            plain = CODE_UNIT.sub(lambda unit: chr(int(unit[1] or unit[2], 16)), word[0])
            plain = unquote(plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace"))
            for text, start, end, decoded in ((layer.text[done : word.start()], done, word.start(), False), (plain, *word.span(), True)):
                if text:
                    texts.append(text)
                    parts.append(Part(size, start, end, decoded))
                    size += len(text)
            done = word.end()
    if done < len(layer.text):
        texts.append(layer.text[done:])
        parts.append(Part(size, done, len(layer.text), False))
    return Layer("".join(texts), parts, layer, layer.depth + 1)


def after_joints(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Later beginnings of a base64 stretch, each after a sign that can end a name, whose first bytes are text or compressed."""
    for joint in JOINT.finditer(text, start, end):
        head = b64decode(text[joint.end() : joint.end() + 16].replace("-", "+").replace("_", "/"))
        if head.startswith(HEADERS) or len(head.decode("utf-8", "ignore").encode()) > 9:  # the last character may be cut
            yield joint.end(), end


def base64_lines(text: str) -> Iterator[list[list[tuple[int, int]]]]:
    """Stretches of base64 as the spans of their lines, in lists of which the first that has a content counts.

    Each line is a stretch by itself. Consecutive lines of one width are one
    too, with the shorter line after them or, if that is no part of it, without.
    """
    lines = [found.span() for found in BASE64.finditer(text)]
    yield from ([[line], *([later] for later in after_joints(text, *line))] for line in lines)
    at = 0
    while at < len(lines):
        block, width = [lines[at]], lines[at][1] - lines[at][0]
        while True:
            at += 1
            after = NEXT_LINE.match(text, block[-1][1]) if text[block[-1][1] - 1] != "=" else None
            if not after or len(after[1]) != width:
                break
            block.append(after.span(1))
        whole = [[*block, after.span(1)]] if after and len(after[1]) < width else []
        if len(block) > 1:
            whole.append(block)
        if whole:
            yield whole


def decode_lines(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """The content of base64 in ``lines`` of ``layer``; what was not compressed is known line by line."""
    packed = "".join(layer.text[start:end] for start, end in lines).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = b64decode(packed + "=" * (-len(packed) % 4))
    except binascii.Error:
        return
    for text, compressed in contents(data):
        parts = [Part(0, lines[0][0], lines[-1][1], True)]
        if not compressed:
            parts, at, done, width = [], 0, 0, lines[0][1] - lines[0][0]
            for number, (start, end) in enumerate(lines):
                first = -(-number * width * 3 // 4)
                at += len(data[done:first].translate(None, WITHIN_CHARACTER))
                parts.append(Part(at, start, end, True))
                done = first
        yield Layer(text, parts, layer, layer.depth + 1)


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers right below ``layer``."""
    if plain := unescape(layer):
        yield plain
    for stretches in base64_lines(layer.text):
        for lines in stretches:
            below = None
            for below in decode_lines(layer, lines):
                yield below
            if below:
                break


def find_in_text(text: str) -> list[tuple[str, int, int, int]]:
    """``kind, start, end, layer`` of every secret; layer 0 is the text itself, 1 what it encodes, and so on."""
    found: dict[tuple[str, int, int], int] = {}
    seen: set[tuple[int, int, int]] = set()
    open_layers = [iter([Layer(text, [], None, 0)])]
    while open_layers:
        layer = next(open_layers[-1], None)
        if layer is None:
            open_layers.pop()
            continue
        origin = layer.origin(0, len(layer.text)) if layer.text else None
        if not origin or (hash(layer.text), *origin) in seen:
            continue
        seen.add((hash(layer.text), *origin))
        for kind, start, end in layer.secrets():
            if span := layer.origin(start, end):
                found[kind, *span] = min(layer.depth, found.get((kind, *span), layer.depth))
        open_layers.append(unwrap(layer))
    order = sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    return [(*span, found[span]) for span in order]


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``doc_id, text`` to the spans of its secrets."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int64())]))
    names = ["kind", "start", "end", "layer"]
    for batch in batches:
        spans = [[dict(zip(names, span, strict=True)) for span in find_in_text(text.as_py())] for text in filled(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Spans count code points, the end exclusive, and come in order of their
    start. Null and empty texts have none. Repeated rows give repeated
    results, and an empty table an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scan_batches, f"doc_id long, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table in ``folder``: counts and a digest of the open ones, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["layer"] == 0)
    counts = [count_of(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
