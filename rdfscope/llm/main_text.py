"""Extract the main text of web pages with a graphical model over the page's tree.

Every block element of a page is a node that is either part of the article or
not. What is seen of a node (its kind, how much text it has, how much of it
is links) speaks for one or the other; so does the state of its parent, as
articles are made of neighbouring branches. Messages passed up and then down
the tree combine all of it into one probability per node.

The tables of the model are counted on labelled pages. A page whose markup
names its article (an ``article`` or ``main`` element) labels itself; what it
teaches about text, links and structure then serves pages without such names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.words import filled

TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)
    |<svg\b(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+(?<=/)>
    |<(script|style|title|textarea|select|noscript|template|iframe|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
    |<[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp small source span strike strong sub sup time tt u var wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hgroup html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
"""Elements that begin a line; any other that is not inline does so only if its names say what it holds."""
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
AROUND_TAGS = frozenset("nav footer header aside form menu dialog button".split())
AROUND_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disclaimer "
    "footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset("article content entry main post story".split())

TOP, AROUND, ARTICLE, OTHER = range(4)
KINDS = {"p": 0, "pre": 0, "blockquote": 0, "figcaption": 0} | {f"h{n}": 1 for n in range(1, 7)} | {"li": 2, "dt": 2, "dd": 2, "td": 3, "th": 3}
N_FEATURES = (4, 5, 4, 3)
"""Values of a node's role, kind of element, amount of text and share of links."""


class Node:
    """A block element: its parent's number, role and kind, and how much text and link text it has itself."""

    __slots__ = ("kind", "linked", "parent", "role", "size", "tag")

    def __init__(self, parent: int, tag: str, role: int) -> None:
        self.parent, self.tag, self.role, self.kind, self.size, self.linked = parent, tag, role, KINDS.get(tag, 4), 0, 0

    def features(self) -> tuple[int, int, int, int]:
        amount = (self.size > 0) + (self.size > 20) + (self.size > 100)
        return self.role, self.kind, amount, (2 * self.linked > self.size) + (self.linked > 0)


class Tables(NamedTuple):
    """Log odds for each feature value, and by the parent's place how often parent and child agree."""

    odds: list[list[float]]
    pairs: list[list[list[float]]]


def role_of(tag: str, attributes: str, within: int) -> int:
    """Whether an element's tag and names say that it is the article or something around it."""
    if tag in AROUND_TAGS and not (tag == "header" and within == ARTICLE):
        return AROUND
    if tag in ("html", "body"):
        return TOP
    names = {word.lower() for found in NAMES.finditer(attributes) for word in WORD.findall(found[1] or found[2] or found[3] or "")} if attributes else set()
    if names & AROUND_NAMES:
        return AROUND
    return ARTICLE if tag in ARTICLE_TAGS or names & ARTICLE_NAMES else OTHER


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its stretches of text with the number of their element."""
    nodes, texts = [Node(-1, "", TOP)], []
    path, run, links, done = [0], [], 0, 0

    def end_run() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                texts.append((path[-1], text))
                nodes[path[-1]].size += len(text)
            run.clear()

    def add(text: str) -> None:
        run.append(text)
        if links:
            nodes[path[-1]].linked += len(text)

    for token in TOKEN.finditer(html):
        if token.start() > done:
            add(html[done : token.start()])
        done = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            links = max(links + (-1 if token[2] else 1), 0) if tag == "a" else links
        elif tag == "br":
            run.append(" ")
        elif token[2]:
            if tag not in BLOCKS and all(nodes[i].tag != tag for i in path):
                continue
            end_run()
            at = next((i for i in range(len(path) - 1, 0, -1) if nodes[path[i]].tag == tag), None)
            if at:
                del path[at:]
            links = 0
        elif tag in EMPTY:
            if tag == "hr":
                end_run()
        else:
            within = next((nodes[i].role for i in reversed(path) if nodes[i].role in (ARTICLE, AROUND)), OTHER)
            role = role_of(tag, token[4], within)
            if tag not in BLOCKS and role == OTHER:
                continue
            end_run()
            if nodes[path[-1]].tag == "p":  # a paragraph ends where the next block begins
                path.pop()
            if tag in CLOSES_ITSELF and nodes[path[-1]].tag == tag:
                path.pop()
            nodes.append(Node(path[-1], tag, role))
            path.append(len(nodes) - 1)
            links = 0
    add(html[done:])
    end_run()
    return nodes, texts


def own_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes are the article, on a page that names it; null for other pages."""
    if not any(node.tag in ARTICLE_TAGS for node in nodes):
        return None
    labels: list[bool] = []
    for node in nodes:
        labels.append(node.role == ARTICLE or node.role == OTHER and node.parent >= 0 and labels[node.parent])
    return labels


def count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``html`` to counts of feature values and of parent and child states on labelled pages."""
    counts: dict[tuple[int, int, int], int] = {}
    for batch in batches:
        for html in filled(batch["html"]):
            nodes, _ = parse(html.as_py())
            labels = own_labels(nodes) or []
            for node, label in zip(nodes, labels, strict=False):
                keys = [(i, value, label) for i, value in enumerate(node.features())]
                if node.parent >= 0:
                    keys.append((4 + (nodes[node.parent].role == TOP), int(labels[node.parent]), label))
                for key in keys:
                    counts[key] = counts.get(key, 0) + 1
    rows = [(*map(int, key), n) for key, n in counts.items()]
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(4)]
    yield pa.RecordBatch.from_arrays(columns, names=["feature", "value", "label", "n"])


def fit(counts: list[tuple[int, int, int, int]]) -> Tables:
    """The model's tables from counts; what the names of elements mean is known beforehand and weighs as much as it was seen."""
    features = [np.ones((size, 2)) for size in N_FEATURES]
    pairs = np.array([[[50.0, 1.0], [1.0, 50.0]], [[3.0, 1.0], [1.0, 3.0]]])
    for feature, value, label, n in counts:
        (features[feature] if feature < 4 else pairs[feature - 4])[value, label] += n
    features[0][AROUND] = features[0].sum() * np.array([1, 1e-4])
    features[0][ARTICLE] = features[0].sum() * np.array([1e-4, 1])
    pairs[0] += pairs[0].sum() * np.array([[0.1, 0], [0, 0.1]])
    odds = [np.log((table[:, 1] / table[:, 1].sum()) / (table[:, 0] / table[:, 0].sum())).tolist() for table in features]
    return Tables(odds, (pairs / pairs.sum(axis=2, keepdims=True)).tolist())


def marginals(nodes: list[Node], tables: Tables) -> list[float]:
    """Probability of each node to be part of the article, by sum-product messages up and down the tree."""
    own, up = [], [(1.0, 1.0)] * len(nodes)
    for node in nodes:
        x = sum(table[value] for table, value in zip(tables.odds, node.features(), strict=True))
        p = 1 / (1 + 2.718281828459045 ** -max(min(x, 30), -30))
        own.append((1 - p, p))
    own[0] = (1.0, 1e-9)
    belief = own.copy()
    edges = [tables.pairs[nodes[node.parent].role == TOP] for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        (b0, b1), ((p00, p01), (p10, p11)) = belief[i], edges[i]
        m0, m1 = p00 * b0 + p01 * b1, p10 * b0 + p11 * b1
        up[i] = m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
        q0, q1 = belief[nodes[i].parent]
        q0, q1 = q0 * m0, q1 * m1
        belief[nodes[i].parent] = q0 / (q0 + q1), q1 / (q0 + q1)
    for i in range(1, len(nodes)):
        (b0, b1), ((p00, p01), (p10, p11)) = belief[nodes[i].parent], edges[i]
        r0, r1 = b0 / max(up[i][0], 1e-300), b1 / max(up[i][1], 1e-300)  # the parent without this child's message
        q0, q1 = belief[i][0] * (r0 * p00 + r1 * p10), belief[i][1] * (r0 * p01 + r1 * p11)
        belief[i] = q0 / (q0 + q1), q1 / (q0 + q1)
    return [b1 for _, b1 in belief]


def main_text(html: str, tables: Tables) -> str:
    """The blocks of ``html`` that are more likely part of the article than not, a line each."""
    nodes, texts = parse(html)
    article = marginals(nodes, tables)
    return "\n".join(text for node, text in texts if article[node] > 0.5)


def extractor(tables: Tables):
    """Task function: ``page_id, url, html`` to the main text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tables) for html in filled(batch["html"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return extract


def extract_main_text(pages: DataFrame, labelled_pages: int = 5_000) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The model is trained on about ``labelled_pages`` pages, chosen by a hash
    of their content, as far as they name their article. Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by a line feed in page order. Null, empty and article-less pages
    have an empty text. Repeated rows give repeated results, and an empty
    table an empty one.
    """
    share = max(pages.count() // labelled_pages, 1)
    sample = pages.filter(F.pmod(F.xxhash64("html"), F.lit(share)) == 0).select("html")
    counts = sample.mapInArrow(count_labelled, "feature long, value long, label long, n long")
    counts = counts.groupBy("feature", "value", "label").agg(F.sum("n").alias("n"))
    tables = fit([tuple(row) for row in counts.collect()])  # at most a few dozen rows
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extractor(tables), "page_id long, url string, text string")


def corpus_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the ``pages`` table in ``folder``."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("*", F.char_length("text").cast("long").alias("n_chars"))
