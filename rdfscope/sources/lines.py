"""Line sources and statement loaders.

A dump arrives as lines. ``read_lines`` scans text files; a line table that
is already stored (for example as Parquet with ``file``, ``offset`` and
``line`` columns) can be passed to every loader directly. Loaders keep any
extra columns of the line table, such as ``file`` and ``offset``, so that
every statement can be traced to the line it came from.

Term-aware loaders (``load_ntriples``, ``load_nquads``) match each line
against the grammar in :mod:`rdfscope.functions.grammar` with a single
regular-expression pass: the match is rewritten into the terms separated by
NUL characters and then split, instead of evaluating the expression once per
term. Lines that do not match are rejected; ``rejected_lines`` returns them
unchanged, so every line is either loaded or rejected, never both.

Splitting loaders (``split_tab_triples``, ``split_nquads``) cut lines at
tabs or single spaces with no RDF check, as the classic sort jobs do, and
fail the query on a line with too few separators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.functions import grammar

_SEP = "\u0000"
_ACCEPTED = "_accepted"


def read_lines(spark: SparkSession, path: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """Scan text files, one row per line: ``file``, ``line``.

    ``path`` may be a file, a folder or a list of them. The file path comes
    from the scan's metadata column, so it costs no extra pass. Lines end in
    a line feed, a carriage return or both, or only in ``line_end`` if given.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.text(paths, lineSep=line_end)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def _parsed(lines: DataFrame, pattern: str, names: Sequence[str]) -> DataFrame:
    """All line-table columns plus ``_accepted`` and one nullable column per term.

    The match runs once per line in a projection of its own; the flag and
    the terms are then read from it through a generator, so that Catalyst
    cannot push a filter on the flag below the projection and evaluate the
    expression a second time.
    """
    keep = list(lines.columns)
    text = F.replace(F.col("line"), F.lit("\t"), F.lit(" "))
    staged = lines.select(*keep, text.alias("_text"))
    replacement = _SEP + _SEP.join(f"${i}" for i in range(1, len(names) + 1))
    staged = staged.select(*keep, "_text", F.regexp_replace("_text", pattern, replacement).alias("_rewritten"))
    staged = staged.select(*keep, "_text", "_rewritten", F.split("_rewritten", _SEP).alias("_parts"))
    rewritten = F.col("_rewritten")
    text_col = F.col("_text")
    accepted = rewritten.startswith(_SEP) & ~text_col.startswith(_SEP)
    parts = F.col("_parts")
    clean = F.size(parts) == len(names) + 1
    fields = [F.lit(True).alias(_ACCEPTED)]
    for i, name in enumerate(names, start=1):
        term = F.when(clean, F.get(parts, i)).otherwise(F.regexp_extract(text_col, pattern, i))
        fields.append(F.nullif(term, F.lit("")).alias(name))
    rejected = [F.lit(False).alias(_ACCEPTED)] + [F.lit(None).cast("string").alias(n) for n in names]
    row = F.when(accepted, F.array(F.struct(*fields))).otherwise(F.array(F.struct(*rejected)))
    return staged.select(*keep, F.inline(row))


def parse_ntriples(lines: DataFrame) -> DataFrame:
    """Line table plus ``_accepted``, ``subject``, ``predicate``, ``object``."""
    return _parsed(lines, grammar.NTRIPLES_LINE, ["subject", "predicate", "object"])


def parse_nquads(lines: DataFrame) -> DataFrame:
    """Line table plus ``_accepted``, ``subject``, ``predicate``, ``object``, ``context``."""
    return _parsed(lines, grammar.NQUADS_LINE, ["subject", "predicate", "object", "context"])


def load_ntriples(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Load an N-Triples dump into ``subject, predicate, object`` rows.

    Tabs become spaces, then a line is accepted when it is exactly one
    statement (see :mod:`rdfscope.functions.grammar`). Other lines, quads
    included, give no row. Terms keep their exact text; repeats are kept.
    ``keep`` names line-table columns to carry along, such as ``file``.
    """
    parsed = parse_ntriples(lines.select(*dict.fromkeys([*keep, "line"])))
    return parsed.filter(F.col(_ACCEPTED)).select(*keep, "subject", "predicate", "object")


def load_nquads(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Load an N-Quads dump into ``subject, predicate, object, context`` rows.

    The grammar of :func:`load_ntriples` with one optional graph term (an IRI
    or blank node) before the closing dot; ``context`` is null without one.
    Lines with two graph terms or otherwise malformed give no row. Literals
    containing spaces stay whole.
    """
    parsed = parse_nquads(lines.select(*dict.fromkeys([*keep, "line"])))
    return parsed.filter(F.col(_ACCEPTED)).select(*keep, "subject", "predicate", "object", "context")


def load_tab_statements(lines: DataFrame) -> DataFrame:
    """Load a tab-separated dump by the rules of :func:`load_ntriples`, with or without the closing dot."""
    parsed = _parsed(lines.select("line"), grammar.TAB_STATEMENT_LINE, ["subject", "predicate", "object"])
    return parsed.filter(F.col(_ACCEPTED)).select("subject", "predicate", "object")


def rejected_lines(lines: DataFrame, keep: Sequence[str] = ("file", "offset")) -> DataFrame:
    """The lines :func:`load_ntriples` drops, unchanged (tabs not replaced).

    Blank lines, comments, prefixes and malformed statements are all
    rejected; a repeated bad line at another offset gives another row.
    """
    return with_load_flag(lines.select(*dict.fromkeys([*keep, "line"]))).filter(~F.col("accepted")).drop("accepted")


def with_load_flag(lines: DataFrame, pattern: str = grammar.NTRIPLES_LINE) -> DataFrame:
    """Line table plus a boolean ``accepted``: does the term-aware load keep the line."""
    text = F.replace(F.col("line"), F.lit("\t"), F.lit(" "))
    return lines.withColumn("accepted", F.coalesce(text.rlike(pattern), F.lit(False)))


def _split_checked(lines: DataFrame, sep: str, fields: Sequence[str], keep: Sequence[str], what: str) -> DataFrame:
    parts = F.split(F.col("line"), sep, len(fields))
    # The check sits in a filter so that column pruning cannot remove it.
    too_short = F.raise_error(F.lit(f"line with fewer than {len(fields) - 1} {what}"))
    checked = lines.select(*keep, parts.alias("_parts")).filter(
        F.when(F.size("_parts") < len(fields), too_short).otherwise(F.lit(True))
    )
    return checked.select(*keep, *[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(fields)])


def split_tab_triples(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each line at its first two tabs: ``subject, predicate, object``.

    No RDF check: the object keeps further tabs, trailing spaces and a
    closing `` .``; empty fields stay empty strings. A line with fewer than
    two tabs fails the query.
    """
    return _split_checked(lines, "\t", ["subject", "predicate", "object"], keep, "tabs")


def split_nquads(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each line at its first three single spaces into four fields.

    ``context`` is everything after the third space, closing `` .``
    included. Tabs are ordinary characters, consecutive spaces give empty
    fields and a literal containing a space is cut there. A line with fewer
    than three spaces fails the query.
    """
    return _split_checked(lines, " ", ["subject", "predicate", "object", "context"], keep, "spaces")
