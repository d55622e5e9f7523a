"""Term kinds and rdf:type tests as Spark column expressions.

Terms are strings in N-Triples syntax with their delimiters: ``<iri>``,
``_:label`` or ``"literal"`` with an optional ``@lang`` or ``^^<datatype>``.
All tests are prefix tests or regular expressions evaluated inside the JVM,
so they stay inside whole-stage code generation.

Two modes exist wherever the classic tools and RDF disagree:

- ``compat`` reproduces the classic dump tools: only ``<http:`` objects are
  IRIs, and the type test is a regular expression or a case-insensitive match.
- ``standard`` uses RDF meanings: any ``<...>`` is an IRI and the type
  predicate must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPAT = "compat"
STANDARD = "standard"
MODES = (COMPAT, STANDARD)

# The rdf:type predicate, the owl:Class object and the xsd/rdf namespaces, as
# they appear in N-Triples.
RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
OWL_CLASS = "<http://www.w3.org/2002/07/owl#Class>"
OWL_SAME_AS = "<http://www.w3.org/2002/07/owl#sameAs>"

# The classic type test is this regular expression, unanchored and
# case-sensitive, with its dots left unescaped so that each '.' matches any
# character ("wwwXw3" passes, "#Type" does not).
RDF_TYPE_REGEX = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iri(c: str | Column) -> Column:
    """Any IRI term: starts with '<'."""
    return col(c).startswith("<")


def is_http_iri(c: str | Column) -> Column:
    """An IRI with the http scheme, the only IRIs the classic statistics count."""
    return col(c).startswith("<http:")


def is_blank(c: str | Column) -> Column:
    return col(c).startswith("_:")


def is_literal(c: str | Column) -> Column:
    return col(c).startswith('"')


def is_uri_object(c: str | Column, mode: str = COMPAT) -> Column:
    """The object kind counted as 'uri' by the predicate profile."""
    return is_http_iri(c) if check_mode(mode) == COMPAT else is_iri(c)


def is_type_regex(p: str | Column) -> Column:
    """The classic regular-expression type test (filters and class lists)."""
    return col(p).rlike(RDF_TYPE_REGEX)


def is_type_ignore_case(p: str | Column) -> Column:
    """The case-insensitive type test (structure metric and entity count)."""
    return F.lower(col(p)) == F.lit(RDF_TYPE.lower())


def is_type_exact(p: str | Column) -> Column:
    return col(p) == F.lit(RDF_TYPE)


def fold_case(c: str | Column) -> Column:
    """Lower case, character by character: a capital sigma gives the same letter at a word's end as elsewhere."""
    return F.lower(F.replace(col(c), F.lit("\u03a3"), F.lit("\u03c3")))


def filter_type(mode: str = COMPAT):
    """Type test used by the type filters and the class vocabulary."""
    return is_type_regex if check_mode(mode) == COMPAT else is_type_exact


def structure_type(mode: str = COMPAT):
    """Type test used by subject profiles, coverage and the entity count."""
    return is_type_ignore_case if check_mode(mode) == COMPAT else is_type_exact


def literal_tag(o: str | Column) -> Column:
    """Language tag of a literal in lower case, or null.

    The tag is the text after the closing quote's '@'. Typed literals and
    plain literals have no tag.
    """
    tag = F.regexp_extract(col(o), r'(?s)^".*"@([^"]*)\z', 1)
    return F.when(is_literal(o) & (tag != ""), F.lower(tag))
