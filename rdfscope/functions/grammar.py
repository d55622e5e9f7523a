"""Line grammar of N-Triples and N-Quads dumps, as Java regular expressions.

A statement line is, in order: optional spaces, subject, one or more spaces,
predicate, one or more spaces, object, (for quads: optionally one or more
spaces and a graph term), optional spaces, '.', optional spaces, and
optionally '#' with any rest. Tabs are turned into spaces before matching.

- subject: an IRI ``<...>`` or a blank node ``_:`` followed by non-space characters
- predicate: an IRI
- object: an IRI, a blank node whose last character is not '.', or a literal
  with an optional ``@lang`` or ``^^<datatype>``
- graph: an IRI or a blank node whose last character is not '.'

All repetitions are possessive (``*+``, ``++``): the obvious literal pattern
``"(?:[^"\\]|\\.)*"`` recurses once per character and overflows the JVM stack
on literals of tens of thousands of characters, while the possessive form
runs in constant stack. ``(?s)`` lets an escaped line separator inside a
literal match, and ``\\z`` anchors at the true end of the line.
"""

from __future__ import annotations

IRI = r"<[^>]*+>"
BLANK_SUBJECT = r"_:[^ ]++"
BLANK_OBJECT = r"_:[^ ]*[^ .]"
LITERAL = r'"(?:[^"\\]++|\\.)*+"(?:@[A-Za-z0-9-]++|\^\^<[^>]*+>)?'

_SUBJECT = rf"({IRI}|{BLANK_SUBJECT})"
_PREDICATE = rf"({IRI})"
_OBJECT = rf"({IRI}|{BLANK_OBJECT}|{LITERAL})"
_GRAPH = rf"({IRI}|{BLANK_OBJECT})"
_END = r" *\. *(?:#.*)?\z"

# One N-Triples statement; groups 1-3 are subject, predicate, object.
NTRIPLES_LINE = rf"(?s)^ *{_SUBJECT} +{_PREDICATE} +{_OBJECT}{_END}"

# One N-Quads statement; group 4 is the optional graph term.
NQUADS_LINE = rf"(?s)^ *{_SUBJECT} +{_PREDICATE} +{_OBJECT}(?: +{_GRAPH})?{_END}"

# An N-Triples statement from a tab-separated dump, whose closing '.' may be missing.
TAB_STATEMENT_LINE = rf"(?s)^ *{_SUBJECT} +{_PREDICATE} +{_OBJECT} *(?:\. *)?(?:#.*)?\z"
