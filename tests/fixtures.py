"""Small hand-made dumps with values worked out by hand.

All IRIs, names and literals here are made up for the tests.
"""

from tests.helpers import TYPE

MIXED = [
    f"<http://e/a> {TYPE} <http://e/Person> .",
    '<http://e/a> <http://e/name> "Ann Lee"@en .',
    '<http://e/a> <http://e/name> "Ann" .',
    "<http://e/a> <http://e/knows> <http://e/b> .",
    "<http://e/a> <http://e/knows> <http://e/b> .",
    "<http://e/a> <http://e/home> <https://e/h> .",
    f"<http://e/b> {TYPE} <http://e/Person> .",
    f"<http://e/b> {TYPE} <http://e/Agent> .",
    "<http://e/b> <http://e/knows> <http://e/a> .",
    "<http://e/b> <http://e/knows> _:x .",
    "<http://e/b> <http://e/knows> _:y .",
    f"<http://e/c> {TYPE} <http://e/Person> .",
    f"<http://e/d> {TYPE} <http://e/Empty> .",
    "<http://e/e> <http://e/knows> <http://e/e> .",
    '_:x <http://e/age> "7"^^<http://www.w3.org/2001/XMLSchema#int> .',
    "# comment",
    "not a triple",
    "<http://e/a> <http://e/knows> <http://e/c> <http://e/g> .",
]

CASES = [
    '<http://e/A> <http://e/p> "1" .',
    '<http://e/a> <http://e/p> "1" .',
    '<http://e/A> <http://e/q> "1" .',
    '<http://e/B> <http://e/q> "1" .',
    '<http://e/a> <http://e/q> "1" .',
    "<http://e/A> <http://www.w3.org/1999/02/22-rdf-syntax-ns#Type> <http://e/C1> .",
    "<http://e/B> <http://wwwXw3.org/1999/02/22-rdf-syntax-ns#type> <http://e/C2> .",
]
