"""Questions that span several statements, and properties whose values lie within another's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIONS = ("subject", "predicate", "object")


def _variables(pattern: Sequence[str]) -> dict[str, str]:
    """The variables of one triple of a pattern, without their '?', and a position of each."""
    return {term[1:]: position for position, term in zip(POSITIONS, pattern, strict=True) if term.startswith("?")}


def pattern_matches(triples: DataFrame, patterns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Every solution of a list of triples in which terms may be variables, written ``?name``; one column per variable.

    A solution gives each variable one term so that all triples of the
    pattern are in the dump. Repeated statements do not repeat solutions. Two
    variables may have the same value. A pattern without variables gives one
    row without columns if the dump has its triples.

    Next comes always the triple that adds the fewest variables to those
    found already, and of these the one that fits the fewest statements.
    So triples about two known resources are joined on both: two subjects that
    share a class are paired only if something else links them.
    """
    triples = triples.select(*POSITIONS).distinct()

    def fits(pattern: Sequence[str]):
        """Terms that are no variables, and places that must be equal as they hold the same variable."""
        places = _variables(pattern)
        tests = [F.col(p) == (F.col(places[t[1:]]) if t.startswith("?") else F.lit(t)) for p, t in zip(POSITIONS, pattern, strict=True)]
        return tests[0] & tests[1] & tests[2]

    sizes = triples.agg(*(F.count_if(fits(pattern)).alias(str(n)) for n, pattern in enumerate(patterns))).first()
    found, known, left = None, set(), set(range(len(patterns)))
    while left:
        following = min(left, key=lambda n: (len(_variables(patterns[n]).keys() - known), sizes[n], n))
        left.remove(following)
        places = _variables(patterns[following])
        rows = triples.filter(fits(patterns[following])).select(*(F.col(position).alias(name) for name, position in places.items()))
        shared = sorted(places.keys() & known)
        if found is None:
            found = rows
        else:
            found = found.join(rows, shared) if shared else found.crossJoin(rows)  # apart only if the question's parts are
        known |= places.keys()
    return found


def value_inclusions(triples: DataFrame) -> DataFrame:
    """Pairs of value sets of which the first lies within the second.

    Every predicate has two sets, its distinct subjects and its distinct
    objects. Returns ``predicate, position, in_predicate, in_position`` and
    ``terms``, the size of the first set.

    Each term's list of sets is short, and few lists differ. They are counted
    first, so what follows depends on the number of different lists and not on
    that of terms.
    """
    held = [F.struct("predicate", F.lit(position).alias("position"), F.col(position).alias("term")) for position in ("subject", "object")]
    uses = triples.select(F.inline(F.array(*held))).distinct()
    lists = uses.groupBy("term").agg(F.array_sort(F.collect_list(F.struct("predicate", "position"))).alias("sets"))
    lists = lists.groupBy("sets").agg(F.count(F.lit(1)).alias("terms"))
    pairs = lists.select("sets", "terms", F.explode("sets").alias("first")).select("first", "terms", F.explode("sets").alias("second"))
    shared = pairs.groupBy("first", "second").agg(F.sum("terms").alias("terms"))
    sizes = shared.filter("first = second").select("first", F.col("terms").alias("size"))
    within = shared.filter("first <> second").join(sizes, "first").filter("terms = size")
    return within.select("first.*", F.col("second.predicate").alias("in_predicate"), F.col("second.position").alias("in_position"), "terms")
