"""Keys of classes: the sets of properties that tell a class's instances apart.

The search goes level by level, from single predicates to larger sets. Of each
set only the instances that share their values with another one are carried
on, for no others can share the values of a larger set. A set that nobody
shares is a key and is not extended; a larger set is tried only if every
smaller part of it is shared. Values travel as 128-bit hashes. Each level is a
few equi-joins and aggregates that combine before the shuffle, so a value that
a third of a class has is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.session import Workspace

_SET = ["class", "predicates"]


def _hashed(*parts: str | Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _shared(uses: DataFrame) -> DataFrame:
    """The rows of ``class, predicates, value, subject`` whose value another subject has too."""
    groups = uses.groupBy(*_SET, "value").agg(F.min("subject").alias("low"), F.max("subject").alias("high"))
    return uses.join(groups.filter("low < high").drop("low", "high"), [*_SET, "value"], "left_semi")


def _larger(shared_sets: DataFrame, singles: DataFrame) -> DataFrame:
    """``class, predicates, added``: sets to try with one predicate more, all of whose smaller parts are shared."""
    longer = shared_sets.join(singles, "class").filter(F.col("added") > F.element_at("predicates", -1))
    whole = F.concat("predicates", F.array("added"))
    parts = F.transform(whole, lambda left_out: F.array_remove(whole, left_out))
    found = longer.select("*", F.explode(parts).alias("part")).join(
        shared_sets.select("class", F.col("predicates").alias("part")), ["class", "part"]
    )
    return found.groupBy(*_SET, "added").agg(F.count("part").alias("n")).filter(F.col("n") == F.size("predicates") + 1).drop("n")


def class_keys(triples: DataFrame) -> DataFrame:
    """``class, predicates, instances``: every minimal key of every class.

    The instances of a class are the subjects with an ``rdf:type`` statement
    to it. A set of other predicates is a key if no two instances share an
    object for each of them; of several objects one is enough. An instance
    that lacks a predicate shares nothing. ``instances`` have all predicates
    of the key; keys that no instance has whole are left out. ``predicates``
    ascend by their bytes. Repeated statements change nothing, those with a
    null term are ignored, and an empty table gives an empty result.
    """
    work = Workspace(triples.sparkSession, "class-keys")
    whole = triples.select("subject", "predicate", "object").dropna()
    is_type = terms.is_type_exact("predicate")
    classes = whole.filter(is_type).select("subject", F.col("object").alias("class")).distinct()
    values = whole.filter(~is_type).select("subject", "predicate", _hashed("object").alias("value"))
    facts = work.store(values.join(classes, "subject").distinct())

    layouts = facts.groupBy("class", "subject").agg(F.sort_array(F.collect_set("predicate")).alias("layout"))
    layouts = work.store(layouts.groupBy("class", "layout").agg(F.count("subject").alias("n")))

    uses = facts.select("class", F.array("predicate").alias("predicates"), "value", "subject")
    tried = uses.select(_SET).distinct()
    shared = first = work.store(_shared(uses))
    keys = None
    while True:
        shared_sets = work.store(shared.select(_SET).distinct())
        found = work.store(tried.join(shared_sets, _SET, "left_anti"))
        keys = found if keys is None else keys.unionByName(found)
        singles = first.select("class", F.element_at("predicates", 1).alias("added")).distinct()
        larger = work.store(_larger(shared_sets, singles))
        if larger.isEmpty():
            break
        whole_set = F.concat("predicates", F.array("added")).alias("predicates")
        tried = larger.select("class", whole_set)
        more = first.select("class", F.element_at("predicates", 1).alias("added"), "subject", F.col("value").alias("other"))
        both = shared.join(larger, _SET).join(more, ["class", "added", "subject"])
        shared = work.store(_shared(both.select("class", whole_set, _hashed("value", "other").alias("value"), "subject").distinct()))

    held = keys.join(layouts, "class").filter(F.size(F.array_except("predicates", "layout")) == 0)
    return held.groupBy(*_SET).agg(F.sum("n").alias("instances"))
