"""How structured a dataset is: subject profiles, type coverage and coherence.

The metric follows Duan, Kementsietsidis, Srinivas and Udrea, "Apples and
Oranges: A Comparison of RDF Benchmarks and Real RDF Datasets" (SIGMOD 2011).
For a type T with instances I(T) (distinct subjects typed T), properties
P(T) (distinct non-type predicates used by those instances) and occurrences
OC(T) (distinct (instance, property) pairs):

    coverage(T) = OC / (P * I)        (0.0 when OC is 0)
    weight(T)   = P + I
    coherence   = sum(weight * coverage) / sum(weight)     (0.0 without types)

The plan groups the statements by subject once (subject profiles: the set of
its types and the set of its other predicates), then expands each profile
into (type, predicate) rows and aggregates by type with map-side partial
aggregation, so a type holding a third of all instances is combined on
every executor before its single reducer sees it. No join is needed.

Repeated statements do not change any value. ``mode='compat'`` uses the
case-insensitive type test, ``mode='standard'`` the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.functions.terms import COMPAT, check_mode


def subject_profiles(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Per distinct subject: sorted distinct ``types`` and sorted distinct other ``predicates``."""
    is_type = terms.structure_type(check_mode(mode))("predicate")
    return triples.groupBy("subject").agg(
        F.sort_array(F.collect_set(F.when(is_type, F.col("object")))).alias("types"),
        F.sort_array(F.collect_set(F.when(~is_type, F.col("predicate")))).alias("predicates"),
    )


def type_predicate_incidence(profiles: DataFrame) -> DataFrame:
    """Per typed subject, each of its types paired with each of its non-type predicates.

    A subject with types but no other predicate gives one row per type with
    a null predicate; untyped subjects give nothing. No row repeats.
    """
    typed = profiles.filter(F.size("types") > 0)
    per_type = typed.select("subject", F.explode("types").alias("type"), "predicates")
    return per_type.select("subject", "type", F.explode_outer("predicates").alias("predicate"))


def type_coverage(triples: DataFrame, mode: str = COMPAT, profiles: DataFrame | None = None) -> DataFrame:
    """Per type: ``coverage``, ``weight`` and ``incidence_rows``.

    ``incidence_rows`` counts the incidence rows of the type's instances:
    for each instance the larger of 1 and its number of non-type predicates.
    """
    if profiles is None:
        profiles = subject_profiles(triples, mode)
    typed = profiles.filter(F.size("types") > 0)
    per_instance = typed.select(F.explode("types").alias("type"), "predicates")
    # An instance without properties gives one row with a null place and predicate.
    rows = per_instance.select("type", F.posexplode_outer("predicates").alias("place", "predicate"))
    measures = rows.groupBy("type").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("_i"),
        F.count("predicate").alias("_oc"),
        F.count(F.lit(1)).alias("incidence_rows"),
        F.count_distinct("predicate").alias("_p"),
    )
    coverage = F.when(F.col("_oc") == 0, F.lit(0.0)).otherwise(
        F.col("_oc").cast("double") / (F.col("_p") * F.col("_i")).cast("double")
    )
    return measures.select(
        "type",
        coverage.alias("coverage"),
        (F.col("_p") + F.col("_i")).alias("weight"),
        F.col("incidence_rows").cast("long").alias("incidence_rows"),
    )


def coherence(coverage: DataFrame) -> DataFrame:
    """One row: the weight-weighted mean of the type coverages, 0.0 without types."""
    total = F.sum(F.col("weight") * F.col("coverage"))
    weights = F.sum(F.col("weight").cast("double"))
    return coverage.agg(F.coalesce(F.try_divide(total, weights), F.lit(0.0)).alias("coherence"))


def type_property_support(triples: DataFrame, mode: str = COMPAT, profiles: DataFrame | None = None) -> DataFrame:
    """Per (type, property used by its instances): instances, with_predicate, support."""
    if profiles is None:
        profiles = subject_profiles(triples, mode)
    typed = profiles.filter(F.size("types") > 0)
    per_instance = typed.select(F.explode("types").alias("type"), "predicates")
    instances = per_instance.groupBy("type").agg(F.count(F.lit(1)).alias("instances"))
    pairs = per_instance.select("type", F.explode("predicates").alias("predicate"))
    having = pairs.groupBy("type", "predicate").agg(F.count(F.lit(1)).alias("with_predicate"))
    joined = having.join(instances, "type")
    return joined.select(
        "type", "predicate", "instances", "with_predicate",
        (F.col("with_predicate").cast("double") / F.col("instances").cast("double")).alias("support"),
    )


def characteristic_sets(triples: DataFrame) -> DataFrame:
    """Record layouts: each exact set of predicates that subjects use, with its subjects and uses.

    ``predicates`` is ascending, ``subjects`` counts the subjects with exactly
    this set, and ``occurrences`` gives for each predicate, in the same order,
    their distinct (subject, object) pairs. Repeated statements count once.
    """
    uses = triples.select("subject", "predicate", "object").distinct().groupBy("subject", "predicate").agg(F.count(F.lit(1)).alias("n"))
    records = uses.groupBy("subject").agg(F.sort_array(F.collect_list(F.struct("predicate", "n"))).alias("uses"))
    rows = records.select(F.col("uses.predicate").alias("predicates"), F.inline("uses"))
    # Every subject of a set has one row for each of its predicates.
    sums = rows.groupBy("predicates", "predicate").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("subjects"))
    sets = sums.groupBy("predicates").agg(F.max("subjects").alias("subjects"), F.sort_array(F.collect_list(F.struct("predicate", "n"))).alias("uses"))
    return sets.select("predicates", "subjects", F.col("uses.n").alias("occurrences"))


def ontology_class_usage(vocabulary: DataFrame, triples: DataFrame) -> DataFrame:
    """For every class the vocabulary declares (``a owl:Class``): instances and type statements.

    Dump statements count when their predicate is exactly rdf:type and their
    object is the class; declared classes without instances get zeros.
    """
    declared = (
        vocabulary.filter(terms.is_type_exact("predicate") & (F.col("object") == F.lit(terms.OWL_CLASS)))
        .select(F.col("subject").alias("class")).distinct()
    )
    used = triples.filter(terms.is_type_exact("predicate")).groupBy(F.col("object").alias("class")).agg(
        F.count_distinct("subject").alias("instances"),
        F.count(F.lit(1)).alias("type_statements"),
    )
    joined = declared.join(used, "class", "left")
    return joined.select(
        "class",
        F.coalesce(F.col("instances"), F.lit(0)).cast("long").alias("instances"),
        F.coalesce(F.col("type_statements"), F.lit(0)).cast("long").alias("type_statements"),
    )


__all__ = [
    "subject_profiles", "type_predicate_incidence", "type_coverage", "coherence",
    "type_property_support", "characteristic_sets", "ontology_class_usage",
]
