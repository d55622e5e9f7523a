"""Predicate profiles, vocabularies and dataset measures.

Input is any DataFrame with string columns ``subject``, ``predicate`` and
``object`` (``context`` is ignored unless stated). Repeated statements are
kept and counted, as a dump's statistics count them.

Distinct counts are Spark's distinct aggregates: partial aggregation on the
map side, then a shuffle keyed on (group, value), so a hot predicate such as
rdf:type is spread over all partitions rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rdfscope.functions import terms
from rdfscope.functions.terms import COMPAT, STANDARD, check_mode
from rdfscope.operators import filters
from rdfscope.operators.combine import one_row
from rdfscope.operators.numbering import ranged_layout

PROFILE_COLUMNS = ["predicate", "subjects", "objects", "triples", "blank_nodes", "literals", "uris"]
DATASET_COLUMNS = [
    "avg_in", "avg_out", "triples", "blank_nodes", "literals", "uris",
    "entities", "subjects", "objects", "classes",
]


def triples_of(df: DataFrame) -> DataFrame:
    """Keep ``subject, predicate, object``, dropping the graph term if any."""
    return df.select("subject", "predicate", "object")


def object_kind_counts(mode: str = COMPAT) -> list:
    """Aggregates ``blank_nodes, literals, uris``; they add up to the statement count."""
    o = F.col("object")
    blank = terms.is_blank(o)
    uri = terms.is_uri_object(o, mode)
    return [
        F.count_if(blank).alias("blank_nodes"),
        F.count_if(~blank & ~uri).alias("literals"),
        F.count_if(uri).alias("uris"),
    ]


# --------------------------------------------------------------------------
# Subject runs that differ only in letter case
# --------------------------------------------------------------------------


def case_run_merges(pairs: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``predicate, merges``: adjacent pairs of a predicate's sorted subjects equal ignoring case.

    ``pairs`` holds distinct ``predicate, subject``. Sorting a predicate's
    subjects by their UTF-8 bytes and counting runs of case-insensitively
    equal neighbours gives ``distinct subjects - merges``.

    The pairs are laid out once, range-partitioned on (predicate, subject),
    which splits a hot predicate over many partitions. Each row is compared
    with the one before it in its partition; a partition's first row is
    compared with the last of the partition before, from a table of one row
    per partition.
    """
    folded = pairs.select("predicate", "subject", terms.fold_case("subject").alias("_folded"))
    layout = ranged_layout(folded, ["predicate", "subject"], num_partitions)
    term = F.struct("predicate", "_folded")
    inside = layout.select("predicate", term.alias("_term"), F.lag(term).over(Window.partitionBy("_pid").orderBy("_local")).alias("_before"))
    ends = layout.groupBy("_pid").agg(F.min_by(term, "_local").alias("_term"), F.max_by(term, "_local").alias("_last"))
    across = ends.select(F.col("_term.predicate").alias("predicate"), "_term", F.lag("_last").over(Window.orderBy("_pid")).alias("_before"))
    merged = inside.unionByName(across).filter(F.col("_term") == F.col("_before"))
    return merged.groupBy("predicate").agg(F.count(F.lit(1)).alias("merges"))


# --------------------------------------------------------------------------
# Predicate profile
# --------------------------------------------------------------------------


def predicate_stats(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Profile each predicate: subjects, objects, triples, blank_nodes, literals, uris.

    ``objects`` counts exact distinct objects and ``triples`` all statements.
    The three kind counts add up to ``triples``.

    - ``compat``: ``subjects`` counts runs of case-insensitively equal
      subjects in byte order (``<A>, <a>`` give 1, ``<A>, <B>, <a>`` give 3);
      only ``<http:`` objects are ``uris``, other IRIs count as literals.
    - ``standard``: exact distinct subjects; any ``<...>`` object is a uri.
    """
    check_mode(mode)
    t = triples_of(triples)
    base = t.groupBy("predicate").agg(
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("object").alias("objects"),
        F.count(F.lit(1)).alias("triples"),
        *object_kind_counts(mode),
    )
    if mode == STANDARD:
        return base.select(*PROFILE_COLUMNS)
    merges = case_run_merges(t.select("predicate", "subject").distinct())
    joined = base.join(merges, "predicate", "left")
    subjects = (F.col("subjects") - F.coalesce(F.col("merges"), F.lit(0))).alias("subjects")
    return joined.select("predicate", subjects, *PROFILE_COLUMNS[2:])


def subject_case_runs_report(triples: DataFrame) -> DataFrame:
    """Per predicate, the subject counts of both modes: ``subjects_compat`` and ``subjects_exact``."""
    pairs = triples.select("predicate", "subject").distinct()
    exact = pairs.groupBy("predicate").agg(F.count(F.lit(1)).alias("subjects_exact"))
    compat = F.col("subjects_exact") - F.coalesce("merges", F.lit(0))
    return exact.join(case_run_merges(pairs), "predicate", "left").select("predicate", compat.alias("subjects_compat"), "subjects_exact")


def distinct_subjects(triples: DataFrame) -> DataFrame:
    """Every distinct subject once, exact strings."""
    return triples.select("subject").distinct()


def distinct_objects(triples: DataFrame) -> DataFrame:
    """Every distinct object term once, literals and blank nodes included."""
    return triples.select("object").distinct()


def distinct_classes(triples: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Distinct objects of the rdf:type statements: ``class``."""
    return filters.type_statements(triples, mode).select(F.col("object").alias("class")).distinct()


def profile_rollup(profile: DataFrame) -> DataFrame:
    """One row: the six measures of the dataset row that roll up the predicate profile."""
    nan = F.lit(float("nan"))
    return profile.agg(
        F.coalesce(F.avg("objects"), nan).alias("avg_in"),
        F.coalesce(F.avg("subjects"), nan).alias("avg_out"),
        F.coalesce(F.sum("triples"), F.lit(0)).cast("long").alias("triples"),
        F.coalesce(F.sum("blank_nodes"), F.lit(0)).cast("long").alias("blank_nodes"),
        F.coalesce(F.sum("literals"), F.lit(0)).cast("long").alias("literals"),
        F.coalesce(F.sum("uris"), F.lit(0)).cast("long").alias("uris"),
    )


def entity_count(triples: DataFrame, profile: DataFrame, mode: str = COMPAT) -> DataFrame:
    """One row ``entities``: type statements of the greatest case-insensitive rdf:type
    spelling (compat), or distinct subjects with an exact rdf:type statement (standard)."""
    if check_mode(mode) == COMPAT:
        return profile.filter(terms.is_type_ignore_case("predicate")).agg(
            F.coalesce(F.max_by("triples", "predicate"), F.lit(0)).cast("long").alias("entities")
        )
    return triples.filter(terms.is_type_exact("predicate")).agg(
        F.count_distinct("subject").cast("long").alias("entities")
    )


def dataset_stats(triples: DataFrame, mode: str = COMPAT, profile: DataFrame | None = None) -> DataFrame:
    """Ten dataset measures in one row, also on empty input.

    avg_in and avg_out are the means of the profile's ``objects`` and
    ``subjects`` over predicates (NaN without predicates); triples and the
    kind counts are sums of the profile. ``entities`` is the statement count
    of the predicate equal to rdf:type ignoring case (the greatest spelling
    when several match) in compat mode, and the number of distinct subjects
    with an exact rdf:type statement in standard mode. subjects, objects and
    classes are the sizes of the three vocabularies.
    """
    check_mode(mode)
    t = triples_of(triples)
    if profile is None:
        profile = predicate_stats(t, mode)
    type_object = F.when(terms.filter_type(mode)("predicate"), F.col("object"))
    vocab = t.agg(
        F.count_distinct("subject").cast("long").alias("subjects"),
        F.count_distinct("object").cast("long").alias("objects"),
        F.count_distinct(type_object).cast("long").alias("classes"),
    )
    return one_row(profile_rollup(profile), entity_count(t, profile, mode), vocab).select(*DATASET_COLUMNS)


def stat_report_lines(stats: DataFrame) -> DataFrame:
    """The ten ``NAME :VALUE`` report lines of a dataset-measures row, in report order.

    Doubles print in Java style (``2.4``, ``1.0E7``, ``NaN``).
    """
    labels = [
        ("AvgIn", "avg_in"), ("AvgOut", "avg_out"), ("ntriples", "triples"),
        ("blanknode", "blank_nodes"), ("literal", "literals"), ("uri", "uris"),
        ("entity", "entities"), ("subject", "subjects"), ("object", "objects"), ("class", "classes"),
    ]
    entries = [
        F.struct(F.lit(i).alias("line_no"), F.concat(F.lit(f"{label} :"), F.col(c).cast("string")).alias("text"))
        for i, (label, c) in enumerate(labels)
    ]
    return stats.select(F.inline(F.array(*entries)))


# --------------------------------------------------------------------------
# Graph-aware and per-file profiles
# --------------------------------------------------------------------------


def graph_predicate_stats(quads: DataFrame) -> DataFrame:
    """Per (context, predicate) profile; a null context is the default graph.

    subjects and objects are exact distinct counts; uris are objects
    starting '<', blank_nodes '_:', literals the rest.
    """
    return quads.groupBy("context", "predicate").agg(
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("object").alias("objects"),
        F.count(F.lit(1)).alias("triples"),
        *object_kind_counts(STANDARD),
    )


def graph_dataset_stats(quads: DataFrame, profile: DataFrame) -> DataFrame:
    """``context`` and the ten dataset measures of each graph in standard mode, from that graph's statements alone.

    ``profile`` is the graphs' :func:`graph_predicate_stats`.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in PROFILE_COLUMNS[3:]]
    means = [F.avg("objects").alias("avg_in"), F.avg("subjects").alias("avg_out")]
    is_type = terms.is_type_exact("predicate")
    distinct = quads.groupBy(F.col("context").alias("_graph")).agg(
        F.count_distinct(F.when(is_type, F.col("subject"))).alias("entities"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("object").alias("objects"),
        F.count_distinct(F.when(is_type, F.col("object"))).alias("classes"),
    )
    joined = profile.groupBy("context").agg(*means, *sums).join(distinct, F.col("context").eqNullSafe(F.col("_graph")))
    return joined.select("context", *DATASET_COLUMNS)


def graph_sizes(quads: DataFrame) -> DataFrame:
    """Per context: statements, distinct statements and distinct terms by position."""
    statement = F.struct("subject", "predicate", "object")
    return quads.groupBy("context").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct(statement).alias("distinct_statements"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("predicate").alias("predicates"),
        F.count_distinct("object").alias("objects"),
    )


def predicate_object_kinds_by_file(statements: DataFrame) -> DataFrame:
    """Per (file, predicate): statements and their counts by object kind."""
    o = F.col("object")
    return statements.groupBy("file", "predicate").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_if(terms.is_blank(o)).alias("blank_nodes"),
        F.count_if(terms.is_literal(o)).alias("literals"),
        F.count_if(terms.is_iri(o)).alias("uris"),
    )


def literal_language_counts(triples: DataFrame) -> DataFrame:
    """Per (predicate, language tag): literal objects and distinct literals.

    Tags compare ignoring case and are reported in lower case; typed and
    plain literals have a null tag.
    """
    lits = triples.filter(terms.is_literal("object")).select(
        "predicate", "object", terms.literal_tag("object").alias("tag")
    )
    return lits.groupBy("predicate", "tag").agg(
        F.count(F.lit(1)).alias("literals"),
        F.count_distinct("object").alias("distinct_literals"),
    )


def non_http_iri_objects(triples: DataFrame) -> DataFrame:
    """Per predicate: statements and distinct objects that are IRIs but not http IRIs."""
    o = F.col("object")
    return (
        triples.filter(terms.is_iri(o) & ~terms.is_http_iri(o))
        .groupBy("predicate")
        .agg(F.count(F.lit(1)).alias("statements"), F.count_distinct("object").alias("objects"))
    )


def type_predicate_variants(triples: DataFrame) -> DataFrame:
    """Every predicate that some rdf:type test accepts, with the tests it passes."""
    per_predicate = triples.groupBy("predicate").agg(F.count(F.lit(1)).alias("statements"))
    p = F.col("predicate")
    tested = per_predicate.select(
        "predicate",
        terms.is_type_regex(p).alias("regex_match"),
        terms.is_type_ignore_case(p).alias("ignore_case_match"),
        terms.is_type_exact(p).alias("exact_match"),
        "statements",
    )
    return tested.filter(F.col("regex_match") | F.col("ignore_case_match") | F.col("exact_match"))


def class_instance_counts(triples: DataFrame) -> DataFrame:
    """Per class (type test ignoring case): type statements and distinct instances."""
    typed = triples.filter(terms.is_type_ignore_case("predicate"))
    return typed.groupBy(F.col("object").alias("class")).agg(
        F.count(F.lit(1)).alias("type_statements"),
        F.count_distinct("subject").alias("instances"),
    )


def duplicate_statements(triples: DataFrame) -> DataFrame:
    """Statements occurring at least twice, with their number of occurrences."""
    counted = triples_of(triples).groupBy("subject", "predicate", "object").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counted.filter(F.col("occurrences") > 1)


def case_colliding_subjects(triples: DataFrame) -> DataFrame:
    """Subjects spelled in several letter cases: folded form, spellings, statements."""
    per_subject = triples.groupBy("subject").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_subject.groupBy(terms.fold_case("subject").alias("folded")).agg(
        F.sort_array(F.collect_list("subject")).alias("spellings"),
        F.sum("_n").alias("statements"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.filter(F.col("_spellings") > 1).select("folded", "spellings", "statements")


def untyped_subjects(triples: DataFrame) -> DataFrame:
    """Subjects without an rdf:type statement (ignoring case): statements, predicates."""
    is_type = terms.is_type_ignore_case("predicate")
    grouped = triples.groupBy("subject").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct("predicate").alias("predicates"),
        F.count_if(is_type).alias("_types"),
    )
    return grouped.filter(F.col("_types") == 0).select("subject", "statements", "predicates")


def multi_typed_subjects(triples: DataFrame) -> DataFrame:
    """Subjects with two or more distinct types: sorted types and their number."""
    typed = triples.filter(terms.is_type_ignore_case("predicate")).select("subject", "object").distinct()
    grouped = typed.groupBy("subject").agg(
        F.sort_array(F.collect_list("object")).alias("types"),
        F.count(F.lit(1)).alias("type_count"),
    )
    return grouped.filter(F.col("type_count") >= 2)


def self_loops(triples: DataFrame) -> DataFrame:
    """Subjects with a statement whose object is the subject itself."""
    loops = triples.filter(F.col("object") == F.col("subject"))
    return loops.groupBy("subject").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sort_array(F.collect_set("predicate")).alias("predicates"),
    )


def objects_never_subjects(triples: DataFrame, kind: str = "iri") -> DataFrame:
    """IRI (``kind='iri'``) or blank-node (``kind='blank'``) objects that are never a subject.

    ``in_statements`` counts statements pointing at the object and
    ``in_subjects`` their distinct subjects.
    """
    test = terms.is_iri if kind == "iri" else terms.is_blank
    incoming = triples.filter(test("object")).groupBy("object").agg(
        F.count(F.lit(1)).alias("in_statements"),
        F.count_distinct("subject").alias("in_subjects"),
    )
    subjects = triples.select(F.col("subject").alias("object")).filter(test("object"))
    return incoming.join(subjects, "object", "left_anti")


def _estimate(c, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_predicate_distincts(triples: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per predicate: HLL sketch estimates of distinct subjects and objects, exact triples.

    One pass with fixed-size mergeable sketches (``2**lg_k`` registers) per
    predicate and no shuffle of distinct values; the sketches are merged
    map-side like any partial aggregate. At low cardinality a sketch keeps
    its coupons as a list, so small counts come out exact. ``lg_k=12`` gives
    about 1.6% relative standard error.
    """
    return triples.groupBy("predicate").agg(
        _estimate("subject", lg_k).alias("subjects_est"),
        _estimate("object", lg_k).alias("objects_est"),
        F.count(F.lit(1)).alias("triples"),
    )


def approx_vocabulary_sizes(triples: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row: estimated subject, object and class vocabulary sizes, exact triples.

    Classes are objects of exact rdf:type statements. ``lg_k=14`` gives
    about 0.8% relative standard error.
    """
    type_object = F.when(terms.is_type_exact("predicate"), F.col("object"))
    return triples.agg(
        _estimate("subject", lg_k).alias("subjects_est"),
        _estimate("object", lg_k).alias("objects_est"),
        F.coalesce(_estimate(type_object, lg_k), F.lit(0)).cast("long").alias("classes_est"),
        F.count(F.lit(1)).alias("triples"),
    )
