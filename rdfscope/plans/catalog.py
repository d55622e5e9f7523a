"""Named queries over a folder of tables, one function per query.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. The tables are:

- ``nt_lines``, ``nq_lines``: dump lines with ``file``, ``offset``, ``line``
  and ``file_time``;
- ``tsv_lines``, ``ontology_lines``: lines with ``file``, ``offset``, ``line``;
- ``statements``: a dump already split into ``subject``, ``predicate``,
  ``object`` and a nullable ``context``.

Queries over ``statements`` ignore the context unless they say otherwise.
Queries that write files (the ``*_job`` queries, the quarantine and the
round trip) write into a new folder under the session's checkpoint folder
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.functions.terms import COMPAT, STANDARD
from rdfscope.operators import density, filters, graph, keys, patterns, profile, ranking, sorting, structure
from rdfscope.plans import jobs
from rdfscope.session import new_output_dir
from rdfscope.sources import lines as line_sources


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def triples_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``statements`` table with its context dropped."""
    return table(spark, folder, "statements").select("subject", "predicate", "object")


def quads_table(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "statements").select("subject", "predicate", "object", "context")


def loaded_ntriples(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return line_sources.load_ntriples(table(spark, folder, "nt_lines"), keep=keep)


def loaded_nquads(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return line_sources.load_nquads(table(spark, folder, "nq_lines"), keep=keep)


# ---------------------------------------------------------------- loading


def load_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    """N-Triples dump lines loaded into subject, predicate, object."""
    return loaded_ntriples(spark, folder)


def load_nquads(spark: SparkSession, folder: str) -> DataFrame:
    """N-Quads dump lines loaded term by term, with a nullable context."""
    return loaded_nquads(spark, folder)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines the N-Triples load drops, written to a quarantine folder and read back."""
    out = new_output_dir(spark, "quarantine")
    return jobs.quarantine_rejected_lines(table(spark, folder, "nt_lines"), out)


def load_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: lines read, loaded and rejected, with the file time."""
    flagged = line_sources.with_load_flag(table(spark, folder, "nt_lines").select("file", "file_time", "line"))
    per_file = flagged.groupBy("file").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("accepted").alias("loaded"),
    )
    return per_file.select("file", "file_time", "lines", "loaded", (F.col("lines") - F.col("loaded")).alias("rejected"))


def read_tab_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated triple lines split at their first two tabs, no RDF check."""
    return line_sources.split_tab_triples(table(spark, folder, "tsv_lines"), keep=("file", "offset"))


def read_nquads_split(spark: SparkSession, folder: str) -> DataFrame:
    """N-Quads lines split at their first three single spaces, no RDF check."""
    return line_sources.split_nquads(table(spark, folder, "nq_lines"), keep=("file", "offset"))


def tsv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Statements written as tab-separated text to a new folder and read back."""
    return jobs.tsv_export_roundtrip(triples_table(spark, folder), new_output_dir(spark, "tsv"))


# ---------------------------------------------------------------- jobs


def sort_tab_triples_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sort_tab_triples_job(table(spark, folder, "tsv_lines"), new_output_dir(spark, "sorted-triples"))


def sort_nquads_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sort_nquads_job(table(spark, folder, "nq_lines"), new_output_dir(spark, "sorted-quads"))


def sort_nquads_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sort_nquads_standard_job(table(spark, folder, "nq_lines"), new_output_dir(spark, "sorted-quads"))


def remove_type_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.remove_type_statements_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "untyped"))


def statistics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.statistics_report_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "statistics"))


def structure_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.structure_report_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "structure"))


def metis_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.metis_export_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "metis"), COMPAT)


def metis_export_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.metis_export_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "metis"), STANDARD)


def graph_export_nquads(spark: SparkSession, folder: str) -> DataFrame:
    """METIS graph file of an N-Quads dump, graph terms ignored, self-loops dropped."""
    return jobs.write_metis(loaded_nquads(spark, folder), new_output_dir(spark, "metis-quads"), STANDARD)


# ---------------------------------------------------------------- filters and sorts


def drop_literal_objects(spark: SparkSession, folder: str) -> DataFrame:
    return filters.drop_literal_objects(triples_table(spark, folder))


def type_statements(spark: SparkSession, folder: str) -> DataFrame:
    return filters.type_statements(triples_table(spark, folder), COMPAT)


def remove_type_statements(spark: SparkSession, folder: str) -> DataFrame:
    return filters.remove_type_statements(triples_table(spark, folder), COMPAT)


def remove_type_statements_standard(spark: SparkSession, folder: str) -> DataFrame:
    return filters.remove_type_statements(triples_table(spark, folder), STANDARD)


def sort_triples(spark: SparkSession, folder: str) -> DataFrame:
    return sorting.sort_triples(triples_table(spark, folder))


def sort_quads(spark: SparkSession, folder: str) -> DataFrame:
    return sorting.sort_quads(quads_table(spark, folder))


# ---------------------------------------------------------------- profiles


def predicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.predicate_stats(triples_table(spark, folder), COMPAT)


def predicate_stats_standard(spark: SparkSession, folder: str) -> DataFrame:
    return profile.predicate_stats(triples_table(spark, folder), STANDARD)


def distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_subjects(triples_table(spark, folder))


def distinct_objects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_objects(triples_table(spark, folder))


def distinct_classes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_classes(triples_table(spark, folder), COMPAT)


def distinct_classes_standard(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_classes(triples_table(spark, folder), STANDARD)


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_stats(triples_table(spark, folder), COMPAT)


def dataset_stats_standard(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_stats(triples_table(spark, folder), STANDARD)


def graph_predicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.graph_predicate_stats(quads_table(spark, folder))


def graph_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.graph_sizes(loaded_nquads(spark, folder))


def predicate_object_kinds_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return profile.predicate_object_kinds_by_file(loaded_ntriples(spark, folder, keep=("file",)))


def literal_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.literal_language_counts(triples_table(spark, folder))


def non_http_iri_objects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.non_http_iri_objects(triples_table(spark, folder))


def type_predicate_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profile.type_predicate_variants(triples_table(spark, folder))


def class_instance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_instance_counts(triples_table(spark, folder))


def duplicate_statements(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_statements(loaded_ntriples(spark, folder))


def case_colliding_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.case_colliding_subjects(triples_table(spark, folder))


def untyped_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.untyped_subjects(triples_table(spark, folder))


def multi_typed_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.multi_typed_subjects(triples_table(spark, folder))


def self_loops(spark: SparkSession, folder: str) -> DataFrame:
    return profile.self_loops(triples_table(spark, folder))


def dangling_objects(spark: SparkSession, folder: str) -> DataFrame:
    return profile.objects_never_subjects(triples_table(spark, folder), "iri")


def blank_node_links(spark: SparkSession, folder: str) -> DataFrame:
    return profile.objects_never_subjects(triples_table(spark, folder), "blank")


def approx_predicate_distincts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_predicate_distincts(triples_table(spark, folder))


def approx_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_vocabulary_sizes(triples_table(spark, folder))


# ---------------------------------------------------------------- structure


def subject_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return structure.subject_profiles(triples_table(spark, folder), COMPAT)


def type_predicate_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return structure.type_predicate_incidence(structure.subject_profiles(triples_table(spark, folder), COMPAT))


def type_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return structure.type_coverage(triples_table(spark, folder), COMPAT)


def type_coverage_standard(spark: SparkSession, folder: str) -> DataFrame:
    return structure.type_coverage(triples_table(spark, folder), STANDARD)


def coherence(spark: SparkSession, folder: str) -> DataFrame:
    return structure.coherence(structure.type_coverage(triples_table(spark, folder), COMPAT))


def coherence_standard(spark: SparkSession, folder: str) -> DataFrame:
    return structure.coherence(structure.type_coverage(triples_table(spark, folder), STANDARD))


def type_property_support(spark: SparkSession, folder: str) -> DataFrame:
    return structure.type_property_support(triples_table(spark, folder), COMPAT)


def ontology_class_usage(spark: SparkSession, folder: str) -> DataFrame:
    vocabulary = line_sources.load_ntriples(table(spark, folder, "ontology_lines"))
    return structure.ontology_class_usage(vocabulary, loaded_ntriples(spark, folder))


# ---------------------------------------------------------------- graph


def symmetric_links(spark: SparkSession, folder: str) -> DataFrame:
    return graph.symmetric_links(triples_table(spark, folder), COMPAT)


def node_ids(spark: SparkSession, folder: str) -> DataFrame:
    return graph.node_ids(triples_table(spark, folder))


def encoded_links(spark: SparkSession, folder: str) -> DataFrame:
    return graph.encoded_links(triples_table(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency_lists(triples_table(spark, folder), COMPAT)


def adjacency_lists_standard(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency_lists(triples_table(spark, folder), STANDARD)


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_links(triples_table(spark, folder))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_size(triples_table(spark, folder), COMPAT)


def graph_size_standard(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_size(triples_table(spark, folder), STANDARD)


def isolated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.isolated_vertices(triples_table(spark, folder))


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.node_degrees(triples_table(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_distribution(triples_table(spark, folder))


def top_hub_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_hub_vertices(triples_table(spark, folder), 100)


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return graph.approx_degree_quantiles(triples_table(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocal_links(triples_table(spark, folder))


def class_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.class_link_counts(triples_table(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(triples_table(spark, folder))


def graph_partition_kway(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return graph.partition_kway(triples_table(spark, folder), k)


def resource_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.pagerank(triples_table(spark, folder))


def link_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return density.link_clustering(triples_table(spark, folder))


def link_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return density.link_core_numbers(triples_table(spark, folder))


def link_reach(spark: SparkSession, folder: str) -> DataFrame:
    return density.link_reach(triples_table(spark, folder))


def partition_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dump in eight parts along its link graph, each written to its own folder."""
    return jobs.partition_dump_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "parts"))


def class_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dump as one table per class, with what each column holds."""
    return jobs.class_tables_job(table(spark, folder, "nt_lines"), new_output_dir(spark, "class-tables"))


# ---------------------------------------------------------------- several dumps, or a dump and its vocabulary


def merge_dumps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The N-Triples, N-Quads and tab-separated dumps as one dump without repeats."""
    dumps = (table(spark, folder, name) for name in ("nt_lines", "nq_lines", "tsv_lines"))
    return jobs.merge_dumps_job(*dumps, new_output_dir(spark, "merged"))


def infer_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Types that the dump states or that follow from its vocabulary."""
    return jobs.infer_types_job(*_dump_and_vocabulary(spark, folder), new_output_dir(spark, "inferred-types"))


def vocabulary_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statements of the dump that break its vocabulary."""
    return jobs.vocabulary_check_job(*_dump_and_vocabulary(spark, folder), new_output_dir(spark, "vocabulary-check"))


def predicate_stats_by_graph_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics report of an N-Quads dump, graph by graph."""
    return jobs.graph_statistics_job(table(spark, folder, "nq_lines"), new_output_dir(spark, "graph-statistics"))


def _dump_and_vocabulary(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "nt_lines"), table(spark, folder, "ontology_lines")


# ---------------------------------------------------------------- structure across statements

SHARED_WITH_A_FRIEND = [
    ("?person", "<http://vocab.example.net/ont/knows>", "?friend"),
    ("?person", "?relation", "?shared"),
    ("?friend", "?relation", "?shared"),
    ("?friend", "<http://vocab.example.net/ont/name>", "?name"),
]


def graph_pattern_matches(spark: SparkSession, folder: str) -> DataFrame:
    """What people have in common with those they know, whose names are given."""
    matches = patterns.pattern_matches(triples_table(spark, folder), SHARED_WITH_A_FRIEND)
    return matches.select("person", "friend", "relation", "shared", "name")


def property_value_inclusions(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.value_inclusions(triples_table(spark, folder))


def class_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keys.class_keys(triples_table(spark, folder))


def structural_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's subjects in groups of the same structure, with the graph of the groups written beside."""
    return jobs.structural_summary_job(triples_table(spark, folder), new_output_dir(spark, "structural-summary"))


# ---------------------------------------------------------------- two versions of a dump


def merge_same_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The later release with each resource under one name."""
    return jobs.merge_same_resources_job(table(spark, folder, "next_statements"), new_output_dir(spark, "same-resources"))


def match_blank_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The later release's blank nodes with those of the first that are described alike."""
    versions = (table(spark, folder, name) for name in ("statements", "next_statements"))
    return jobs.match_blank_nodes_job(*versions, new_output_dir(spark, "blank-nodes"))


def characteristic_sets(spark: SparkSession, folder: str) -> DataFrame:
    return structure.characteristic_sets(triples_table(spark, folder))


def subject_case_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far ignoring letter case changes each predicate's subject count in the later release."""
    return profile.subject_case_runs_report(table(spark, folder, "next_statements"))


def dump_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the later release of the dump adds to and removes from the first."""
    versions = (table(spark, folder, name) for name in ("statements", "next_statements"))
    return jobs.dump_diff_job(*versions, new_output_dir(spark, "dump-diff"))


def vertex_id_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex ids that both releases of the dump share."""
    versions = (table(spark, folder, name) for name in ("statements", "next_statements"))
    return jobs.vertex_id_dictionary_job(*versions, new_output_dir(spark, "vertex-dictionary"))
