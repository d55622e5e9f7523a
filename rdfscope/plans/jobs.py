"""Batch jobs over whole dumps: each reads lines, computes, and writes its outputs.

Every job takes a line table (``line`` plus optional ``file``/``offset``
columns, as :func:`rdfscope.sources.lines.read_lines` returns or as stored
in Parquet) and an output folder that must not exist yet. Jobs return a
DataFrame describing what they wrote; where the result is small or must not
be computed twice it is materialized in the reliable checkpoint folder
first, and the files are written from that copy.

Sorted outputs are range-partitioned and sorted within partitions, so their
part files concatenate in name order to the full sorted dump. The METIS
graph file is the exception: the format is one file, so after a distributed
sort its lines pass through a single writer task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfscope.functions.terms import COMPAT, OWL_SAME_AS, RDF_TYPE, STANDARD, check_mode, is_blank, is_iri, is_literal, is_type_exact
from rdfscope.operators import alike, filters, graph, profile, sorting, structure, tables, vocabulary
from rdfscope.operators.combine import one_row
from rdfscope.operators.components import component_labels
from rdfscope.operators.numbering import with_positions
from rdfscope.session import Workspace, materialize
from rdfscope.sources import lines as line_sources
from rdfscope.sources.tsv import count_written, read_tab_triples, tsv_text, write_lines, write_tsv


def _write_sorted(positioned: DataFrame, path: str, columns: list[str]) -> None:
    tsv_text(positioned.sortWithinPartitions("position"), columns).write.mode("errorifexists").text(path)


def _parsed_once(statements: DataFrame) -> DataFrame:
    """Store parsed lines before a sort, which reads its input once for the range bounds and once for the rows."""
    return Workspace(statements.sparkSession, "parsed").store(statements)


def sort_tab_triples_job(lines: DataFrame, output: str) -> DataFrame:
    """Split tab-separated lines, order by subject then predicate, write tab-separated text.

    No RDF check; a line with fewer than two tabs fails the job before
    anything is written. Returns ``position, subject, predicate, object`` in
    written order.
    """
    triples = _parsed_once(line_sources.split_tab_triples(lines))
    ordered = sorting.sort_triples(triples)
    _write_sorted(ordered, output, ["subject", "predicate", "object"])
    return ordered


def sort_nquads_job(lines: DataFrame, output: str) -> DataFrame:
    """Split N-Quads lines at single spaces, order by subject, predicate, object, write TSV.

    Fails before writing on a line with fewer than three spaces. Returns
    ``position, subject, predicate, object, context`` in written order.
    """
    quads = _parsed_once(line_sources.split_nquads(lines))
    ordered = sorting.sort_quads(quads)
    _write_sorted(ordered, output, ["subject", "predicate", "object", "context"])
    return ordered


def sort_nquads_standard_job(lines: DataFrame, output: str) -> DataFrame:
    """Load N-Quads term by term, order by subject, predicate, object, write TSV.

    Rejected lines are left out; a null context is written as an empty field.
    """
    quads = _parsed_once(line_sources.load_nquads(lines))
    ordered = sorting.sort_quads(quads)
    _write_sorted(ordered, output, ["subject", "predicate", "object", "context"])
    return ordered


def remove_type_statements_job(lines: DataFrame, output: str, mode: str = COMPAT) -> DataFrame:
    """Load an N-Triples dump and write it without its rdf:type statements as TSV.

    A map-only job: load, filter and write in one pass with no shuffle.
    Returns the written statements read back.
    """
    triples = line_sources.load_ntriples(lines)
    kept = filters.remove_type_statements(triples, mode)
    write_tsv(kept, output, ["subject", "predicate", "object"])
    return read_tab_triples(lines.sparkSession, output)


def quarantine_rejected_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the lines the N-Triples load rejects, with file and offset, as Parquet.

    Returns the quarantine read back.
    """
    rejected = line_sources.rejected_lines(lines)
    rejected.write.mode("errorifexists").parquet(output)
    return lines.sparkSession.read.parquet(output)


def statistics_report_job(lines: DataFrame, output: str, mode: str = COMPAT) -> DataFrame:
    """Profile a dump and write the statistics report.

    Writes ``prop/`` (the predicate profile), ``sub/``, ``obj/`` and
    ``class/`` (the three vocabularies) and ``stat`` (ten ``NAME :VALUE``
    lines). The dump is loaded and parsed once and kept for all outputs.
    Returns the one-row dataset measures.
    """
    check_mode(mode)
    spark = lines.sparkSession
    triples = line_sources.load_ntriples(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prop = materialize(profile.predicate_stats(triples, mode))
        write_tsv(prop, f"{output}/prop", profile.PROFILE_COLUMNS)
        entities = materialize(profile.entity_count(triples, prop, mode))
        vocabularies = {
            "sub": (profile.distinct_subjects(triples), "subject", "subjects"),
            "obj": (profile.distinct_objects(triples), "object", "objects"),
            "class": (profile.distinct_classes(triples, mode), "class", "classes"),
        }
        for folder, (values, column, _) in vocabularies.items():
            write_tsv(values, f"{output}/{folder}", [column])
    finally:
        triples.unpersist()
    sizes = [
        count_written(spark, f"{output}/{folder}", measure)
        for folder, (_, _, measure) in vocabularies.items()
    ]
    stats = materialize(one_row(profile.profile_rollup(prop), entities, *sizes).select(*profile.DATASET_COLUMNS))
    report = profile.stat_report_lines(stats).coalesce(1).sortWithinPartitions("line_no")
    write_lines(report, f"{output}/stat")
    return stats


def structure_report_job(lines: DataFrame, output: str, mode: str = COMPAT) -> DataFrame:
    """Write per-type coverage and weight as TSV (``structure/``) and the coherence number (``coherence``).

    Returns ``type, coverage, weight``. Doubles print in Java style.
    """
    triples = line_sources.load_ntriples(lines)
    coverage = materialize(structure.type_coverage(triples, mode))
    write_tsv(coverage, f"{output}/structure", ["type", "coverage", "weight"])
    value = structure.coherence(coverage).select(F.col("coherence").cast("string").alias("text"))
    write_lines(value.coalesce(1), f"{output}/coherence")
    return coverage.select("type", "coverage", "weight")


def metis_export_job(lines: DataFrame, output: str, mode: str = COMPAT) -> DataFrame:
    """Turn an N-Triples dump's link graph into a METIS graph file (see :func:`write_metis`)."""
    return write_metis(line_sources.load_ntriples(lines), output, mode)


def write_metis(triples: DataFrame, output: str, mode: str = COMPAT) -> DataFrame:
    """Write the METIS export of a set of triples.

    Writes ``adjacency/`` (neighbour lines, in id order across part files),
    in compat mode ``links/`` (the distinct directed links that the header
    counts) and ``graph`` (one file: header ``"V E"`` then one line per
    vertex in id order). Returns ``line_no, text`` of the graph file.
    """
    check_mode(mode)
    spark = triples.sparkSession
    triples = triples.select("subject", "predicate", "object").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ids = graph.node_ids(triples)
        edges = None
        if mode == COMPAT:
            # The header counts the distinct links, which are written anyway.
            write_tsv(graph.distinct_links(triples), f"{output}/links", ["subject", "object"])
            edges = count_written(spark, f"{output}/links", "edges")
        lines_out = graph.metis_lines(triples, mode, ids, edges)
        # Kept range-partitioned and sorted by line number: both writes below
        # read the checkpoint in order, with no further shuffle.
        graph_lines = materialize(lines_out.repartitionByRange("line_no").sortWithinPartitions("line_no"))
    finally:
        triples.unpersist()
    write_lines(graph_lines.filter(F.col("line_no") > 0), f"{output}/adjacency")
    write_lines(graph_lines.coalesce(1), f"{output}/graph")
    return graph_lines


def dump_diff_job(older: DataFrame, newer: DataFrame, output: str) -> DataFrame:
    """Write what a newer version of a quad dump adds and removes as N-Quads text: ``added/`` and ``removed/``.

    Statements compare by subject, predicate, object and context, two null
    contexts (the default graph) being equal; repeats count once. Returns the
    changed statements with ``change``, 'added' or 'removed'.
    """
    quad = ["subject", "predicate", "object", "context"]
    both = older.select(*quad, F.lit(False).alias("new")).unionByName(newer.select(*quad, F.lit(True).alias("new")))
    found = both.groupBy(*quad).agg(F.bool_and("new").alias("added"), F.bool_or("new").alias("in_newer"))
    changed = found.filter(F.col("added") | ~F.col("in_newer"))
    changes = materialize(changed.select(*quad, F.when(F.col("added"), "added").otherwise("removed").alias("change")))
    for change in ("added", "removed"):
        text = F.concat_ws(" ", *quad, F.lit("."))
        write_lines(changes.filter(F.col("change") == change).select(text.alias("text")), f"{output}/{change}")
    return changes


def _renamed(quads: DataFrame, names: DataFrame) -> DataFrame:
    """``quads`` with every subject and object that is a ``node`` of ``names`` under its ``name``."""
    for end in ("subject", "object"):
        quads = quads.join(names.select(F.col("node").alias(end), "name"), end, "left").withColumn(end, F.coalesce("name", end)).drop("name")
    return quads.select("subject", "predicate", "object", "context")


def merge_same_resources_job(quads: DataFrame, output: str) -> DataFrame:
    """Give every resource that a dump declares to be the same as others the smallest of their names.

    ``owl:sameAs`` holds in both directions, over any number of steps and
    across contexts; with a literal object it is a statement like any other.
    Writes ``node`` and ``name``, each replaced name and what replaces it, as
    Parquet. Returns the other statements under the new names, each once.
    """
    declares = (F.col("predicate") == OWL_SAME_AS) & ~is_literal("object")
    found = component_labels(quads.filter(declares).select("subject", "object"))
    found.filter("node <> component").withColumnRenamed("component", "name").write.mode("errorifexists").parquet(output)
    names = quads.sparkSession.read.parquet(output)
    return _renamed(quads.filter(~declares), names).distinct()


def match_blank_nodes_job(older: DataFrame, newer: DataFrame, output: str) -> DataFrame:
    """Write the newer release as N-Quads text with its blank nodes under the labels of the older one.

    Blank nodes without a match get a label that the older release lacks.
    Returns the matches, see :func:`rdfscope.operators.alike.matched_blank_nodes`.
    """
    matches = Workspace(newer.sparkSession, "blank-nodes").store(alike.matched_blank_nodes(older, newer))
    # No older label begins with so many r's.
    labels = older.select(F.explode(F.array("subject", "object")).alias("label")).filter(is_blank("label"))
    run = labels.agg(F.max(F.length(F.regexp_extract("label", "^_:(r*)", 1)))).first()[0] or 0
    own = F.concat(F.lit("_:" + "r" * (run + 1) + "-"), F.substr("node", F.lit(3)))
    renamed = _renamed(newer, matches.select("node", F.coalesce("old_node", own).alias("name")))
    write_lines(renamed.select(F.concat_ws(" ", "subject", "predicate", "object", "context", F.lit(".")).alias("text")), output)
    return matches


def structural_summary_job(triples: DataFrame, output: str) -> DataFrame:
    """Write the graph of a dump's groups of alike subjects as Parquet and return the subjects with their group.

    See :func:`rdfscope.operators.alike.alike_subjects`.
    """
    members, summary = alike.alike_subjects(triples)
    summary.write.mode("errorifexists").parquet(output)
    return members


def vertex_id_dictionary_job(first: DataFrame, latest: DataFrame, output: str) -> DataFrame:
    """Number the vertices of two versions of a dump so that no id ever changes.

    Writes ``dictionary/`` (``id, node``; the first version's ids, then those
    of vertices that are new in the latest one, which follow on without gaps)
    and ``adjacency/``, the latest version's neighbour lists with these ids.
    Returns the dictionary with ``in_latest``.
    """
    spark = first.sparkSession
    graph.node_ids(first).select("id", "node").write.mode("errorifexists").parquet(f"{output}/dictionary/version=1")
    known = spark.read.parquet(f"{output}/dictionary/version=1")
    present = graph.vertices(latest)
    new = with_positions(present.join(known, "node", "left_anti"), ["node"], "id")
    new.select((F.col("id") + known.count()).alias("id"), "node").write.parquet(f"{output}/dictionary/version=2")
    dictionary = spark.read.parquet(f"{output}/dictionary").select("id", "node")
    graph.adjacency_lists(latest, STANDARD, dictionary).write.parquet(f"{output}/adjacency")
    marked = dictionary.join(present.withColumn("here", F.lit(True)), "node", "left")
    return marked.select("id", "node", F.coalesce("here", F.lit(False)).alias("in_latest"))


def _write_ntriples(triples: DataFrame, output: str) -> None:
    write_lines(triples.select(F.concat_ws(" ", "subject", "predicate", "object", F.lit(".")).alias("text")), output)


def graph_statistics_job(lines: DataFrame, output: str) -> DataFrame:
    """Profile every graph of an N-Quads dump by itself and write the report.

    Writes tab-separated text whose first field is the graph, empty for the
    default graph: ``prop/`` (the profile per predicate), ``sub/``, ``obj/``
    and ``class/`` (vocabularies) and ``stat/`` (the ten dataset measures).
    Returns the profile.
    """
    work = Workspace(lines.sparkSession, "graph-statistics")
    quads = work.store(line_sources.load_nquads(lines))
    prop = work.store(profile.graph_predicate_stats(quads).select("context", *profile.PROFILE_COLUMNS))
    write_tsv(prop, f"{output}/prop")
    write_tsv(quads.select("context", "subject").distinct(), f"{output}/sub")
    write_tsv(quads.select("context", "object").distinct(), f"{output}/obj")
    write_tsv(quads.filter(is_type_exact("predicate")).select("context", "object").distinct(), f"{output}/class")
    write_tsv(profile.graph_dataset_stats(quads, prop), f"{output}/stat")
    return prop


def merge_dumps_job(ntriples: DataFrame, nquads: DataFrame, tab_lines: DataFrame, output: str) -> DataFrame:
    """Merge three kinds of dump into one N-Triples dump that holds each statement once.

    Graph terms are dropped, and so are lines that are no statement. Returns
    the statements with ``occurrences``, the number of lines that state each.
    """
    triple = ["subject", "predicate", "object"]
    loaded = line_sources.load_ntriples(ntriples).unionByName(line_sources.load_nquads(nquads).select(*triple))
    everything = loaded.unionByName(line_sources.load_tab_statements(tab_lines))
    merged = everything.groupBy(*triple).agg(F.count(F.lit(1)).alias("occurrences"))
    merged = Workspace(ntriples.sparkSession, "merge").store(merged)
    _write_ntriples(merged, output)
    return merged


def infer_types_job(lines: DataFrame, vocabulary_lines: DataFrame, output: str) -> DataFrame:
    """Write the type statements that follow from a vocabulary and that the dump lacks, as N-Triples text.

    Returns all types, see :func:`rdfscope.operators.vocabulary.inferred_types`.
    """
    work = Workspace(lines.sparkSession, "infer-types")
    triples, declarations = (work.store(line_sources.load_ntriples(table)) for table in (lines, vocabulary_lines))
    types = work.store(vocabulary.inferred_types(triples, declarations))
    missing = types.filter(~F.col("stated"))
    _write_ntriples(missing.select("subject", F.lit(RDF_TYPE).alias("predicate"), F.col("class").alias("object")), output)
    return types


def vocabulary_check_job(lines: DataFrame, vocabulary_lines: DataFrame, output: str) -> DataFrame:
    """Set aside the statements of a dump that break its vocabulary.

    Writes them to ``quarantine/`` as Parquet with their line's ``file`` and
    ``offset`` and their ``problem``, and all others to ``statements/`` as
    N-Triples text. Returns the quarantine read back.
    """
    statements = line_sources.load_ntriples(lines, keep=("file", "offset"))
    found = vocabulary.with_problem(statements, line_sources.load_ntriples(vocabulary_lines))
    checked = Workspace(lines.sparkSession, "vocabulary-check").store(found)
    checked.filter("problem IS NOT NULL").write.mode("errorifexists").parquet(f"{output}/quarantine")
    _write_ntriples(checked.filter("problem IS NULL"), f"{output}/statements")
    return lines.sparkSession.read.parquet(f"{output}/quarantine")


def partition_dump_job(lines: DataFrame, output: str, k: int = 8) -> DataFrame:
    """Split a dump into ``k`` parts with few links between them, one folder ``part=<n>`` of N-Triples text each.

    A statement goes where its subject is. Returns the statements with
    ``part`` and ``object_part``, which is null unless the object is an IRI.
    """
    work = Workspace(lines.sparkSession, "partition-dump")
    triples = work.store(line_sources.load_ntriples(lines))
    parts = work.store(graph.partition_kway(triples, k).select("node", "part"))
    of_objects = parts.filter(is_iri("node")).select(F.col("node").alias("object"), F.col("part").alias("object_part"))
    placed = triples.join(parts.withColumnRenamed("node", "subject").hint("merge"), "subject").join(of_objects.hint("merge"), "object", "left")
    placed = work.store(placed.select("subject", "predicate", "object", "part", "object_part"))
    text = F.concat_ws(" ", "subject", "predicate", "object", F.lit(".")).alias("value")
    placed.select("part", text).write.mode("errorifexists").partitionBy("part").text(output)
    return placed


def class_tables_job(lines: DataFrame, output: str) -> DataFrame:
    """Write a dump as one Parquet table per class, with a row per subject and a typed column per predicate.

    ``tables/<name>`` holds a class, and ``columns`` says which class and
    predicate each table and column stand for. Returns ``class, predicate,
    filled, repeated, value_type``, one row per column. The number of classes
    and predicates is that of the dump's vocabulary; several tables are
    written at a time.
    """
    spark = lines.sparkSession
    work = Workspace(spark, "class-tables")
    rows = tables.class_rows(work.store(line_sources.load_ntriples(lines)))
    # In order of class, a table's scan skips the files and row groups of all others.
    rows = work.store(rows.repartitionByRange("class", "subject").sortWithinPartitions("class", "subject"))
    columns = work.store(tables.class_columns(rows))
    by_class: dict[str, list] = {}
    for column in columns.orderBy("class", "predicate").collect():
        by_class.setdefault(column["class"], []).extend([column] if column.predicate else [])
    table_names = tables.short_names(by_class)
    column_names = {c: tables.short_names([column.predicate for column in of_class], taken="subject") for c, of_class in by_class.items()}

    def write(name: str) -> None:
        table = tables.class_table(rows.filter(F.col("class") == name), by_class[name], column_names[name])
        table.write.mode("errorifexists").parquet(f"{output}/tables/{table_names[name]}")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, by_class))
    named = [(c, table_names[c], predicate, column) for c, names in column_names.items() for predicate, column in names.items()]
    schema = "class string, table string, predicate string, column string"
    spark.createDataFrame(named, schema).coalesce(1).write.mode("errorifexists").parquet(f"{output}/columns")
    return columns.filter("predicate IS NOT NULL")


def tsv_export_roundtrip(triples: DataFrame, output: str) -> DataFrame:
    """Write triples as tab-separated text into a new folder and read the folder back."""
    write_tsv(triples, output, ["subject", "predicate", "object"])
    return read_tab_triples(triples.sparkSession, output)
