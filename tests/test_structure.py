"""Type coverage and coherence on hand-made dumps."""

from __future__ import annotations

import pytest

from rdfscope.operators import structure
from rdfscope.sources import lines as L
from tests.fixtures import CASES, MIXED
from tests.helpers import TYPE, lines_df, rows_of, triples_df


def test_mixed_coverage_and_coherence(spark):
    t = L.load_ntriples(lines_df(spark, MIXED))
    cov = rows_of(structure.type_coverage(t))
    assert cov == rows_of(spark.createDataFrame(
        [("<http://e/Agent>", 1.0, 2, 1), ("<http://e/Empty>", 0.0, 1, 1), ("<http://e/Person>", 4 / 9, 6, 5)],
        "type string, coverage double, weight long, incidence_rows long",
    ))
    coherence = structure.coherence(structure.type_coverage(t)).collect()[0].coherence
    assert coherence == pytest.approx(14 / 27)
    assert structure.type_predicate_incidence(structure.subject_profiles(t)).count() == 7


def test_case_variants_of_type(spark):
    t = L.load_ntriples(lines_df(spark, CASES))
    cov = structure.type_coverage(t, "compat").collect()
    assert [(r.type, r.coverage, r.weight) for r in cov] == [("<http://e/C1>", 1.0, 3)]
    assert structure.coherence(structure.type_coverage(t, "compat")).collect()[0].coherence == 1.0
    assert structure.type_coverage(t, "standard").count() == 0
    assert structure.coherence(structure.type_coverage(t, "standard")).collect()[0].coherence == 0.0


def test_degenerate_dumps(spark):
    only_types = triples_df(spark, [("<a>", TYPE, "<C>"), ("<b>", TYPE, "<D>")])
    assert structure.coherence(structure.type_coverage(only_types)).collect()[0].coherence == 0.0
    full = triples_df(spark, [("<a>", TYPE, "<C>"), ("<a>", "<p>", "1"), ("<b>", TYPE, "<C>"), ("<b>", "<p>", "2")])
    assert structure.coherence(structure.type_coverage(full)).collect()[0].coherence == 1.0
    repeated = full.unionByName(full)
    assert rows_of(structure.type_coverage(repeated)) == rows_of(structure.type_coverage(full))


def test_support_adds_up_to_occurrences(spark, data_root):
    from rdfscope.plans import catalog

    folder = f"{data_root}/sf0.001"
    support = catalog.type_property_support(spark, folder)
    totals = {r.type: 0 for r in support.collect()}
    for r in support.collect():
        totals[r.type] += r.with_predicate
    profiles = catalog.subject_profiles(spark, folder).collect()
    occurrences = {}
    for p in profiles:
        for t in p.types:
            occurrences[t] = occurrences.get(t, 0) + len(p.predicates)
    assert totals == {t: n for t, n in occurrences.items() if n > 0}
