"""Link graph, vertex ids, adjacency and METIS lines."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rdfscope.operators import graph
from rdfscope.operators.numbering import with_positions
from rdfscope.plans import catalog
from rdfscope.sources import lines as L
from tests.fixtures import MIXED
from tests.helpers import lines_df


@pytest.fixture(scope="module")
def mixed(spark):
    return L.load_ntriples(lines_df(spark, MIXED)).cache()


def test_ids_and_adjacency_compat(mixed):
    ids = {r.id: r.node for r in graph.node_ids(mixed).collect()}
    assert ids == {1: "<http://e/Agent>", 2: "<http://e/Empty>", 3: "<http://e/Person>", 4: "<http://e/a>",
                   5: "<http://e/b>", 6: "<http://e/c>", 7: "<http://e/d>", 8: "<http://e/e>",
                   9: "<https://e/h>", 10: "_:x"}
    adj = {r.id: r.neighbors for r in graph.adjacency_lists(mixed, "compat").collect()}
    assert adj == {1: [5], 2: [7], 3: [4, 5, 6], 4: [3, 5, 9], 5: [1, 3, 4], 6: [3], 7: [2], 8: [8], 9: [4], 10: []}
    std = {r.id: r.neighbors for r in graph.adjacency_lists(mixed, "standard").collect()}
    assert std[8] == [] and std[10] == []


def test_metis_lines(mixed):
    compat = {r.line_no: r.text for r in graph.metis_lines(mixed, "compat").collect()}
    assert compat[0] == "10 11" and compat[3] == "4 5 6" and compat[10] == ""
    standard = {r.line_no: r.text for r in graph.metis_lines(mixed, "standard").collect()}
    assert standard[0] == "10 7" and standard[8] == ""
    assert len(graph.symmetric_links(mixed).collect()) == 25
    assert graph.distinct_links(mixed).count() == 11


def test_empty_graph(spark):
    empty = L.load_ntriples(lines_df(spark, ["# nothing"]))
    assert [tuple(r) for r in graph.metis_lines(empty).collect()] == [(0, "0 0")]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_positions_match_row_number(spark, partitions):
    rows = [(f"k{i % 37:03d}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = with_positions(df, ["k", "v"], "pos", partitions).select("pos", "k", "v")
    expected = df.select(F.row_number().over(Window.orderBy("k", "v")).alias("pos"), "k", "v")
    assert sorted(r.pos for r in got.collect()) == list(range(1, 501))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_graph_properties_on_shared_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    adj = catalog.adjacency_lists_standard(spark, folder).collect()
    lists = {r.id: set(r.neighbors) for r in adj}
    assert all(a in lists[b] for a, ns in lists.items() for b in ns)
    assert all(a not in ns for a, ns in lists.items())
    size = catalog.graph_size_standard(spark, folder).collect()[0]
    assert sum(len(ns) for ns in lists.values()) == 2 * size.edges
    assert size.vertices == len(lists) and sorted(lists) == list(range(1, len(lists) + 1))


def test_components_match_union_find(spark, data_root):
    folder = f"{data_root}/sf0.001"
    adj = catalog.adjacency_lists_standard(spark, folder).collect()
    parent = {r.id: r.id for r in adj}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in adj:
        for n in r.neighbors:
            a, b = find(r.id), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {v: find(v) for v in parent}
    got = {r.id: r.component for r in catalog.connected_components(spark, folder).collect()}
    assert got == expected


def test_chain_converges(spark):
    from tests.helpers import triples_df

    chain = triples_df(spark, [(f"<n{i:03d}>", "<next>", f"<n{i + 1:03d}>") for i in range(60)])
    comps = graph.connected_components(chain).collect()
    assert {r.component for r in comps} == {1} and {r.size for r in comps} == {61}


def test_partition_is_balanced(spark, data_root):
    parts = catalog.graph_partition_kway(spark, f"{data_root}/sf0.001", 4).groupBy("part").count().collect()
    sizes = sorted(r["count"] for r in parts)
    assert len(sizes) == 4 and sizes[-1] - sizes[0] <= 1 + sizes[-1] // 100 + sizes[-1]
    assert max(sizes) <= -(-sum(sizes) // 4)
