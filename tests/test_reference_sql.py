"""Every query with reference SQL returns the same bag of rows as the SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from rdfscope.plans import catalog, reference_sql
from tests.helpers import bag, rows_of

TABLES = ["statements", "next_statements", "nt_lines", "nq_lines", "tsv_lines", "ontology_lines"]
QUERIES = sorted(reference_sql.all_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, duck, folder, name):
    expected = bag(duck.execute(reference_sql.query(name)).fetchall())
    result = getattr(catalog, name)(spark, folder)
    got = rows_of(result)
    assert len(got) == len(expected)
    assert got == expected
