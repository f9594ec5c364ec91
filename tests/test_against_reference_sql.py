"""Each deterministic job against its reference SQL, run in DuckDB on the same tables.

Rows are compared as multisets; the load stamp (wall clock) is left out.
"""

from __future__ import annotations

import collections

import duckdb
import pytest

from gearhouse.plans import jobs, reference_sql
from gearhouse.sources.schemas import FEEDS

STAMP = "dwh_create_date"
NAMES = [n for n in reference_sql.available() if hasattr(jobs, n)]


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = str(data_dir / request.param)
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, source, name):
    path, con = source
    df = getattr(jobs, name)(spark, path)
    cols = [c for c in df.columns if c != STAMP]
    got = collections.Counter(_norm(r) for r in df.select(*cols).collect())
    sql = reference_sql.query_sql(name)
    rel = con.sql(sql)
    sql_cols = [c for c in rel.columns if c != STAMP]
    quoted = ", ".join(f'"{c}"' for c in sql_cols)
    want = collections.Counter(_norm(r) for r in con.sql(f"SELECT {quoted} FROM ({sql})").fetchall())
    assert cols == sql_cols
    assert got == want


def test_reference_sql_is_standalone():
    text = reference_sql.query_sql("report_customers")
    assert text.startswith("WITH silver_customers AS")
    assert "fact_sales AS (" in text and "report_customers AS (" not in text
