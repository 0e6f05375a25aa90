"""Spark jobs against independent DuckDB statements over the same tables."""

import math
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from boardstats.plans import jobs
from boardstats.plans.expected_sql import EXPECTED_BY_JOB

TABLES = ("roster_pages", "archive_fetches", "archive_entries", "stats_batches", "labelled_positions")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.isoformat()
    return v


def _rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables}/{t}.parquet')")
    return con


JOB = {name: getattr(jobs, name if name != "position_key" else "position_key_job") for name in EXPECTED_BY_JOB}


@pytest.mark.parametrize("name", sorted(EXPECTED_BY_JOB))
def test_job_matches_sql(spark, duck, tables, name):
    df = JOB[name](spark, tables)
    columns = df.columns
    got = _rows([r.asDict() for r in df.collect()], columns)
    cur = duck.execute(EXPECTED_BY_JOB[name])
    names = [d[0] for d in cur.description]
    expected = _rows([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert got == expected
