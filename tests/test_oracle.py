"""Jobs compared with their reference SQL (DuckDB) over the landed tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.plans.oracle import ORACLE_SQL
from ledgerlake.sources.feeds import LANDED_TABLES

SCALES = ("sf0.001", "odd")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, folder)
    con = _duck(folder)
    cur = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    actual = [tuple(r[c] for c in cols) for r in got.collect()]
    assert _bag(actual) == _bag(expected)
