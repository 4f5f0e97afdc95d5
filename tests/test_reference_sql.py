"""Every job with reference SQL returns exactly what the SQL returns (DuckDB, same tables)."""

import datetime as dt
import os
import decimal
from collections import Counter

import duckdb
import pytest

from shelfscope import jobs
from shelfscope.sqlref import reference_sql

TABLES = ("product_group", "category", "product", "reviewer", "product_category",
          "product_similar", "review", "dump_lines")
SQL = reference_sql()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    """The smallest scale, and the copy with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, con, name):
    got = Counter(norm(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect())
    want = Counter(norm(tuple(r)) for r in con.execute(SQL[name]).fetchall())
    assert got == want
