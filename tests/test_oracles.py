"""Jobs compared with their SQL statements run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from treelab import jobs
from treelab.oracles import ORACLE_SQL

TABLES = ["bike_hours", "bike_hour_lines", "site_pages", "page_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(ORACLE_SQL[name])
    want_cols = [d[0] for d in want.description]
    want_rows = _rows(want.fetchall())
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == want_cols
    got_rows = _rows(tuple(r) for r in df.collect())
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
