"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = [
    "stays", "stay_links", "unit_stays", "associated_dx", "medical_acts", "ghm_versions",
    "beneficiary_versions", "study_cohort", "evidence", "facility_registry", "bed_counts",
    "condition_codes",
]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _row_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(sql: str, folder: str):
    con = duck_connection(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return cols, rows


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, folder: str) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_count, d_count = collections.Counter(s_rows), collections.Counter(d_rows)
    if s_count != d_count:
        only_s = sorted((s_count - d_count).elements(), key=_row_key)[:5]
        only_d = sorted((d_count - s_count).elements(), key=_row_key)[:5]
        raise AssertionError(
            f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
        )
    return len(s_rows)
