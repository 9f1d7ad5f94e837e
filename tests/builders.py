"""Write small, hand-built claim tables for tests.

Rows are made up for the tests; every column not given is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from claimspark.sources.schemas import SCHEMAS


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table (all twelve, empty when not given) as ``<folder>/<name>.parquet``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
