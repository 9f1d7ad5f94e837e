"""Load the raw annual claim tables into year-partitioned tables under declared schemas.

Each table is scanned once with its declared schema (a file whose types
drift fails at the scan), text is trimmed with empty text as NULL, and the
unit table's order number, renamed between 2019 and 2020, is reconciled in
one added ``unit_order`` column. Rows are never dropped or added. Every table is
written partitioned by year with dynamic partition overwrite, so reloading a
year replaces that year only, and a load stopped part-way is finished by
running it again: the years it rewrites are replaced, never duplicated.

The output folder has the same layout as an extract folder
(``<table>.parquet`` per table, here a folder partitioned by year), so every
job can read it directly, and year filters prune whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from claimspark.operators.storage import read_written, result_path, write_years
from claimspark.sources.schemas import ANNUAL_TABLES
from claimspark.sources.tables import read_table, table_path

# Year from which the unit order number is stored as ``rum_order``.
RENAMED_ORDER_YEAR = 2020


def with_unit_order(units: DataFrame) -> DataFrame:
    """Add ``unit_order``; the two source columns are kept so the table still reads as ``unit_stays``."""
    order = F.when(F.col("year") < RENAMED_ORDER_YEAR, F.coalesce("um_order", "rum_order")).otherwise(
        F.coalesce("rum_order", "um_order")
    )
    return units.withColumn("unit_order", order)


def load_annual_table(
    spark: SparkSession, source: str, name: str, first: int | None = None, last: int | None = None,
) -> DataFrame:
    """One annual table of an extract folder, cleaned, for years first..last."""
    df = read_table(spark, source, name)
    if first is not None:
        df = df.where(F.col("year") >= first)
    if last is not None:
        df = df.where(F.col("year") <= last)
    return with_unit_order(df) if name == "unit_stays" else df


def annual_tables_ingest_job(
    spark: SparkSession, source: str, first: int | None = None, last: int | None = None, output: str | None = None,
) -> DataFrame:
    """Write the six annual tables for years ``first..last`` (default all) and report rows per table and year."""
    root = result_path(spark, "annual_tables", source, output)
    reports = []
    for name in ANNUAL_TABLES:
        df = load_annual_table(spark, source, name, first, last)
        loaded = df.select("year").distinct()
        # A year asked for is replaced even if the extract no longer has it: without bounds, every year.
        stored = read_written(spark, table_path(root, name), StructType([StructField("year", IntegerType())]))
        years = {r.year for r in stored.select("year").distinct().collect()}
        asked = [y for y in years if (first is None or y >= first) and (last is None or y <= last)]
        write_years(df, table_path(root, name), "year", asked)
        written = read_written(spark, table_path(root, name), df.schema).join(F.broadcast(loaded), "year", "left_semi")
        reports.append(
            written.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "year", "rows")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
