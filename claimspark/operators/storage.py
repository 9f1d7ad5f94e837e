"""Result tables: where they live and how they are written.

Results are Parquet tables under a shared folder, one set per extract they were
computed from. Those that are added to over the years are written through
:mod:`claimspark.operators.published`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediates and results.

    This is the folder named by ``spark.checkpoint.dir``. When the session sets
    none, it is a folder on the cluster's default file system, or in local mode
    the session's warehouse folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        if default.startswith("file:"):
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = spark.conf.get("spark.sql.warehouse.dir")
        else:
            folder = f"{default.rstrip('/')}/user/{spark.sparkContext.sparkUser()}/claimspark"
    return folder.rstrip("/")


def result_path(spark: SparkSession, name: str, source: str, output: str | None = None) -> str:
    """``output`` when given, else a folder for results ``name`` of the extract ``source`` in the shared folder."""
    if output:
        return output.rstrip("/")
    extract = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tables/{extract}/{name}"


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present.

    Rows are first brought together by partition, in evenly sized tasks, so a
    partition gets few files.
    """
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_years(df: DataFrame, path: str, column: str, years: Sequence[int]) -> None:
    """Write ``df`` partitioned by ``column`` and empty those of ``years`` that it has no rows for.

    For tables that others read as plain folders. ``df`` should be a scan: its
    years are looked up before it is written.
    """
    found = {row[0] for row in df.select(column).distinct().collect()}
    write_partitions(df, path, [column])
    for year in set(years) - found:
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={year}")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``partition_by``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Create or replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a declared schema, dropping columns the schema does not declare."""
    return df.to(schema)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table written at ``path``, read with the schema it was written with.

    A write of no rows leaves no data file to infer a schema from, and a table
    never written has no folder; both read as an empty frame of ``schema``.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from it.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint rather than from the first iteration.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
