"""Scans of the claim tables under their declared schemas.

``read_table`` enforces the declared schema and, by default, cleans every
non-key text column (trimmed, empty as NULL) in one projection, so the cleaning
stays inside whole-stage code generation and filters on the key columns still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimspark.functions.text import clean
from claimspark.sources.schemas import KEY_COLUMNS, SCHEMAS


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` in a folder of extracts (``<name>.parquet``)."""
    return f"{source.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, source: str, name: str) -> str:
    """Where a file stream finds table ``name``: its folder, or a pattern matching it if it is a single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return table_path(source, name) + ("" if system.getFileStatus(path).isDirectory() else "*")


def read_table(spark: SparkSession, source: str, name: str, *, clean_text: bool = True) -> DataFrame:
    """Read one table of ``source`` with its declared schema.

    ``source`` is a folder holding ``<name>.parquet`` for every table.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(source, name))
    if not clean_text:
        return df
    return clean_columns(df)


def clean_columns(df: DataFrame, keep: set[str] = KEY_COLUMNS) -> DataFrame:
    """Trim and blank-to-NULL every text column except ``keep``."""
    return df.select(
        *[
            clean(f.name).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in keep
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


class Tables:
    """Lazy accessor for the cleaned tables of one extract folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[tuple[str, bool], DataFrame] = {}

    def get(self, name: str, clean_text: bool = True) -> DataFrame:
        key = (name, clean_text)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.source, name, clean_text=clean_text)
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
