"""Beneficiary versions read from the source database, aggregated there before transfer.

The database keeps every version of a beneficiary record; only the versions
at each person's latest update are needed. The query below lets the database
compute the per-person maximum and return just those rows, and the JDBC read
is split into parallel range reads on a numeric column so no single task
pulls the whole table. This needs a reachable database and its JDBC driver on
the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LATEST_VERSIONS_QUERY = """
SELECT v.*
FROM {table} v
JOIN (SELECT person_id, MAX(updated) AS updated FROM {table} GROUP BY person_id) m
  ON m.person_id = v.person_id AND m.updated = v.updated
"""


def latest_versions_query(table: str) -> str:
    """SQL, run inside the database, returning the versions at each person's latest update."""
    return LATEST_VERSIONS_QUERY.format(table=table)


def read_database(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
    partitions: int | None = None, fetch_size: int = 10000,
) -> DataFrame:
    """Load the result of ``query`` run in the database at ``url``.

    With ``partition_column`` (numeric, date or timestamp), ``lower``, ``upper``
    and ``partitions``, Spark issues one range query per partition in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) extract")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()
