"""Result tables that change from one whole version to the next.

Overwriting a partition in place deletes its old files before the new ones are
in place; a job killed in between loses them. Here new partitions go to a new
folder, and a small list of which folder holds which partition is published
last, under the next number. Readers follow the list with the highest number,
so whatever happens they find the old version or the new one, whole.

Layout: ``<path>/version=<id>/<column>=<value>/`` and ``<path>/_published/<number>``.
Partitions that no list names any more stay until their owner deletes them.
A table is written by one job at a time: of two that publish the same number,
the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimspark.operators.storage import conform, write_partitions


class PublishedTable:
    """The table at ``path``, partitioned by ``column``."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, path.rstrip("/"), column

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        files, path = self._file(folder)
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []

    def _latest(self) -> tuple[int, dict]:
        """The highest number published and its list; 0 and an empty one before the first."""
        number = max((int(name) for name in self._names("_published") if name.isdigit()), default=0)
        if not number:
            return 0, {"partitions": {}, "batches": []}
        files, path = self._file(f"_published/{number}")
        stream = files.open(path)
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def batches(self) -> set[str]:
        """The names of all batches published so far."""
        return set(self._latest()[1]["batches"])

    def publish(self, df: DataFrame, replaced: Iterable = (), batch: str | None = None) -> None:
        """Publish ``df`` in place of the partitions it has rows for, and of those of the values ``replaced``.

        The name of a ``batch`` is published in the same step as its rows.
        """
        version = f"version={uuid.uuid4().hex}"
        write_partitions(df, f"{self.path}/{version}", [self.column])
        number, state = self._latest()
        gone = {f"{self.column}={value}" for value in replaced}
        held = {part: folder for part, folder in state["partitions"].items() if part not in gone}
        held |= {part: version for part in self._names(version) if part.startswith(f"{self.column}=")}
        self._write_list(number + 1, {"partitions": held, "batches": state["batches"] + ([batch] if batch else [])})

    def _write_list(self, number: int, state: dict) -> None:
        # Written aside first: a file appears under its number only when it is complete.
        files, aside = self._file(f"_published/_{uuid.uuid4().hex}")
        _, path = self._file(f"_published/{number}")
        stream = files.create(aside, False)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        if files.exists(path) or not files.rename(aside, path):
            raise RuntimeError(f"{self.path} was changed by another job at the same time")

    def read(self, schema: StructType) -> DataFrame:
        """The latest version, with the columns of ``schema``; empty if nothing was published."""
        _, state = self._latest()
        folders = [f"{self.path}/{version}/{part}" for part, version in sorted(state["partitions"].items())]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(schema.names)


def publish_years(df: DataFrame, path: str, column: str, years: Iterable[int], schema: StructType | None = None) -> DataFrame:
    """Publish ``df`` as those ``years`` of the table at ``path``, and return these rows of it.

    Years without rows now are emptied, others stay. With a declared ``schema``
    columns outside it are dropped.
    """
    years = list(years)
    table = PublishedTable(df.sparkSession, path, column)
    df = conform(df, schema) if schema else df
    table.publish(df, replaced=years)
    written = table.read(df.schema)
    return written.where(written[column].isin(years))
