"""Published tables: partitions replaced, columns as declared, and nothing lost when a job is stopped."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from claimspark.operators.published import PublishedTable, publish_years

SCHEMA = StructType([StructField("v", StringType()), StructField("year", IntegerType())])


def rows(df) -> list[tuple]:
    return sorted((r.v, r.year) for r in df.collect())


def test_years_are_replaced_emptied_and_kept_as_declared(spark, tmp_path):
    path = f"{tmp_path}/t"
    table = PublishedTable(spark, path, "year")
    assert rows(table.read(SCHEMA)) == []
    first = spark.createDataFrame([("a", 2020, 1), ("b", 2021, 2), ("c", 2022, 3)], "v string, year int, extra int")
    assert rows(publish_years(first, path, "year", [2020, 2021, 2022], SCHEMA)) == [("a", 2020), ("b", 2021), ("c", 2022)]
    second = spark.createDataFrame([("d", 2021, 1)], "v string, year int, extra int")
    assert rows(publish_years(second, path, "year", [2021, 2022], SCHEMA)) == [("d", 2021)]
    assert rows(table.read(SCHEMA)) == [("a", 2020), ("d", 2021)]
    stored = [p for p in tmp_path.rglob("*.parquet")]
    assert {tuple(spark.read.parquet(str(p)).columns) for p in stored} == {("v",)}


def test_a_job_stopped_before_it_publishes_changes_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    publish_years(spark.createDataFrame([("a", 2020)], SCHEMA), path, "year", [2020])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(PublishedTable, "_write_list", stop)
        with pytest.raises(KeyboardInterrupt):
            publish_years(spark.createDataFrame([("b", 2020)], SCHEMA), path, "year", [2020])
    assert rows(PublishedTable(spark, path, "year").read(SCHEMA)) == [("a", 2020)]
