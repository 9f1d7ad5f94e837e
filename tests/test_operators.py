"""Operators: size-checked broadcast, prefix lookup, presence by day, first failing check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimspark.operators.intervals import present_by_day
from claimspark.operators.joins import broadcast_bounded, match_prefixes, prefix_free
from claimspark.plans.quality import first_failure


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_bounded(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_bounded(small, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_prefix_free_keeps_shortest_per_class(spark):
    codes = spark.createDataFrame([(1, "I21"), (1, "I210"), (2, "I210"), (3, "E11"), (3, "E1")],
                                  "condition int, code string")
    assert {(r.condition, r.code) for r in prefix_free(codes).collect()} == {(1, "I21"), (2, "I210"), (3, "E1")}


def test_prefix_match_once_per_class(spark):
    codes = spark.createDataFrame([(1, "I21"), (1, "I210"), (2, "I210")], "condition int, code string")
    rows = spark.createDataFrame([("a", "I2101"), ("b", "I21"), ("c", "K70"), ("d", None)], "id string, code string")
    got = sorted((r.id, r.condition) for r in match_prefixes(rows, codes).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]
    left = match_prefixes(rows, codes, how="left").groupBy("id").agg(F.collect_set("condition").alias("c"))
    assert {r.id: sorted(r.c) for r in left.collect()} == {"a": [1, 2], "b": [1], "c": []}


def test_presence_clips_merges_and_skips_bad_intervals(spark):
    def d(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(text)

    rows = [
        ("u", 1, d("2022-12-30"), d("2023-01-02")), ("u", 1, d("2023-01-02"), d("2023-01-03")), ("u", 2, d("2023-01-03"), d("2023-01-03")),
        ("u", 3, d("2023-01-05"), d("2023-01-04")), ("u", 4, None, d("2023-01-04")), ("u", 5, d("2024-01-01"), d("2024-01-02")),
        ("u", 6, d("2023-12-31"), d("2024-01-02")), ("v", 1, d("2023-01-01"), d("2023-01-09")), ("v", 1, d("2023-01-03"), d("2023-01-04")),
        ("v", 1, d("2023-01-09"), d("2023-01-09")),
    ]
    df = spark.createDataFrame(rows, "unit string, who int, s timestamp_ntz, e timestamp_ntz")
    lo, hi = F.lit(dt.date(2023, 1, 1)), F.lit(dt.date(2023, 12, 31))
    found = present_by_day(df, ["unit"], ["who"], F.col("s"), F.col("e"), lo, hi).collect()
    assert {(r.unit, r.day.isoformat(), r.present) for r in found} == {
        ("u", "2023-01-01", 1), ("u", "2023-01-02", 1), ("u", "2023-01-03", 2), ("u", "2023-12-31", 1),
        *(("v", f"2023-01-0{i}", 1) for i in range(1, 10)),
    }


def test_first_failure_in_order(spark):
    df = spark.createDataFrame([(None, 5), (1, -1), (1, 5)], "a int, b int")
    checks = [("a", F.col("a").isNull()), ("b", F.col("b") < 0), ("both", F.col("a").isNull() & (F.col("b") < 0))]
    assert [r.r for r in df.select(first_failure(checks).alias("r")).collect()] == ["a", "b", None]
