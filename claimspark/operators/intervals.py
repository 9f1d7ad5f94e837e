"""Counting who is present on each day, from intervals.

A range join ``start <= day <= end`` has no equi-key, so Spark would plan a
nested loop against the calendar, and a row for every person and day is most of
what such a count would shuffle. Here each interval only adds one on its first
day and takes one off after its last; a running sum over these changes gives
the number present, and only that number is spread over the days it holds for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def present_by_day(
    df: DataFrame, group: Sequence[str], who: Sequence[str], start: Column, end: Column, lo: Column, hi: Column,
) -> DataFrame:
    """``group``, ``day`` and ``present``: how many distinct ``who`` have an interval that holds the day.

    Intervals run from ``start`` to ``end`` inclusive and are clipped to ``lo``
    to ``hi``, which must follow from the group. Days with nobody present have
    no row. Rows with a null bound, an end before the start, or no day inside
    the period count nothing.
    """
    first, last = F.greatest(F.to_date(start), lo), F.least(F.to_date(end), hi)
    rows = df.where(start.isNotNull() & end.isNotNull() & (end >= start) & (first <= last))
    rows = rows.select(*group, *who, first.alias("_first"), last.alias("_last"))
    # Of overlapping intervals of one person, each counts from where the earlier ones end.
    earlier = Window.partitionBy(*who, *(c for c in group if c not in who)).orderBy("_first", "_last").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_first", F.greatest("_first", F.date_add(F.max("_last").over(earlier), 1))).where("_first <= _last")
    changes = F.array(
        F.struct(F.col("_first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("_last", 1).alias("day"), F.lit(-1).alias("change")),
    )
    by_day = rows.select(*group, F.inline(changes)).groupBy(*group, "day").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*group).orderBy("day")
    levels = by_day.select(*group, "day", F.sum("change").over(in_order).alias("present"), F.lead("day").over(in_order).alias("_until"))
    return levels.where("present > 0").select(*group, F.explode(F.sequence("day", F.date_sub("_until", 1))).alias("day"), "present")
