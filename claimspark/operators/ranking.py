"""Percentile groups of partitions too large for one task.

A window puts all rows it ranks in one task. Here equal values are first
counted together, the distinct values are cut into ranges, and each range
learns how many rows lie before it. The groups are those of
:func:`claimspark.functions.ranks.percentile_group`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.operators.joins import broadcast_bounded
from claimspark.operators.storage import cut_lineage


def with_percentile_group(
    df: DataFrame, value: str, by: Sequence[str], name: str = "pct_group", groups: int = 100, chunks: int | None = None,
) -> DataFrame:
    """Add ``name``, the group 0..groups-1 of ``value`` among the rows with equal ``by``; NULL for a NULL value.

    ``chunks`` is the number of ranges, by default the session's shuffle partitions.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ties = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"))
    # Range bounds come from a sample, so the cut is kept.
    ranges = cut_lineage(ties.repartitionByRange(n, *by, value).withColumn("_chunk", F.spark_partition_id()))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    held = ranges.groupBy("_chunk", *by).agg(F.sum("_ties").alias("_held")).select(
        F.col("_chunk").alias("_in"), *(F.col(c).alias(f"_in_{c}") for c in by),
        F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"), F.sum("_held").over(whole).alias("_all"),
    )
    inside = Window.partitionBy("_chunk", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.withColumn("_upto", F.sum("_ties").over(inside))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in by), F.col("_chunk") == F.col("_in"))
    # Twice the mean rank of equal values is whole.
    twice_rank = 2 * (F.col("_before") + F.col("_upto")) - F.col("_ties") + 1
    group = F.floor(twice_rank * groups / (2 * (F.col("_all") + 1))).cast("int")
    placed = counted.join(held, same).select(*(F.col(c).alias(f"_of_{c}") for c in by), F.col(value).alias("_value"), group.alias(name))
    alike = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by), F.col(value) == F.col("_value"))
    return df.join(broadcast_bounded(placed), alike, "left").select(*df.columns, name)
