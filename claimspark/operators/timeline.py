"""Ordered neighbours within a key without holding one key's rows in one task.

A window partitioned by a key puts all of that key's rows in one task, and
adaptive skew handling does not split windows. ``ordered_neighbors`` gives the
same row number, previous-row and next-row values as such a window, but
range-partitions the rows on the key and the order first: a key with very many
rows is cut into contiguous chunks of bounded size. Values are computed within
each (chunk, key); each chunk then learns, from a small per-(chunk, key)
summary, how many rows of the key came before it, the key's last row of the
previous chunk and its first row of the next one. The chunk numbers are
checkpointed because range bounds come from a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.operators.storage import cut_lineage


def ordered_neighbors(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], lag_cols: Sequence[str] = (),
    lead_cols: Sequence[str] = (), seq: str = "seq", chunks: int | None = None,
) -> DataFrame:
    """``df`` with ``seq`` (1-based position in ``order`` within ``key``), ``prev_<c>`` and ``next_<c>``.

    ``order`` must be total within the key (end it with a unique column) so
    the result does not depend on how rows are cut into chunks.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = cut_lineage(df.repartitionByRange(n, *key, *order).withColumn("_chunk", F.spark_partition_id()))
    local = Window.partitionBy("_chunk", *key).orderBy(*order)
    marked = chunked.withColumns({
        "_rn": F.row_number().over(local),
        "_is_last": F.lead(F.lit(1)).over(local).isNull(),
        **{f"_lag_{c}": F.lag(c).over(local) for c in lag_cols},
        **{f"_lead_{c}": F.lead(c).over(local) for c in lead_cols},
    })
    firsts = marked.where(F.col("_rn") == 1).select("_chunk", *key, *[F.col(c).alias(f"_first_{c}") for c in lead_cols])
    lasts = marked.where("_is_last").select(
        "_chunk", *key, F.col("_rn").alias("_count"), *[F.col(c).alias(f"_last_{c}") for c in lag_cols]
    )
    across = Window.partitionBy(*key).orderBy("_chunk")
    summary = firsts.join(lasts, ["_chunk", *key]).select(
        "_chunk", *key,
        F.sum("_count").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        *[F.lag(f"_last_{c}").over(across).alias(f"_carry_lag_{c}") for c in lag_cols],
        *[F.lead(f"_first_{c}").over(across).alias(f"_carry_lead_{c}") for c in lead_cols],
    )
    joined = marked.join(summary, ["_chunk", *key])
    out = joined.withColumns({
        seq: (F.col("_rn") + F.coalesce("_before", F.lit(0))).cast("int"),
        **{f"prev_{c}": F.when(F.col("_rn") == 1, F.col(f"_carry_lag_{c}")).otherwise(F.col(f"_lag_{c}"))
           for c in lag_cols},
        **{f"next_{c}": F.when(F.col("_is_last"), F.col(f"_carry_lead_{c}")).otherwise(F.col(f"_lead_{c}"))
           for c in lead_cols},
    })
    helper = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helper)
