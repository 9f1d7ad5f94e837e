"""Care episodes: a patient's stays chained when each starts within a day of the previous ones.

A stay opens a new episode when it is the patient's first, or when it is
admitted more than one day after the latest discharge of all the patient's
earlier stays (so an overlapping or nested stay stays in the episode). This
is a gaps-and-islands pass: a running maximum of discharges and a running
count of episode starts over each patient's ordered stays, then one
aggregation per episode. Placeholder pseudonyms are left out first.

By default the pass does not put a patient's whole history in one task. The
stays are range-partitioned on the patient and the stay order, which cuts a
patient with very many stays into contiguous chunks of bounded size; the
running values are computed within each (chunk, patient), and each patient's
values from earlier chunks are carried in through a small per-(chunk,
patient) summary, whose windows see at most one row per chunk. The result is
the same as one window per patient (``split=False``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.operators.storage import cut_lineage
from claimspark.sources.tables import Tables

MAX_GAP_DAYS = 1
ORDER = ["admitted", "discharged", "year", "facility_id", "stay_id"]


def _usable_stays(links: DataFrame) -> DataFrame:
    return links.where(
        F.col("patient_id").isNotNull() & F.col("admitted").isNotNull() & F.col("discharged").isNotNull()
        & ~P.is_placeholder("patient_id")
    ).select("patient_id", "year", "facility_id", "stay_id", "admitted", "discharged")


def _opens(latest_before: Column, max_gap_days: int) -> Column:
    return latest_before.isNull() | (F.col("admitted") > F.timestamp_add("DAY", F.lit(max_gap_days), latest_before))


def _episodes(marked: DataFrame) -> DataFrame:
    first = F.when(F.col("_opens"), F.struct("year", "facility_id", "stay_id"))
    return (
        marked.groupBy("patient_id", "episode_no")
        .agg(
            F.first(first, ignorenulls=True).alias("_first"),
            F.min("admitted").alias("start"),
            F.max("discharged").alias("end"),
            F.count(F.lit(1)).alias("stays"),
        )
        .select(
            "patient_id", F.col("episode_no").cast("int").alias("episode_no"),
            F.col("_first.year").alias("first_year"), F.col("_first.facility_id").alias("first_facility_id"),
            F.col("_first.stay_id").alias("first_stay_id"), "start", "end", "stays",
        )
    )


def _marked_by_patient(stays: DataFrame, max_gap_days: int) -> DataFrame:
    """Episode numbers from one window per patient."""
    w = Window.partitionBy("patient_id").orderBy(*ORDER)
    latest_before = F.max("discharged").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return stays.withColumn("_opens", _opens(latest_before, max_gap_days)).withColumn(
        "episode_no",
        F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def _carried(chunked: DataFrame, value: str, agg, name: str) -> DataFrame:
    """Per (chunk, patient), ``agg`` of ``value`` over the patient's earlier chunks."""
    earlier = Window.partitionBy("patient_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (
        chunked.groupBy("_chunk", "patient_id").agg(agg(value).alias("_chunk_value"))
        .select("_chunk", "patient_id", agg("_chunk_value").over(earlier).alias(name))
    )


def _marked_by_chunk(stays: DataFrame, max_gap_days: int, chunks: int) -> DataFrame:
    """Episode numbers from range-partitioned chunks with carried-in values.

    Range bounds come from a sample, so the chunk numbers are checkpointed
    once and every later step sees the same ones.
    """
    chunked = cut_lineage(
        stays.repartitionByRange(chunks, "patient_id", *ORDER).withColumn("_chunk", F.spark_partition_id())
    )
    local = Window.partitionBy("_chunk", "patient_id").orderBy(*ORDER)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_max = (
        chunked.withColumn("_local_max", F.max("discharged").over(before))
        .join(_carried(chunked, "discharged", F.max, "_carried_max"), ["_chunk", "patient_id"], "left")
        .withColumn("_opens", _opens(F.greatest("_local_max", "_carried_max"), max_gap_days))
        .withColumn("_open_int", F.col("_opens").cast("int"))
    )
    return (
        with_max.withColumn("_local_count", F.sum("_open_int").over(upto))
        .join(_carried(with_max, "_open_int", F.sum, "_carried_count"), ["_chunk", "patient_id"], "left")
        .withColumn("episode_no", F.col("_local_count") + F.coalesce("_carried_count", F.lit(0)))
    )


def care_episodes(
    links: DataFrame, max_gap_days: int = MAX_GAP_DAYS, split: bool = True, chunks: int | None = None,
) -> DataFrame:
    """One row per care episode: stays chained while each starts within a day of the earlier ones.

    ``split`` (the default) cuts long patient histories into range-partitioned
    chunks so no task holds one patient's whole history; ``chunks`` defaults to
    the session's shuffle partition count.
    """
    stays = _usable_stays(links)
    if not split:
        return _episodes(_marked_by_patient(stays, max_gap_days))
    n = chunks or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _episodes(_marked_by_chunk(stays, max_gap_days, n))


def care_episodes_job(spark: SparkSession, source: str) -> DataFrame:
    """Care episodes of every patient of an extract folder."""
    return care_episodes(Tables(spark, source).stay_links)
