"""Descriptive activity statistics over the stay tables.

Counts, sums and extremes per year, facility and case-mix group, exact and
approximate distinct counts, percentile groups of volumes, and long-term
illnesses in force. All of them are single hash aggregations (combined
map-side, so a facility holding a large share of the stays never lands whole
in one task) or, for per-patient totals, an aggregation joined back on the
patient: unlike a window, that join can be split by adaptive skew handling
when one pseudonym gathers many stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.functions.dates import whole_days
from claimspark.functions.ranks import percentile_group
from claimspark.operators.joins import broadcast_bounded
from claimspark.operators.ranking import with_percentile_group
from claimspark.plans.readmission import diagnoses_long
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

SENTINEL_DATE = dt.date(1600, 1, 1)
# Relative standard deviation of the distinct-patient sketch; 2^14 registers.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10000


def _linked(t: Tables, how: str = "left") -> DataFrame:
    links = t.stay_links.select(*STAY_KEY, "patient_id", "admitted", "discharged")
    return t.stays.join(links, STAY_KEY, how)


def filter_facilities_job(spark: SparkSession, source: str, department: str = "35") -> DataFrame:
    """Stays of one department's facilities, leaving out facilities that report twice."""
    t = Tables(spark, source)
    blocked = broadcast_bounded(t.facility_registry.where("reports_twice").select("facility_id").distinct())
    return (
        t.stays.where(F.col("facility_id").startswith(department))
        .join(blocked, "facility_id", "left_anti")
        .select("year", "facility_id", "stay_id", "ghm", "nights")
    )


def stays_by_case_mix_job(spark: SparkSession, source: str) -> DataFrame:
    """Stays, distinct patients, total and longest nights per year, case-mix category and care kind."""
    df = _linked(Tables(spark, source))
    return (
        df.groupBy("year", F.substring("ghm", 1, 2).alias("category"), F.substring("ghm", 3, 1).alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_distinct("patient_id").alias("patients"),
            F.sum("nights").alias("nights_total"),
            F.max("nights").alias("nights_max"),
        )
    )


def distinct_patients_by_facility_year_job(spark: SparkSession, source: str) -> DataFrame:
    """Exact stays and distinct patients per facility and year."""
    return Tables(spark, source).stay_links.groupBy("year", "facility_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("patient_id").alias("patients"),
    )


def approx_distinct_patients_job(spark: SparkSession, source: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct patients per facility and year from mergeable HLL sketches.

    The sketch keeps exact coupon lists while a group is small, so small
    counts come out exact; large ones are within about 1% (lg_k = 14). The
    sketches themselves can be stored per facility and year and unioned for
    any longer period without rereading the stays.
    """
    return (
        Tables(spark, source).stay_links.groupBy("year", "facility_id")
        .agg(F.count(F.lit(1)).alias("stays"), F.hll_sketch_agg("patient_id", lg_k).alias("_sketch"))
        .select("year", "facility_id", "stays", F.hll_sketch_estimate("_sketch").cast("double").alias("patients_est"))
    )


def approx_nights_quantiles_job(spark: SparkSession, source: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of nights per year and care kind."""
    q = F.percentile_approx("nights", [0.5, 0.9], accuracy)
    return (
        Tables(spark, source).stays.where(F.col("nights").isNotNull())
        .groupBy("year", F.substring("ghm", 3, 1).alias("kind"))
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select("year", "kind", "stays", F.col("_q")[0].alias("median_nights"), F.col("_q")[1].alias("p90_nights"))
    )


def patient_stay_totals_job(spark: SparkSession, source: str) -> DataFrame:
    """Each linked stay with its patient's stay count, total nights and latest discharge over all years."""
    df = _linked(Tables(spark, source), "inner").where(F.col("patient_id").isNotNull())
    totals = df.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("patient_stays"),
        F.sum("nights").alias("patient_nights"),
        F.max("discharged").alias("last_discharged"),
    )
    return df.select(*STAY_KEY, "patient_id").join(totals, "patient_id").select(
        *STAY_KEY, "patient_id", "patient_stays", F.col("patient_nights").cast("long"), "last_discharged",
    )


def diagnosis_code_frequencies_job(spark: SparkSession, source: str) -> DataFrame:
    """Occurrences and distinct stays of each diagnosis code per year and diagnosis type."""
    t = Tables(spark, source)
    dx = diagnoses_long(t.stays, t.unit_stays, t.associated_dx, t.facility_registry)
    return dx.groupBy("year", "dx_type", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("facility_id", "stay_id").alias("stays"),
    )


def facility_volume_percentiles_job(spark: SparkSession, source: str) -> DataFrame:
    """Percentile group 0-99 of each facility's yearly stay count, ties sharing a group."""
    volumes = Tables(spark, source).stays.groupBy("year", "facility_id").agg(F.count(F.lit(1)).alias("stays"))
    return volumes.select("year", "facility_id", "stays", percentile_group("stays", ["year"]).alias("pct_group"))


def patient_use_percentiles_job(spark: SparkSession, source: str) -> DataFrame:
    """Each patient's stays and nights per year, with the percentile group of the nights among all patients of the year.

    This finds heavy users of hospital care. A year holds the patients of the
    whole country, so they are ranked over many tasks.
    """
    df = _linked(Tables(spark, source), "inner").where(F.col("patient_id").isNotNull() & ~P.is_placeholder("patient_id"))
    use = df.groupBy("year", "patient_id").agg(F.count(F.lit(1)).alias("stays"), F.sum("nights").alias("nights"))
    return with_percentile_group(use, "nights", ["year"])


def ghm_version_changes_job(spark: SparkSession, source: str) -> DataFrame:
    """Per year and grouping version, stays whose case-mix group or category changes when regrouped."""
    t = Tables(spark, source)
    joined = t.ghm_versions.select(*STAY_KEY, "version", F.col("ghm").alias("new_ghm")).join(
        t.stays.select(*STAY_KEY, "ghm"), STAY_KEY
    )
    return joined.groupBy("year", "version").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(~F.col("ghm").eqNullSafe(F.col("new_ghm"))).alias("changed"),
        F.count_if(~F.substring("ghm", 1, 2).eqNullSafe(F.substring("new_ghm", 1, 2))).alias("category_changed"),
    )


def length_of_stay_summary_job(spark: SparkSession, source: str) -> DataFrame:
    """Stays with dates, mean and longest length of stay in days per year and care kind."""
    t = Tables(spark, source)
    links = t.stay_links.where(F.col("admitted").isNotNull() & F.col("discharged").isNotNull())
    df = links.select(*STAY_KEY, whole_days(F.col("admitted"), F.col("discharged")).alias("los")).join(
        t.stays.select(*STAY_KEY, "ghm"), STAY_KEY
    )
    return df.groupBy("year", F.substring("ghm", 3, 1).alias("kind")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg("los").alias("los_mean"), F.max("los").alias("los_max"),
    )


def facility_year_profile_job(spark: SparkSession, source: str) -> DataFrame:
    """Stays, patients, surgical and same-day surgical stays, deaths and mean nights per facility and year."""
    df = _linked(Tables(spark, source))
    surgical = P.is_surgical("ghm")
    same_day = surgical & P.is_true(F.col("admitted") == F.col("discharged"))
    return df.groupBy("year", "facility_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(surgical).alias("surgical"),
        F.count_if(same_day).alias("same_day_surgical"),
        F.count_if(P.equals("exit_mode", P.DEATH)).alias("deaths"),
        F.avg("nights").alias("nights_mean"),
    )


def active_long_term_illness_job(
    spark: SparkSession, source: str, lo: dt.date = dt.date(2018, 1, 1), hi: dt.date = dt.date(2018, 12, 31),
) -> DataFrame:
    """Registered long-term illnesses in force at some time in ``[lo, hi]``, open-ended ones included."""
    ald = Tables(spark, source).evidence.where(F.col("source") == "ALD")
    end = F.col("end")
    open_ended = end.isNull() | (end == F.lit(SENTINEL_DATE))
    return ald.where(
        F.col("start").isNotNull() & (F.col("start") <= F.lit(hi)) & (open_ended | (end >= F.lit(lo)))
    ).select("patient_id", "code", "start", F.when(end != F.lit(SENTINEL_DATE), end).alias("end"))
