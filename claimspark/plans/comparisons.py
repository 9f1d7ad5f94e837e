"""Comparisons of hospital activity: length of stay for the case mix, growth by case-mix root, where people go for care.

Each job reduces the stays to counts per group in one aggregation; totals to
compare with are window sums over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.operators.joins import broadcast_bounded
from claimspark.plans.readmission import blocked_facilities
from claimspark.plans.regrouping import version_year
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

ABROAD = "99"


def _counted_stays(t: Tables) -> DataFrame:
    """Stays at facilities whose activity isn't reported under another number as well."""
    return t.stays.join(blocked_facilities(t.facility_registry), "facility_id", "left_anti")


def length_of_stay_index_job(spark: SparkSession, source: str) -> DataFrame:
    """Nights used by each facility and year, over those expected if each stay took the mean of its case-mix group.

    An ``index`` above 1 means longer stays than the case mix explains.
    """
    stays = _counted_stays(Tables(spark, source)).where((F.col("nights") >= 0) & F.col("ghm").isNotNull() & ~P.starts_with_any("ghm", P.ERROR_CATEGORIES))
    groups = stays.groupBy("year", "facility_id", "ghm").agg(F.count(F.lit(1)).alias("stays"), F.sum("nights").alias("nights"))
    alike = Window.partitionBy("year", "ghm")
    mean = F.sum("nights").over(alike) / F.sum("stays").over(alike)
    return groups.withColumn("expected", F.col("stays") * mean).groupBy("year", "facility_id").agg(
        F.sum("stays").alias("stays"), F.sum("nights").alias("nights"), F.sum("expected").alias("expected")
    ).withColumn("index", F.when(F.col("expected") > 0, F.col("nights") / F.col("expected")))


def case_mix_growth_job(spark: SparkSession, source: str, first: int = 2018, last: int = 2023) -> DataFrame:
    """Stays per case-mix root in each year and the year before, both grouped in that year's classification version.

    A stay counts as this year's activity in its own year's version and as
    last year's in the following one. One aggregation finds both groups, the
    nearest earlier version standing in where a stay lacks one.
    """
    t = Tables(spark, source)
    years = F.col("year").between(first - 1, last)
    group = F.struct("version", "ghm")
    versions = t.ghm_versions.where(years & F.col("ghm").isNotNull()).groupBy(*STAY_KEY).agg(
        *(F.max(F.when(version_year() <= F.col("year") + i, group)).getField("ghm").alias(name) for i, name in enumerate(("own", "next")))
    )
    sides = F.array(*(F.struct((F.col("year") + i).alias("year"), F.substring(name, 1, 5).alias("root"), F.lit(i).alias("earlier"))
                      for i, name in enumerate(("own", "next"))))
    found = _counted_stays(t).where(years).select(*STAY_KEY).join(versions, STAY_KEY, "left").select(F.inline(sides))
    return found.where(F.col("year").between(first, last)).groupBy("year", "root").agg(
        F.count_if(F.col("earlier") == 1).alias("before"), F.count_if(F.col("earlier") == 0).alias("after")
    ).withColumn("growth", F.when(F.col("before") > 0, (F.col("after") - F.col("before")) / F.col("before")))


def patient_flows_job(spark: SparkSession, source: str) -> DataFrame:
    """Stays per year, department of residence (``home``) and department of the hospital (``care``), with both shares.

    ``99`` stands for every residence abroad, NULL for an unknown department.
    """
    t = Tables(spark, source)
    places = broadcast_bounded(t.facility_registry.groupBy("year", "facility_id").agg(F.max("department").alias("care")))
    home = F.when(P.starts_with_any("residence", P.ABROAD_PREFIXES), ABROAD).otherwise(F.substring("residence", 1, 2))
    flows = _counted_stays(t).join(places, ["year", "facility_id"], "left").groupBy("year", home.alias("home"), "care").agg(
        F.count(F.lit(1)).alias("stays")
    )
    shares = {f"{side}_share": F.col("stays") / F.sum("stays").over(Window.partitionBy("year", side)) for side in ("home", "care")}
    return flows.withColumns(shares)
