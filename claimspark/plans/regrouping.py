"""Stays in one case-mix classification, although each was regrouped under several.

Groups are compared over years only within one version of the classification.
A table names the version wanted for each year; a stay never regrouped in it
keeps the group of the latest version before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables


def wanted_version(year: Column, named: Mapping[int, str] | None) -> Column:
    """The year of the version named for a stay's year, such as 2020 for ``G2020``; by default the following year."""
    if named is None:
        return year + 1
    wanted = F.lit(None).cast("int")
    for of, version in named.items():
        wanted = F.when(year == of, F.lit(int(version.removeprefix("G")))).otherwise(wanted)
    return wanted


def version_year() -> Column:
    """The year of a row's ``version``; NULL if it isn't ``G`` and a year."""
    return F.when(F.col("version").rlike("^G[0-9]{4}$"), F.substring("version", 2, 4).try_cast("int"))


def latest_groups(versions: DataFrame, named: Mapping[int, str] | None = None) -> DataFrame:
    """Per stay, the ``version`` and ``ghm`` of the version named for its year, or else of the nearest earlier one.

    Versions are not joined to each other: one aggregation per stay picks the
    latest of those that are not too late. Rows without a group don't count.
    """
    usable = versions.where(F.col("ghm").isNotNull() & (version_year() <= wanted_version(F.col("year"), named)))
    return usable.groupBy(*STAY_KEY).agg(F.max(F.struct("version", "ghm")).alias("_latest")).select(*STAY_KEY, "_latest.version", "_latest.ghm")


def regrouped_stays(stays: DataFrame, versions: DataFrame, named: Mapping[int, str] | None = None) -> DataFrame:
    """Each stay of the named years with its ``version`` and ``ghm``, and whether that is ``exact``\\ ly the version named."""
    wanted = wanted_version(F.col("year"), named)
    asked = stays.select(*STAY_KEY).where(wanted.isNotNull())
    exact = F.coalesce(F.col("version") == F.concat(F.lit("G"), wanted.cast("string")), F.lit(False))
    return asked.join(latest_groups(versions, named), STAY_KEY, "left").withColumn("exact", exact)


def regrouped_stays_job(spark: SparkSession, source: str, named: Mapping[int, str] | None = None) -> DataFrame:
    """Every stay's case-mix group in the version ``named`` for its year, by default the following year's."""
    t = Tables(spark, source)
    return regrouped_stays(t.stays, t.ghm_versions, named)
