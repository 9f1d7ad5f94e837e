"""What became of patients: causes of readmission, deaths after surgery, chronic conditions, fair comparisons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.plans.comorbidity import N_CLASSES, age_points, patient_conditions, with_score_band
from claimspark.plans.day_surgery import surgical_stays
from claimspark.plans.population import study_population
from claimspark.plans.readmission import DEFAULT_YEAR, SURGICAL, cohorts, timeline, with_pairs
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

NO_DIAGNOSIS = ("XXXX", "xxxx", "RSSABS")


def readmission_causes_job(spark: SparkSession, source: str, first: int = 2017, last: int = 2023) -> DataFrame:
    """Why surgical patients come back: per case-mix root of the index stay, the readmissions' principal diagnoses.

    A cause is the first three characters of the diagnosis, NULL when none was
    coded. ``share`` is out of all readmissions of the root.
    """
    t = Tables(spark, source)
    index, back = F.col("couple") == 1, F.col("couple") == 2
    pairs = cohorts(t, first, last).where(index | back).groupBy("study_year", "patient_id").agg(
        F.max(F.when(index, F.struct("ghm", "facility_id"))).alias("index"),
        F.max(F.when(back, F.struct(*STAY_KEY, "gap"))).alias("back"),
    ).where(F.col("index").isNotNull() & F.col("back").isNotNull())
    pairs = pairs.select(F.substring("index.ghm", 1, 5).alias("root"), F.col("index.facility_id").alias("_index_facility"), "back.*")
    diagnoses = t.stays.where(F.col("year").between(first, last + 1)).select(*STAY_KEY, "principal_dx")
    cause = F.when(~P.in_values("principal_dx", NO_DIAGNOSIS), F.substring("principal_dx", 1, 3))
    counted = pairs.join(diagnoses, STAY_KEY).groupBy("root", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("readmissions"),
        F.count_if(F.col("_index_facility") == F.col("facility_id")).alias("same_facility"),
        F.avg("gap").alias("gap_mean"),
    )
    share = F.col("readmissions") / F.sum("readmissions").over(Window.partitionBy("root"))
    return counted.select("root", "cause", "readmissions", share.alias("share"), "same_facility", "gap_mean")


def surgical_mortality_job(spark: SparkSession, source: str, years: Sequence[int] | None = None) -> DataFrame:
    """Deaths within 30 and 90 days of admission for surgery, per year and facility, in hospital or later.

    A death in hospital is dated by the discharge, any other by the earliest
    date among the patient's current records. Every stay counts by itself.
    """
    t = Tables(spark, source)
    surgery = surgical_stays(t.stays, t.stay_links, t.unit_stays, t.facility_registry, years,
                             carry=["exit_mode", "patient_id", "admitted", "discharged"])
    surgery = surgery.where(F.col("admitted").isNotNull() & F.col("patient_id").isNotNull() & ~P.is_placeholder("patient_id"))
    deaths = study_population(t.beneficiary_versions).groupBy("patient_id").agg(F.min("died").alias("died"))
    in_hospital = F.when(P.equals("exit_mode", P.DEATH), F.to_date("discharged"))
    days = F.date_diff(F.coalesce(in_hospital, F.col("died")), F.to_date("admitted"))
    return surgery.join(deaths.where("died is not null"), "patient_id", "left").groupBy("year", "facility").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(days.between(0, 30)).alias("deaths_30"),
        F.count_if(days.between(0, 90)).alias("deaths_90"),
    ).withColumn("rate_30", F.col("deaths_30") / F.col("stays"))


def condition_prevalence_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per department, how many persons alive at the start of the year have each chronic condition class.

    A person counts once in every department that their current records name.
    Classes that nobody has are listed with zero persons.
    """
    t = Tables(spark, source)
    alive = F.col("died").isNull() | (F.col("died") >= F.lit(dt.date(year, 1, 1)))
    people = study_population(t.beneficiary_versions).where(~F.col("fictitious") & alive).select("department", "person_id").distinct()
    classes = patient_conditions(t, year).groupBy("person_id").agg(F.collect_set("condition").alias("classes"))
    numbers = range(1, N_CLASSES + 1)
    counted = people.join(classes, "person_id", "left").groupBy("department").agg(
        F.count(F.lit(1)).alias("population"), *(F.count_if(F.array_contains("classes", c)).alias(f"_{c}") for c in numbers)
    )
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("condition"), F.col(f"_{c}").alias("persons")) for c in numbers)))
    return counted.select("department", "population", each.alias("_c")).select(
        "department", "_c.condition", "population", "_c.persons", (F.col("_c.persons") / F.col("population")).alias("rate")
    )


def facility_readmission_ratio_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Observed 30-day surgical readmissions of each facility over those expected from age and comorbidity.

    A patient is expected to return as often as all patients with the same age
    points and comorbidity score band do.
    """
    t = Tables(spark, source)
    paired = with_pairs(timeline(t, year, year, SURGICAL)).where(F.col("couple").isin(0, 1))
    index_rows = paired.select(*STAY_KEY, "couple", age_points(F.col("age")).alias("p_age"))
    strata = with_score_band(index_rows, t, year).groupBy("facility_id", "p_age", "band").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("couple") == 1).alias("readmitted")
    )
    alike = Window.partitionBy("p_age", "band")
    rate = F.sum("readmitted").over(alike) / F.sum("patients").over(alike)
    return strata.withColumn("expected", F.col("patients") * rate).groupBy("facility_id").agg(
        F.sum("patients").alias("patients"), F.sum("readmitted").alias("readmitted"), F.sum("expected").alias("expected")
    ).withColumn("ratio", F.when(F.col("expected") > 0, F.col("readmitted") / F.col("expected")))
