"""Everything a study needs about its members' hospital stays, under all their pseudonyms.

A person may be known by several pseudonyms, through any chain of shared
person identifiers. The study's list names some of them; the others are found
through :mod:`claimspark.plans.identity`. The few stays selected this way then
cut down the large tables, stay by stay, before anything is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.operators.joins import broadcast_bounded
from claimspark.operators.published import publish_years
from claimspark.operators.storage import cut_lineage, result_path
from claimspark.plans.identity import identity_components
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

# Codes that stand for a missing diagnosis.
NO_DIAGNOSIS = ("XXXX", "xxxx", "RSSABS")


def members(beneficiaries: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every pseudonym of each individual with one in ``cohort``, and whether it is ``listed`` there itself.

    ``individual`` is the component's name, or the pseudonym itself where no
    beneficiary record knows it. Placeholders belong to nobody.
    """
    listed = cohort.select("patient_id").where(F.col("patient_id").isNotNull() & ~P.is_placeholder("patient_id")).distinct()
    known = cut_lineage(identity_components(beneficiaries).select("patient_id", F.col("component").alias("individual")))
    chosen = known.join(listed, "patient_id", "left_semi").select("individual").distinct()
    found = known.join(chosen, "individual", "left_semi").where(~P.is_placeholder("patient_id"))
    unknown = listed.join(known, "patient_id", "left_anti").withColumn("individual", F.col("patient_id"))
    every = found.select("patient_id", "individual").unionByName(unknown)
    return every.join(listed.withColumn("listed", F.lit(True)), "patient_id", "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False))
    )


def member_stays(stays: DataFrame, links: DataFrame, people: DataFrame) -> DataFrame:
    """The validly linked stays of ``people``, numbered for each individual in order of time."""
    linked = (
        links.where(P.all_equal(P.COMORBIDITY_LINK_FLAGS, "0")).join(broadcast_bounded(people), "patient_id")
        .select(*STAY_KEY, "individual", "patient_id", "listed", "admitted", "discharged")
    )
    both = stays.select(*STAY_KEY).join(broadcast_bounded(linked), STAY_KEY).dropDuplicates(STAY_KEY)
    order = Window.partitionBy("individual").orderBy("admitted", "discharged", *STAY_KEY)
    return both.withColumn("seq", F.row_number().over(order))


def stay_records(tables: Tables) -> DataFrame:
    """One row per selected stay with its distinct diagnosis and procedure codes, in byte order."""
    selected = cut_lineage(member_stays(tables.stays, tables.stay_links, members(tables.beneficiary_versions, tables.study_cohort)))
    keys = broadcast_bounded(selected.select(*STAY_KEY))
    none = F.lit(None).cast("string")

    def coded(name: str, *columns: str) -> DataFrame:
        """The selected stays' codes of one table: its other rows are dropped where it is read."""
        rows = tables.get(name).select(*STAY_KEY, F.explode(F.array(*columns)).alias("code")).where(
            F.col("code").isNotNull() & ~F.col("code").isin(*NO_DIAGNOSIS)
        )
        return rows.join(keys, STAY_KEY, "left_semi").withColumn("procedure", none)

    procedures = tables.medical_acts.select(*STAY_KEY, none.alias("code"), "procedure").where(F.col("procedure").isNotNull())
    rows = coded("stays", "principal_dx", "related_dx").unionByName(coded("unit_stays", "principal_dx", "related_dx"))
    rows = rows.unionByName(coded("associated_dx", "code")).unionByName(procedures.join(keys, STAY_KEY, "left_semi"))
    lists = rows.groupBy(*STAY_KEY).agg(
        F.sort_array(F.collect_set("code")).alias("codes"), F.sort_array(F.collect_set("procedure")).alias("procedures")
    )
    empty = F.array().cast("array<string>")
    return selected.join(lists, STAY_KEY, "left").select(
        *STAY_KEY, "individual", "patient_id", "listed", "seq", "admitted", "discharged",
        F.coalesce("codes", empty).alias("codes"), F.coalesce("procedures", empty).alias("procedures"),
    )


def cohort_stay_records_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the study members' stays with their codes and procedures as a table partitioned by year, and return it."""
    records = stay_records(Tables(spark, source))
    path = result_path(spark, "cohort_stay_records", source, output)
    years = [row.year for row in Tables(spark, source).stays.select("year").distinct().collect()]
    return publish_years(records, path, "year", years).select(*records.columns)
