"""Exact sets of patients per facility and year, kept as bitmaps.

Distinct patients can't be added up: who was treated in two years or at two
hospitals counts once. Stored as bitmaps over numbered patients, sets of any
years and facilities are united without reading the stays again.

Patients are numbered once. Those of one facility get neighbouring numbers, so
its sets fill few of the bitmaps' pages. Later extracts only number patients
not seen before, and add their years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from claimspark.operators.published import PublishedTable
from claimspark.operators.storage import result_path
from claimspark.sources.tables import Tables

NUMBERS = StructType([StructField("patient_id", StringType()), StructField("number", LongType()), StructField("since", LongType())])
SETS = StructType([
    StructField("facility_id", StringType()), StructField("page", LongType()), StructField("patients", BinaryType()),
    StructField("year", IntegerType()),
])
SPAN = 3


class PatientSets:
    """The numbers of all patients and their sets, in tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.numbers = PublishedTable(spark, f"{root}/numbers", "since")
        self.sets = PublishedTable(spark, f"{root}/sets", "year")

    def add_years(self, links: DataFrame, years: Sequence[int]) -> None:
        """Add the patients of ``years``, or replace these years. Patients keep the numbers they have."""
        rows = links.where(F.col("year").isin(list(years)) & F.col("patient_id").isNotNull()).select("year", "facility_id", "patient_id")
        known = self.numbers.read(NUMBERS)
        unseen = rows.join(known, "patient_id", "left_anti").groupBy("patient_id").agg(F.min("facility_id").alias("_home"))
        following = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        new = unseen.repartitionByRange("_home", "patient_id").sortWithinPartitions("_home", "patient_id").select(
            "patient_id", (F.monotonically_increasing_id() + following).alias("number"), F.lit(following).alias("since")
        )
        self.numbers.publish(new)
        numbered = rows.distinct().join(self.numbers.read(NUMBERS).drop("since"), "patient_id")
        pages = numbered.groupBy("year", "facility_id", F.bitmap_bucket_number("number").alias("page")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("patients")
        )
        self.sets.publish(pages, replaced=years)

    def read(self) -> DataFrame:
        """``year``, ``facility_id``, ``page`` and the page's ``patients`` as a bitmap."""
        return self.sets.read(SETS)


def distinct_patients(sets: DataFrame, *by: str, **counts: Column) -> DataFrame:
    """Per ``by``, the distinct patients in all sets for which each condition in ``counts`` holds."""
    # A NULL bitmap adds nobody.
    united = sets.groupBy(*by, "page").agg(*(F.bitmap_or_agg(F.when(c, F.col("patients"))).alias(name) for name, c in counts.items()))
    return united.groupBy(*by).agg(*(F.sum(F.bitmap_count(name)).alias(name) for name in counts))


def patients_over_years_job(spark: SparkSession, source: str, span: int = SPAN, output: str | None = None) -> DataFrame:
    """Distinct patients of each facility in the ``span`` years up to each year with patients, and how many of them are new.

    New are those whom the facility hadn't treated in the earlier years of the
    span. The row without a facility counts every patient of the country once.
    """
    links = Tables(spark, source).stay_links
    kept = PatientSets(spark, result_path(spark, "patient_sets", source, output))
    # A handful of values, bounded by the time span.
    years = sorted(r.year for r in links.select("year").distinct().collect())
    kept.add_years(links, years)
    spans = kept.read().withColumn("back", F.explode(F.array(*(F.lit(i) for i in range(span)))))
    spans = spans.withColumn("until", F.col("year") + F.col("back"))
    places = F.explode(F.array(F.col("facility_id"), F.lit(None).cast("string")))
    everywhere = spans.select("until", "back", "page", "patients", places.alias("facility_id"))
    counted = distinct_patients(everywhere, "until", "facility_id", patients=F.lit(True), earlier=F.col("back") > 0, present=F.col("back") == 0)
    return counted.where("present > 0").select(
        F.col("until").alias("year"), "facility_id", "patients", (F.col("patients") - F.col("earlier")).alias("new_patients")
    )
