"""A stored readmission cohort, brought up to date as further extracts arrive.

A study year's cohort is final only when the next year's first months are in.
Each load therefore compares a checksum of every patient's stays with the one
stored, and only patients whose stays changed go through the timeline again.
What is stored is one row per patient: the checksum, the cohort rows and, from
the patient's last change, the rows before it. Checksums and cohort are
published together, so a stopped load leaves the old ones, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from claimspark.operators.published import PublishedTable
from claimspark.operators.storage import cut_lineage, result_path
from claimspark.plans.readmission import COHORT_COLUMNS, DEFAULT_YEAR, cohort, staged_stays, timeline_of, with_pairs
from claimspark.sources.tables import Tables

ANNUAL = ("stays", "stay_links", "unit_stays", "associated_dx", "ghm_versions")
_TYPES = {
    "year": IntegerType(), "admitted": TimestampType(), "discharged": TimestampType(), "couple": IntegerType(), "gap": IntegerType(),
}
_ROWS = ArrayType(StructType([StructField(c, _TYPES.get(c, StringType())) for c in COHORT_COLUMNS]))
STORED = StructType([
    StructField("patient_id", StringType()), StructField("stays", LongType()), StructField("checksum", LongType()),
    StructField("rows", _ROWS), StructField("before", _ROWS), StructField("changed_by", StringType()),
    StructField("study_year", IntegerType()),
])


class TablesUntil:
    """The tables of an extract as they stood when ``last`` was the latest year delivered."""

    def __init__(self, tables: Tables, last: int):
        self.tables, self.last = tables, last

    def __getattr__(self, name: str) -> DataFrame:
        df = getattr(self.tables, name)
        return df.where(F.col("year") <= self.last) if name in ANNUAL else df


def checksums(staged: DataFrame) -> DataFrame:
    """Per patient, the number of ``stays`` and a ``checksum`` of all their columns, whatever their order."""
    # A hash passes over NULLs, so it must also hear which columns they are in.
    values = [*(F.col(c) for c in staged.columns), *(F.col(c).isNull() for c in staged.columns)]
    return staged.groupBy("patient_id").agg(F.count(F.lit(1)).alias("stays"), F.bit_xor(F.xxhash64(*values)).alias("checksum"))


def refresh(table: PublishedTable, tables: Tables | TablesUntil, year: int, load: str) -> int:
    """Bring the stored surgical cohort of study year ``year`` up to what ``tables`` hold now.

    Patients whose stays changed are stamped with the name of the ``load``.
    Returns their number; without any, nothing is published.
    """
    staged = cut_lineage(staged_stays(tables, year, year))
    now = checksums(staged).select("patient_id", F.col("stays").alias("_stays"), F.col("checksum").alias("_checksum"))
    held = table.read(STORED).where(F.col("study_year") == year).drop("study_year")
    same = F.col("stays").eqNullSafe(F.col("_stays")) & F.col("checksum").eqNullSafe(F.col("_checksum"))
    marked = cut_lineage(held.join(now, "patient_id", "full").withColumn("_changed", ~same))
    changed = marked.where("_changed").select("patient_id")
    count = changed.count()
    if not count:
        return 0
    found = cohort(with_pairs(timeline_of(staged.join(changed, "patient_id", "left_semi"))))
    fresh = found.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct(*COHORT_COLUMNS))).alias("_rows"))
    none = F.array().cast(_ROWS)
    table.publish(
        marked.join(fresh, "patient_id", "left").select(
            "patient_id", F.col("_stays").alias("stays"), F.col("_checksum").alias("checksum"),
            F.when(F.col("_changed"), F.coalesce("_rows", none)).otherwise(F.col("rows")).alias("rows"),
            F.when(F.col("_changed"), F.coalesce("rows", none)).otherwise(F.col("before")).alias("before"),
            F.when(F.col("_changed"), F.lit(load)).otherwise(F.col("changed_by")).alias("changed_by"),
            F.lit(year).alias("study_year"),
        ),
        replaced=[year],
    )
    return count


def stored_cohort(table: PublishedTable, year: int) -> DataFrame:
    """The stored cohort rows of a study year."""
    return table.read(STORED).where(F.col("study_year") == year).select(F.inline("rows"))


def changes(table: PublishedTable, year: int, load: str) -> DataFrame:
    """Patients whose cohort rows a load changed, and whether they counted as readmitted before and after.

    NULL stands for a patient outside the cohort.
    """
    def readmitted(rows: str) -> Column:
        return F.when(F.size(rows) > 0, F.exists(rows, lambda r: r.couple == 1))

    rows = table.read(STORED).where((F.col("study_year") == year) & (F.col("changed_by") == load) & ~F.col("rows").eqNullSafe(F.col("before")))
    return rows.select("patient_id", readmitted("before").alias("readmitted_before"), readmitted("rows").alias("readmitted_after"))


def readmission_refresh_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, output: str | None = None) -> DataFrame:
    """How the cohort of a study year changes when the next year's first months arrive.

    The cohort is stored from what was known at the end of the year, then
    brought up to date. Running it again gives the same cohort and changes.
    """
    tables = Tables(spark, source)
    table = PublishedTable(spark, result_path(spark, "refreshed_readmission_cohort", source, output), "study_year")
    refresh(table, TablesUntil(tables, year), year, f"{year}")
    refresh(table, TablesUntil(tables, year + 1), year, f"{year + 1}")
    return changes(table, year, f"{year + 1}")
