"""Row checks on incoming claims: each row is kept, or quarantined with its first failing reason.

Checks are column expressions evaluated in one projection; the only join is
the orphan check of links against stays, on the stay key. Valid rows go to a
clean table partitioned by year and rejected rows, with their reason, to a
quarantine table; both are replaced whole, so a rerun over the same input
gives the same two tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.operators.storage import cut_lineage, read_written, replace_table, result_path
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

MAX_AGE = 120


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition holds, NULL when none does."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        expr = F.when(P.is_true(failed), F.lit(name)).otherwise(expr)
    return expr


def stay_checks() -> list[tuple[str, Column]]:
    """Named failure conditions for a stay row, in the order they are reported."""
    ghm = F.col("ghm")
    return [
        ("exit_year", F.col("exit_year").isNull() | (F.col("exit_year") != F.col("year"))),
        ("nights", F.col("nights").isNull() | (F.col("nights") < 0)),
        ("age", F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > MAX_AGE)),
        ("ghm", ghm.isNotNull() & ~((F.length(ghm) == 6) & F.substring(ghm, 1, 2).rlike("^[0-9][0-9]$"))),
        ("mode", F.col("entry_mode").isNull() | F.col("exit_mode").isNull()),
    ]


def check_stays(stays: DataFrame) -> DataFrame:
    """Stays with ``reason``, the first failing check or NULL."""
    return stays.withColumn("reason", first_failure(stay_checks()))


def link_checks(has_stay: Column) -> list[tuple[str, Column]]:
    """Named failure conditions for a stay-link row, in the order they are reported."""
    admitted, discharged = F.col("admitted"), F.col("discharged")
    text = F.col("entry_text")
    entry_ok = P.is_true(
        text.rlike("^[0-9]{8}$") & (F.try_to_date(text, "ddMMyyyy") == F.to_date(admitted))
    )
    flags_ok = P.all_equal(P.READMISSION_LINK_FLAGS, "0")
    return [
        ("patient", F.col("patient_id").isNull() | P.is_placeholder("patient_id")),
        ("dates", admitted.isNull() | discharged.isNull() | (discharged < admitted)),
        ("entry_text", ~entry_ok),
        ("orphan", ~has_stay),
        ("linkage", ~flags_ok),
    ]


def check_links(links: DataFrame, stays: DataFrame) -> DataFrame:
    """Stay links with ``reason``, the first failing check or NULL."""
    known = stays.select(*STAY_KEY).distinct().withColumn("_has_stay", F.lit(True))
    joined = links.join(known, STAY_KEY, "left")
    return joined.withColumn("reason", first_failure(link_checks(F.coalesce("_has_stay", F.lit(False))))).drop(
        "_has_stay"
    )


def route(checked: DataFrame, root: str) -> None:
    """Write valid rows to ``root/clean`` and rejected rows with their reason to ``root/quarantine``.

    Both tables are replaced whole (partitioned by year), so a year whose rows
    all pass keeps no stale quarantine rows from an earlier run.
    """
    replace_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean", ["year"])
    replace_table(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine", ["year"])


def routed_result(spark: SparkSession, root: str, checked: DataFrame) -> DataFrame:
    """Per-row outcome read back from the two tables written from ``checked``."""
    clean = read_written(spark, f"{root}/clean", checked.drop("reason").schema)
    quarantine = read_written(spark, f"{root}/quarantine", checked.schema)
    return clean.select(*STAY_KEY, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")).unionByName(
        quarantine.select(*STAY_KEY, F.lit(False).alias("valid"), "reason")
    )


def validate_stays_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Check every stay, write the clean and quarantine tables, and return each row's outcome."""
    stays = Tables(spark, source).stays
    root = result_path(spark, "validated_stays", source, output)
    checked = check_stays(stays)
    route(checked, root)
    return routed_result(spark, root, checked)


def validate_stay_links_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Check every stay link, write the clean and quarantine tables, and return each row's outcome."""
    t = Tables(spark, source)
    root = result_path(spark, "validated_stay_links", source, output)
    # Two tables are written from it: the join to stays runs once.
    checked = cut_lineage(check_links(t.stay_links, t.stays))
    route(checked, root)
    return routed_result(spark, root, checked)
