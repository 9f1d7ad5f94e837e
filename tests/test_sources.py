"""Sources and sinks: code-list text, declared schemas and ingest reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimspark.plans.comorbidity import load_condition_codes
from claimspark.sources.codes import read_code_list
from claimspark.sources.database import latest_versions_query
from claimspark.sources.ingest import annual_tables_ingest_job
from claimspark.sources.tables import read_table


def test_code_list_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    path = os.path.join(folder, "codes.txt")
    # A made-up list with a comment line, a blank code and a code holding blanks.
    with open(path, "w", encoding="utf-8") as f:
        f.write("/* comment */\n1£I21\n1£I22\n2£I50 \n10£E1 19\n3£\n")
    codes = load_condition_codes(read_code_list(spark, path))
    got = {(r.condition, r.code, r.code_length) for r in codes.collect()}
    assert got == {(1, "I21", 3), (1, "I22", 3), (2, "I50", 3), (10, "E119", 4)}


def test_declared_schema_rejects_drifted_types(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([(1,)], "patient_id int").write.parquet(f"{folder}/study_cohort.parquet")
    with pytest.raises(Exception):
        read_table(spark, folder, "study_cohort").collect()


def test_ingest_rerun_replaces_years_only(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    full = {(r.table_name, r.year): r.rows for r in annual_tables_ingest_job(spark, sf001, output=out).collect()}
    again = {(r.table_name, r.year): r.rows for r in annual_tables_ingest_job(spark, sf001, 2019, 2019, output=out).collect()}
    assert again == {k: v for k, v in full.items() if k[1] == 2019}
    stays = spark.read.parquet(f"{out}/stays.parquet")
    assert stays.count() == sum(v for (t, _), v in full.items() if t == "stays")
    assert "unit_order" in spark.read.parquet(f"{out}/unit_stays.parquet").columns
    assert stays.where(F.col("residence").endswith(" ")).count() == 0


def test_latest_versions_query_aggregates_in_database():
    sql = latest_versions_query("ir_ben_r")
    assert "MAX(updated)" in sql and "GROUP BY person_id" in sql


def test_jobs_read_the_ingested_layout(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingested-")
    annual_tables_ingest_job(spark, sf001, output=out).collect()
    for name in ("beneficiary_versions", "study_cohort", "evidence", "facility_registry", "bed_counts",
                 "condition_codes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    from claimspark.plans import readmission as R

    a = R.surgical_readmission_cohort_job(spark, sf001, 2019, output=f"{out}/cohort_a").collect()
    b = R.surgical_readmission_cohort_job(spark, out, 2019, output=f"{out}/cohort_b").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    plan = R.linked_stays_job(spark, out, 2019)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
