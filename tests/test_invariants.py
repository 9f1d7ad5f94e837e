"""Invariants across jobs: grain, input-order independence, repeats, and plan shape."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from claimspark.plans import comorbidity as K
from claimspark.plans import day_surgery as V
from claimspark.plans import readmission as R
from claimspark.sources.schemas import SCHEMAS
from claimspark.sources.tables import Tables


@pytest.fixture(scope="module")
def shuffled(spark, sf001):
    """The sf0.01 tables rewritten in random order across several files, associated codes doubled."""
    folder = tempfile.mkdtemp(prefix="shuffled-")
    for name in SCHEMAS:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "associated_dx":
            df = df.unionByName(df)
        df.orderBy(F.rand(3)).repartition(5).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cohort_grain(spark, sf001):
    rows = R.cohorts(Tables(spark, sf001), 2017, 2023)
    per_patient = rows.groupBy("study_year", "patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("couple")).alias("c"))
    bad = per_patient.where(~F.col("c").cast("string").isin("[0]", "[1, 2]"))
    assert bad.count() == 0


def test_cohort_ignores_order_partitions_and_repeated_codes(spark, sf001, shuffled):
    out = tempfile.mkdtemp(prefix="order-")
    a = R.surgical_readmission_cohort_job(spark, sf001, 2020, output=f"{out}/a")
    b = R.surgical_readmission_cohort_job(spark, shuffled, 2020, output=f"{out}/b")
    assert _rows(a) == _rows(b)


def test_stay_scores_ignore_repeated_codes(spark, sf001, shuffled):
    out = tempfile.mkdtemp(prefix="scores-")
    a = K.stay_comorbidity_scores_job(spark, sf001, output=f"{out}/a")
    b = K.stay_comorbidity_scores_job(spark, shuffled, output=f"{out}/b")
    assert _rows(a) == _rows(b)


@pytest.mark.parametrize("build", [
    lambda spark, src: R.cohorts(Tables(spark, src), 2018, 2020),
    lambda spark, src: V.day_surgery_ranks_job(spark, src),
    lambda spark, src: K.patient_conditions(Tables(spark, src), 2019),
])
def test_plans_have_no_nested_loops_or_python(spark, sf001, build):
    plan = build(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoop", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
