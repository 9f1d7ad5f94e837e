"""Stored patient sets and ranks over many tasks, against SQL and plain windows."""

from __future__ import annotations

import pytest
from sql_check import assert_same
from pyspark.sql import functions as F

from claimspark.functions.ranks import percentile_group
from claimspark.operators.ranking import with_percentile_group
from claimspark.plans import activity as A
from claimspark.plans import activity_sql as Q
from claimspark.plans import patient_sets as S


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_patients_over_years_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(S.patients_over_years_job(spark, path), Q.PATIENTS_OVER_YEARS_SQL, path) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_patient_use_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(A.patient_use_percentiles_job(spark, path), Q.PATIENT_USE_PERCENTILES_SQL, path) > 0


def test_years_added_later_keep_earlier_numbers(spark, tmp_path):
    schema = "year int, facility_id string, patient_id string"
    first = spark.createDataFrame([(2019, "F1", "a"), (2019, "F1", "b"), (2019, "F2", "a"), (2019, "F2", None)], schema)
    kept = S.PatientSets(spark, str(tmp_path))
    kept.add_years(first, [2019])
    numbers = {r.patient_id: r.number for r in kept.numbers.read(S.NUMBERS).collect()}
    kept.add_years(spark.createDataFrame([(2020, "F1", "b"), (2020, "F1", "c")], schema), [2020])
    kept.add_years(first, [2019])
    later = {r.patient_id: r.number for r in kept.numbers.read(S.NUMBERS).collect()}
    assert numbers.items() <= later.items() and len(set(later.values())) == len(later) == 3
    found = S.distinct_patients(kept.read(), "facility_id", everyone=F.lit(True), early=F.col("year") == 2019)
    assert {tuple(r) for r in found.collect()} == {("F1", 3, 2), ("F2", 1, 1)}


@pytest.mark.parametrize("chunks", [1, 7])
def test_ranks_equal_those_of_one_window(spark, chunks):
    rows = [(g, v) for g in (1, 2, None) for v in [*range(40), *[5] * 30, None]]
    df = spark.createDataFrame(rows, "g int, v int")
    spread = with_percentile_group(df, "v", ["g"], "p", chunks=chunks).collect()
    whole = df.select("g", "v", percentile_group("v", ["g"]).alias("p")).collect()
    assert sorted(map(str, spread)) == sorted(map(str, whole))
