"""Comparisons of hospital activity against reference SQL and their laws."""

from __future__ import annotations

import pytest
from sql_check import assert_same
from pyspark.sql import functions as F

from claimspark.plans import comparisons as C
from claimspark.plans import comparisons_sql as Q


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    ("length_of_stay_index_job", "LENGTH_OF_STAY_INDEX_SQL"),
    ("case_mix_growth_job", "CASE_MIX_GROWTH_SQL"),
    ("patient_flows_job", "PATIENT_FLOWS_SQL"),
])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(getattr(C, job)(spark, path), getattr(Q, sql), path) > 0


def test_nights_used_and_expected_have_the_same_total(spark, sf001):
    for row in C.length_of_stay_index_job(spark, sf001).groupBy("year").agg(F.sum("nights").alias("used"), F.sum("expected").alias("expected")).collect():
        assert row.used == pytest.approx(row.expected)


def test_what_one_year_ends_with_the_next_begins_with(spark, sf001):
    totals = {r.year: r for r in C.case_mix_growth_job(spark, sf001).groupBy("year").agg(F.sum("before").alias("b"), F.sum("after").alias("a")).collect()}
    assert all(totals[y].a == totals[y + 1].b for y in totals if y + 1 in totals)
