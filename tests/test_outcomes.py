"""Outcome reports: totals that must agree with the cohorts they describe, and worked recounts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimspark.plans import comorbidity, day_surgery, outcomes, readmission


def test_causes_add_up_to_all_readmissions(spark, sf001):
    cohort = readmission.readmission_cohorts_all_years_job(spark, sf001)
    dx = spark.read.parquet(f"{sf001}/stays.parquet").select("year", "facility_id", "stay_id", "principal_dx")
    back = cohort.where("couple = 2").join(dx, ["year", "facility_id", "stay_id"]).collect()
    found = outcomes.readmission_causes_job(spark, sf001).collect()
    by_cause = Counter()
    for r in found:
        by_cause[r.cause] += r.readmissions
    code = [(r.principal_dx or "").strip() for r in back]
    assert by_cause == Counter(None if c in ("", "XXXX", "xxxx", "RSSABS") else c[:3] for c in code)
    shares = defaultdict(float)
    for r in found:
        shares[r.root] += r.share
        assert r.same_facility <= r.readmissions and 1 <= r.gap_mean <= 30
    assert all(s == pytest.approx(1) for s in shares.values())


def test_deaths_after_surgery(spark, sf001):
    found = outcomes.surgical_mortality_job(spark, sf001).collect()
    assert sum(r.deaths_90 for r in found) > 0
    assert all(r.deaths_30 <= r.deaths_90 <= r.stays for r in found)
    assert all(r.rate_30 == r.deaths_30 / r.stays for r in found)
    links = spark.read.parquet(f"{sf001}/stay_links.parquet").where(
        "admitted is not null and trim(patient_id) not in ('', '00000000000000000', 'ZZZZZZZZZZZZZZZZZ')"
    )
    stays = day_surgery.surgical_stays_job(spark, sf001).join(links, ["year", "facility_id", "stay_id"], "left_semi")
    assert sum(r.stays for r in found) == stays.count()


def test_prevalence_counts_every_class_and_person(spark, sf001):
    found = outcomes.condition_prevalence_job(spark, sf001).collect()
    by_department = defaultdict(list)
    for r in found:
        by_department[r.department].append(r)
        assert 0 <= r.persons <= r.population and r.rate == r.persons / r.population
    for rows in by_department.values():
        assert sorted(r.condition for r in rows) == list(range(1, 18))
        assert len({r.population for r in rows}) == 1
    having = comorbidity.patient_conditions_job(spark, sf001).groupBy("condition").agg(F.count("*").alias("n")).collect()
    assert {r.condition for r in found if r.persons} <= {r.condition for r in having}


def test_expected_readmissions_add_up_to_the_observed(spark, sf001):
    found = outcomes.facility_readmission_ratio_job(spark, sf001).collect()
    assert sum(r.expected for r in found) == pytest.approx(sum(r.readmitted for r in found))
    rates = {r.facility_id: (r.patients, r.readmitted) for r in readmission.readmission_rate_job(spark, sf001).collect() if r.facility_id}
    assert {r.facility_id: (r.patients, r.readmitted) for r in found} == rates
    assert all(not r.ratio for r in found if not r.readmitted)
