"""Regrouped stays: the named version, the nearest earlier one, never a later one."""

from __future__ import annotations

import pytest
from sql_check import assert_same

from claimspark.plans import readmission as R
from claimspark.plans import regrouping as G
from claimspark.plans import regrouping_sql as Q


def test_the_named_version_or_the_nearest_earlier_one(spark):
    stays = spark.createDataFrame([(y, "F", s) for y in (2019, 2020) for s in "abcd"], "year int, facility_id string, stay_id string")
    versions = spark.createDataFrame(
        [(2019, "F", "a", "G2019", "01C"), (2019, "F", "a", "G2020", "02C"), (2019, "F", "a", "G2021", "03C"), (2019, "F", "b", "G2017", "04C"),
         (2019, "F", "b", "G2018", "05C"), (2019, "F", "c", "G2021", "06C"), (2019, "F", "d", "G2020", None), (2019, "F", "d", "H2019", "07C"),
         (2020, "F", "a", "G2020", "08C")],
        "year int, facility_id string, stay_id string, version string, ghm string",
    )

    def found(named) -> dict:
        return {(r.year, r.stay_id): (r.version, r.ghm, r.exact) for r in G.regrouped_stays(stays, versions, named).collect()}

    assert {k: v for k, v in found(None).items() if v[0]} == {
        (2019, "a"): ("G2020", "02C", True), (2019, "b"): ("G2018", "05C", False), (2020, "a"): ("G2020", "08C", False)
    }
    assert found({2019: "G2019"}) == {
        (2019, "a"): ("G2019", "01C", True), (2019, "b"): ("G2018", "05C", False), (2019, "c"): (None, None, False), (2019, "d"): (None, None, False)
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(G.regrouped_stays_job(spark, path), Q.REGROUPED_STAYS_SQL, path) > 0


def test_readmission_timelines_can_use_named_versions(spark, sf0001):
    tables = R.Tables(spark, sf0001)
    args = tables.stays, tables.stay_links, tables.ghm_versions, tables.facility_registry, 2019, 2019
    own = {(r.stay_id, r.facility_id): r.ghm for r in R.linked_stays_years(*args).where("year = 2019").collect()}
    named = {(r.stay_id, r.facility_id): r.ghm for r in R.linked_stays_years(*args, versions_of={2019: "G2019", 2020: "G2019"}).where("year = 2019").collect()}
    # Where a stay was regrouped in its own year's version, that is the one named; others get an earlier group, if any.
    assert own and all(named[stay] == ghm for stay, ghm in own.items() if ghm and stay in named)


def test_rule_comparison_holds_the_known_rate_and_its_laws(spark, sf001):
    found = {(r.spillover, r.gap_test, r.prior_year): r for r in R.readmission_rule_comparison_job(spark, sf001).collect()}
    assert len(found) == 8
    overall = R.readmission_rate_job(spark, sf001).where("facility_id is null").first()
    same = found[True, True, False]
    assert (same.patients, same.readmitted, same.rate) == (overall.patients, overall.readmitted, overall.rate)
    for spillover, _, prior_year in found:
        assert found[spillover, False, prior_year].patients >= found[spillover, True, prior_year].patients
