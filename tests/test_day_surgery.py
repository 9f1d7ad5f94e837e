"""Day surgery: worked two-facility example, percentile groups and reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from builders import ts, write_tables
from sql_check import assert_same
from pyspark.sql import functions as F

from claimspark.functions.ranks import percentile_group
from claimspark.plans import day_surgery as V
from claimspark.plans import day_surgery_sql as Q


@pytest.fixture(scope="module")
def two_facilities(spark):
    """Made-up year: F1 does X 10 times (2 same-day) and Y 4 times (4); F2 X 10 (1) and Y 4 (2)."""
    plan = {"F00000001": {"XXXX001": (10, 2), "YYYY001": (4, 4)},
            "F00000002": {"XXXX001": (10, 1), "YYYY001": (4, 2)}}
    tables = {"stays": [], "stay_links": [], "unit_stays": [], "medical_acts": [], "facility_registry": []}
    n = 0
    for facility, acts in plan.items():
        tables["facility_registry"].append({"year": 2020, "facility_id": facility, "reports_twice": False})
        for code, (total, same_day) in acts.items():
            for i in range(total):
                n += 1
                key = {"year": 2020, "facility_id": facility, "stay_id": f"{n:010d}"}
                end = "2020-05-01" if i < same_day else "2020-05-03"
                tables["stays"].append({**key, "ghm": "08C481"})
                tables["stay_links"].append({**key, "admitted": ts("2020-05-01"), "discharged": ts(end)})
                tables["unit_stays"].append({**key, "rum_order": 1, "site_id": facility})
                tables["medical_acts"].append({**key, "procedure": code})
    return write_tables(spark, tempfile.mkdtemp(prefix="day-surgery-case-"), tables)


def test_worked_example(spark, two_facilities):
    rows = {r.facility: r for r in V.day_surgery_index_job(spark, two_facilities,
                                                           output=f"{two_facilities}/out").collect()}
    f1, f2 = rows["F00000001"], rows["F00000002"]
    assert (f1.volume_ambu, f1.volume_inno, f1.rank_ambu, f1.rank_io, f1.rank_inno) == (6, 2, 66, 66, 33)
    assert (f2.volume_ambu, f2.volume_inno, f2.rank_ambu, f2.rank_io, f2.rank_inno) == (3, 1, 33, 33, 66)
    assert f1.io == pytest.approx(4 / 7) and f2.io == pytest.approx(1 / 7)
    assert f1.score == pytest.approx(59.4) and f2.score == pytest.approx(39.6)
    rates = {r.procedure: r.rate_a for r in V.national_day_rate_job(spark, two_facilities).collect()}
    assert rates == pytest.approx({"XXXX001": 0.15, "YYYY001": 0.75})


def test_innovation_on_same_day_count(spark, two_facilities):
    rows = V.day_surgery_index_job(spark, two_facilities, output=f"{two_facilities}/d_a", volume_of="d_a").collect()
    assert {r.volume_inno for r in rows} == {0}


def test_percentile_groups_share_ties(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (1, 40), (1, None)], "g int, v int")
    got = sorted(
        (r.v if r.v is not None else -1, r.p)
        for r in df.select("v", percentile_group("v", ["g"]).alias("p")).collect()
    )
    assert got == [(-1, None), (10, 20), (20, 50), (20, 50), (40, 80)]


def test_same_day_never_exceeds_total(spark, sf001):
    fpv = V.facility_procedure_volumes_job(spark, sf001)
    assert fpv.where(F.col("d_fa") > F.col("t_fa")).count() == 0


@pytest.mark.parametrize("job,sql", [
    ("surgical_stays_job", "SURGICAL_STAYS_SQL"),
    ("facility_volumes_job", "FACILITY_VOLUMES_SQL"),
    ("facility_procedure_volumes_job", "FACILITY_PROCEDURE_VOLUMES_SQL"),
    ("national_procedure_volumes_job", "NATIONAL_PROCEDURE_VOLUMES_SQL"),
    ("national_day_rate_job", "NATIONAL_DAY_RATE_SQL"),
    ("procedure_organisation_index_job", "PROCEDURE_ORGANISATION_INDEX_SQL"),
    ("facility_organisation_index_job", "FACILITY_ORGANISATION_INDEX_SQL"),
    ("innovative_procedures_job", "INNOVATIVE_PROCEDURES_SQL"),
    ("innovative_volume_job", "INNOVATIVE_VOLUME_SQL"),
    ("day_surgery_ranks_job", "DAY_SURGERY_RANKS_SQL"),
    ("day_surgery_index_job", "DAY_SURGERY_INDEX_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(V, job)(spark, path), getattr(Q, sql), path)


def test_surgical_test_as_written_counts_severity_letter(spark):
    from claimspark.functions.predicates import is_surgical

    df = spark.createDataFrame([("08C481",), ("05M09C",), ("05K141",), ("03K02Z",), (None,)], "ghm string")
    got = {r.ghm: (r.a, r.b) for r in df.select("ghm", is_surgical("ghm").alias("a"),
                                                  is_surgical("ghm", True).alias("b")).collect()}
    assert got == {"08C481": (True, True), "05M09C": (False, True), "05K141": (True, False),
                   "03K02Z": (True, False), None: (False, False)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_passages_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(V.day_surgery_index_by_passage_job(spark, path), Q.DAY_SURGERY_INDEX_BY_PASSAGE_SQL, path) > 0


def test_single_passages_leave_the_index_as_it_is(spark, two_facilities):
    columns = ["facility", "io", "volume_inno", "rank_io", "rank_inno"]
    by_stay = V.day_surgery_index_job(spark, two_facilities, output=f"{two_facilities}/by-stay").select(columns).collect()
    by_passage = V.day_surgery_index_by_passage_job(spark, two_facilities).collect()
    assert sorted(by_stay) == sorted(r for r in map(lambda r: tuple(r[c] for c in columns), by_passage))
    # Both do two procedures as same-day surgery.
    assert {r.facility: (r.volume_surgery, r.volume_ambu) for r in by_passage} == {"F00000001": (28, 12), "F00000002": (28, 6)}
