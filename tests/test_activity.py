"""Activity statistics, row checks, episodes and identity components."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from builders import ts, write_tables
from sql_check import assert_same

from claimspark.plans import activity as A
from claimspark.plans import activity_sql as AQ
from claimspark.plans import episodes as E
from claimspark.plans import identity as I
from claimspark.plans import quality as V
from claimspark.plans import quality_sql as VQ


def test_approx_distinct_within_bounds(spark, sf001):
    est = {(r.year, r.facility_id): r.patients_est for r in A.approx_distinct_patients_job(spark, sf001).collect()}
    exact = {(r.year, r.facility_id): r.patients for r in A.distinct_patients_by_facility_year_job(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    close = 0
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        close += abs(est[k] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_close_to_exact(spark, sf001):
    rows = A.approx_nights_quantiles_job(spark, sf001).collect()
    con = duckdb.connect()
    for r in rows:
        kind = "IS NULL" if r.kind is None else f"= '{r.kind}'"
        nights = sorted(v for (v,) in con.execute(
            f"SELECT nights FROM '{sf001}/stays.parquet' WHERE nights IS NOT NULL AND year = {r.year} "
            f"AND substr(NULLIF(TRIM(ghm), ''), 3, 1) {kind}").fetchall())
        assert len(nights) == r.stays
        tol = max(1, 0.01 * len(nights))
        for q, value in ((0.5, r.median_nights), (0.9, r.p90_nights)):
            ranks = [i + 1 for i, v in enumerate(nights) if v == value]
            assert ranks and min(abs(x - q * len(nights)) for x in ranks) <= tol + 1


def test_episodes_do_not_overlap(spark):
    # Made-up links of one patient: a transfer the next day, a nested stay, then a later stay.
    key = {"year": 2020, "facility_id": "350000001"}
    links = [
        {**key, "stay_id": "1", "patient_id": "P", "admitted": ts("2020-01-01"), "discharged": ts("2020-01-10")},
        {**key, "stay_id": "2", "patient_id": "P", "admitted": ts("2020-01-11"), "discharged": ts("2020-01-12")},
        {**key, "stay_id": "3", "patient_id": "P", "admitted": ts("2020-01-02"), "discharged": ts("2020-01-03")},
        {**key, "stay_id": "4", "patient_id": "P", "admitted": ts("2020-01-14"), "discharged": ts("2020-01-15")},
        {**key, "stay_id": "5", "patient_id": "00000000000000000", "admitted": ts("2020-01-14"),
         "discharged": ts("2020-01-15")},
    ]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="episodes-"), {"stay_links": links})
    rows = sorted(E.care_episodes_job(spark, folder).collect(), key=lambda r: r.episode_no)
    assert [(r.episode_no, r.first_stay_id, r.stays) for r in rows] == [(1, "1", 3), (2, "4", 1)]


def test_identity_components_match_union_find(spark, odd):
    got = {r.patient_id: (r.component, r.pseudonyms, r.persons) for r in I.identity_components_job(spark, odd).collect()}
    edges = duckdb.sql(
        f"SELECT DISTINCT TRIM(person_id), TRIM(patient_id) FROM '{odd}/beneficiary_versions.parquet' "
        "WHERE person_id IS NOT NULL AND patient_id IS NOT NULL").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("person", a)), find(("patient", b))
        if ra != rb:
            parent[ra] = rb
    groups: dict = {}
    for a, b in edges:
        persons, patients = groups.setdefault(find(("person", a)), (set(), set()))
        persons.add(a)
        patients.add(b)
    want = {p: (min(persons), len(patients), len(persons)) for persons, patients in groups.values() for p in patients}
    assert got == want


def test_identity_chain(spark):
    # Made-up chain: persons A-B-C linked through shared pseudonyms, plus a separate person D.
    rows = [("C", "p3"), ("B", "p3"), ("B", "p2"), ("A", "p2"), ("A", "p1"), ("D", "p4")]
    df = spark.createDataFrame(rows, "person_id string, patient_id string")
    got = {r.patient_id: (r.component, r.pseudonyms, r.persons) for r in I.identity_components(df).collect()}
    assert got == {"p1": ("A", 3, 3), "p2": ("A", 3, 3), "p3": ("A", 3, 3), "p4": ("D", 1, 1)}


def test_validation_rerun_gives_same_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="validate-")
    first = sorted(map(tuple, V.validate_stays_job(spark, sf001, output=out).collect()), key=str)
    again = sorted(map(tuple, V.validate_stays_job(spark, sf001, output=out).collect()), key=str)
    assert first == again


@pytest.mark.parametrize("module,job,sql_module,sql", [
    (A, "filter_facilities_job", AQ, "FILTER_FACILITIES_SQL"),
    (A, "stays_by_case_mix_job", AQ, "STAYS_BY_CASE_MIX_SQL"),
    (A, "distinct_patients_by_facility_year_job", AQ, "DISTINCT_PATIENTS_BY_FACILITY_YEAR_SQL"),
    (A, "patient_stay_totals_job", AQ, "PATIENT_STAY_TOTALS_SQL"),
    (A, "facility_volume_percentiles_job", AQ, "FACILITY_VOLUME_PERCENTILES_SQL"),
    (A, "ghm_version_changes_job", AQ, "GHM_VERSION_CHANGES_SQL"),
    (A, "length_of_stay_summary_job", AQ, "LENGTH_OF_STAY_SUMMARY_SQL"),
    (A, "facility_year_profile_job", AQ, "FACILITY_YEAR_PROFILE_SQL"),
    (A, "active_long_term_illness_job", AQ, "ACTIVE_LONG_TERM_ILLNESS_SQL"),
    (A, "diagnosis_code_frequencies_job", AQ, "DIAGNOSIS_CODE_FREQUENCIES_SQL"),
    (V, "validate_stays_job", VQ, "VALIDATE_STAYS_SQL"),
    (V, "validate_stay_links_job", VQ, "VALIDATE_STAY_LINKS_SQL"),
    (E, "care_episodes_job", VQ, "CARE_EPISODES_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, module, job, sql_module, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(module, job)(spark, path), getattr(sql_module, sql), path)


def test_split_episodes_equal_one_window_per_patient(spark, odd):
    links = E.Tables(spark, odd).stay_links
    a = sorted(map(tuple, E.care_episodes(links, split=True, chunks=7).collect()), key=str)
    b = sorted(map(tuple, E.care_episodes(links, split=False).collect()), key=str)
    assert a == b


def test_split_episodes_with_one_hot_patient(spark):
    # Made-up links: one patient holds most stays, in chains and gaps that cross chunk boundaries.
    import datetime as dt

    rows = []
    for i in range(3000):
        start = dt.datetime(2020, 1, 1) + dt.timedelta(days=(i // 3) * 5 + (i % 3))
        rows.append((2020, "350000001", f"{i:010d}", "HOT", start, start + dt.timedelta(days=i % 4)))
    for i in range(300):
        start = dt.datetime(2021, 1, 1) + dt.timedelta(days=i * 2)
        rows.append((2021, "350000002", f"{i:010d}", f"P{i % 7}", start, start + dt.timedelta(days=1)))
    links = spark.createDataFrame(rows, "year int, facility_id string, stay_id string, patient_id string, "
                                        "admitted timestamp_ntz, discharged timestamp_ntz")
    a = sorted(map(tuple, E.care_episodes(links, split=True, chunks=16).collect()), key=str)
    b = sorted(map(tuple, E.care_episodes(links, split=False).collect()), key=str)
    assert a == b and sum(r[-1] for r in a) == len(rows)
