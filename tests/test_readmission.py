"""Readmission cohort: worked boundary cases and agreement with the reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from builders import ts, write_tables
from sql_check import assert_same

from claimspark.plans import readmission as R
from claimspark.plans import readmission_sql as Q

SURGICAL, MEDICAL, PALLIATIVE = "08C481", "05M092", "23Z02Z"
FACILITY = "350000001"


def _stays(patients):
    """Stays, links and groupings for ``patients``: {patient: [(ghm, start, end, options)]}."""
    stays, links, versions = [], [], []
    n = 0
    for patient, rows in patients.items():
        for ghm, start, end, opts in rows:
            n += 1
            year = int(end[:4])
            key = {"year": year, "facility_id": FACILITY, "stay_id": f"{n:010d}"}
            stays.append({
                **key, "entry_mode": opts.get("entry", "8"), "exit_mode": opts.get("exit", "8"),
                "nights": 3, "exit_year": year, "exit_month": int(end[5:7]),
                "age": opts.get("age", 60), "residence": "35238", "principal_unit": "01",
            })
            links.append({
                **key, "patient_id": patient, "admitted": ts(start), "discharged": ts(end),
                **{f: "0" for f in ("nir_ret", "nai_ret", "sex_ret", "sej_ret", "fho_ret", "pms_ret")},
            })
            versions.append({**key, "version": f"G{year}", "ghm": ghm})
    return {"stays": stays, "stay_links": links, "ghm_versions": versions,
            "facility_registry": [{"year": 2012, "facility_id": FACILITY, "reports_twice": False}]}


# Made-up patients; each tests one rule.
CASES = {
    "P01": [(SURGICAL, "2012-03-01", "2012-03-05", {}), (MEDICAL, "2012-03-20", "2012-03-22", {})],
    "P02": [(SURGICAL, "2012-03-01", "2012-03-05", {}), (MEDICAL, "2012-04-04", "2012-04-06", {})],
    "P03": [(SURGICAL, "2012-03-01", "2012-03-05", {}), (MEDICAL, "2012-04-05", "2012-04-06", {})],
    "P04": [(SURGICAL, "2012-03-01", "2012-03-05", {}), (MEDICAL, "2012-03-05", "2012-03-09", {})],
    "P05": [(SURGICAL, "2012-12-15", "2012-12-20", {}), (MEDICAL, "2013-01-10", "2013-01-12", {})],
    "P06": [(SURGICAL, "2012-03-01", "2012-03-05", {}), (MEDICAL, "2012-03-20", "2012-03-22", {}),
            (PALLIATIVE, "2012-09-01", "2012-09-10", {})],
    "P07": [(SURGICAL, "2012-03-01", "2012-03-05", {"exit": "9"})],
    "P08": [(SURGICAL, "2012-02-01", "2012-02-03", {}), (SURGICAL, "2012-06-01", "2012-06-04", {}),
            (MEDICAL, "2012-06-10", "2012-06-12", {})],
    "P09": [(SURGICAL, "2012-03-01", "2012-03-05", {}), (MEDICAL, "2012-03-10", "2012-03-12", {"entry": "7"}),
            (MEDICAL, "2012-03-25", "2012-03-26", {})],
    "P10": [(SURGICAL, "2012-03-01", "2012-03-05", {"age": None})],
}

# Expected couple values by patient, in timeline order.
EXPECTED = {
    "P01": [1, 2], "P02": [1, 2], "P03": [0, None], "P05": [1, 2], "P08": [None, 1, 2], "P09": [1, None, 2],
}


@pytest.fixture(scope="module")
def cases(spark):
    folder = tempfile.mkdtemp(prefix="readmission-cases-")
    return write_tables(spark, folder, _stays(CASES))


def test_worked_cases(spark, cases):
    rows = R.surgical_readmission_cohort_job(spark, cases, 2012, output=f"{cases}/out").collect()
    got: dict[str, dict[str, int]] = {}
    for r in rows:
        got.setdefault(r.patient_id, {})[r.stay_id] = r.couple
    expected = {}
    n = 0
    for patient, stays in CASES.items():
        for i, _ in enumerate(stays):
            n += 1
            couples = EXPECTED.get(patient)
            if couples and couples[i] is not None:
                expected.setdefault(patient, {})[f"{n:010d}"] = couples[i]
    assert got == expected
    gaps = {r.patient_id: r.gap for r in rows if r.couple == 2}
    assert gaps == {"P01": 15, "P02": 30, "P05": 21, "P08": 6, "P09": 20}


def test_prior_year_washout(spark):
    # A made-up patient: surgery in December 2011, then surgery in January 2012 and a readmission.
    patients = {"Q01": [(SURGICAL, "2011-12-20", "2011-12-22", {}), (SURGICAL, "2012-01-10", "2012-01-12", {}),
                        (MEDICAL, "2012-01-20", "2012-01-21", {})]}
    tables = _stays(patients)
    tables["facility_registry"].append({"year": 2011, "facility_id": FACILITY, "reports_twice": False})
    folder = write_tables(spark, tempfile.mkdtemp(prefix="prior-year-"), tables)
    plain = R.surgical_readmission_cohort_job(spark, folder, 2012, output=f"{folder}/a").collect()
    washed = R.readmission_cohort_with_prior_year_job(spark, folder, 2012, output=f"{folder}/b").collect()
    assert sorted(r.couple for r in plain) == [1, 2]
    assert washed == []


def test_rate_is_five_sixths(spark, cases):
    overall = [r for r in R.readmission_rate_job(spark, cases, 2012).collect() if r.facility_id is None]
    assert (overall[0].patients, overall[0].readmitted) == (6, 5)


def test_rerun_replaces_only_its_year(spark, cases):
    out = f"{cases}/rerun"
    first = R.surgical_readmission_cohort_job(spark, cases, 2012, output=out).count()
    again = R.surgical_readmission_cohort_job(spark, cases, 2012, output=out).count()
    R.surgical_readmission_cohort_job(spark, cases, 2013, output=out).count()
    assert first == again == R.surgical_readmission_cohort_job(spark, cases, 2012, output=out).count()


def test_all_years_equal_single_years(spark, sf001):
    out = tempfile.mkdtemp(prefix="cohorts-")
    multi = R.readmission_cohorts_all_years_job(spark, sf001, 2018, 2020, output=f"{out}/all")
    for year in (2018, 2019, 2020):
        single = R.surgical_readmission_cohort_job(spark, sf001, year, output=f"{out}/y{year}")
        a = {tuple(r) for r in multi.where(f"study_year = {year}").drop("study_year").collect()}
        b = {tuple(r) for r in single.select("year", "facility_id", "stay_id", "patient_id", "couple", "gap").collect()}
        assert a == b


@pytest.mark.parametrize("job,sql", [
    ("linked_stays_job", "LINKED_STAYS_SQL"),
    ("classify_stays_job", "CLASSIFY_STAYS_SQL"),
    ("stay_gaps_job", "STAY_GAPS_SQL"),
    ("patient_exclusions_job", "PATIENT_EXCLUSIONS_SQL"),
    ("year_end_spillover_job", "YEAR_END_SPILLOVER_SQL"),
    ("index_candidates_job", "INDEX_CANDIDATES_SQL"),
    ("readmission_candidates_job", "READMISSION_CANDIDATES_SQL"),
    ("candidate_membership_job", "CANDIDATE_MEMBERSHIP_SQL"),
    ("readmission_pairs_job", "READMISSION_PAIRS_SQL"),
    ("surgical_readmission_cohort_job", "SURGICAL_READMISSION_COHORT_SQL"),
    ("readmission_rate_job", "READMISSION_RATE_SQL"),
    ("diagnoses_long_job", "DIAGNOSES_LONG_SQL"),
    ("palliative_stays_job", "PALLIATIVE_STAYS_SQL"),
    ("medical_readmission_cohort_job", "MEDICAL_READMISSION_COHORT_SQL"),
    ("readmission_cohorts_all_years_job", "READMISSION_COHORTS_ALL_YEARS_SQL"),
    ("readmission_rate_by_year_job", "READMISSION_RATE_BY_YEAR_SQL"),
    ("medical_readmission_rate_job", "MEDICAL_READMISSION_RATE_SQL"),
    ("readmission_cohort_with_prior_year_job", "READMISSION_COHORT_WITH_PRIOR_YEAR_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(R, job)(spark, path), getattr(Q, sql), path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_split_patients_equal_one_window(spark, request, folder):
    from dataclasses import replace

    from claimspark.sources.tables import Tables

    tables = Tables(spark, request.getfixturevalue(folder))
    for rules in (R.SURGICAL, R.MEDICAL):
        plain = R.cohorts(tables, 2017, 2023, rules)
        split = R.cohorts(tables, 2017, 2023, replace(rules, split_patients=True))
        assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_split_patients_with_one_hot_patient(spark):
    # A made-up patient with a long run of surgery and readmissions, beside the worked cases.
    from dataclasses import replace

    from claimspark.sources.tables import Tables

    many = {"HOT": []}
    for i in range(400):
        day_of_year = 1 + (i * 9) % 360
        start = f"2012-{1 + (day_of_year - 1) // 30:02d}-{1 + (day_of_year - 1) % 28:02d}"
        ghm = SURGICAL if i % 3 else MEDICAL
        many["HOT"].append((ghm, start, start, {}))
    folder = write_tables(spark, tempfile.mkdtemp(prefix="hot-patient-"), _stays({**CASES, **many}))
    tables = Tables(spark, folder)
    plain = R.cohorts(tables, 2012, 2012)
    split = R.cohorts(tables, 2012, 2012, replace(R.SURGICAL, split_patients=True))
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
