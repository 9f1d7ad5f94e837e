"""Comorbidity: worked scores, hierarchy and drug rules, look-back dates, and reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from builders import day, write_tables
from sql_check import assert_same
from pyspark.sql import functions as F

from claimspark.plans import comorbidity as K
from claimspark.plans import comorbidity_sql as Q
from claimspark.sources.tables import Tables

# A made-up code list in the shape of the real one: (class, code).
CODES = [(1, "I21"), (10, "E119"), (14, "C50"), (16, "C78"), (17, "B20"), (4, "I63"), (9, "K70"), (15, "K72 ")]
FLAGS = dict.fromkeys(
    ["art_51_ret", "coh_nai_ret", "coh_sex_ret", "eta_num_ret", "fho_ret", "hos_nne_ret", "nai_ret",
     "num_dat_at_ret", "org_cpl_num_ret", "rng_ben_ret", "rng_nai_ret", "sej_mer_ret", "sej_ret", "sex_ret"], "0")
STAYS = {  # stay: (age, codes) for made-up cohort stays of 2023
    "0000000001": (55, ["I21", "E119"]),
    "0000000002": (45, ["C50", "C78"]),
    "0000000003": (91, ["B20"]),
    "0000000004": (65, ["I210"]),
}


@pytest.fixture(scope="module")
def cohort(spark):
    tables = {"stays": [], "stay_links": [], "associated_dx": [], "study_cohort": [{"patient_id": "P1"}] * 2,
              "condition_codes": [{"condition": c, "code": code} for c, code in CODES]}
    for stay, (age, codes) in STAYS.items():
        key = {"year": 2023, "facility_id": "350000001", "stay_id": stay}
        tables["stays"].append({**key, "age": age})
        tables["stay_links"].append({**key, "patient_id": "P1", **FLAGS})
        tables["associated_dx"] += [{**key, "code": c} for c in codes] + [{**key, "code": codes[0]}]
    return write_tables(spark, tempfile.mkdtemp(prefix="comorbidity-case-"), tables)


def test_stay_scores(spark, cohort):
    rows = {r.stay_id: (r.score_no_age, r.score) for r in
            K.stay_comorbidity_scores_job(spark, cohort, 2023, output=f"{cohort}/out").collect()}
    assert rows == {"0000000001": (2, 3), "0000000002": (8, 8), "0000000003": (4, 9), "0000000004": (1, 3)}


def test_exact_match_misses_extended_code(spark, cohort):
    rows = {r.stay_id: (r.score_no_age, r.score) for r in
            K.stay_comorbidity_scores_job(spark, cohort, 2023, output=f"{cohort}/exact", exact=True).collect()}
    assert rows["0000000004"] == (0, 2)


def test_age_points_as_written(spark, cohort):
    rows = {r.stay_id: (r.score_no_age, r.score) for r in K.stay_comorbidity_scores_job(
        spark, cohort, 2023, output=f"{cohort}/as_written", age_as_written=True).collect()}
    assert rows["0000000002"] == (8, 10)


def test_flags_are_seventeen(spark, cohort):
    for r in K.comorbidity_flags_job(spark, cohort, 2023).collect():
        assert len(r.flags) == 17 and sum(r.flags) == r.n_classes


@pytest.mark.parametrize("given,expected", [
    ({4, 10}, {4, 13}), ({10, 13}, {13}), ({14, 16}, {16}), ({9, 15}, {15}), ({1, 10, 14}, {1, 13, 14}),
])
def test_hierarchy(spark, given, expected):
    df = spark.createDataFrame([("A", c) for c in given], "person_id string, condition int")
    once = K.apply_hierarchy(df)
    assert {r.condition for r in once.collect()} == expected
    assert {r.condition for r in K.apply_hierarchy(once).collect()} == expected


def test_drug_rules(spark):
    # Made-up dispensings of 2018 for the look-back of N = 2019.
    rows = [
        ("P1", 10, "2018-02-01", "GC"), ("P1", 10, "2018-03-01", "GC"),
        ("P2", 10, "2018-02-01", "GC"), ("P2", 10, "2018-03-01", "PC"), ("P2", 10, "2018-04-01", "PC"),
        ("P3", 10, "2018-02-01", None), ("P3", 10, "2018-03-01", None), ("P3", 10, "2018-04-01", None),
        ("P4", 5, "2018-02-01", "PC"), ("P4", 5, "2018-02-01", "PC"), ("P4", 5, "2018-03-01", "PC"),
    ]
    ev = spark.createDataFrame(
        [(p, "DRUG", c, day(d), pk) for p, c, d, pk in rows],
        "patient_id string, source string, condition int, start date, pack string",
    )
    crosswalk = spark.createDataFrame([(p, p) for p in ("P1", "P2", "P3", "P4")], "person_id string, patient_id string")
    got = {(r.person_id, r.condition) for r in K.drug_evidence(ev, crosswalk, 2019).collect()}
    assert got == {("P1", 10), ("P3", 10)}


def test_lookback_rules(spark):
    hospital = spark.createDataFrame(
        [("A", 1, day("2017-01-01"), day("2017-01-03"))], "person_id string, condition int, start date, end date")
    ald = spark.createDataFrame(
        [("A", 2, day("2017-01-01"), None), ("B", 3, day("2010-05-01"), None)],
        "person_id string, condition int, start date, end date")
    got = {(r.person_id, r.condition, r.source) for r in K.lookback_evidence(hospital, ald, 2018).collect()}
    assert got == {("A", 1, "PMSI"), ("A", 2, "ALD"), ("B", 3, "ALD")}
    # N = 2017: a stay from 1 January N is kept, an illness starting that day is not.
    got = {(r.person_id, r.condition, r.source) for r in K.lookback_evidence(hospital, ald, 2017).collect()}
    assert got == {("A", 1, "PMSI"), ("B", 3, "ALD")}


def test_exact_rows_are_prefix_rows(spark, sf001):
    exact = K.diagnosis_condition_exact_job(spark, sf001)
    prefix = K.diagnosis_condition_match_job(spark, sf001)
    assert exact.subtract(prefix).count() == 0


def test_code_list_is_clean(spark, sf001):
    codes = K.load_condition_codes(Tables(spark, sf001).condition_codes)
    assert codes.where(F.col("code").contains(" ")).count() == 0
    assert codes.count() == codes.select("condition", "code").distinct().count()


@pytest.mark.parametrize("job,sql", [
    ("load_condition_codes_job", "LOAD_CONDITION_CODES_SQL"),
    ("cohort_diagnoses_job", "COHORT_DIAGNOSES_SQL"),
    ("diagnoses_wide_job", "DIAGNOSES_WIDE_SQL"),
    ("diagnosis_condition_match_job", "DIAGNOSIS_CONDITION_MATCH_SQL"),
    ("diagnosis_condition_exact_job", "DIAGNOSIS_CONDITION_EXACT_SQL"),
    ("comorbidity_flags_job", "COMORBIDITY_FLAGS_SQL"),
    ("stay_comorbidity_scores_job", "STAY_COMORBIDITY_SCORES_SQL"),
    ("patient_crosswalk_job", "PATIENT_CROSSWALK_SQL"),
    ("long_term_evidence_job", "LONG_TERM_EVIDENCE_SQL"),
    ("hospital_evidence_job", "HOSPITAL_EVIDENCE_SQL"),
    ("lookback_evidence_job", "LOOKBACK_EVIDENCE_SQL"),
    ("drug_evidence_job", "DRUG_EVIDENCE_SQL"),
    ("patient_conditions_job", "PATIENT_CONDITIONS_SQL"),
    ("patient_comorbidity_score_job", "PATIENT_COMORBIDITY_SCORE_SQL"),
    ("readmission_by_comorbidity_job", "READMISSION_BY_COMORBIDITY_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(K, job)(spark, path), getattr(Q, sql), path)
