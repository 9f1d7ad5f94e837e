"""The study extraction: people found through other pseudonyms, odd codes, and agreement with its SQL."""

from __future__ import annotations

import pytest
from builders import ts, write_tables
from sql_check import assert_same

from claimspark.functions.predicates import COMORBIDITY_LINK_FLAGS
from claimspark.plans import study_extract as S
from claimspark.plans import study_extract_sql as Q


def test_stays_are_found_under_other_pseudonyms(spark, tmp_path):
    def stay(i: int, patient: str | None, day: int, **more) -> tuple[dict, dict]:
        key = {"year": 2020, "facility_id": "F", "stay_id": f"{i}"}
        flags = dict.fromkeys(COMORBIDITY_LINK_FLAGS, "0")
        link = {**key, "patient_id": patient, "admitted": ts(f"2020-01-{day:02}"), "discharged": ts("2020-02-01"), **flags, **more}
        return {**key, "principal_dx": "I21 ", "related_dx": "XXXX"}, link

    # Made-up people: P1 is listed; P1 and P2 share a person, P2 and P3 another. P4 is listed and unknown, P5 is neither.
    pairs = [stay(1, "P1", 9), stay(2, "P2", 3), stay(3, "P3", 5), stay(4, "P4", 1), stay(5, "P5", 1), stay(6, None, 1),
             stay(7, "Z" * 17, 1), stay(8, "P1", 2, sex_ret="1")]
    stays, links = map(list, zip(*pairs))
    one = {"year": 2020, "facility_id": "F"}
    folder = write_tables(spark, str(tmp_path), {
        "stays": [*stays, stays[0]], "stay_links": [*links, links[0]],
        "beneficiary_versions": [{"person_id": a, "patient_id": b} for a, b in
                                 [("B", "P1"), ("B", "P2"), ("A", "P2"), ("A", "P3"), ("C", "P5"), ("C", "Z" * 17), ("B", "0" * 17)]],
        "study_cohort": [{"patient_id": p} for p in ["P1", "P1", "P4", "Z" * 17]],
        "unit_stays": [{**one, "stay_id": "2", "principal_dx": "C50", "related_dx": "I21"}],
        "associated_dx": [{**one, "stay_id": "2", "code": c} for c in ["b1", "B2", "B2", " ", None, "RSSABS"]],
        "medical_acts": [{**one, "stay_id": "3", "procedure": p} for p in ["HBLD001", "ABCD002", "HBLD001 "]],
    })
    found = S.cohort_stay_records_job(spark, folder)
    assert {(r.stay_id, r.individual, r.listed, r.seq, *r.codes, *r.procedures) for r in found.collect()} == {
        ("2", "A", False, 1, "B2", "C50", "I21", "b1"), ("3", "A", False, 2, "I21", "ABCD002", "HBLD001"),
        ("1", "A", True, 3, "I21"), ("4", "P4", True, 1, "I21"),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(S.cohort_stay_records_job(spark, path), Q.COHORT_STAY_RECORDS_SQL, path) > 0
