"""A stored readmission cohort kept up to date equals one computed anew."""

from __future__ import annotations

from builders import ts, write_tables

from claimspark.functions.predicates import READMISSION_LINK_FLAGS
from claimspark.operators.published import PublishedTable
from claimspark.plans import readmission as R
from claimspark.plans import readmission_refresh as F


def _cohort(df) -> list[tuple]:
    return sorted(map(str, df.select(R.COHORT_COLUMNS).collect()))


def test_each_load_gives_the_cohort_of_a_full_run(spark, sf001, tmp_path):
    tables, table = R.Tables(spark, sf001), PublishedTable(spark, f"{tmp_path}/cohort", "study_year")
    early = F.TablesUntil(tables, 2019)
    patients = F.refresh(table, early, 2019, "first")
    before = {r.patient_id: r for r in table.read(F.STORED).collect()}
    assert patients == len(before)
    first = _cohort(R.cohorts(early, 2019, 2019))
    assert _cohort(F.stored_cohort(table, 2019)) == first != []

    changed = F.refresh(table, tables, 2019, "second")
    assert 0 < changed < patients / 2
    full = _cohort(R.cohorts(tables, 2019, 2019))
    assert _cohort(F.stored_cohort(table, 2019)) == full
    after = {r.patient_id: r for r in table.read(F.STORED).collect()}
    assert all(after[p] == row for p, row in before.items() if after[p].changed_by == "first")

    def readmitted(rows) -> bool | None:
        return any(r.couple == 1 for r in rows) if rows else None

    expected = {
        p: (readmitted(before[p].rows if p in before else []), readmitted(row.rows))
        for p, row in after.items() if row.rows != (before[p].rows if p in before else [])
    }
    found = {r.patient_id: (r.readmitted_before, r.readmitted_after) for r in F.changes(table, 2019, "second").collect()}
    assert found == expected

    # The same load again changes nothing.
    assert F.refresh(table, tables, 2019, "second") == 0
    assert {r.patient_id: (r.readmitted_before, r.readmitted_after) for r in F.changes(table, 2019, "second").collect()} == found


def test_a_checksum_tells_which_column_is_null(spark):
    schema = "patient_id string, one string, two string"
    one = F.checksums(spark.createDataFrame([("p", "x", None)], schema)).first().checksum
    two = F.checksums(spark.createDataFrame([("p", None, "x")], schema)).first().checksum
    assert one != two


def test_the_job_runs_again_with_the_same_result(spark, odd, tmp_path):
    found = [sorted(map(str, F.readmission_refresh_job(spark, odd, output=f"{tmp_path}/odd").collect())) for _ in range(2)]
    assert found[0] == found[1]


def test_a_january_return_counts_once_its_extract_is_in(spark, tmp_path):
    """Made-up patients operated on in December 2019: one comes back in January, one doesn't."""
    stays = [("back", 2019, "2019-12-10", "2019-12-15"), ("back", 2020, "2020-01-05", "2020-01-09"), ("stays home", 2019, "2019-12-10", "2019-12-15")]
    tables = {"stays": [], "stay_links": [], "ghm_versions": []}
    for n, (patient, year, start, end) in enumerate(stays):
        key = {"year": year, "facility_id": "F00000001", "stay_id": f"{n:010d}"}
        tables["stays"].append({**key, "entry_mode": "8", "exit_mode": "8", "nights": 4, "exit_month": int(end[5:7]), "age": 50, "residence": "35000"})
        tables["stay_links"].append({**key, "patient_id": patient, "admitted": ts(start), "discharged": ts(end), **dict.fromkeys(READMISSION_LINK_FLAGS, "0")})
        tables["ghm_versions"].append({**key, "version": f"G{year}", "ghm": "08C481"})
    folder = write_tables(spark, f"{tmp_path}/tables", tables)
    found = F.readmission_refresh_job(spark, folder, output=f"{tmp_path}/cohort").collect()
    assert [tuple(r) for r in found] == [("back", False, True)]
