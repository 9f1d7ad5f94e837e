"""Reruns on corrected extracts, several extracts side by side, and folder-shaped tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimspark.operators.components import smallest_reachable
from claimspark.operators.joins import match_code_prefixes
from claimspark.plans import  readmission, risk_model
from claimspark.streaming import link_validation_stream


def test_results_of_two_extracts_are_held_at_once(spark, sf0001, sf001):
    first = readmission.surgical_readmission_cohort_job(spark, sf0001)
    rows = first.count()
    assert readmission.surgical_readmission_cohort_job(spark, sf001).count() > rows
    assert first.count() == rows


def test_a_shorter_window_only_drops_later_pairs(spark, sf001):
    month = readmission.readmission_pairs_job(spark, sf001)
    week = readmission.readmission_pairs_job(spark, sf001, days=7)
    assert sorted(map(tuple, week.collect())) == sorted(map(tuple, month.where("gap <= 7").collect()))


def test_rates_never_fall_as_the_window_grows(spark, sf001):
    rates = readmission.readmission_rates_by_window_job(spark, sf001).collect()
    by_year = {r.study_year: (r.patients, r.readmitted) for r in readmission.readmission_rate_by_year_job(spark, sf001).collect()}
    found = {(r.study_year, r.days): (r.patients, r.readmitted) for r in rates}
    assert {y: found[y, 30] for y in by_year} == by_year
    for year in by_year:
        assert found[year, 7][1] <= found[year, 14][1] <= found[year, 30][1]
        assert found[year, 7][0] == found[year, 30][0]


def test_every_index_stay_gets_a_risk(spark, sf001):
    scored = risk_model.readmission_risk_model_job(spark, sf001, 2017, 2019)
    index = readmission.index_candidates_job(spark, sf001, 2019)
    key = ["year", "facility_id", "stay_id"]
    assert sorted(map(tuple, scored.select(key).collect())) == sorted(map(tuple, index.select(key).collect()))


def test_codes_of_one_character_match(spark):
    codes = spark.createDataFrame([("F00",), ("F",), ("G1",)], "code string")
    listed = spark.createDataFrame([(1, "F"), (1, "F0"), (2, "G12")], "condition int, code string")
    assert sorted(map(tuple, match_code_prefixes(codes, listed).collect())) == [("F", 1), ("F00", 1)]


def test_a_chain_of_a_thousand_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1 if i < 999 else 0) for i in range(1, 1000)], "a long, b long")
    found = smallest_reachable(links).collect()
    assert {r.node for r in found} == set(range(1000))
    assert {r.component for r in found} == {0}


def test_streams_read_folders_and_yearly_folders(spark, sf0001, tmp_path):
    expected = link_validation_stream.streaming_link_validation_job(spark, sf0001, f"{tmp_path}/one").count()
    assert expected > 0
    links, stays = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("stay_links", "stays"))
    for kind, writer in {"flat": links.repartition(3).write, "yearly": links.write.partitionBy("year")}.items():
        writer.parquet(f"{tmp_path}/{kind}/stay_links.parquet")
        stays.write.parquet(f"{tmp_path}/{kind}/stays.parquet")
        found = link_validation_stream.streaming_link_validation_job(spark, f"{tmp_path}/{kind}", f"{tmp_path}/{kind}-out")
        assert found.count() == expected
