"""Streaming jobs: after every file has arrived, the results equal the batch jobs, across restarts."""

from __future__ import annotations

import tempfile

from sql_check import assert_same
from pyspark.sql import functions as F

from claimspark.plans import occupancy_sql, quality_sql
from claimspark.sources.tables import read_table
from claimspark.streaming.link_validation_stream import run_link_validation_stream, streaming_link_validation_job
from claimspark.streaming.occupancy_stream import run_occupancy_stream, streaming_bed_occupancy_job


def _land(spark, source, name, folder, parts, which):
    """Copy the rows of ``name`` whose hash bucket is in ``which`` into ``folder`` as new files."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    df.where(bucket.isin(list(which))).write.mode("append").parquet(folder)


def test_stream_equals_batch_occupancy(spark, sf001):
    assert_same(streaming_bed_occupancy_job(spark, sf001, output=tempfile.mkdtemp(prefix="occ-stream-")),
                occupancy_sql.DAILY_BED_OCCUPANCY_SQL, sf001)


def test_occupancy_stream_restarts_with_late_links(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="occ-arrivals-")
    links, units, root = f"{scratch}/links", f"{scratch}/units", f"{scratch}/state"
    beds = read_table(spark, sf001, "bed_counts")
    # First run: all passages but only some links; later links arrive after a restart.
    _land(spark, sf001, "unit_stays", units, 2, [0, 1])
    _land(spark, sf001, "stay_links", links, 3, [0])
    run_occupancy_stream(spark, links, units, beds, root, max_files_per_trigger=1).count()
    _land(spark, sf001, "stay_links", links, 3, [1, 2])
    result = run_occupancy_stream(spark, links, units, beds, root, max_files_per_trigger=1)
    assert_same(result, occupancy_sql.DAILY_BED_OCCUPANCY_SQL, sf001)
    again = run_occupancy_stream(spark, links, units, beds, root)
    assert_same(again, occupancy_sql.DAILY_BED_OCCUPANCY_SQL, sf001)


def test_link_validation_stream_routes_each_row_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="link-arrivals-")
    links, root = f"{scratch}/links", f"{scratch}/state"
    stays = read_table(spark, sf001, "stays")
    _land(spark, sf001, "stay_links", links, 4, [0, 1])
    run_link_validation_stream(spark, links, stays, root, max_files_per_trigger=1).count()
    _land(spark, sf001, "stay_links", links, 4, [2, 3])
    result = run_link_validation_stream(spark, links, stays, root, max_files_per_trigger=1)
    assert_same(result, quality_sql.VALIDATE_STAY_LINKS_SQL, sf001)


def test_link_validation_stream_job(spark, odd):
    assert_same(streaming_link_validation_job(spark, odd, output=tempfile.mkdtemp(prefix="link-stream-")),
                quality_sql.VALIDATE_STAY_LINKS_SQL, odd)
