"""Daily bed occupancy kept current from stay links and unit passages arriving as files.

Links and passages are read as two file streams, tagged and unioned into one
stream, so a single ``foreachBatch`` sees them in one order. Each micro-batch

1. lands its rows, cleaned, in two landing tables partitioned by the batch id
   (dynamic overwrite: a batch replayed after a restart replaces its own rows,
   so nothing is counted twice), then
2. recomputes daily occupancy from everything landed so far, but only for the
   facilities and occupancy years the batch touched, and overwrites those
   ``(year, facility_id)`` partitions of the result.

Because the result is recomputed from landed rows rather than incremented, a
passage whose link arrives in a later batch is counted when the link lands,
and the final table equals the batch job over the same rows. Progress lives in
the stream checkpoint; the landing and result tables live in the shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimspark.operators.storage import read_written, result_path, write_partitions
from claimspark.plans.occupancy import DAILY_SCHEMA, FIRST_YEAR, LAST_YEAR, daily_occupancy_years
from claimspark.sources.schemas import SCHEMAS
from claimspark.sources.tables import clean_columns, read_table, stream_path


def file_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _tagged_stream(spark: SparkSession, links: str, units: str, max_files: int | None) -> DataFrame:
    first = file_stream(spark, links, "stay_links", max_files).withColumn("_table", F.lit("stay_links"))
    second = file_stream(spark, units, "unit_stays", max_files).withColumn("_table", F.lit("unit_stays"))
    return first.unionByName(second, allowMissingColumns=True)


class OccupancyStream:
    """The landing tables, result table and per-batch update of the streaming occupancy."""

    def __init__(self, spark: SparkSession, beds: DataFrame, root: str, first: int, last: int):
        self.spark, self.beds, self.root, self.first, self.last = spark, beds, root, first, last
        self.result_path = f"{root}/daily_bed_occupancy"

    def landed(self, name: str) -> DataFrame:
        schema = StructType([*SCHEMAS[name].fields, StructField("_batch", LongType())])
        return read_written(self.spark, f"{self.root}/landed/{name}", schema).drop("_batch")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        touched = []
        for name in ("stay_links", "unit_stays"):
            rows = batch.where(F.col("_table") == name).select(*SCHEMAS[name].fieldNames())
            rows = clean_columns(rows).withColumn("_batch", F.lit(batch_id).cast("long"))
            write_partitions(rows, f"{self.root}/landed/{name}", ["_batch"])
            touched.append(rows.select("facility_id", "year"))
        links, units = self.landed("stay_links"), self.landed("unit_stays")
        pairs = touched[0].unionByName(touched[1])
        # A row of year Y feeds occupancy years Y (its own) and Y-1 (admitted the year before).
        affected = (
            pairs.select("facility_id", F.explode(F.array(F.col("year"), F.col("year") - 1)).alias("year"))
            .where(F.col("year").between(self.first, self.last))
            .distinct()
        )
        facilities = affected.select("facility_id").distinct()
        daily = daily_occupancy_years(
            links.join(facilities, "facility_id", "left_semi"),
            units.join(facilities, "facility_id", "left_semi"),
            self.beds, self.first, self.last,
        ).join(affected, ["year", "facility_id"], "left_semi")
        write_partitions(daily.to(DAILY_SCHEMA), self.result_path, ["year", "facility_id"])

    def result(self) -> DataFrame:
        """The result table, read with its declared schema (partition values stay text)."""
        df = read_written(self.spark, self.result_path, DAILY_SCHEMA)
        return df.where(F.col("year").between(self.first, self.last)).select(
            "day", "facility_id", "unit_type", "patients", "beds", "rate"
        )


def run_occupancy_stream(
    spark: SparkSession, links_dir: str, units_dir: str, beds: DataFrame, root: str,
    first: int = FIRST_YEAR, last: int = LAST_YEAR, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available in the two folders, then return the result table.

    Runs with an available-now trigger: it drains what has arrived and stops;
    run it again (or on a schedule) to pick up later files. The checkpoint
    under ``root`` records which files were processed, so a restart neither
    loses nor repeats a file.
    """
    job = OccupancyStream(spark, beds, root, first, last)
    query = (
        _tagged_stream(spark, links_dir, units_dir, max_files_per_trigger)
        .writeStream.foreachBatch(job.update)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job.result()


def streaming_bed_occupancy_job(
    spark: SparkSession, source: str, first: int = FIRST_YEAR, last: int = LAST_YEAR, output: str | None = None,
) -> DataFrame:
    """Stream the links and passages of an extract folder into the daily occupancy table."""
    root = result_path(spark, "streaming_bed_occupancy", source, output)
    beds = read_table(spark, source, "bed_counts")
    return run_occupancy_stream(
        spark, stream_path(spark, source, "stay_links"), stream_path(spark, source, "unit_stays"), beds, root, first, last,
    )
