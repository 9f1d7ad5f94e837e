"""Stay links validated as they arrive, each row routed once to the clean table or to quarantine.

Links are read as a file stream; stays are a static table for the orphan
check. Each micro-batch applies the same checks as the batch validation and
appends valid rows to the clean table and rejected rows, with their reason,
to the quarantine table. Both tables are partitioned by batch id and written
with dynamic partition overwrite, so a batch replayed after a restart
replaces its own rows: every row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from claimspark.operators.storage import read_written, result_path, write_partitions
from claimspark.plans.quality import check_links
from claimspark.sources.schemas import SCHEMAS, STAY_KEY
from claimspark.sources.tables import clean_columns, read_table, stream_path
from claimspark.streaming.occupancy_stream import file_stream


def run_link_validation_stream(
    spark: SparkSession, links_dir: str, stays: DataFrame, root: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate every link file available in ``links_dir`` and return each row's outcome."""
    known = stays.select(*STAY_KEY).distinct()
    checked_schema = check_links(spark.createDataFrame([], SCHEMAS["stay_links"]), known).withColumn(
        "_batch", F.lit(0).cast("long")
    ).schema

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = check_links(clean_columns(batch), known).withColumn("_batch", F.lit(batch_id).cast("long"))
        write_partitions(checked.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean", ["_batch"])
        write_partitions(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine", ["_batch"])

    query = (
        file_stream(spark, links_dir, "stay_links", max_files_per_trigger)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    clean = read_written(spark, f"{root}/clean", StructType([f for f in checked_schema if f.name != "reason"]))
    quarantine = read_written(spark, f"{root}/quarantine", checked_schema)
    return clean.select(*STAY_KEY, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")).unionByName(
        quarantine.select(*STAY_KEY, F.lit(False).alias("valid"), "reason")
    )


def streaming_link_validation_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Stream the stay links of an extract folder through validation into clean and quarantine tables."""
    root = result_path(spark, "streaming_link_validation", source, output)
    stays = read_table(spark, source, "stays")
    return run_link_validation_stream(spark, stream_path(spark, source, "stay_links"), stays, root)
