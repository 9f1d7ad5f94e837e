"""Token files: the ids of all documents in ORC, in order of document id.

ORC keeps integers run-length encoded in stripes, with the smallest and
largest value of every column per stripe and per 10,000 rows, and here a Bloom
filter on ``doc_id``. Readers take stripes in parallel and skip those that
can't hold the documents they ask for.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from claimspark.llm.blocks import documents, read_documents
from claimspark.llm.encoding import encoded, read_tokenizer, worker_pieces
from claimspark.operators.storage import shared_dir

STRIPE_BYTES = 64 << 20


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text with a tokenizer file, end it with ``end_id``, and write all in order of ``doc_id``.

    The files hold ``doc_id``, ``part`` (its place among the files), ``n_tokens``
    and ``ids``. A null text counts as empty and has the end id alone; rows
    without a ``doc_id`` are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part = worker_pieces(definition.value), TaskContext.get().partitionId()
        for doc_ids, ids, lengths in encoded(batches, pieces):
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            bounds = np.r_[0, np.cumsum(lengths + 1)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            columns = [pa.array(doc_ids), pa.array([part] * len(doc_ids), pa.int32()), pa.array(lengths + 1), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids"])

    # Texts are ordered before they are encoded, as ordering reads its input twice.
    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, "doc_id long, part int, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", 10_000).option("compression", "zstd").orc(path)
    )


def read_tokens(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """Documents of token files, optionally only ids from ``low`` to ``high``, which skips other stripes."""
    tokens = spark.read.schema("doc_id long, part int, n_tokens long, ids array<int>").orc(path)
    if low is not None:
        tokens = tokens.where(F.col("doc_id") >= low)
    return tokens if high is None else tokens.where(F.col("doc_id") <= high)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of token files starts among all ids, its number of ids, and their checksum."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.asarray(ids.values, np.uint32).tobytes()) for ids in batch["ids"]]
            columns = [batch["doc_id"], batch["part"], batch["n_tokens"], pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids_crc32"])

    files = read_tokens(spark, path)
    # One number per file comes before; only rows of one file are added up in order.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    rows = files.mapInArrow(checksums, "doc_id long, part int, n_tokens long, ids_crc32 long")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_upto", inside).join(before, "part").select(
        "doc_id", (F.col("before") + F.col("_upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of ``documents``, by the byte tokenizer in ``$TOKENIZER_DIR``, and read positions from the files."""
    path = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_tokens(read_documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_positions(spark, path)
