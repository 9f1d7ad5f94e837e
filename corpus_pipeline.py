"""From raw documents to training windows: language, copies, near copies, repeated passages, packing.

Each stage works on what the one before kept, written as Parquet and read
again. All but the last return the columns of ``documents``; the last returns
packed windows of token ids. Rows may lack an id or share it with others: each
is judged by its own text. Repeated rows are copies of each other, and an empty
table passes through.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm import exact_dedup, language_id, packing, shingle_join, word_repeats
from claimspark.llm.blocks import materialize
from claimspark.operators.storage import shared_dir

LEAST_CERTAINTY = 0.5  # of a text's words; below it they belong to no known language


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a ``_row`` to tell rows apart, ascending with ``doc_id``: that id itself, if no row lacks or shares one.

    Otherwise rows are numbered in order of id, those without one last, and
    written, as numbers may fall differently another time.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    if ids.isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "pipeline-rows")


def _by_row(rows: DataFrame) -> DataFrame:
    """The documents as operators take them, with ``_row`` in place of the id."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose ``_row`` is not among the ids ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no recognisable language: without letters, or of uncertain words. Texts may mix languages."""
    rows = _keyed(docs)
    return _without(rows, language_id.certainties(_by_row(rows)).where(F.col("certainty") < LEAST_CERTAINTY)).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of equal texts, that with the smallest id."""
    rows = _keyed(docs)
    return _without(rows, exact_dedup.exact_copies(_by_row(rows)).where(~F.col("kept"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id."""
    rows = _keyed(docs)
    return _without(rows, shingle_join.near_copies(_by_row(rows)).where(F.col("doc_id") != F.col("component_id"))).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; drop texts of which nothing is left.

    ``n_chars`` follows the text.
    """
    rows = _keyed(docs)
    found = word_repeats.without_repeated_passages(_by_row(rows)).where("n_removed > 0")
    cut = found.select(F.col("doc_id").alias("_row"), F.col("text").alias("_text"))
    text = F.when(F.col("_text").isNotNull(), F.col("_text")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_text").isNotNull(), F.length("_text")).otherwise(F.col("n_chars"))
    joined = rows.join(cut, "_row", "left").where(F.col("_text").isNull() | (F.col("_text") != ""))
    return joined.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(c) for c in docs.columns))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, packed into windows of 4096."""
    return packing.packed_windows(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` of a folder; returns the packed windows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{shared_dir(spark)}/pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        found = stage(spark, docs, folder)
        found.write.parquet(f"{base}/{number}")
        docs = spark.read.schema(found.schema).parquet(f"{base}/{number}")
    return docs
