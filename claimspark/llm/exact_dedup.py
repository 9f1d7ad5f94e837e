"""Exact duplicates: texts that are the same but for the kind and amount of white space.

Texts are grouped by a 128-bit hash. A group's smallest and largest text, byte
by byte, tell whether all of it is one text; both are kept by the aggregation
that also finds the smallest id, so a text with millions of copies leaves each
task as one row. Groups in which two texts met are split by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.blocks import documents, materialize, read_documents

# A run of white space other than a lone space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x09-\x0D\x20]*|\x20[\x09-\x0D\x20]+"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _groups(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.groupBy(*keys).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
                                    F.min("norm").alias("low"), F.max("norm").alias("high"))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Each document with its group of equal texts: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The row with the smallest ``doc_id`` of a group stays. A null text counts
    as empty. Rows without a ``doc_id`` are left out; a row that repeats both
    id and text is counted and stays or goes with its twin. ``digest`` is the
    hash that groups texts; results don't depend on it.
    """
    texts = documents(docs).select("doc_id", normalized(F.col("text")).alias("norm"))
    texts = texts.withColumn("digest", F.unhex(digest(F.col("norm"))))
    groups = materialize(
        _groups(texts, "digest").select(
            "digest", "keep_id", "group_size", F.sha2("low", 256).alias("text_sha256"), (F.col("low") != F.col("high")).alias("mixed")
        ),
        "exact-groups",
    )
    clean = groups.where(~F.col("mixed")).drop("mixed")
    found = texts.select("doc_id", "digest").join(clean, "digest")
    mixed = groups.where("mixed").select("digest")
    if not mixed.isEmpty():
        met = texts.join(mixed, "digest", "left_semi").withColumn("text_sha256", F.sha2("norm", 256))
        split = _groups(met, "digest", "norm").select("digest", "norm", "keep_id", "group_size")
        found = found.unionByName(met.join(split, ["digest", "norm"]).select(found.columns))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in ``documents`` and the row of each that stays."""
    return exact_copies(read_documents(spark, folder))
