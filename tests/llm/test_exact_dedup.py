"""Exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimspark.llm.exact_dedup import exact_copies

SCHEMA = "doc_id long, text string, keep_id long, digest string"
TEXTS = ["a b", "a  b", "a\n\tb", "a b ", " a b", "", None, " ", "\n\n", "A b", "a b", "é" * 3000, "é" * 3000, "a b"]


def plain(rows: list[tuple]) -> set[tuple]:
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    groups = defaultdict(list)
    for i, text in norm.items():
        groups[text].append(i)
    return {
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm.items()
    }


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.hex(F.length(text) % 2)])
def test_copies_equal_a_dictionary_whatever_the_hash(spark, digest):
    rows = [(100 - i, text, 1, "other") for i, text in enumerate(TEXTS)]
    found = exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), digest).collect()
    assert {tuple(r) for r in found} == plain(rows)
    assert len(found) == len(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "x", 0, ""), (1, "x", 0, ""), (None, "x", 0, "")]
    assert [(r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 2, True)] * 2
