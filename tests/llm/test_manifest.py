"""The manifest against trees built whole in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from claimspark.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof string, leaf long"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each node's siblings from left to right and upwards."""
    proofs, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(owner):
            low = at - at % 8
            proofs[i] += nodes[low:at] + nodes[at + 1 : low + 8]
            owner[i] = at // 8
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain(rows: list[tuple]) -> list[tuple]:
    groups: dict[bytes, list] = {}
    for row in rows:
        groups.setdefault(b"" if row[2] is None else b"=" + row[2].encode(), []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    names = sorted(groups)
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    return sorted(
        (leaf, trees[name][0], root, h(*own, *above))
        for name, above in zip(names, upper) for (*_, leaf), own in zip(sorted(groups[name]), trees[name][1])
    )


def rows_of(counts: dict[str | None, int]) -> list[tuple]:
    rows, i = [], 0
    for lang, count in counts.items():
        for _ in range(count):
            i += 1
            rows.append((i * 7919 % 100003, None if i % 5 == 0 else "säurce", lang, i, "" if i % 7 == 0 else f"Text {i}" if i % 11 else None, "p", 0))
    return rows


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 8, None: 1}, {"": 9, None: 65, "é": 2, "z": 1}, {"en": 4700, "fr": 4096, **{f"l{i}": 1 for i in range(9)}}])
def test_roots_and_proofs_equal_plain_trees(spark, counts):
    rows = rows_of(counts)
    found = manifest.document_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5))
    proof = F.col("proof")
    found = found.select(
        "leaf", "subroot", "root", manifest.siblings_digest(proof).alias("siblings"), manifest.folded(F.col("leaf"), proof).alias("same"),
        manifest.folded(F.sha2("leaf", 256), proof).alias("other"),
    ).collect()
    assert sorted(tuple(r)[:4] for r in found) == plain(rows)
    assert all(r.same == r.root and r.other != r.root for r in found)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = rows_of({"en": 20})
    rows += rows[:3] + [(None, *rows[0][1:]), (rows[0][0], *rows[1][1:])]
    found = manifest.document_proofs(spark.createDataFrame(rows, SCHEMA)).withColumn("siblings", manifest.siblings_digest(F.col("proof")))
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found.collect()) == plain(rows)
    assert manifest.document_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
