"""Archives against a plain reading of their files, and an exact round trip."""

from __future__ import annotations

import glob
import gzip
import hashlib
import re

from claimspark.llm.warc import archived_pages, read_archives, write_archives

SCHEMA = "record_id long, url string, payload binary, digest string"
END = b"\r\n\r\n"
LONG = bytes(range(256)) * 40
ROWS = [
    (1, "http://a.example/", b"x" * 1000, ""), (7, "http://b.example/\r\nWARC-Type: no", b"x" * 1000, ""), (3, None, b"x" * 1000, ""),
    (4, "u", b"x" * 999, ""), (5, "u", b"x" * 999, ""), (6, "", None, None), (8, "u", b"", ""), (9, "u", END * 3, ""),
    (10, "u", b"ends\r\n", ""), (11, "u", b"\r\n\r", ""), (12, "u", LONG, ""), (13, "u", LONG + END, ""), (None, "u", b"none", ""),
    (14, "u", b"WARC/1.1\r\nContent-Length: 5" + END, ""), (15, "u", b"y" * 3000, ""), (15, "u", b"y" * 3000, ""), (16, "u", b"z" * 2048, ""),
]


def expected(rows: list[tuple]) -> set[tuple]:
    out = set()
    for i, _, payload, _ in rows:
        payload = payload or b""
        best = max((j for j, _, other, _ in rows if other == payload and j is not None), default=None)
        other = best if len(payload) >= 1000 and best != i else None
        out.add((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if other is None else "revisit", other))
    return out


def test_payloads_come_back_in_chunks(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(ROWS, SCHEMA).repartition(3), path, chunk=1024)
    found = archived_pages(spark, path).collect()
    assert len(found) == len(ROWS)
    assert {tuple(r)[:5] for r in found} == expected(ROWS)
    assert all(r.intact for r in found if r.record_type == "response")
    chunks = sorted(read_archives(spark, path, chunk=700).where("record_id = '13'").collect(), key=lambda r: r.chunk_number)
    assert [len(r.data) for r in chunks] == [700] * 14 + [444]
    assert b"".join(r.data for r in chunks) == LONG + END
    assert [r.digest_so_far for r in chunks] == [hashlib.sha1((LONG + END)[: r.bytes_so_far]).hexdigest() for r in chunks]


def test_files_are_plain_warc(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), path, chunk=4096)
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    kinds, at = [], 0
    while at < len(data):
        head = data[at : data.index(END, at)]
        assert head.startswith(b"WARC/1.1\r\n")
        kinds.append(re.search(rb"\r\nWARC-Type: (\w+)", head)[1])
        at += len(head) + 4 + int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert data[at : at + 4] == END
        at += 4
    assert sorted(kinds) == [b"continuation"] * 4 + [b"response"] * 15 + [b"revisit"] * 2


def test_damage_and_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(ROWS[3:4], SCHEMA), path)
    file = glob.glob(f"{path}/*.gz")[0]
    damaged = tmp_path / "damaged.txt.gz"
    damaged.write_bytes(gzip.compress(gzip.open(file).read().replace(b"xxx", b"xyx", 1)))
    assert [r.intact for r in archived_pages(spark, str(damaged)).collect()] == [False]
    write_archives(spark.createDataFrame([], SCHEMA), path + "-none")
    assert archived_pages(spark, path + "-none").count() == 0
