"""Web archives: WARC files written from a table of payloads, and read as a table of chunks.

A payload larger than a chunk is written as several WARC segments, and read as
several rows: the record's id, the chunk's number, its bytes, and the SHA-1 of
all bytes up to its end. Neither side ever joins the chunks of a payload, so a
record may be larger than a task's memory, and a damaged one is known from the
first chunk that is wrong.

A payload that another record holds already is written as a revisit of that
record. Files are gzip streams of whole records, each read from start to end
by one task.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.blocks import group_starts
from claimspark.operators.storage import shared_dir

CHUNK_BYTES = 1 << 20
# Shorter payloads are written anew each time: a revisit record would hardly be smaller.
REVISIT_BYTES = 1000
# Bytes of records that a task hands on together.
SEND_BYTES = 8 << 20

_END = b"\r\n\r\n"
_ID = "urn:record:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")

CHUNKS = (
    "record_id string, record_type string, url string, refers_to string, chunk_number int, data binary, "
    "bytes_so_far long, digest_so_far string, last boolean, intact boolean"
)


def with_revisits(records: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: of equal payloads of ``least`` bytes and more, the largest id; null for that record itself.

    ``records`` has ``record_id`` and a binary ``payload``; null counts as
    empty. Records without an id refer to one with an id, where there is one.
    Rows that repeat an id and its payload are the same record: none refers
    to another.
    """
    payload = F.coalesce("payload", F.lit(b""))
    sized = records.withColumn("payload", payload).withColumn(
        "_same",
        # Payloads that can't be revisited keep apart, so that many empty ones don't meet in one task.
        F.when(F.octet_length("payload") >= least, F.sha2("payload", 256)).otherwise(F.concat_ws("-", F.lit("own"), "record_id")),
    )
    several = (
        sized.where(F.octet_length("payload") >= least).groupBy("_same")
        .agg(F.max("record_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    other = F.when(~F.col("record_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return sized.join(several, "_same", "left").withColumn("refers_to", other).drop("_same", "_first")


def _fields(pairs: list[tuple[str, object]]) -> bytes:
    return "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in pairs)]).encode() + _END


def _record(record_id: object, url: str | None, payload: memoryview, refers_to: object, captured: str, chunk: int) -> Iterator[bytes]:
    """The WARC records of one payload, without the two line ends after each."""
    name = f"<{_ID}{'' if record_id is None else record_id}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common = [("WARC-Record-ID", name), ("WARC-Date", captured)]
    if url is not None:
        common.append(("WARC-Target-URI", _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)))
    first = [*common, ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        first += [("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE), ("Content-Length", len(head))]
        yield _fields([("WARC-Type", "revisit"), *first]) + head
        return
    first.append(("Content-Length", len(head) + min(chunk, len(payload))))
    if len(payload) > chunk:
        first.append(("WARC-Segment-Number", 1))
    yield b"".join([_fields([("WARC-Type", "response"), *first]), head, payload[:chunk]])
    for number, at in enumerate(range(chunk, len(payload), chunk), 2):
        part = payload[at : at + chunk]
        more = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}:segment:{number}>"), *common[1:],
                ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", number), ("Content-Length", len(part))]
        if at + chunk >= len(payload):
            more.append(("WARC-Segment-Total-Length", len(head) + len(payload)))
        yield _fields(more) + part


def write_archives(
    records: DataFrame, path: str, captured: datetime | None = None, least: int = REVISIT_BYTES, chunk: int = CHUNK_BYTES
) -> None:
    """Write ``record_id``, ``url`` and ``payload`` (binary) as WARC 1.1 files, one response or revisit record a row.

    Payloads longer than ``chunk`` become segments. A null payload counts as
    empty; a null id or url is left out of the record. Other columns are not
    written. ``captured`` is the time that records carry, by default now.
    """
    time = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, urls, refers = (batch[c].to_pylist() for c in ("record_id", "url", "refers_to"))
            for i, payload in enumerate(batch["payload"]):
                for record in _record(ids[i], urls[i], memoryview(payload.as_buffer()), refers[i], time, chunk):
                    held.append(record)
                    size += len(record)
                    if size >= SEND_BYTES:
                        yield pa.RecordBatch.from_pydict({"record": held})
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"record": held})

    found = with_revisits(records.select("record_id", "url", "payload"), least)
    (
        found.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
        # The line ends that close a WARC record are the line separator of the text files.
        .write.option("lineSep", _END.decode()).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)
    )


class _Parser:
    """The chunks of the records in one archive file, whose bytes arrive in pieces."""

    def __init__(self, chunk: int, keep: bool):
        self.chunk, self.keep = chunk, keep
        self.held, self.state, self.left = bytearray(), "fields", 0
        self.record: dict | None = None

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.held += data
        while True:
            if self.state == "payload":
                found = self.held[: self.left]
                del self.held[: self.left]
                self.left -= len(found)
                if found and self.record is not None:
                    yield from self._add(found)
                if self.left:
                    return
                if self.record is not None and not self.record["open"]:
                    yield self._row(last=True)
                    self.record = None
                self.state = "end"
            elif self.state == "end":
                if len(self.held) < len(_END):
                    return
                del self.held[: len(_END)]
                self.state = "fields"
            else:
                at = self.held.find(_END)
                if at < 0:
                    return
                text = bytes(self.held[:at]).decode("utf-8", "replace")
                del self.held[: at + len(_END)]
                fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.split("\r\n")[1:])}
                if self.state == "fields":
                    self._begin(fields)
                else:
                    self.left -= at + len(_END)
                    self.record["length"] = int(fields.get("content-length", -1))
                    self.state = "payload"

    def _begin(self, fields: dict[str, str]) -> None:
        kind = fields.get("warc-type")
        self.left, self.state = int(fields["content-length"]), "payload"
        if kind == "continuation":
            if self.record is not None and "warc-segment-total-length" in fields:
                self.record["open"] = False
            return
        self.record = None
        if kind in ("response", "revisit", "resource"):
            self.record = {
                "id": fields["warc-record-id"].strip("<>").removeprefix(_ID) or None, "type": kind, "url": fields.get("warc-target-uri"),
                "refers": fields.get("warc-refers-to", "").strip("<>").removeprefix(_ID) or None,
                "digest": fields.get("warc-payload-digest", ""), "open": "warc-segment-number" in fields,
                "number": 0, "size": 0, "length": -1, "sha1": hashlib.sha1(), "data": bytearray(), "since": 0,
            }
            if fields.get("content-type", "").startswith("application/http"):
                self.state = "http"

    def _add(self, data: bytearray) -> Iterator[tuple]:
        record, at = self.record, 0
        while at < len(data):
            if record["since"] == self.chunk:
                yield self._row(last=False)
            part = memoryview(data)[at : at + self.chunk - record["since"]]
            record["sha1"].update(part)
            if self.keep:
                record["data"] += part
            record["since"] += len(part)
            record["size"] += len(part)
            at += len(part)

    def _row(self, last: bool) -> tuple:
        """The chunk read so far. A revisit has the size and digest that it declares."""
        record = self.record
        declared = record["digest"].partition(":")[2]
        declared = base64.b32decode(declared).hex() if len(declared) == 32 else declared.lower()
        digest, size = record["sha1"].hexdigest(), record["size"]
        intact = (not declared or digest == declared) if last else None
        if record["type"] == "revisit":
            digest, size, intact = declared, record["length"] if record["length"] >= 0 else None, None
        data = bytes(record["data"]) if self.keep and record["type"] != "revisit" else None
        row = (record["id"], record["type"], record["url"], record["refers"], record["number"], data, size, digest, last, intact)
        record["number"] += 1
        record["since"], record["data"] = 0, bytearray()
        return row


def _parse(chunk: int, keep: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [column.split()[0] for column in CHUNKS.split(", ")]

    def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        schema = pa.schema(list(zip(names, types)))
        parser, file, rows, size = _Parser(chunk, keep), None, [], 0
        for batch in batches:
            files = batch["file"].to_numpy()
            cuts = [*np.flatnonzero(group_starts(files)).tolist(), len(files)]
            for low, high in zip(cuts, cuts[1:]):
                if files[low] != file:
                    parser, file = _Parser(chunk, keep), files[low]
                for row in parser.feed(b"\n".join([*batch["line"][low:high].to_pylist(), b""])):
                    rows.append(row)
                    size += 500 + len(row[5] or b"")
                    if size >= SEND_BYTES:
                        yield as_batch(rows, schema)
                        rows, size = [], 0
        if rows:
            yield as_batch(rows, schema)

    return run


def read_archives(spark: SparkSession, path: str, chunk: int = CHUNK_BYTES, payloads: bool = True) -> DataFrame:
    """The payloads in the gzip WARC files of a folder, a row for every ``chunk`` bytes, at least one a record.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-1) cover the payload up to the
    chunk's end, thus all of it where ``last`` is true; there ``intact`` says
    whether the digest is the declared one. A revisit has one row, without
    bytes, with the size and digest that it declares. ``payloads=False`` leaves
    the bytes out. Segments of a record must follow each other in one file.
    """
    # Records are cut here, not by the reader: it may lose bytes where a longer separator overlaps itself.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")
    )
    return lines.mapInArrow(_parse(chunk, payloads), CHUNKS)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Each archived record's size, digest and kind, from the last chunk of its payload."""
    found = read_archives(spark, path, payloads=False).where("last")
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"), "intact",
    )


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` to WARC files, equal pages as revisits of the latest one, and read the archives back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(pages.select(F.col("page_id").cast("long").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")), path)
    return archived_pages(spark, path)
