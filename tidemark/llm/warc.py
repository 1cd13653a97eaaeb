"""Write pages as WARC archives and read archives back.

Writing goes through Spark's text files with an empty line between records, so
archives land on any store Spark can reach and a failed task leaves nothing
behind.  Of pages with equal payloads one is stored whole; the others become
``revisit`` records that refer to it.  Payloads use chunked transfer framing,
and a record longer than ``segment_bytes`` continues in further records.

Reading groups continuation records by the record they continue, orders them
by segment number, checks the total length and removes the transfer framing.

Defined cases: a null html is an empty payload; pages with equal ids are
separate records; a null url is left out of the record; a record with missing
segments is returned with ``complete`` false and a null payload; an empty
table gives an empty archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
RECORDS_PER_FILE = 4000
CHUNK = 65536
_FIELDS = (
    "record_id string, record_type string, page_id string, url string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_length long, block binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for p in (payload[k:k + CHUNK] for k in range(0, len(payload), CHUNK))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload without its transfer framing."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2 + size + 2
        parts.append(body[line_end + 2:at - 2])


def http_payload(block: bytes) -> bytes:
    """The payload of a stored HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head) else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record without the empty line that ends it."""
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    payload = page["payload"]
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"]}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        fields |= {"WARC-Type": "revisit", "Refers-To-Page-ID": page["refers_to"],
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(fields, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if last else None}, block[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0,
                   segment_bytes: int = 1 << 20, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> None:
    """Archive every page under ``path`` as gzipped WARC files.

    Equal payloads of at least ``min_revisit_bytes`` are stored once, with the smallest id.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    source = source.withColumn("digest", F.sha1("payload"))
    stored = source.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    prepared = source.join(stored, "digest").select(
        F.col("page_id").cast("string"), "url", "payload", F.when(revisit, F.col("first_id")).cast("string").alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_pydict(
                    {"value": pa.array([r for page in rows for r in page_records(page, date, segment_bytes)], pa.binary())})

    records = prepared.mapInArrow(build, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, in the order of the file."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "page_id": fields.get("page-id"),
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("refers-to-page-id"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "origin_id": fields.get("warc-segment-origin-id"), "segment": number("warc-segment-number"),
            "total_length": number("warc-segment-total-length"), "block": stream.read(int(fields["content-length"]))}


def _parsed(spark: SparkSession, path: str) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for found in parse_records(content.as_py()):
                    rows.append(found)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_FIELDS)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_FIELDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _FIELDS)


_ARROW_FIELDS = pa.schema([
    (name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
    for name, kind in (field.split() for field in _FIELDS.split(", "))])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record in the archives under ``path``.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``complete``,
    ``payload`` (null for a revisit), ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1).  For a response the last two are taken from the payload
    itself, for a revisit from what its record states.
    """
    records = _parsed(spark, path)
    columns = ["record_type", "page_id", "url", "refers_to", "payload_digest"]
    whole = records.where("segment is null and record_type in ('response', 'revisit')").select(
        *columns, "block", F.lit(True).alias("complete"))
    # A group is the segments of one record, so it is as long as that record.
    segments = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (
        records.where("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
        .agg(*(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns),
             segments.alias("segments"), F.max("total_length").alias("total_length"))
        .withColumn("block", F.expr("aggregate(segments, cast('' as binary), (all, s) -> concat(all, s.block))"))
        .withColumn("complete", F.coalesce(F.octet_length("block") == F.col("total_length"), F.lit(False)))
        .select(*columns, "block", "complete")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                payloads, sizes, digests = [], [], []
                for row in part.select(["record_type", "payload_digest", "block", "complete"]).to_pylist():
                    payload = size = digest = None
                    if row["record_type"] == "revisit":
                        stated = re.search(rb"(?im)^content-length:\s*(\d+)", row["block"])
                        size, digest = stated and int(stated[1]), row["payload_digest"]
                    elif row["complete"]:
                        payload = http_payload(row["block"])
                        size, digest = len(payload), sha1_base32(payload)
                    payloads.append(payload)
                    sizes.append(size)
                    digests.append(digest)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("page_id", "url", "record_type", "refers_to", "complete")),
                     pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                    names=["page_id", "url", "record_type", "refers_to", "complete", "payload", "payload_bytes", "payload_digest"])

    return whole.unionByName(joined).mapInArrow(
        decode, "page_id string, url string, record_type string, refers_to string, complete boolean, "
                "payload binary, payload_bytes long, payload_digest string")
