"""Web archives: write pages as WARC records and read them back.

A payload that several pages share is stored once; the other pages become
revisit records.  A long response is cut into segments, so no record of an
archive is large.  Reading brings the segments of a record together by the
identifier of the first, puts them in order, checks that they are complete,
and takes the payload out of its chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.session import cut_lineage, job_dir, ship_library

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
RECORDS_PER_FILE = 10_000
#: Records that a task holds before it passes them on.
HELD_BYTES = 8 << 20
BROADCAST_ROWS = 100_000

END = "\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_DATE = "2025-01-01T00:00:00Z"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes) -> bytes:
    """Frame a payload for chunked transfer."""
    cuts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(cut), cut) for cut in [*cuts, b""])


def from_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        start, at = line + 2, line + 4 + size
        if size <= 0:
            return b"".join(parts) if size == 0 else None
        if body[start + size:at] != b"\r\n":
            return None
        parts.append(body[start:start + size])
    return None


def _record(fields: dict, block: bytes) -> bytes:
    """A record without the two line breaks that follow it."""
    fields = {"WARC-Date": _DATE, **fields, "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to_other: bool) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it takes."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    about = {"WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank",
             "Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{digest_of(payload)}"}
    if refers_to_other:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **about,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = _HTTP + to_chunks(payload)
    cuts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    for number, cut in enumerate(cuts, 1):
        own = {"WARC-Type": "response", "WARC-Record-ID": name, **about} if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": name}
        if len(cuts) > 1:
            own["WARC-Segment-Number"] = number
            own["WARC-Segment-Total-Length"] = len(block) if number == len(cuts) else None
        yield _record(own, cut)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write one response or revisit per row of ``pages`` to compressed archives in the new folder ``path``.

    The payload is ``html`` in UTF-8; a null is an empty payload.  Of pages
    with equal payloads of at least ``min_bytes``, the one with the largest id
    holds the payload, as do rows that repeat this id; the others revisit it.
    Shorter payloads are stored with each page.  A null id is smaller than any
    other.  Only digests are shuffled to find equal payloads.
    """
    ship_library(pages.sparkSession)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = cut_lineage(rows.where(F.length("payload") >= min_bytes).groupBy("digest")
                         .agg(F.count("*").alias("n"), F.max("page_id").alias("holder")).where("n > 1").drop("n"))
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    other = (F.length("payload") >= min_bytes) & F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "payload", F.coalesce(other, F.lit(False)).alias("other"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made, held = [], 0
            for page, address, payload, other_holds in zip(batch["page_id"].astype("object"), batch["url"], batch["payload"], batch["other"]):
                for record in page_records(None if pd.isna(page) else int(page), address, payload, other_holds):
                    made.append(record)
                    held += len(record)
                    if held > HELD_BYTES:
                        yield pd.DataFrame({"record": made})
                        made, held = [], 0
            yield pd.DataFrame({"record": made})

    (rows.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _number(fields: dict, name: str) -> int | None:
    """A field that must be a whole number of 64 bits; None if it is missing or is not."""
    value = fields.get(name, "")
    return int(value) if re.fullmatch("-?[0-9]{1,19}", value) and abs(int(value)) < 1 << 63 else None


def _read(archive: io.BufferedIOBase, size: int | None = None) -> bytes:
    """The next line, or up to ``size`` bytes; less where a damaged archive ends."""
    parts, left = [], size
    try:
        while left is None or left > 0:
            part = archive.readline() if left is None else archive.read(min(left, 1 << 20))
            parts.append(part)
            if left is None or not part:
                break
            left -= len(part)
    except (EOFError, OSError, zlib.error):
        pass
    return b"".join(parts)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict, bytes | None]]:
    """The named fields, in lower case, and the block of each record.

    The block is None if the archive ends within it or its length is unreadable.
    Reading then goes on at the next line that begins a record.
    """
    while line := _read(archive):
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := _read(archive)).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = _number(fields, "content-length")
        block = None if size is None or size < 0 else _read(archive, size)
        yield fields, block if block is not None and len(block) == size else None


def _segments(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["origin", "number", "total", "kind", "page_id", "url", "digest", "block"]
    for batch in files:
        for content in batch["content"]:
            rows, held = [], 0
            for fields, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                rows.append((fields.get("warc-segment-origin-id", fields.get("warc-record-id")), _number(fields, "warc-segment-number") or 1,
                             _number(fields, "warc-segment-total-length"), fields.get("warc-type"), _number(fields, "page-id"),
                             fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, block))
                held += len(block or b"")
                if held > HELD_BYTES:
                    yield pd.DataFrame(rows, columns=columns, dtype="object")
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns, dtype="object")


def _payload(blocks: list[bytes] | None) -> bytes | None:
    head, gap, body = b"".join([] if blocks is None else blocks).partition(b"\r\n\r\n")
    return None if not gap else from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body


def _payloads(blocks: pd.Series) -> pd.DataFrame:
    """Payloads with their digests."""
    found = [_payload(value) for value in blocks]
    return pd.DataFrame({"payload": found, "digest": [None if value is None else digest_of(value) for value in found]}, dtype="object")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit in the archives under ``path``.

    ``page_id, url, record_type, payload_digest`` come from the record's
    fields and ``payload`` from its block; revisits have none.  ``complete``
    is false, and ``payload`` null, where a segment is missing, the total
    length differs, the framing is broken or the digest does not match.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInPandas(_segments, "origin string, number long, total long, kind string, page_id long, url string, digest string, block binary")
    whole = segments.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
        *[F.max(F.when(F.col("kind") != "continuation", F.col(c))).alias(c) for c in ("kind", "page_id", "url", "digest")])
    whole = whole.where("kind in ('response', 'revisit')")
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, part: sum_ + F.length(part["block"]))
    in_order = (F.element_at("parts", -1)["number"] == F.size("parts")) & ~F.exists("parts", lambda part: part["block"].isNull()) & F.coalesce(F.col("total") == length, F.size("parts") == 1)
    unframed = F.pandas_udf(_payloads, "payload binary, digest string")
    read = whole.withColumn("read", unframed(F.when(in_order & (F.col("kind") == "response"), F.transform("parts", lambda part: part["block"]))))
    right = F.when(F.col("kind") == "revisit", in_order).otherwise(F.coalesce(F.col("read.digest") == F.col("digest"), F.lit(False)))
    return read.withColumn("complete", right).select(
        "page_id", "url", F.col("kind").alias("record_type"), F.col("digest").alias("payload_digest"),
        F.when(F.col("complete"), F.col("read.payload")).alias("payload"), "complete")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is stored."""
    path = f"{job_dir(spark, 'web_archive', data_dir)}/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = cut_lineage(read_archives(spark, path).select(
        "page_id", "record_type", "payload_digest", F.length("payload").cast("long").alias("payload_bytes")))
    # Checkpointed, so that the join can split a payload that very many pages share.
    stored = cut_lineage(records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("digest"))
                         .agg(F.max("page_id").alias("holder"), F.max("payload_bytes").alias("size")))
    revisits = records.where("record_type = 'revisit'").join(stored, F.col("payload_digest") == F.col("digest"), "left")
    return (records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
            .union(revisits.select("page_id", "size", "payload_digest", "record_type", "holder")))
