"""WARC archives of web pages: write with an index, read back selected records by byte range.

Each task writes one archive of separately gzipped records and returns an index row per
record: file, offset, length, URL and payload digest.  Readers take any selection of index
rows, sort them by place and join nearby records into one read.  Pages with a payload seen
before become *revisit* records, which name the first page instead of repeating it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from tally.llm.common import map_arrow, stored, table
from tally.session import scratch_dir

INDEX_SCHEMA = "page_id long, url string, payload_digest string, file string, offset long, length long"
PAGE_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Records closer than this are fetched in one read, up to the size below.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a folder that every executor can reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    """One record; ``first`` is the page that holds the payload, or None to store it here."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"X-Refers-To-Page-ID: {first}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record, headers of its HTTP response, and the payload stored in it."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = lambda lines: {k.lower(): v for k, v in (x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])}
    warc = fields(head)
    http, payload = rest[:int(warc["content-length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``; returns the stored index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the smallest page_id is
    stored as response, also where that id is repeated, and the others as revisits.  A null
    page has an empty payload.  Pages without an id revisit one with an id, if there is any.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).alias("size"))
    shared = stored(pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"),
                    "shared-payloads")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out = None
        system, root = _file_system(folder)
        # A task that runs again writes another file; the index names only the one that counts.
        name = f"{root}/pages-{uuid.uuid4().hex}.warc.gz"
        at = 0
        for batch in batches:
            rows = {k: [] for k in ("payload_digest", "offset", "length")}
            if out is None and len(batch):
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(name, compression=None)
            for page_id, url, text, first in zip(*(batch.column(i).to_pylist() for i in range(4))):
                payload = text.encode()
                digest = payload_digest(payload)
                record = gzip.compress(warc_record(page_id, url, payload, digest, None if first == page_id else first, date), 6)
                out.write(record)
                for k, v in zip(rows, (digest, at, len(record))):
                    rows[k].append(v)
                at += len(record)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(rows["payload_digest"], pa.string()), pa.array([name] * len(batch), pa.string()),
                 pa.array(rows["offset"], pa.int64()), pa.array(rows["length"], pa.int64())],
                names=["page_id", "url", "payload_digest", "file", "offset", "length"])
        if out is not None:
            out.close()

    placed = pages.join(shared, ["digest", "size"], "left").select("page_id", "url", "html", "first")
    return stored(map_arrow(placed, write, INDEX_SCHEMA), "archive-index")


def coalesced(ranges: list[tuple[str, int, int]]) -> list[list[int]]:
    """Group sorted (file, offset, length) ranges, given by position, into single reads."""
    reads: list[list[int]] = []
    for i, (file, offset, length) in enumerate(ranges):
        if reads:
            first, last = ranges[reads[-1][0]], ranges[reads[-1][-1]]
            if file == last[0] and offset - last[1] - last[2] <= GAP_BYTES and offset + length - first[1] <= READ_BYTES:
                reads[-1].append(i)
                continue
        reads.append([i])
    return reads


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of index rows ``selected``, with payload (null for revisits), size and digest."""
    def read(batches):
        system, _ = _file_system(folder)
        for batch in batches:
            ranges = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            for group in coalesced(ranges):
                file, begin, _ = ranges[group[0]]
                end = ranges[group[-1]][1] + ranges[group[-1]][2]
                with system.open_input_file(file) as source:
                    data = source.read_at(end - begin, begin)
                rows = []
                for i in group:
                    _, offset, length = ranges[i]
                    warc, http, payload = parse_record(gzip.decompress(data[offset - begin:offset - begin + length]))
                    new = warc["warc-type"] == "response"
                    number = lambda k: int(warc[k]) if k in warc else None
                    rows.append({"page_id": number("x-page-id"), "url": warc.get("warc-target-uri"), "payload": payload if new else None,
                                 "payload_bytes": len(payload) if new else int(http["content-length"]),
                                 "payload_digest": payload_digest(payload) if new else warc["warc-payload-digest"].removeprefix("sha1:"),
                                 "record_type": warc["warc-type"], "refers_to": number("x-refers-to-page-id")})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    # Stretches of 64 MB of a file go to one task, in order.
    stretch = F.floor(F.col("offset") / (64 << 20))
    ordered = selected.select("file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return map_arrow(ordered, read, PAGE_SCHEMA)


def archived_pages(spark, tables_dir):
    """Archive all pages and read every record back through the index."""
    folder = scratch_dir(spark, "archives")
    index = write_archives(table(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
