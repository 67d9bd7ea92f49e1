"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that salvages damaged files.

The writer makes one gzip member per record. Of pages with equal payloads of
at least ``least_bytes``, that with the largest id becomes a ``response``; the
others become ``revisit`` records that refer to it and hold only their HTTP
header. Null html counts as an empty payload.

The reader takes compressed and plain archives. When a record fails a check
(damaged member, missing header, wrong length or digest), it searches for the
next gzip member or version line from which a valid record starts, goes on
there, and reports the bytes between as a gap. Inside a member it searches the
unpacked bytes in the same way, and of a damaged or cut-off member it keeps the
records before the fault. Records and gaps inside a member have the offset of
that member. SHA-1 digests may be hexadecimal or base32, in either case.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16 << 20
STEP = 1 << 16  # compressed bytes unpacked at once
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
HEADER = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]+\r\n)+)\r\n")
ROWS = ("archive string, offset long, length long, fault string, record_id string, record_type string, "
        "refers_to string, url string, payload_digest string, payload_bytes long, payload binary")


def encoded(row: dict, date: str) -> bytes:
    """One record: the page's response, or its revisit of a page with the same payload."""
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
             f"WARC-Record-ID: <{'urn:uuid:' + str(uuid.uuid4()) if row['page_id'] is None else 'urn:page:' + str(row['page_id'])}>",
             f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def sha1_digest(field: str) -> str | None:
    """The lower-case hexadecimal form of a labelled SHA-1 digest; None for other algorithms."""
    label, _, digest = field.strip().partition(":")
    if label.lower().replace("-", "") != "sha1":
        return None
    return base64.b32decode(digest.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", digest) else digest.lower()


def parsed(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and the position after it; ValueError if it fails a check."""
    head = HEADER.match(data, at)
    if not head:
        raise ValueError("no record header")
    fields = dict(line.split(": ", 1) for line in head[1].decode("utf-8", "replace").splitlines() if ": " in line)
    if not {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= fields.keys():
        raise ValueError("a required field is missing")
    size = fields.get("Content-Length", "")
    if not size.isdigit():
        raise ValueError("no content length")
    end = head.end() + int(size)
    block = data[head.end() : end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record cut off or of another length")
    if sha1_digest(fields.get("WARC-Block-Digest", "")) not in (None, hashlib.sha1(block).hexdigest()):
        raise ValueError("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("Content-Type", "") else (b"", b"", block)
    kind, named = fields.get("WARC-Type", ""), fields.get("WARC-Payload-Digest", "")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    name = lambda key: fields[key].strip("<>") if key in fields else None
    return {"record_id": name("WARC-Record-ID"), "record_type": kind, "refers_to": name("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
            "payload_digest": (sha1_digest(named) or named.partition(":")[2]) if kind == "revisit" else hashlib.sha1(payload).hexdigest(),
            "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload), "payload": None if kind == "revisit" else payload}, end + 4


def member(data: memoryview, first: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``first`` unpacks to, the position after it or its fault, and the fault."""
    unpack, out, at = zlib.decompressobj(31), [], first
    while not unpack.eof:
        if at >= len(data):
            return b"".join(out), at, "member cut off"
        try:
            out.append(unpack.decompress(data[at : at + STEP]))
        except zlib.error:
            break
        at = min(at + STEP, len(data))
    else:
        return b"".join(out), at - len(unpack.unused_data), ""
    # A failed step gives nothing, so go to it again and take single bytes up to the fault.
    unpack = zlib.decompressobj(31)
    for before in range(first, at, STEP):
        unpack.decompress(data[before : before + STEP])
    try:
        while True:
            out.append(unpack.decompress(data[at : at + 1]))
            at += 1
    except zlib.error:
        return b"".join(out), at, "damaged member"


def unpacked_records(data: bytes) -> Iterator[dict]:
    """The valid records of a member's unpacked bytes, and a fault for each gap between them."""
    at, fault = 0, ""
    while at < len(data):
        try:
            record, end = parsed(data, at)
        except ValueError as e:
            fault = fault or str(e)
            later = data.find(VERSION, at + 1)
            at = later if later > 0 else len(data)
            continue
        if fault:
            yield {"fault": fault}
            fault = ""
        yield record
        at = end
    if fault:
        yield {"fault": fault}


def records(data: bytes) -> Iterator[dict]:
    """All valid records with offset and length, and the gaps between them with their fault."""
    view, at, lost, fault = memoryview(data), 0, None, ""
    kept, kept_to = set(), 0  # records of the last damaged member, whose stored bytes may show them again
    while at < len(data):
        broken = ""
        try:
            if data[at : at + 3] == MEMBER:
                inner, end, broken = member(view, at)
                found = list(unpacked_records(inner))
                if broken:
                    found = [r for r in found if "fault" not in r]
                elif found and all("fault" in r for r in found):
                    lost, fault = (at, found[0]["fault"]) if lost is None else (lost, fault)
                    at = end
                    continue
            else:
                record, end = parsed(data, at)
                found = [record]
        except ValueError as e:
            broken, found, end = str(e), [], at
        if at < kept_to:
            found = [r for r in found if r.get("record_id") not in kept]
        if lost is not None and (found or not broken and at >= kept_to):
            yield {"offset": lost, "length": at - lost, "fault": fault}
            lost = None
        yield from ({"offset": at, "length": end - at} | record for record in found)
        if not broken:
            at = end
            continue
        if found:
            kept, kept_to = {r["record_id"] for r in found}, end
        if lost is None:
            lost, fault = at, broken
        later = START.search(data, at + 1)
        at = later.start() if later else len(data)
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "fault": fault}


def with_roles(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, html, payload_digest, and the page a revisit refers to (null for responses)."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html.cast("binary")).alias("payload_digest"))
    chosen = (pages.where(F.octet_length("html") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    own = F.col("page_id").eqNullSafe(F.col("refers_to"))
    return pages.join(chosen, "payload_digest", "left").withColumn("refers_to", F.when(~own, F.col("refers_to")))


def write(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write archives below ``folder``, which all executors must reach; returns (archive, records) when run.

    A task that runs again writes new files, so only archives named in the
    result are complete; ``read`` takes that list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = re.sub(r"^file:/+", "file:///", folder)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)  # without pages no task would

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, count = None, "", 0
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    store, path = fs.FileSystem.from_uri(folder)
                    store.create_dir(path)
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(gzip.compress(encoded(batch.slice(i, 1).to_pylist()[0], date), 6, mtime=0))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return with_roles(pages, least_bytes).mapInArrow(save, "archive string, records long")


def read(spark: SparkSession, folder: str, archives: DataFrame | None = None) -> DataFrame:
    """Records and gaps (rows with a ``fault``) of the archives in ``folder``, or of those listed."""
    files = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")
    if archives is not None:
        files = files.join(archives.select("archive"), "archive", "left_semi")
    schema = spark.createDataFrame([], ROWS).schema
    names = schema.names

    def salvage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, pa.int64() if n in ("offset", "length", "payload_bytes") else pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for record in records(content.as_py()):
                    rows.append({"archive": archive} | record)
                    held += record.get("payload_bytes", 0)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.mapInArrow(salvage, schema)
