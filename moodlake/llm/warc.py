"""WARC archives of web pages: written in parallel, read one record at a time.

Every record is a gzip member of its own, so a reader can start at any record.  Pages
with equal payloads are stored once; later ones become revisit records that name the
first.  The reader inflates an archive in small steps, frames each record by its
Content-Length and checks the payload against its digest.

Archives lie wherever Spark's shared folder does, reached through Arrow's file systems.
A task names its archives freshly and they only count once its result is stored, so a
repeated or lost task leaves nothing but an unused file.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

ARCHIVE_BYTES = 1 << 30   # an archive is closed once it is this large
STEP = 1 << 16            # compressed bytes read at a time
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(number: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=number & (1 << 64) - 1)}>"


def _number(record_id: str | None) -> int | None:
    if record_id is None:
        return None
    value = uuid.UUID(record_id.strip("<>")).int
    return value - (1 << 64) if value >> 63 else value


def record(page_id: int, url: str | None, payload: bytes, first: int, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit if ``first`` is another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first == page_id else http
    head = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url:
        head["WARC-Target-URI"] = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)
    if first != page_id:
        head |= {"WARC-Type": "revisit", "WARC-Refers-To": _record_id(first), "WARC-Profile": PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6)


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one by one."""
    data = stream.read(STEP)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data and not (data := stream.read(STEP)):
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
        yield b"".join(parts)
        data = data or stream.read(STEP)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(member: bytes) -> dict:
    """The fields of a record; ``intact`` tells whether length and digest agree with the content."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _headers(head)
    size = int(fields["content-length"])
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    length = int(_headers(http).get("content-length", len(payload)))
    return {
        "page_id": _number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"], "refers_to": _number(fields.get("warc-refers-to")),
        "payload_bytes": length, "payload_digest": stated, "payload": None if revisit else payload,
        "intact": rest[size:] == b"\r\n\r\n" and (
            revisit or len(payload) == length and payload_digest(payload) == stated),
    }


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write ``pages`` into archives below ``folder``; returns their paths as ``archive``.

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``; a NULL html is an empty
    payload.  Of pages with equal payloads of at least ``least`` bytes the smallest
    page_id holds the payload, and the others refer to it.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha2(html, 256)).alias("content"))
    first = hashed.groupBy("content").agg(F.min("page_id").alias("first"))
    placed = hashed.join(first, "content").select("page_id", "url", "html", F.when(
        F.octet_length("html") >= least, F.col("first")).otherwise(F.col("page_id")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = path = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, place = fs.FileSystem.from_uri(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                out.write(record(row.page_id, row.url, row.html.encode("utf-8", "surrogatepass"), row.first, date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [path]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [path]})

    return write_stage(placed.mapInPandas(write, "archive string"), f"{folder}/written")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives whose paths ``archives`` lists, one task per archive."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as stream:
                    rows, size = [], 0
                    for member in members(stream):
                        rows.append(parse(member))
                        size += len(member)
                        if size >= 1 << 24:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    def typed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in read(batches):
            yield rows.astype({"refers_to": "Int64"})

    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInPandas(
        typed, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary, intact boolean")


def run_archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    archives = write_archives(read_table(spark, root, "pages"), run_dir(spark, "warc"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
