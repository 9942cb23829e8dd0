"""WARC archives: a writer that stores equal payloads once, and a reader that splits files."""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import written

MAGIC = b"\x1f\x8b\x08"
RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload binary, "
          "payload_bytes long, payload_digest string")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH = 8_000_000
SALTS = 1024
"""Parts into which the pages of one payload are dealt."""


def gzip_member(content: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def record(record_id: str, url: str | None, digest: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit without its payload if ``refers_to`` names another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or record_id)
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
              f"WARC-Target-URI: {uri}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        fields += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit: int = 100, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into compressed archives below ``folder``; returns their (path, length).

    Among rows with equal payloads of at least ``min_revisit`` bytes, the one with the
    smallest id is stored as a response and the others as revisits that refer to it.

    Each task writes a file under a new name. The returned table lists the files of the
    tasks that counted, so a repeated or lost task leaves no record twice. A null
    payload is an empty one. Rows that share the smallest id are all responses. Rows
    without an id get one empty id, which sorts last. Other columns are ignored.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    # A payload that many pages share is met part by part, so that no task writes all of them.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
    same = rows.where(F.octet_length("body") >= min_revisit).groupBy("digest").agg(
        F.count("*").alias("n"), F.min("page_id").alias("first"), F.collect_set("part").alias("parts")).where("n > 1")
    rows = rows.join(same.select("digest", "first", F.explode("parts").alias("part")), ["digest", "part"], "left")
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    refers = F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), urn("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, length = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples():
                    length += out.write(gzip_member(record(row.record_id, row.url, row.digest, row.body, row.refers, date)))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [length]})

    ready = rows.select(urn("page_id").alias("record_id"), "url", "digest", "body", refers.alias("refers"))
    return written(ready.mapInPandas(write, "path string, length long"), "archive-list")


def _member(stream: io.BufferedReader, start: int) -> tuple[bytes, int] | None:
    """The content and end of the record that starts here; None if no record does."""
    stream.seek(start)
    unpacker, parts, end = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof:
            block = stream.read(16_384)
            if not block:
                return None
            parts.append(unpacker.decompress(block))
            end += len(block)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), end - len(unpacker.unused_data)


def records_in(stream: io.BufferedReader, first: int, last: int) -> Iterator[bytes]:
    """The records that start from byte ``first`` up to ``last``, read to their end."""
    at = first
    while at < last:
        stream.seek(at)
        block = stream.read(min(65_536, last - at) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        if found < 0:
            at += max(1, len(block) - len(MAGIC) + 1)
        elif member := _member(stream, at + found):
            yield member[0]
            at = member[1]
        else:
            at += found + 1


def parse(content: bytes) -> tuple:
    """The columns of ``RECORD`` from one uncompressed record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    http, _, payload = rest[:int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").rpartition(":")[2]
    size = len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
        payload, size = None, int(stated[1]) if stated else None
    refers = fields.get("warc-refers-to")
    return (kind, fields.get("warc-record-id", "").strip("<>"), fields.get("warc-target-uri"),
            refers and refers.strip("<>"), payload, size, digest or None)


def read_archives(files: DataFrame, split_bytes: int = 64_000_000) -> DataFrame:
    """The records of compressed archives given as (path, length), in the columns of ``RECORD``.

    Files are read in byte ranges, by one task each. A task looks for the first bytes
    of a gzip member and takes it for a record if it unpacks to a WARC header. It owns
    the records that start in its range and reads the last one beyond it, so every
    record is read once, whatever the range size. Damaged stretches are skipped.

    A revisit has a null payload; size and digest are those of the payload that it refers to.
    An empty list of files gives no records.
    """
    starts = F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0L), {split_bytes}L)"))
    ranges = files.where("length > 0").select("path", "length", starts.alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for path, length, first in zip(batch["path"], batch["length"], batch["first"]):
                system, local = FileSystem.from_uri(path)
                found, size = [], 0
                with io.BufferedReader(system.open_input_file(local), 1 << 20) as stream:
                    for content in records_in(stream, first, min(length, first + split_bytes)):
                        found.append(parse(content))
                        size += len(content)
                        if size >= BATCH:
                            yield pd.DataFrame(found, columns=names)
                            found, size = [], 0
                if found:
                    yield pd.DataFrame(found, columns=names)

    return ranges.repartition("path", "first").mapInPandas(read, RECORD)
