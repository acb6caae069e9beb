"""Writes web pages to WARC archives, and reads archives back, damaged ones included.

Archives hold one gzip member per record. The reader also takes plain archives.
It checks every record: the member's checksum, the version line, the length, the
closing line ends and the block digest. After a failed check it searches for the
next member or version line from which a whole record can be read, goes on from
there, and reports the bytes in between.

Tasks write and read archives through `pyarrow.fs`, so folders may lie in any
store that it knows. An archive's name is its own; the table of finished archives
lists what counts, so the file of a lost or repeated task is never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.graph import written

#: Compressed bytes after which a task begins its next archive.
ARCHIVE_BYTES = 256 << 20
#: Bytes read at a time, and the most that the header lines of one record may take.
CHUNK, HEADER_BYTES = 1 << 14, 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r?\n")
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")

ARCHIVES = "archive string, records long, bytes long"
RECORDS = ("archive string, offset long, length long, problem string, record_type string, record_id string, target_uri string, "
           "refers_to string, payload binary, payload_bytes long, payload_digest string")


def sha1(data: bytes) -> str:
    """SHA-1 as WARC headers write it: upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record with its length and block digest."""
    fields = {"WARC-Type": kind} | fields | {"WARC-Block-Digest": f"sha1:{sha1(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of one page: a response with its payload, or a revisit of page `refers_to` without it."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    fields = {"WARC-Record-ID": f"<{name}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else name,
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return record("response" if refers_to is None else "revisit", fields, http + payload)


def pack(data: bytes) -> bytes:
    """`data` as one gzip member."""
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(data) + press.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one record per row of `pages` (page_id long, url, html) to archives in `folder`; returns those archives.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of
    `least_bytes` or more, the one with the smallest page_id is stored as a response
    and the others are revisits of it. Rows that repeat that page_id are responses
    too, and so are all rows of a payload that occurs without any id. A null url
    gives the record's own name as its target. Other columns are left out, and an
    empty table gives no archives.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    repeated = (rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("times"))
                .where("times > 1 and first is not null").drop("times"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = rows.join(repeated, "digest", "left").withColumn("refers_to", refers_to).select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        "size", "digest", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, done = None, "", []
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    store.create_dir(base, recursive=True)
                    out, path, count = store.open_output_stream(f"{base}/{name}"), f"{folder}/{name}", 0
                    out.write(pack(record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                                                       "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")))
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                out.write(pack(page_record(row["page_id"], row["url"], row["payload"], row["size"], digest, row["refers_to"], date)))
                count += 1
                if out.tell() >= archive_bytes:
                    done.append((path, count, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((path, count, out.tell()))
            out.close()
        yield pa.RecordBatch.from_pylist([dict(zip(("archive", "records", "bytes"), d)) for d in done], pa.schema(
            [("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return written(rows.mapInArrow(write, ARCHIVES), "archives")


class Found(NamedTuple):
    """A record, or with a `problem` a stretch of bytes that holds none."""
    start: int
    end: int
    problem: str | None
    fields: dict[str, str]
    block: bytes


def _plain(f: BinaryIO, start: int) -> Found:
    """The record whose version line begins at `start`; raises ValueError if a check fails."""
    f.seek(start)
    if not _VERSION.fullmatch(f.readline(16)):
        raise ValueError("no version line")
    fields, left = {}, HEADER_BYTES
    while (line := f.readline(left)).strip(b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        left -= len(line)
        if not colon or left <= 0:
            raise ValueError("broken header")
        fields[name.strip().lower()] = value.strip()
    size = fields.get("content-length", "")
    if not line or not size.isdecimal() or not {"warc-type", "warc-record-id"} <= fields.keys():
        raise ValueError("broken header")
    block = f.read(int(size))
    if len(block) < int(size) or f.read(4) != b"\r\n\r\n":
        raise ValueError("wrong length")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1(block):
        raise ValueError("wrong digest")
    return Found(start, f.tell(), None, fields, block)


def _member(f: BinaryIO, start: int) -> list[Found]:
    """What the gzip member at `start` holds; raises ValueError if it is damaged or holds no record."""
    f.seek(start)
    press, parts, read = zlib.decompressobj(31), [], 0
    while not press.eof:
        chunk = f.read(CHUNK)
        if not chunk:
            raise ValueError("cut off")
        try:
            parts.append(press.decompress(chunk))
        except zlib.error as e:
            raise ValueError("damaged member") from e
        read += len(chunk)
    end = start + read - len(press.unused_data)
    inside = [found._replace(start=start, end=end) for found in scan(io.BytesIO(b"".join(parts)))]
    if all(found.problem for found in inside):
        raise ValueError("no record in member")
    return inside


def _at(f: BinaryIO, start: int) -> list[Found]:
    f.seek(start)
    return _member(f, start) if f.read(2) == b"\x1f\x8b" else [_plain(f, start)]


def _next(f: BinaryIO, start: int, size: int) -> tuple[int, list[Found]]:
    """The first place from `start` on at which a whole record begins, and what is there; `size` if there is none."""
    while start < size:
        f.seek(start)
        data = f.read(CHUNK)
        for hit in _START.finditer(data):
            try:
                return start + hit.start(), _at(f, start + hit.start())
            except ValueError:
                continue
        start += max(1, len(data) - 9)  # a version line has up to ten bytes and may lie across two reads
    return size, []


def scan(f: BinaryIO) -> Iterator[Found]:
    """All whole records of an archive in order, and every stretch between them that holds none.

    Nothing is known about bytes after damage, so a whole record that a damaged
    one carried in its payload is reported as one of the archive's.
    """
    size, start = f.seek(0, io.SEEK_END), 0
    while start < size:
        try:
            found = _at(f, start)
        except ValueError as e:
            after, found = _next(f, start + 1, size)
            yield Found(start, after, str(e), {}, b"")
            start = after
        yield from found
        start = found[-1].end if found else start


def _row(found: Found) -> dict:
    fields, payload, size = found.fields, found.block, len(found.block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = found.block.partition(b"\r\n\r\n")
        size = len(payload)
        if fields.get("warc-type") == "revisit" and (told := re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)):
            size = int(told[1])
    if fields and fields.get("warc-type") != "revisit":
        digest = sha1(payload)
    name = lambda key: fields[key].strip("<>") if key in fields else None
    return {"offset": found.start, "length": found.end - found.start, "problem": found.problem, "record_type": fields.get("warc-type"),
            "record_id": name("warc-record-id"), "target_uri": name("warc-target-uri"), "refers_to": name("warc-refers-to"),
            "payload": None if found.problem else payload, "payload_bytes": None if found.problem else size, "payload_digest": digest or None}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (column `archive`: their URIs), and every damaged stretch.

    A damaged stretch has the failed check in `problem`, its place in `offset` and
    `length`, and nulls elsewhere; records have a null `problem`. `payload` is what
    the record carries itself. `payload_bytes` and `payload_digest` are those of the
    whole payload, also for a revisit, which takes them from its headers. An archive
    that does not exist raises an error; an empty one gives no rows.
    """
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                        ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = pyarrow.fs.FileSystem.from_uri(archive)
                held, size = [], 0
                with store.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as f:
                    for found in scan(f):
                        held.append({"archive": archive} | _row(found))
                        size += len(found.block) + 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    names = archives.where("archive is not null").select("archive")
    return names.repartition(max(1, names.count())).mapInArrow(read, RECORDS)


def page_of(name: str) -> Column:
    """The page_id in a record's name, null for other records."""
    return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
