"""Web archives in ZIP packages: written by tasks, read back by byte ranges.

A package holds ``archive/data.warc.gz``, stored and not compressed again, and
``indexes/index.cdx`` with a line for each record's place in it.  A reader
needs the end of the file, the central directory and the index; it then
fetches single records and never unpacks a member.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import cut_lineage, shared_output_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 128 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"
_TAIL = 65_535 + 22 + 20


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 that archives name payloads by."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(key: int, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{key}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block))}
    if uri:
        head["WARC-Target-URI"] = quote(uri, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": REVISIT}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload, with header names in lower case."""
    def headers(part: bytes) -> dict[str, str]:
        return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in part.decode().split("\r\n")[1:])}

    top, _, rest = record.partition(b"\r\n\r\n")
    warc = headers(top)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


class Member(NamedTuple):
    """Where a package's member lies."""

    header_at: int
    size: int
    method: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name, from its central directory, plain or ZIP64."""
    size = file.size()
    tail_at = max(0, size - _TAIL)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        at, = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, i = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while i + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, i)
            if kind == 1:
                # only the fields that overflow are here, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, i + 4))
                full, packed, header_at = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header_at))
            i += 4 + width
        members[name] = Member(header_at, packed, method)
        at += 46 + name_size + extra_size + note_size
    return members


def data_start(file: pa.NativeFile, member: Member) -> int:
    """The first byte of a stored member's content."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("the member is compressed, so it has no byte ranges to read")
    name_size, extra_size = struct.unpack_from("<HH", file.read_at(30, member.header_at), 26)
    return member.header_at + 30 + name_size + extra_size


def _write(folder: str, date: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        context, count = TaskContext.get(), 0
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("key", "uri", "payload", "refers_to")]))
        row = next(rows, None)
        while row:
            # a name of its own for each attempt: what a lost attempt left is never listed
            name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}-{count}.zip"
            index, at = io.StringIO(), 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row and at < limit:
                        key, uri, payload, refers_to = row
                        packer = zlib.compressobj(3, wbits=31)
                        record = packer.compress(format_record(key, uri, payload or b"", refers_to, date)) + packer.flush()
                        data.write(record)
                        index.write(f"{key} {at} {len(record)}\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, index.getvalue())
            count += 1
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([index.getvalue().count("\n")], pa.int64())],
                                             ["package", "records"])

    return run


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", uri: str = "url", payload: str = "html",
                   least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive every page and return the packages written: ``package`` and ``records``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key is a response and the others revisit it.  A null payload counts
    as empty, a null address is left out.  Keys are whole numbers and should be
    unique; rows that repeat one get a record each.  ``folder`` is the URI of
    shared storage, by default a fresh folder in the checkpoint folder.
    """
    folder = (folder or shared_output_dir(pages.sparkSession, "archives")).rstrip("/")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(uri).alias("uri"), body.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("key", F.sha1("payload").alias("digest"))
    chosen = digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(chosen, "digest").where("key <> refers_to").select("key", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return cut_lineage(rows.join(revisits, "key", "left").select("key", "uri", "payload", "refers_to")
                       .mapInArrow(_write(folder, date, package_bytes), "package string, records long"), "packages")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (p for batch in batches for p in batch.column("package").to_pylist()):
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_file(place) as file:
            members = read_directory(file)
            start = data_start(file, members[DATA])
            index = file.read_at(members[INDEX].size, data_start(file, members[INDEX])).decode()
            rows, held = [], 0
            for line in index.splitlines():
                key, at, size = map(int, line.split())
                warc, http, payload = parse_record(zlib.decompress(file.read_at(size, start + at), 31))
                digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
                if kind == "response" and digest != payload_digest(payload):
                    raise ValueError(f"record {key} of {path} is damaged")
                refers_to = warc.get("warc-refers-to")
                rows.append((key, warc.get("warc-target-uri"), kind, refers_to and int(refers_to[len(_ID) + 1:-1]), digest,
                             int(http["content-length"]), payload if kind == "response" else None))
                held += len(payload)
                if held > 4 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


_RECORD = pa.schema([("key", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per record of the packages listed in column ``package``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    a revisit, whose ``payload`` is null.  There are as many tasks as packages;
    without that number, adaptive execution would join a list this short into one.
    """
    names = packages.select("package")
    return names.repartition(max(1, names.count()), "package").mapInArrow(
        _read, "key long, uri string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
