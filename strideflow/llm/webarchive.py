"""Web archives packed in ZIP files: written, indexed and read by range.

An archive is a ZIP file whose members are stored, not compressed: a WARC file
``archive/data.warc.gz`` with a gzip member for every record, and the index
``indexes/index.cdxj`` that tells where each record lies. So a reader needs the
ZIP directory, the index and the bytes of the records it wants; nothing is
extracted. Files are opened through ``pyarrow.fs``, from any storage it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.config import work_dir
from strideflow.llm.tables import written

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20  # read at once, so that neighbouring records share a request
STRIPE_BYTES = 16 << 20  # neighbouring records that one task reads
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    name: str
    start: int  # of its bytes in the archive
    size: int
    stored: bool


def _open(path: str) -> pa.NativeFile:
    system, place = fs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def _read(source: pa.NativeFile, start: int, size: int) -> bytes:
    data = source.read_at(size, start)
    if len(data) < size:
        raise ValueError(f"archive ends before byte {start + size}")
    return data


def zip_members(source: pa.NativeFile) -> list[Member]:
    """The members that the central directory lists, ZIP64 sizes and offsets included."""
    size = source.size()
    tail_start = max(size - (22 + 0xFFFF), 0)  # the end record may be followed by a comment
    tail = _read(source, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and (len(tail) < at + 22 or at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail)):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file")
    length, offset = struct.unpack_from("<2L", tail, at + 12)
    end = tail_start + at
    locator = _read(source, end - 20, 20) if end >= 20 else b""
    if locator.startswith(b"PK\x06\x07"):
        # The record is 56 bytes long, with its extensible part empty, and lies before its locator.
        end = end - 20 - 56
        record = _read(source, end, 56)
        if not record.startswith(b"PK\x06\x06"):
            end = struct.unpack_from("<Q", locator, 8)[0]
            record = _read(source, end, 56)
        length, offset = struct.unpack_from("<2Q", record, 40)
    before = end - length - offset  # bytes in front of the archive, as self-extracting files have
    directory, place, out = _read(source, offset + before, length), 0, []
    while place < length:
        flags, method = struct.unpack_from("<2H", directory, place + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<2L3H", directory, place + 20)
        start = struct.unpack_from("<L", directory, place + 42)[0]
        name = directory[place + 46:place + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[place + 46 + n_name:place + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, start = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, start))
            extra = extra[4 + n:]
        local = _read(source, start + before, 30)
        data = start + before + 30 + sum(struct.unpack_from("<2H", local, 26))
        out.append(Member(name, data, packed, method == 0 and not flags & 1))
        place += 46 + n_name + n_extra + n_comment
    return out


def _line(text: str | None) -> str:
    """``text`` as a header value: line ends and other control characters escaped."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (html if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {captured}",
            f"WARC-Target-URI: {_line(url)}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, sha1, refers_to) of the pages whose payload a page with a larger id has too."""
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "sha1")
    shared = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(shared, "sha1").where("not page_id <=> refers_to").select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, captured: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page into new archives below the session's work folder.

    ``pages``: page_id (whole number), url, html; other columns are ignored. A null
    html or url is empty. ``captured`` is the time of capture, like
    ``2026-01-31T12:00:00Z``. Of pages with equal html of at least ``least_bytes``
    bytes, the one with the largest page_id is stored; the others refer to it, and
    so do those without page_id if one has it. Rows that repeat a page repeat its record.

    Returns the archives: path, n_records. An archive is closed once its records
    take ``archive_bytes``. A task that fails leaves an archive
    behind that is not among them.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        F.sha1(html.cast("binary")).alias("sha1"))
    again = _revisits(rows, least_bytes).withColumnsRenamed({"page_id": "_id", "sha1": "_sha1"})
    rows = rows.join(again, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("sha1") == F.col("_sha1")), "left")
    folder = work_dir(pages.sparkSession, "archives")

    def archive(records: Iterator[tuple]) -> tuple[str, int] | None:
        first = next(records, None)
        if first is None:
            return None
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        name, index, size = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{place}/{name}") as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as packed:
            with packed.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                record = first
                while record is not None:
                    page_id, url, payload, sha1, refers_to = record
                    digest = _base32(sha1)
                    zipped = gzip.compress(_record(page_id, url, payload.encode(), digest, refers_to, captured), 4, mtime=0)
                    data.write(zipped)
                    fields = {"url": _line(url), "digest": f"sha1:{digest}", "offset": str(size), "length": str(len(zipped)), "filename": DATA}
                    index.append(f"{_line(url).replace(' ', '%20')} {re.sub('[^0-9]', '', captured)} {json.dumps(fields)}\n")
                    size += len(zipped)
                    record = next(records, None) if size < archive_bytes else None
            with packed.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as lines:
                lines.write("".join(sorted(index)).encode())
        return f"{folder}/{name}", len(index)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (tuple(c[k].as_py() for c in b.columns) for b in batches for k in range(len(b)))
        while done := archive(records):
            yield pa.RecordBatch.from_pydict({"path": [done[0]], "n_records": [done[1]]})

    fields = rows.select("page_id", "url", "html", "sha1", "refers_to")
    return written(fields.mapInArrow(write, "path string, n_records long"), "archive-list")


def _scanned(source: pa.NativeFile, member: Member) -> Iterator[tuple[int, int]]:
    """(start, length) of each gzip member inside a WARC file without an index."""
    place, end, start = member.start, member.start + member.size, member.start
    inflater = zlib.decompressobj(31)
    while place < end:
        chunk = _read(source, place, min(READ_BYTES, end - place))
        place += len(chunk)
        while chunk:
            inflater.decompress(chunk)
            chunk = inflater.unused_data
            if inflater.eof:
                yield start, place - len(chunk) - start
                start, inflater = place - len(chunk), zlib.decompressobj(31)


def archive_records(archives: DataFrame) -> DataFrame:
    """Where the records of the archives lie: path, url (null without an index), start, length.

    ``archives`` has the column path. Archives without an index are read through
    once to find the records. A compressed WARC member is an error, as no part of
    it can be read alone; members of other kinds are ignored.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist() if p):
            with _open(path) as source:
                found = {m.name: m for m in zip_members(source)}
                if packed := [m.name for m in found.values() if m.name.endswith((".warc.gz", ".cdxj")) and not m.stored]:
                    raise ValueError(f"{path}: {packed} must be stored without compression")
                rows, listed = [], set()
                for index in (m for m in found.values() if m.name.endswith(".cdxj")):
                    for line in _read(source, index.start, index.size).splitlines():
                        if (at := line.find(b"{")) < 0:
                            continue
                        entry = json.loads(line[at:])
                        name = entry["filename"] if entry["filename"] in found else f"archive/{entry['filename']}"
                        listed.add(name)
                        rows.append((entry["url"], found[name].start + int(entry["offset"]), int(entry["length"])))
                for member in found.values():
                    if member.name.endswith(".warc.gz") and member.name not in listed:
                        rows += [(None, *span) for span in _scanned(source, member)]
            urls, starts, lengths = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(rows), pa.string()), pa.array(urls, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                ["path", "url", "start", "length"])

    return archives.select("path").mapInArrow(locate, "path string, url string, start long, length long")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a WARC record, names in lower case, and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    return headers, rest[:int(headers["content-length"])]


def read_records(records: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read the listed records, which may be any choice of rows of ``archive_records``.

    Returns record_type, record_id, refers_to (a record_id or null), url,
    payload_bytes, payload_digest, intact and, with ``keep_payload``, payload
    (null for revisits). Size and digest are those of the full payload: measured
    where it is stored, as stated by the record for revisits. intact tells whether
    measured and stated digest agree; it is null for revisits.
    """
    stripe = F.floor(F.col("start") / STRIPE_BYTES)
    # A stated number of partitions, as this list is tiny next to the records that it names.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = records.select("path", "start", "length").repartition(tasks, "path", stripe).sortWithinPartitions("path", "start")
    kinds = {"record_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(), "url": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "intact": pa.bool_()}
    if keep_payload:
        kinds["payload"] = pa.binary()

    def entry(data: bytes) -> tuple:
        headers, block = parse_record(gzip.decompress(data))
        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        http, _, payload = block.partition(b"\r\n\r\n")
        common = headers["warc-type"], headers["warc-record-id"], headers.get("warc-refers-to"), headers.get("warc-target-uri")
        if headers["warc-type"] == "revisit":
            length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            return *common, int(length[1]) if length else None, stated or None, None, None
        measured = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return *common, len(payload), measured, measured == stated if stated else None, payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source, held, held_from = None, None, b"", 0
        rows, size = [], 0
        for batch in batches:
            for where, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if where != path:
                    path, source, held = where, _open(where), b""
                if not held or start < held_from or start + length > held_from + len(held):
                    held, held_from = source.read_at(max(length, READ_BYTES), start), start
                rows.append(entry(held[start - held_from:start - held_from + length]))
                size += rows[-1][4] or 0
                if size > READ_BYTES or len(rows) >= 10_000:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))

    schema = ("record_type string, record_id string, refers_to string, url string, payload_bytes long, "
              "payload_digest string, intact boolean" + (", payload binary" if keep_payload else ""))
    return ordered.mapInArrow(read, schema)


def page_of(record_id: str) -> F.Column:
    """The page_id in a record_id given by ``write_archives``; null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
