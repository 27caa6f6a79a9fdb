"""Web archives packed in ZIP files: writing them, and reading records by range.

An archive holds one member with WARC records, each compressed by itself, and one with an
index of where each record lies.  Both members are stored, not compressed again, so a
record is a plain byte range of the ZIP file.  A reader parses the central directory (the
ZIP64 form for large archives), reads the index, and fetches just the ranges it wants;
nothing is extracted.

Files are opened through Arrow's file systems, so archives may lie on any store that they
reach.  A task writes under a name of its own and reports it only when the file is whole.
An archive left by a lost or repeated task is in no list and is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir, run_folder
from rivulet.sources.tables import table_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.idx"
#: Payloads from this size on are stored once and revisited after that.
REVISIT_BYTES = 1000
_LOCAL, _CENTRAL, _END = b"PK\x03\x04", b"PK\x01\x02", b"PK\x05\x06"
_END64, _LOCATOR64 = b"PK\x06\x06", b"PK\x06\x07"
_FULL = 0xFFFFFFFF


def store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class StoredZip:
    """Writes members without compression as a stream, with ZIP64 sizes throughout."""

    def __init__(self, out):
        self.out, self.at, self.members = out, 0, []

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        # Flag 3: checksum and sizes follow the data.
        self.members.append([name.encode(), self.at, 0, 0])
        self._write(struct.pack("<4s5H3L2H", _LOCAL, 45, 8, 0, 0, 33, 0, _FULL, _FULL, len(name), 20) + name.encode()
                    + struct.pack("<2H2Q", 1, 16, 0, 0))

    def add(self, data: bytes) -> None:
        member = self.members[-1]
        member[2], member[3] = zlib.crc32(data, member[2]), member[3] + len(data)
        self._write(data)

    def end(self) -> None:
        _, _, check, size = self.members[-1]
        self._write(struct.pack("<4sL2Q", b"PK\x07\x08", check, size, size))

    def close(self) -> None:
        start, count = self.at, len(self.members)
        for name, at, check, size in self.members:
            self._write(struct.pack("<4s6H3L5H2L", _CENTRAL, 45, 45, 8, 0, 0, 33, check, _FULL, _FULL,
                                    len(name), 28, 0, 0, 0, 0, _FULL) + name
                        + struct.pack("<2H3Q", 1, 24, size, size, at))
        size, end = self.at - start, self.at
        self._write(struct.pack("<4sQ2H2L4Q", _END64, 44, 45, 45, 0, 0, count, count, size, start))
        self._write(struct.pack("<4sLQL", _LOCATOR64, 0, end, 1))
        self._write(struct.pack("<4s4H2LH", _END, 0, 0, count, count, _FULL, _FULL, 0))


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of an open ZIP file begins, and its size.

    Compressed members have no byte ranges of their own and are left out.
    """
    length = file.size()
    tail_at = max(0, length - 65_557)  # the end record with the longest comment
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, size, start = struct.unpack_from("<H2L", tail, end + 10)
    if count == 0xFFFF or _FULL in (size, start):
        mark, _, at, _ = struct.unpack("<4sLQL", file.read_at(20, tail_at + end - 20))
        if mark != _LOCATOR64:
            raise ValueError("damaged ZIP file: its ZIP64 locator is missing")
        size, start = struct.unpack("<2Q", file.read_at(16, at + 40))
    directory, at, found = file.read_at(size, start), 0, {}
    while at < len(directory) and directory[at:at + 4] == _CENTRAL:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<2L3H", directory, at + 20)
        header, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<2H", extra)
            if kind == 1:  # ZIP64 has a number for each field that is full, in this order
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                full = next(wide) if full == _FULL else full
                packed = next(wide) if packed == _FULL else packed
                header = next(wide) if header == _FULL else header
            extra = extra[4 + own:]
        if method == 0:
            local_name, local_extra = struct.unpack("<2H", file.read_at(4, header + 26))
            found[name] = header + 30 + local_name + local_extra, packed
        at += 46 + name_size + extra_size + note_size
    return found


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC 1.1 record, compressed by itself."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def parsed_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _identity(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page is None else f"<urn:page:{page}>"


def write_archives(records: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Writes each partition of ``records`` as one archive; returns path and n_records.

    ``captured`` (UTC; now, if not given) is the date of all records.

    ``records``: page_id, url, html, payload_digest, payload_bytes and refers_to, which is
    null for responses.  Revisits are written without their payload.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        archive, index, at = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None:
                    system, path = store(target)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path)
                    archive = StoredZip(out)
                    archive.begin(RECORDS)
                revisit = row["refers_to"] is not None
                url = None if row["url"] is None else " ".join(row["url"].split())
                http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
                data = warc_record({
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": _identity(row["page_id"]), "WARC-Date": date, "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
                    "WARC-Refers-To": _identity(row["refers_to"]) if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                }, http + (b"" if revisit else row["html"].encode()))
                archive.add(data)
                index.append(f"{at} {len(data)}\n")
                at += len(data)
        if archive is not None:
            archive.end()
            archive.begin(INDEX)
            archive.add("".join(index).encode())
            archive.end()
            archive.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [target], "n_records": [len(index)]})

    return records.select("page_id", "url", "html", "payload_digest", "payload_bytes", "refers_to").mapInArrow(
        write, "path string, n_records long")


def record_ranges(archives: DataFrame, records_per_range: int = 500) -> DataFrame:
    """Where the records of each archive (``path``) lie: runs of neighbouring records."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = store(path)
                with system.open_input_file(name) as file:
                    members = stored_members(file)
                    start, size = members[INDEX]
                    lines = file.read_at(size, start).decode().splitlines()
                first = members[RECORDS][0]
                for k in range(0, len(lines), records_per_range):
                    run = [tuple(map(int, line.split())) for line in lines[k:k + records_per_range]]
                    yield pa.RecordBatch.from_pydict({
                        "path": [path], "start": [first + run[0][0]], "sizes": [[size for _, size in run]]})

    return archives.select("path").mapInArrow(locate, "path string, start long, sizes array<long>")


def read_records(ranges: DataFrame) -> DataFrame:
    """Fetches and parses the records of each range.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and html
    (null for revisits).  Length and digest of a response are those of the payload as read;
    a record whose headers say otherwise is an error.  Revisits have only their headers.
    """
    def number(identity: str | None) -> int | None:
        return int(identity[len("<urn:page:"):-1]) if identity and identity.startswith("<urn:page:") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = store(row["path"])
                records, at = [], row["start"]
                with system.open_input_file(name) as file:
                    for size in row["sizes"]:
                        warc, http, payload = parsed_record(file.read_at(size, at))
                        response = warc["WARC-Type"] == "response"
                        named = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        found = (len(payload), hashlib.sha1(payload).hexdigest()) if response else named
                        if found != named:
                            raise ValueError(f"the payload of the record at {at} in {row['path']} differs from its "
                                             f"headers: length and SHA-1 are {found}, not {named}")
                        at += size
                        records.append((
                            number(warc.get("WARC-Record-ID")), warc.get("WARC-Target-URI"), *found,
                            warc["WARC-Type"], number(warc.get("WARC-Refers-To")),
                            payload.decode() if response else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*records), fields)], schema=fields)

    text, whole = pa.string(), pa.int64()
    fields = pa.schema([("page_id", whole), ("url", text), ("payload_bytes", whole), ("payload_digest", text),
                        ("record_type", text), ("refers_to", whole), ("html", text)])
    return ranges.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long, html string")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds payload_digest, payload_bytes and refers_to to pages (page_id, url, html).

    Of equal payloads of REVISIT_BYTES or more, the record with the largest page_id is the
    response and the others refer to it.  Where that id is repeated, one of its rows is the
    response.  A null html is an empty payload; a page without id is always a response.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("payload_digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    large = pages.select("page_id", html.alias("html")).where(
        (F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha1("html").alias("payload_digest"))
    last = large.groupBy("payload_digest").agg(F.max("page_id").alias("last"))
    # Digests without payloads are joined here, so a payload that many pages share is cheap.
    copies = large.distinct().join(last, "payload_digest").select("page_id", "payload_digest", "last")
    same = Window.partitionBy("page_id", "payload_digest").orderBy("url")
    placed = known.join(copies, ["page_id", "payload_digest"], "left").withColumn("place", F.row_number().over(same))
    revisits = (F.col("page_id") < F.col("last")) | (F.col("place") > 1)
    return placed.select("page_id", "url", "html", "payload_digest", "payload_bytes",
                         F.when(revisits, F.col("last")).alias("refers_to"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packs all pages into archives in the shared folder and reads every record back."""
    ensure_checkpoint_dir(spark)
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    archives = write_archives(with_revisits(pages), run_folder(spark, "archives")).checkpoint()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = record_ranges(archives.repartition(tasks, "path")).repartition(tasks)
    return read_records(ranges).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
