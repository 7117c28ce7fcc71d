"""Web archives (WARC 1.1) written and read by many tasks at once.

Pages are sorted by id across tasks. Each task writes its range into files of about equal
compressed size, one gzip member per record, with headers and digests made anew from the
payload. A file is written under a temporary name and takes its final one, which holds its
own digest, when it is complete; so a task that runs twice ends with the same files. The
manifest, written last, lists the files of the tasks that succeeded, and readers open only
those. A payload that occurs again is stored once: later records refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.stored import store

MANIFEST = "manifest.parquet"
FILE_BYTES = 64 << 20
# Equal payloads below this size are stored again: a reference would take as much room.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION = 3
MOST_READERS = 10_000  # tasks that read archives; each may read many
LINE_END = b"\r\n"
NO_ID = "unknown"  # stands for a null page id


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{NO_ID if page_id is None else page_id}>"


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One compressed record; the digest of its block is added to the headers."""
    headers = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + LINE_END + block + LINE_END * 2, COMPRESSION, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of one page: a response with its payload, or a revisit without it."""
    target = re.sub(r"[\s\x00-\x1f\x7f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url or "") or record_id(page_id)[1:-1]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Record-ID": record_id(page_id), "WARC-Date": date, "WARC-Target-URI": target,
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        return record("response", headers, http + payload)
    return record("revisit", headers | {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}, http)


class RollingWriter:
    """Writes the records of one task to files of about ``file_bytes``."""

    def __init__(self, folder: str, task: int, file_bytes: int, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.task, self.file_bytes, self.date = task, file_bytes, date
        self.out, self.files = None, 0

    def write(self, page_id: int | None, data: bytes) -> Iterator[tuple]:
        """Add a record; yields the manifest row of each file that this completes."""
        if self.out is None:
            self.name = f"{self.folder}/.incomplete-{self.task:05d}-{uuid.uuid4().hex}"
            self.out, self.digest = self.store.open_output_stream(self.name, compression=None), hashlib.sha256()
            self.bytes, self.records, self.first = 0, 0, page_id
            self._put(record("warcinfo", {"WARC-Record-ID": f"<urn:archive:{self.task}:{self.files}>", "WARC-Date": self.date,
                                          "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._put(data)
        self.records, self.last = self.records + 1, page_id
        if self.bytes >= self.file_bytes:
            yield from self.close()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.bytes += len(data)

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.out, digest = None, self.digest.hexdigest()
            final = f"pages-{self.task:05d}-{self.files:04d}-{digest[:16]}.warc.gz"
            self.store.move(self.name, f"{self.folder}/{final}")
            self.files += 1
            yield final, self.records, self.bytes, digest, self.first, self.last


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z",
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one record per page into ``folder``, which all executors must reach, and return
    the manifest: file, records, bytes, sha256, first_id and last_id.

    The payload is the page in UTF-8, empty for a null. Of equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes the page with the smallest id is a response and the others
    revisit it. Pages with equal ids, or without one, get a record each. A page
    without url is filed under its record id. An empty table gives an empty manifest. All
    records carry ``date``, so equal input gives equal files."""
    spark = pages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path)
    target = re.sub("^file:/+", "file:///", system.makeQualified(path).toString())

    rows = pages.select(pages[id_column].cast("long").alias("id"), pages[url_column].alias("url"),
                        F.coalesce(pages[html_column], F.lit("")).alias("html"))
    digests = store(rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("id", F.sha2("html", 256).alias("digest")), "payloads")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("first is not null and not id <=> first").distinct()
    # References travel as short rows that sort before their page, so pages move only once.
    marked = rows.select("id", F.lit(None).cast("long").alias("refers_to"), "url", "html").unionByName(
        revisits.select("id", F.col("first").alias("refers_to"), F.lit(None).cast("string").alias("url"), F.col("digest").alias("html")))
    ordered = marked.repartitionByRange("id").sortWithinPartitions(F.asc("id"), F.asc_nulls_last("refers_to"), "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = RollingWriter(target, TaskContext.get().partitionId(), file_bytes, date)
        marks: dict[str, int] = {}
        marks_of, done = None, []
        for batch in batches:
            for page_id, refers_to, url, html in zip(*batch.columns):
                page_id, refers_to = page_id.as_py(), refers_to.as_py()
                if page_id != marks_of:
                    marks, marks_of = {}, page_id
                if refers_to is not None:
                    marks[html.as_py()] = refers_to
                    continue
                payload = html.as_buffer().to_pybytes()
                digest = hashlib.sha256(payload).hexdigest()
                done += writer.write(page_id, page_record(page_id, url.as_py(), payload, digest, marks.get(digest), date))
        done += writer.close()
        columns = list(zip(*done)) or [()] * 6
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["file", "records", "bytes", "sha256", "first_id", "last_id"])

    schema = "file string, records long, bytes long, sha256 string, first_id long, last_id long"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST}")


def split_records(data: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an archive, given its compressed bytes in parts."""
    member, parts = zlib.decompressobj(wbits=31), []
    for chunk in data:
        while chunk:
            parts.append(member.decompress(chunk))
            chunk = member.unused_data
            if member.eof:
                yield b"".join(parts)
                member, parts = zlib.decompressobj(wbits=31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record, whose digest is checked."""
    head, _, rest = data.partition(LINE_END * 2)
    headers = {name.strip().lower(): value.strip() for name, _, value in
               (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = rest[:int(headers["content-length"])]
    if headers["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    return headers, block


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """The page records of all archives in the manifest of ``folder``: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, and with
    ``with_payload`` also ``url`` and ``payload`` (null for a revisit)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    source = re.sub("^file:/+", "file:///", path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString())
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "records")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    width = 7 if with_payload else 5

    def number(urn: str | None) -> int | None:
        name = urn.removesuffix(">").rpartition(":")[2] if urn else NO_ID
        return None if name == NO_ID else int(name)

    def read_file(system: fs.FileSystem, name: str) -> Iterator[tuple]:
        with system.open_input_stream(name, compression=None) as stream:
            for data in split_records(iter(lambda: stream.read(1 << 20), b"")):
                headers, block = parse_record(data)
                kind = headers["warc-type"]
                if kind not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(LINE_END * 2)
                digest = headers["warc-payload-digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload {headers['warc-record-id']}")
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                row = number(headers["warc-record-id"]), size, digest, kind, number(headers.get("warc-refers-to"))
                yield (*row, headers["warc-target-uri"], payload.decode() if kind == "response" else None)[:width]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(source)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in read_file(system, f"{base}/{name}"):
                    rows.append(row)
                    held += row[1]
                    if held >= 16 << 20:
                        yield _batch(rows, types, names)
                        rows, held = [], 0
                yield _batch(rows, types, names)

    # A number of partitions keeps Spark from merging them: the names are short, the files are not.
    tasks = max(1, min(files.count(), MOST_READERS))
    return files.repartition(tasks, "file").mapInArrow(read, schema + ", url string, payload string" * with_payload)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    width = len(rows[0]) if rows else 0
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names[:width])
