"""Web archives (WARC 1.1) as a Spark data source for reading and writing.

Archives hold one gzip member a record. A member's header states its compressed size in the ``sl``
extra field, so that the reader inflates only a record's first bytes, parses the headers and steps over
records that the pushed predicates exclude. Archives without that field are read as well.

Writing tasks use new file names; the commit moves the files of finished tasks to their place, so a
lost task leaves nothing behind that a reader would see. Files are closed at a size limit, and each
file is one partition for the reader.

Defined results: a null payload is empty; of equal payloads every row with the smallest id is the
response; a null id stays null, counts as the largest and is never referred to; other columns are
ignored whatever their names.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, StringStartsWith,
                                    WriterCommitMessage)

from tillsync.llm.common import table
from tillsync.llm.token_files import file_system
from tillsync.session import fresh_folder

FILE_BYTES, HEAD_BYTES, BATCH_BYTES = 64 << 20, 2048, 8 << 20
SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_length long, payload binary")
#: The WARC header behind each column that predicates can be pushed down on.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest",
           "refers_to": "warc-refers-to"}


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}"
            "\r\n\r\n").encode()
    block = http if refers_to else http + payload
    uri = "".join(uri.split())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    data = "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = 10 + 2 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size,
            len(data) & 0xFFFFFFFF) + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def parse_headers(data: bytes) -> dict[str, str]:
    """Headers by lower-case name, without angle brackets and the digest's method."""
    found = {}
    for line in data.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip().removeprefix("<").removesuffix(">")
    found["warc-payload-digest"] = found.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return found


def _more(source, inflate, size: int, at: int) -> bytes:
    """The next inflated bytes of a member."""
    data = source.read(size)
    if not data:
        raise ValueError(f"the archive is cut off in the record at byte {at}")
    return inflate.decompress(data)


def _row(headers: dict, block: bytes, needed: bool) -> tuple:
    """A record's row; without a needed payload the block may end after its own headers."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = parse_headers(http).get("content-length")
    return (*(headers.get(h) for h in HEADERS.values()), int(length) if length else None,
            payload if needed else None)


def _inflated(source, at: int) -> Iterator[bytes]:
    """The inflated bytes from a member's start to the end of the file, in parts."""
    source.seek(at)
    inflate, data = zlib.decompressobj(31), source.read(1 << 16)
    while data:
        yield inflate.decompress(data)
        data = inflate.unused_data
        if inflate.eof:
            inflate = zlib.decompressobj(31)
            data = data or source.read(1 << 16)
        else:
            data = source.read(1 << 16)
            if not data:
                raise ValueError(f"the archive is cut off after byte {at}")


def _joined_records(source, at: int, wanted, payloads: bool) -> Iterator[tuple]:
    """Rows of records whose compressed size is not stated: all is inflated, in one pass."""
    parts, data = _inflated(source, at), b""

    def following() -> bytes:
        part = next(parts, None)
        if part is None:
            raise ValueError(f"the archive is cut off after byte {at}")
        return part

    while True:
        data = data.lstrip(b"\r\n")
        if not data:
            data = next(parts, None)
            if data is None:
                return
            continue
        while b"\r\n\r\n" not in data:
            data += following()
        head, _, data = data.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        size = int(headers.get("content-length", 0))
        block, held = [data], len(data)
        while held < size:
            block.append(following())
            held += len(block[-1])
        data = b"".join(block)
        if wanted(headers):
            yield _row(headers, data[:size], payloads and headers.get("warc-type") == "response")
        data = data[size:]


def read_records(source, size: int, wanted, payloads: bool = True) -> Iterator[tuple]:
    """Rows of an archive whose headers pass ``wanted``.

    Where members state their compressed size, as ours do, other records are not inflated further.
    Otherwise a member may hold any number of records. A file that ends inside a record is an error.
    """
    at = 0
    while at < size:
        source.seek(at)
        chunk = source.read(HEAD_BYTES)
        if chunk[3:4] != b"\x04" or chunk[12:14] != b"sl":
            yield from _joined_records(source, at, wanted, payloads)
            return
        inflate = zlib.decompressobj(31)
        data = inflate.decompress(chunk)
        while b"\r\n\r\n" not in data and not inflate.eof:
            data += _more(source, inflate, HEAD_BYTES, at)
        head, _, block = data.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        if wanted(headers):
            needed = payloads and headers.get("warc-type") == "response"
            parts = [block]
            while not inflate.eof and (needed or b"\r\n\r\n" not in b"".join(parts)):
                parts.append(_more(source, inflate, 1 << 16, at))
            block = b"".join(parts)
            yield _row(headers, block[:int(headers.get("content-length", 0))], needed)
        at += struct.unpack("<I", chunk[16:20])[0]
    if at > size:
        raise ValueError("the archive is cut off in its last record")


@dataclass
class ArchivePart(InputPartition):
    """One archive file."""

    path: str


@dataclass
class Written(WriterCommitMessage):
    """Files of a finished task."""

    names: list[str]


class WarcReader(DataSourceReader):
    """Reads the files of a folder, one partition each."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            header = HEADERS.get(f.attribute[0]) if isinstance(
                f, (EqualTo, In, StringStartsWith)) else None
            if header is None:
                yield f
            else:
                kind = "start" if isinstance(f, StringStartsWith) else "in"
                self.tests.append((header, kind, tuple(f.value) if isinstance(f, In) else (f.value,)))

    def wanted(self, headers: dict) -> bool:
        return all((headers.get(h) or "").startswith(values) if kind == "start"
                   else headers.get(h) in values for h, kind, values in self.tests)

    def partitions(self) -> list[ArchivePart]:
        fs, folder = file_system(self.path)
        files = fs.get_file_info(pyarrow.fs.FileSelector(folder, allow_not_found=True))
        return [ArchivePart(f.path) for f in sorted(files, key=lambda f: -(f.size or 0))
                if f.path.endswith(".warc.gz")] or [ArchivePart("")]

    def read(self, partition: ArchivePart) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        fs, _ = file_system(self.path)
        with fs.open_input_file(partition.path) as source:
            rows, held = [], 0
            for row in read_records(source, source.size(), self.wanted, self.payloads):
                rows.append(row)
                held += len(row[-1] or b"") + 500
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [*[pa.string()] * 5, pa.int64(), pa.binary()]
    names = [*HEADERS, "payload_length", "payload"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``record_id``, ``target_uri``, ``payload`` and ``refers_to``."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = file_system(self.path)
        fs.create_dir(f"{folder}/_pending", recursive=True)
        names, out = [], None
        for batch in iterator:
            columns = (batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to"))
            for row in zip(*columns, strict=True):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = fs.open_output_stream(f"{folder}/_pending/{names[-1]}", compression=None)
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                out.write(record(record_id, uri or "", payload or b"", refers_to))
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written]) -> None:
        fs, folder = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            fs.move(f"{folder}/_pending/{name}", f"{folder}/{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` once registered."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the source known to the session and let it take predicates."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write every page; repeats of a payload of ``least_bytes`` or more refer to the smallest id."""
    rows = pages.select("page_id", F.col("url").alias("target_uri"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    name = "urn:page:{}".format
    (rows.join(first, "digest", "left").select(
        F.concat(F.lit(name("")), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
        .alias("record_id"), "target_uri", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")),
               F.concat(F.lit(name("")), F.col("first").cast("string"))).alias("refers_to"))
     .write.format("warc").mode("append").save(folder))


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read the records back: sizes, digests, types and references."""
    register(spark)
    folder = fresh_folder(spark, "warc")
    archive_pages(table(spark, base_dir, "pages"), folder)

    def page(column):
        return F.regexp_extract(column, r"(-?\d+)$", 1).try_cast("long")

    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"))
