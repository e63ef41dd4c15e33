"""Token ids in files of independent zstandard frames.

A file holds whole documents in frames of bounded size, a skippable frame with the documents' ids
and token counts, and a trailing seek table in zstandard's seekable format: the compressed and
decompressed size and a checksum of every frame. Any zstandard reader can decompress the file; this
one reads the table and decompresses only the frames that hold requested documents.

Documents are dealt into ranges of ``doc_id`` and sorted, one file a task. A task writes under a new
name each time it runs and the manifest names the files that count, so lost tasks do no harm.

Defined results: a null or empty text is its end token alone; a null ``doc_id`` comes first; repeated
rows are all written; other columns are ignored whatever their names.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillsync.llm.common import stored, table
from tillsync.llm.tokens import encoder, tokenizer_file
from tillsync.session import fresh_folder

SKIPPABLE_INDEX, SKIPPABLE_SEEK, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_BYTES, ENCODE_ROWS = 1 << 20, 1000


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return pyarrow.fs.FileSystem.from_uri(path)
    return pyarrow.fs.LocalFileSystem(), path


class TokenFileWriter:
    """Writes documents one by one to an open binary file."""

    def __init__(self, out, width: int, level: int = 3):
        self.out, self.type = out, np.dtype(f"<u{width}")
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.parts: list[bytes] = []
        self.held = 0
        self.frames: list[tuple[int, int, int]] = []
        self.doc_ids, self.sizes, self.frame_of = [], [], []

    def add(self, doc_id, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) > np.iinfo(self.type).max:
            raise ValueError(f"id {ids.max()} does not fit in {self.type.itemsize} bytes")
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids))
        self.frame_of.append(len(self.frames))
        self.parts.append(ids.astype(self.type).tobytes())
        self.held += len(self.parts[-1])
        if self.held >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        data = b"".join(self.parts)
        packed = self.compressor.compress(data)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.out.write(packed)
        self.parts, self.held = [], 0

    def close(self) -> None:
        if self.parts:
            self._end_frame()
        index = pa.table({"doc_id": self.doc_ids, "n_tokens": pa.array(self.sizes, pa.int64()),
                          "frame": pa.array(self.frame_of, pa.int64())},
                         metadata={"width": str(self.type.itemsize)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        payload = self.compressor.compress(sink.getvalue().to_pybytes())
        self.out.write(struct.pack("<II", SKIPPABLE_INDEX, len(payload)) + payload)
        frames = [*self.frames, (len(payload) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        body = b"".join(struct.pack("<III", *f) for f in frames)
        body += struct.pack("<IBI", len(frames), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(body)) + body)


def read_token_file(source, size: int, wanted: Iterable | None = None) -> Iterator[tuple]:
    """``(doc_id, start, ids)`` of the wanted documents, or of all; start counts from the file's."""
    source.seek(size - 9)
    n_frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable zstandard file")
    source.seek(size - 9 - 12 * n_frames)
    frames = list(struct.iter_unpack("<III", source.read(12 * n_frames)))
    begins = np.cumsum([0, *(f[0] for f in frames)]).tolist()
    unpack = zstandard.ZstdDecompressor()
    source.seek(begins[-2] + 8)
    index = pa.ipc.open_stream(unpack.decompress(source.read(frames[-1][0] - 8))).read_all()
    kind = np.dtype(f"<u{int(index.schema.metadata[b'width'])}")
    wanted = None if wanted is None else set(wanted)
    at, here, start, data = -1, 0, 0, b""
    for doc_id, n, frame in zip(*(c.to_pylist() for c in index.columns), strict=True):
        if frame != at:
            at, here, data = frame, 0, None
        if wanted is None or doc_id in wanted:
            if data is None:
                source.seek(begins[frame])
                data = unpack.decompress(source.read(frames[frame][0]))
                if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != frames[frame][2]:
                    raise ValueError(f"frame {frame} is damaged")
            yield doc_id, start, np.frombuffer(data, kind, n, here * kind.itemsize)
        here, start = here + n, start + n


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                 width: int = 2) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order and return the manifest.

    Manifest: ``part`` (the files' order), ``path``, ``n_docs``, ``n_tokens`` and ``start``, the ids
    in all files before. ``width`` is the number of bytes of an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        batch = next(batches, None)
        if batch is None:
            return
        encode = encoder(tokenizer_json).encode
        fs, place = file_system(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst")
        fs.create_dir(place.rpartition("/")[0], recursive=True)
        with fs.open_output_stream(place, compression=None) as out:
            writer = TokenFileWriter(out, width)
            while batch is not None:
                for at in range(0, batch.num_rows, ENCODE_ROWS):
                    rows = batch.slice(at, ENCODE_ROWS)
                    texts = [t or "" for t in rows.column("text").to_pylist()]
                    for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode(texts),
                                           strict=True):
                        writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                batch = next(batches, None)
            writer.close()
        path = f"{folder}/{place.rpartition('/')[2]}"
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(writer.sizes),
                                           "n_tokens": sum(writer.sizes)}])

    ranged = (docs.select("doc_id", "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id", "text"))
    files = stored(ranged.mapInArrow(run, "part long, path string, n_docs long, n_tokens long"),
                   "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row a file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame, doc_ids: list | None = None,
                id_type: str = "long") -> DataFrame:
    """``doc_id``, ``start`` (among all ids), ``n_tokens`` and ``ids`` (unsigned 32-bit integers)."""
    doc_type = to_arrow_type(DataType.fromDDL(id_type))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")),
                                   strict=True):
                fs, place = file_system(path)
                with fs.open_input_file(place) as source:
                    rows = []
                    for doc_id, at, ids in read_token_file(source, source.size(), doc_ids):
                        rows.append((doc_id, start + at, len(ids), ids.astype("<u4").tobytes()))
                        if len(rows) == 500:
                            yield _batch(rows, doc_type)
                            rows = []
                    if rows:
                        yield _batch(rows, doc_type)

    # One task a file.
    files = manifest.select("path", "start").repartition(max(1, manifest.count()))
    return files.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
    types = doc_type, pa.int64(), pa.int64(), pa.binary()
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
        ["doc_id", "start", "n_tokens", "ids"])


def token_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' ids and read back place, count and checksum of each document."""
    manifest = write_tokens(table(spark, base_dir, "documents"), fresh_folder(spark, "tokens"),
                            tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_tokens(manifest).select("doc_id", "start", "n_tokens",
                                        F.crc32("ids").alias("ids_crc32"))
