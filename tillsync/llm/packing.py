"""Packing of tokenised documents into training windows of near-equal length.

Texts longer than a window fill whole windows first. What remains of them is packed by multiway
differencing (Karmarkar and Karp): every piece starts as a partition with one filled window, and the
two partitions with the largest imbalance are merged again and again, full windows of one with
empty windows of the other. If a window still exceeds its capacity, one more is opened.

Each task packs the documents that it reads in bounded groups, so nothing is shuffled and a repeated
task gives the same windows.

Defined results: a null or empty text is its end token alone; repeated rows are packed each; other
columns are ignored whatever their names.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import table
from tillsync.llm.tokens import encoder, tokenizer_file

#: Pieces that are packed together; the last window of a group is the only one left part empty.
GROUP_PIECES, GROUP_TOKENS, ENCODE_ROWS = 2048, 8_000_000, 1000


def difference(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """The window of each piece, of ``n_windows`` with near-equal sums, by multiway differencing."""
    # A partition: its filled windows as (negative sum, number), fullest first. The rest are empty.
    heap = [(-s, i, [(-s, i)]) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    made, joined, count = len(heap), [], len(sizes)
    while len(heap) > 1:
        b, a = sorted((heapq.heappop(heap)[2], heapq.heappop(heap)[2]), key=len)
        # The k-th largest window of a meets the k-th smallest of b; empty ones count as smallest.
        alone = min(len(b), n_windows - len(a))
        met = len(a) - (len(b) - alone)
        new = b[:alone]
        for (s, i), (t, j) in zip(a[met:], reversed(b[alone:]), strict=True):
            joined.append((count, i, j))
            new.append((s + t, count))
            count += 1
        del a[met:]
        if len(new) == 1:
            insort(a, new[0])
        else:
            a += new
            a.sort()
        heapq.heappush(heap, (a[0][0] - (a[-1][0] if len(a) == n_windows else 0), made, a))
        made += 1
    window = [0] * count
    for k, (_, i) in enumerate(heap[0][2] if heap else ()):
        window[i] = k
    for both, left, right in reversed(joined):  # from merged windows down to the pieces
        window[left] = window[right] = window[both]
    return np.array(window[:len(sizes)], np.int64)


def pack(sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Near-equal windows within the capacity; differencing into one window fewer exceeds it."""
    total = int(sizes.sum())
    n_windows = max(1, -(-total // capacity))
    failed, fits, packed = n_windows - 1, None, None
    while fits is None or fits - failed > 1:
        window = difference(sizes, n_windows)
        fullest = int(np.bincount(window, sizes).max())
        if fullest <= capacity:
            fits, packed = n_windows, window
        else:
            failed = n_windows
        if fits is None:
            # Room for the fullest window's surplus over the mean in every window. That may
            # be too many, so the counts in between are bisected; one window a piece always fits.
            room = capacity - (fullest - total // n_windows)
            n_windows = min(len(sizes), max(n_windows + 1, -(-total // room) if room > 0 else 0))
        else:
            n_windows = (failed + fits) // 2
    order = np.argsort(packed, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(packed[order])) + 1)


def _packed(pieces: list[tuple], capacity: int, first: int) -> tuple[list[tuple], int]:
    """Rows of a group of pieces ``(doc_id, start, doc_tokens, ids)`` and the next window's id."""
    whole = [[i] for i, p in enumerate(pieces) if len(p[3]) == capacity]
    parts = np.array([i for i, p in enumerate(pieces) if len(p[3]) < capacity], np.int64)
    sizes = np.array([len(pieces[i][3]) for i in parts], np.int64)
    windows = whole + [parts[w].tolist() for w in (pack(sizes, capacity) if len(parts) else [])]
    rows = []
    for k, window in enumerate(windows):
        offset = 0
        for i in window:
            doc_id, start, doc_tokens, ids = pieces[i]
            rows.append((doc_id, start, len(ids), doc_tokens, first + k, offset, ids.tobytes()))
            offset += len(ids)
    return rows, first + len(windows)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int,
                   capacity: int = 2048) -> DataFrame:
    """Pieces of documents with their place in a window.

    ``ids`` holds a piece's tokens as little-endian unsigned 32-bit integers; ``start`` is the
    piece's place in its document of ``doc_tokens`` ids, ``offset`` its place in ``sequence_id``.
    """
    id_type = docs.schema["doc_id"].dataType
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = encoder(tokenizer_json).encode, TaskContext.get().partitionId() << 32
        pieces, held = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id, pieces, held
            rows, next_id = _packed(pieces, capacity, next_id)
            pieces, held = [], 0
            columns = list(zip(*rows, strict=True))
            types = [doc_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            doc_type = batch.column("doc_id").type
            for at in range(0, batch.num_rows, ENCODE_ROWS):
                part = batch.slice(at, ENCODE_ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        pieces.append((doc_id, start, len(ids), ids[start:start + capacity]))
                    held += len(ids)
                    if len(pieces) >= GROUP_PIECES or held >= GROUP_TOKENS:
                        yield flush()
        if pieces:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id {id_type.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"))


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place and checksum of every packed piece of the documents."""
    pieces = pack_documents(table(spark, base_dir, "documents"),
                            tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
