"""Removal of every byte string of a given length that occurs twice or more in the corpus.

Strings are compared only as deep as the threshold, in two passes over hashes. The first pass groups
suffixes by the long stretch that neighbours share; those alone with theirs are done. Only
where a stretch occurs with different surroundings does a second pass compare the whole threshold.
Groups that are still equal then are the repeated strings. Suffixes are not put in order.

Defined results: a null or empty text has no bytes; repeated rows of a document count as one and are
each cleaned; other columns are ignored whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, table
from tillsync.llm.repeats import STRETCH, byte_elements, covered, repeated_windows


def drop_repeated_bytes(docs: DataFrame, size: int = 400, stretch: int = STRETCH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_bytes``."""
    found = repeated_windows(docs, byte_elements, size, gram=max(1, size // 25),
                             cut=max(1, size // 3), keep_first=False, stretch=stretch)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(),
                              strict=True):
            if runs:
                gone = covered(runs, len(text), size)
                spans = int((gone & ~np.append(False, gone[:-1])).sum())
                out.append((len(text), int(gone.sum()), spans,
                            np.frombuffer(text, np.uint8)[~gone].tobytes()))
            else:
                out.append((len(text), 0, 0, text))
        types = [*[pa.int64()] * 3, pa.binary()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc"), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), types,
                                                                   strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    cleaned = map_batches(found, rows, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                       "kept_bytes binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def suffix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes before, bytes and runs removed and a digest of the rest, for every document."""
    return drop_repeated_bytes(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
