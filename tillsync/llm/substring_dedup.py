"""Removal of word passages that occur earlier in the corpus.

Every window of twenty words is hashed with Rabin-Karp hashes and counted in Spark, neighbouring
windows together where they repeat together. Windows that also start earlier, in a smaller ``doc_id``
or before in the same document, merge into the longest intervals and are removed.

Defined results: a null or empty text has no words; a null ``doc_id`` comes last; repeated rows of a
document count as one and are each cleaned; other columns are ignored whatever their names.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, table
from tillsync.llm.repeats import STRETCH, covered, repeated_windows, word_elements


def drop_repeated_words(docs: DataFrame, size: int = 20, stretch: int = STRETCH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by spaces."""
    found = repeated_windows(docs, word_elements, size, gram=2, cut=size // 2, keep_first=True,
                             stretch=stretch)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(),
                              strict=True):
            words = text.split()
            gone = covered(runs, len(words), size) if runs else None
            kept = [w for w, g in zip(words, gone, strict=True) if not g] if runs else words
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        columns = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc"), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.binary()), strict=True))],
            ["doc_id", "n_words", "n_removed", "kept_text"])

    cleaned = map_batches(found, rows, "doc_id long, n_words long, n_removed long, kept_text binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def substring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words before, words removed and a digest of the rest, for every document."""
    return drop_repeated_words(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
