"""Quality rules judged by host.

Every text is measured once. Each rule's failures are summed by host, and the host's failure rate
is shrunk towards the corpus with a beta prior fitted to all hosts, so that a host with few documents
is not condemned by one of them. The verdicts go back to the documents: in a host known for a
failure, one document that shows it is dropped; elsewhere a document needs two different failures.
A document that passes every rule always stays, whatever its host.

Defined results: a null or empty text has no words and fails; documents without a host share one;
repeated rows are judged one by one; other columns are ignored whatever their names.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, stored, table, text_key

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: A host is known for a failure if its odds, shrunk, are this many times those of the corpus.
HOST_ODDS = 2.0
#: The chance that random failures make any host at all known for them.
CHANCE = 0.01


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside any window of ``size`` words that occurs twice or more in the text."""
    if len(words) <= size:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    window = ids[:len(ids) - size + 1]
    for k in range(1, size):  # exact: pairs of ids are renumbered before the next word joins
        window = window * len(codes) + ids[k:len(ids) - size + 1 + k]
        if k < size - 1:
            window = np.unique(window, return_inverse=True)[1]
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    twice = np.unique(twice)
    at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
    starts = twice[at] == window
    covered = np.zeros(len(ids), bool)
    for k in range(size):
        covered[k:len(starts) + k] |= starts
    return int(covered.sum())


def measure_text(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for a UTF-8 text; words are separated by ASCII white space."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``text_key``, ``host`` and the measures of every text."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [measure_text(x.as_py()) for x in batch.column("text")]
        columns = np.array(found, np.int64).reshape(-1, len(MEASURES)).T
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *map(pa.array, columns)], ["doc_id", "text_key", "host", *MEASURES])
    source = docs.select("doc_id", text_key().alias("text_key"),
                         F.col(host).cast("string").alias("host"), F.col("text").cast("binary"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, rows, f"doc_id {id_type}, text_key long, host string, "
                       + ", ".join(f"{m} long" for m in MEASURES))


def rules() -> dict[str, Column]:
    """Failures that alone don't condemn a document."""
    n = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") * 10 > n,
        "word_length": (F.col("word_chars") < 3 * n) | (F.col("word_chars") > 10 * n),
        "repeats": F.col("n_repeat_words") * 5 > 2 * n,
        "lines": F.col("n_dup_lines") * 10 > n,
    }


def base_failed() -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host and rule the failure rate, shrunk with a beta prior, and whether it stands out.

    The prior's mean is the corpus rate. Its weight follows from how much hosts differ beyond what
    chance alone gives hosts of their sizes, so that random failures leave all hosts alike.
    """
    names = list(rules())
    by_host = measured.groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(c.cast("long")).alias(k) for k, c in rules().items()])
    total = by_host.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"),
                        F.sum(F.col("n").cast("double") ** 2).alias("n2"),
                        *[F.sum(k).alias(k) for k in names],
                        *[F.sum(F.col(k).cast("double") ** 2 / F.col("n")).alias(f"{k}_2")
                          for k in names]).first()
    shrunk, n = [], max(total["n"] or 0, 1)
    for k in names:
        mean = (total[k] or 0) / n
        chance = max(mean * (1 - mean), 1e-12)
        spread = (total[f"{k}_2"] or 0) - n * mean ** 2 - (total["hosts"] - 1) * chance
        between = max(spread / max(n - (total["n2"] or 0) / n, 1e-9), 1e-12)
        weight = max(chance / between - 1, 1.0)
        rate = (F.col(k) + weight * mean) / (F.col("n") + weight)
        odd = rate * (1 - mean) >= HOST_ODDS * mean * (1 - rate)
        # The Chernoff bound on as many failures in a host that is like all others.
        passed = F.col("n") - F.col(k)
        surprise = (F.col(k) * F.log(F.col(k) / (F.col("n") * max(mean, 1e-12)))
                    + F.when(passed > 0, passed * F.log(passed / (F.col("n") * max(1 - mean, 1e-12))))
                    .otherwise(0.0))
        sure = surprise >= math.log(total["hosts"] / CHANCE) if total["hosts"] else F.lit(False)
        shrunk += [rate.alias(f"{k}_rate"), F.coalesce(odd & sure, F.lit(False)).alias(f"{k}_known")]
    return by_host.select("host", *shrunk)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, ``base_failed``, ``n_failed`` rules and the verdict ``kept`` for every row."""
    measured = stored(measures(docs, host), "quality")
    rates = host_rates(measured).withColumnRenamed("host", "known_host")
    joined = measured.join(rates, F.col("host").eqNullSafe(F.col("known_host")), "left")
    failed = sum((c.cast("int") for c in rules().values()), F.lit(0))
    known = F.lit(False)
    for k, c in rules().items():
        known = known | (c & F.col(f"{k}_known"))
    return joined.select(
        "doc_id", "text_key", "host", *MEASURES, base_failed().alias("base_failed"),
        failed.alias("n_failed"), known.alias("known_failure")).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("known_failure") & (F.col("n_failed") < 2))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns."""
    rejected = (judge(docs, host).where(~F.col("kept"))
                .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"),
                        F.col("host").alias("from_host")).distinct())
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(rejected, F.col("row.doc_id").eqNullSafe(F.col("id"))
                     & (F.xxhash64("row.text") == F.col("key"))
                     & F.col(f"row.{host}").cast("string").eqNullSafe(F.col("from_host")),
                     "left_anti").select("row.*")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host", "n_failed")
