"""Removal of lines that many documents share, with DataFrame functions only.

Each text is split into lines, the normalised lines are hashed and the distinct documents of each
hash are counted. A line found in too many documents stays only in the largest ``doc_id`` that
holds it. Very common lines are dealt to several tasks. Only line positions travel back to the documents, which are then put together again.

Defined results: a null or empty text is one empty line; a null ``doc_id`` counts as no document and
keeps none of the shared lines; repeated rows of a ``doc_id`` count as one document and are each
cleaned; other columns are left alone whatever their names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import WHITE_SPACE, stored, table, text_key

#: A task gets about this share of all shared lines at most, however common one of them is.
PARTS = 1000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts without other letters take the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shared_line_positions(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Positions of the lines to drop: ``doc_id``, ``text_key``, ``positions`` (ascending)."""
    lines = (docs.select("doc_id", text_key().alias("text_key"),
                         F.posexplode(_lines(F.col("text"))).alias("position", "line"))
             .where(F.octet_length("line") >= min_chars)
             .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
             .where(F.length("line") >= min_chars)
             .withColumn("line", _ascii_lower(F.col("line")))
             # Two independent 64-bit hashes: lines of a very large corpus stay apart.
             .select("doc_id", "text_key", "position", F.xxhash64("line").alias("h1"),
                     F.xxhash64(F.lit("second"), "line").alias("h2")))
    shared = stored(lines.groupBy("h1", "h2")
                    .agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"),
                         F.count("*").alias("n_lines"))
                    .where(F.col("n_docs") >= min_docs).drop("n_docs"), "shared-lines")
    lines, shared = _spread(lines, shared)
    return (lines.join(shared, ["h1", "h2", "part"])
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_set("position")).alias("positions")))


def _spread(lines: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both sides a ``part``, so that no task gets all copies of a very common line.

    A line that makes up more than one ``PARTS``-th of all shared lines is split into parts of about
    that size. There are fewer than ``PARTS`` such lines, which bounds what is broadcast.
    """
    total = shared.agg(F.sum("n_lines")).first()[0] or 1
    shared = shared.withColumn("parts", F.ceil(F.col("n_lines") * F.lit(PARTS) / F.lit(total)))
    common = shared.where("parts > 1").select("h1", "h2", "parts")
    part = F.pmod(F.xxhash64("doc_id", "text_key", "position"), F.coalesce("parts", F.lit(1)))
    return (lines.join(F.broadcast(common), ["h1", "h2"], "left").withColumn("part", part)
            .drop("parts"),
            shared.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.col("parts") - 1)))
            .select("h1", "h2", "part", "keeper"))


def _drop_mask(positions: Column) -> Column:
    """An array with true at each given position, so that a lookup takes constant time."""
    before = F.concat(F.array(F.lit(-1)), positions)
    return F.flatten(F.zip_with(
        F.slice(before, F.lit(1), F.size(positions)), positions,
        lambda a, b: F.concat(F.array_repeat(F.lit(False), b - a - 1), F.array(F.lit(True)))))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``row`` (the document as it was), ``kept_text``, ``n_lines`` and ``n_dropped`` per row."""
    drops = shared_line_positions(docs, min_chars, min_docs)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs["doc_id"].alias("id"), text_key().alias("key"))
    joined = rows.join(drops, rows["id"].eqNullSafe(drops["doc_id"])
                       & rows["key"].eqNullSafe(drops["text_key"]), "left")
    lines = _lines(F.col("row.text"))
    kept = (joined.select("row", "positions", lines.alias("lines"),
                          _drop_mask(F.col("positions")).alias("mask"))
            .select("row", F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions"))
                    .cast("long").alias("n_dropped"),
                    F.when(F.col("positions").isNull(), F.coalesce("row.text", F.lit("")))
                    .otherwise(F.array_join(F.filter("lines", lambda _, i: F.coalesce(
                        ~F.get("mask", i), F.lit(True))), "\n")).alias("kept_text")))
    return kept


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays, for every document."""
    kept = drop_shared_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
