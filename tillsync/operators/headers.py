"""The receipt model: one representative header per receipt number.

The voucher source returns header rows repeated (replays), numbers saved
again under a new header id, padded numbers and rows out of arrival order.
Every voucher job starts from :func:`representative_headers`, which settles
all of that once: rows sharing a header id are one header, numbers are
trimmed of edge white space, and the latest header of a number represents it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsync.functions.columns import strip_edges, utc_date, with_number_parts
from tillsync.job import job
from tillsync.sources.tables import Source


def _header_groups(src: Source) -> DataFrame:
    """Per trimmed receipt number: the representative header and header stats.

    One shuffle on ``receipt_no``: the rows are hash-partitioned by number
    first, which also satisfies the per-(number, header id) step of the exact
    distinct count, so the count adds no second exchange. Copies of a header
    are rare, so little is lost by not combining them before the shuffle.
    The representative is chosen with
    ``max_by`` over (has time, time, header id), so a null time counts as
    oldest and ties go to the greatest id; no window or sort is needed and
    the choice never depends on file order. Copies of a header id are
    identical, so they change neither the choice nor the min/max times.
    """
    def build():
        h = src.voucher_headers
        rows = (h.select(
                    strip_edges("voucherno").alias("receipt_no"),
                    F.col("qbguid"), F.col("dateinsert"), F.col("vchnetamount"),
                    F.col("partyguid"))
                 .where(F.col("receipt_no").isNotNull() & (F.col("receipt_no") != "")))
        order = F.struct(F.col("dateinsert").isNotNull(),
                         F.coalesce(F.col("dateinsert"), F.lit(0).cast("timestamp")),
                         F.col("qbguid"))
        rep = F.max_by(F.struct("qbguid", "dateinsert", "vchnetamount", "partyguid"), order)
        return (rows.repartition("receipt_no").groupBy("receipt_no")
                    .agg(rep.alias("rep"),
                         F.count_distinct("qbguid").alias("header_count"),
                         F.min("dateinsert").alias("first_ts"),
                         F.max("dateinsert").alias("last_ts")))
    return src.derived("header_groups", build)


@job
def representative_headers(src: Source) -> DataFrame:
    """One row per distinct trimmed receipt number with its representative header."""
    def build():
        g = _header_groups(src)
        return g.select(
            "receipt_no",
            F.col("rep.qbguid").alias("receipt_id"),
            F.col("rep.dateinsert").alias("receipt_ts"),
            F.col("rep.vchnetamount").alias("total_amount"),
            F.col("rep.partyguid").alias("party_id"),
            F.col("header_count").cast("int").alias("header_count"))
    return src.derived("representative_headers", build)


def receipts_with_parts(src: Source) -> DataFrame:
    """Representative headers with ``series``, ``seq_text`` and ``seq``."""
    return src.derived("receipts_with_parts",
                       lambda: with_number_parts(representative_headers(src)))


@job
def receipt_number_parts(src: Source) -> DataFrame:
    """Split each receipt number at its last slash into series and sequence.

    ``bad_sequence`` flags numbers whose sequence is not plain ASCII digits
    fitting a bigint (e.g. a trailing letter); cursors cannot order them.
    """
    return receipts_with_parts(src).select(
        "receipt_no", "series", "seq_text", "seq",
        F.col("seq").isNull().alias("bad_sequence"))


@job
def duplicate_header_rows(src: Source) -> DataFrame:
    """Header ids the source returned more than once, with their row count."""
    return (src.voucher_headers
            .groupBy(F.col("qbguid").alias("receipt_id"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max(strip_edges("voucherno")).alias("receipt_no"))
            .where(F.col("row_count") > 1)
            .select("receipt_id", "receipt_no", "row_count"))


@job
def resaved_receipt_numbers(src: Source) -> DataFrame:
    """Receipt numbers saved under several header ids, and the header kept."""
    return (_header_groups(src)
            .where(F.col("header_count") > 1)
            .select("receipt_no",
                    F.col("header_count").cast("bigint").alias("header_count"),
                    F.col("rep.qbguid").alias("kept_receipt_id"),
                    "first_ts", "last_ts"))


@job
def store_daily_sales(src: Source) -> DataFrame:
    """Receipts and header sales per series and UTC day, returns included."""
    r = receipts_with_parts(src).where(F.col("receipt_ts").isNotNull())
    return (r.groupBy("series", utc_date("receipt_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("receipts"),
                  F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(29,4)")
                   .alias("total_amount"),
                  F.count_if(F.col("total_amount").isNull()).alias("null_totals")))


# Sequences are bucketed in blocks of this size for gap finding, so that a
# series holding a large share of all receipts is spread over many tasks.
GAP_BLOCK = 1 << 16


@job
def series_sequence_gaps(src: Source, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of missing sequence numbers between present ones, per series.

    The next present sequence is found with ``lead`` inside (series, block)
    partitions; the last sequence of a block is linked to the first of the
    next non-empty block through a small per-block summary. No window ever
    spans a whole series, so one hot series cannot land in a single task.
    """
    seqs = (receipts_with_parts(src)
            .where(F.col("seq").isNotNull())
            .select("series", "seq")
            .distinct()
            .withColumn("block", F.floor(F.col("seq") / F.lit(block))))
    in_block = Window.partitionBy("series", "block").orderBy("seq")
    nxt = seqs.withColumn("next_seq", F.lead("seq").over(in_block))
    blocks = seqs.groupBy("series", "block").agg(F.min("seq").alias("block_min"))
    by_block = Window.partitionBy("series").orderBy("block")
    links = (blocks.withColumn("next_block_min", F.lead("block_min").over(by_block))
                   .select("series", "block", "next_block_min"))
    links = links.withColumnRenamed("series", "l_series").withColumnRenamed("block", "l_block")
    cond = nxt["series"].eqNullSafe(links["l_series"]) & (nxt["block"] == links["l_block"])
    joined = (nxt.join(links, cond, "left")
                 .withColumn("next_seq", F.coalesce("next_seq", "next_block_min")))
    return (joined.where(F.col("next_seq") > F.col("seq") + 1)
                  .select("series",
                          (F.col("seq") + 1).alias("gap_start"),
                          (F.col("next_seq") - 1).alias("gap_end"),
                          (F.col("next_seq") - F.col("seq") - 1).alias("missing")))
