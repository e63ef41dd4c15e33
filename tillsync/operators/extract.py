"""Voucher extracts: the flat receipt rows, the line extract and the cursors.

The source's flat extract joins header, party, address, tender and pay mode
into one row per combination. Documents do not use that fan-out (they group
tenders by the representative header and take one mobile per party), but
the flat form is kept as :func:`voucher_rows` for keyed lookups and audits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.functions.columns import seq_of, strip_edges, with_number_parts
from tillsync.job import job
from tillsync.operators.headers import receipts_with_parts, representative_headers
from tillsync.operators.subset import with_numbers
from tillsync.sources.tables import Source

# Keys of the keyed extract and the manual backfill when none are given.
DEFAULT_KEYS = ("FYR/S/25/1000", "RRG/S/25/700", "DJV/S/25/681A", "NOPE/1")

# Cursor of the single-cursor text test when none is given.
DEFAULT_TEXT_CURSOR = "FYR/S/25/999"


def distinct_headers(src: Source) -> DataFrame:
    """Header rows with repeated header-id rows counted once."""
    return src.derived("distinct_headers",
                       lambda: src.voucher_headers.dropDuplicates(["qbguid"]))


@job
def voucher_rows(src: Source) -> DataFrame:
    """Flat extract: one row per header x party address x tender, as the source joins.

    Inner joins throughout, so headers missing a party, an address, a tender
    or a known pay mode are absent. Tenders are joined to headers first (a
    receipt has few tenders), then the party and its addresses are attached
    as one party-level frame: the walk-in party that carries a third of all
    receipts is a single hot key there, which adaptive skew-join splitting
    spreads over several tasks.
    """
    h = distinct_headers(src)
    tenders = (src.tender_details
               .join(src.pay_modes.select(F.col("qbguid").alias("paymodeguid"),
                                          F.col("paymodename").alias("method")),
                     "paymodeguid")
               .select(F.col("vchhdrguid").alias("receipt_id"), "method",
                       F.col("receiptamt").alias("amount")))
    party = (src.ledgers.select(F.col("qbguid").alias("party_id"),
                                F.col("ledgername").alias("full_name"))
             .join(src.mailing_addresses.select(F.col("linkguid").alias("party_id"),
                                                F.col("mobileno").alias("mobile")),
                   "party_id"))
    heads = h.select(F.col("qbguid").alias("receipt_id"),
                     strip_edges("voucherno").alias("receipt_no"),
                     F.col("dateinsert").alias("receipt_ts"),
                     F.col("vchnetamount").alias("total_amount"),
                     F.col("partyguid").alias("party_id"))
    return (heads.join(tenders, "receipt_id")
                 .join(party, "party_id")
                 .select("receipt_id", "receipt_no", "receipt_ts", "total_amount", "full_name",
                         "mobile", "method", "amount",
                         F.lit(None).cast("string").alias("created_by")))


def voucher_line_frame(src: Source) -> DataFrame:
    """Voucher items joined to the item master, in document terms, with the item id.

    The item master does not grow with sales volume, so the planner's size
    check broadcasts it; the one item on a tenth of all lines then causes no
    skew.
    """
    def build():
        items = src.item_master.select(
            F.col("qbguid").alias("item_id"), F.col("itemdescription").alias("name"),
            F.col("class1guid").alias("category"), F.col("class2guid").alias("brand"))
        return (src.voucher_items.withColumnRenamed("itemguid", "item_id")
                .join(items, "item_id")
                .select(F.col("vchhdrguid").alias("receipt_id"),
                        F.col("serialno").alias("serial_no"), "name",
                        F.col("noofcount").alias("quantity"),
                        F.col("itemrate").alias("unit_price"),
                        F.col("itemlvldiscamt").alias("discount"),
                        F.col("itemlvldiscperc").alias("discount_pct"),
                        F.col("doclvldiscamt").alias("bill_discount"),
                        F.col("itemnetamount").alias("net_amount"),
                        "category", "brand",
                        F.col("itembasevalue").alias("taxable_amount"),
                        F.col("taxamount").alias("tax_amount"),
                        F.col("taxperc").alias("tax_rate"),
                        F.col("salemanguid").alias("salesperson"),
                        "item_id"))
    return src.derived("voucher_line_frame", build)


@job
def voucher_lines(src: Source) -> DataFrame:
    """Line extract: items with a known item, renamed to document terms."""
    return voucher_line_frame(src).drop("item_id")


def delivered_numbers(src: Source) -> DataFrame:
    """Distinct trimmed receipt numbers the receiving service holds."""
    return src.derived(
        "delivered_numbers",
        lambda: (src.delivered_receipts.select(strip_edges("receipt_no").alias("receipt_no"))
                 .distinct()))


@job
def destination_high_water(src: Source) -> DataFrame:
    """Per series, the highest sequence the receiving service already holds.

    Numbers without a slash or with a non-integer sequence are ignored. One
    aggregation on series: ``min_by`` over (-seq, number, -received time)
    picks the smallest number carrying the top sequence and its latest
    receipt time in a single pass.
    """
    def build():
        d = (src.delivered_receipts
             .select(strip_edges("receipt_no").alias("receipt_no"), "received_at"))
        d = with_number_parts(d).where(F.col("series").isNotNull() & F.col("seq").isNotNull())
        pick = F.min_by(F.struct("receipt_no", "received_at"),
                        F.struct(-F.col("seq"), F.col("receipt_no"),
                                 -F.unix_micros("received_at")))
        return (d.groupBy("series")
                 .agg(F.max("seq").alias("cursor_seq"), pick.alias("p"),
                      F.count_distinct("receipt_no").alias("delivered_count"))
                 .select("series", "cursor_seq",
                         F.col("p.receipt_no").alias("cursor_receipt_no"),
                         F.col("p.received_at").alias("received_at"),
                         "delivered_count"))
    return src.derived("destination_high_water", build)


def _with_cursor(src: Source, cursors: DataFrame | None) -> DataFrame:
    """Receipts with parts, left-joined to a per-series cursor (``cursor_seq``).

    The cursor table has one row per series, far smaller than the receipts;
    the planner broadcasts it when its size allows and shuffles otherwise.
    """
    if cursors is None:
        cursors = destination_high_water(src)
    c = cursors.select(F.col("series").alias("c_series"), "cursor_seq")
    r = receipts_with_parts(src)
    return (r.join(c, r["series"] == c["c_series"], "left")
             .withColumn("has_cursor", F.col("c_series").isNotNull())
             .drop("c_series"))


def headers_after_cursor(src: Source, cursors: DataFrame, include_uncovered: bool = True,
                         waiting: DataFrame | None = None) -> DataFrame:
    """Raw header rows whose number is new for its series' cursor.

    Numbers of a series without a cursor (or without a series) are kept when
    ``include_uncovered`` is true; an unparsable sequence is always kept, and
    so are the numbers in ``waiting``, which an earlier run has held back.

    The test depends only on the receipt number, so it is applied to header
    rows before any grouping: the representative of a number is unchanged,
    and only new receipts are shuffled. The cursor table has one row per
    series, which the planner broadcasts when its measured size allows.
    """
    c = cursors.select(F.col("series").alias("c_series"), "cursor_seq")
    h = src.voucher_headers
    parts = with_number_parts(h.withColumn("receipt_no", strip_edges("voucherno")))
    parts = parts.join(c, parts["series"] == c["c_series"], "left")
    covered = F.col("c_series").isNotNull()
    keep = ((covered & (F.col("seq").isNull() | (F.col("seq") > F.col("cursor_seq"))))
            | (~covered & F.lit(bool(include_uncovered))))
    if waiting is not None:
        held_back = waiting.select(F.col("receipt_no").alias("w")).distinct()
        parts = parts.join(held_back, parts["receipt_no"] == held_back["w"], "left")
        keep = keep | F.col("w").isNotNull()
    return parts.where(keep).select(*h.columns)


@job
def voucher_after_cursor(src: Source, cursors: DataFrame | None = None) -> DataFrame:
    """Incremental extract: receipts above their own series' cursor.

    Series are matched exactly and sequences compared as numbers, so
    'X/S/25/1000' follows cursor 999. Receipts without a series or without a
    cursor are reported as 'no_cursor' and unparsable sequences as
    'bad_sequence' rather than read or dropped silently. Header rows are
    filtered by the cursor before the receipt model groups them.
    """
    if cursors is None:
        cursors = destination_high_water(src)
    fresh = src.with_tables(voucher_headers=headers_after_cursor(src, cursors))
    r = _with_cursor(fresh, cursors)
    status = (F.when(F.col("series").isNull() | ~F.col("has_cursor"), F.lit("no_cursor"))
               .when(F.col("seq").isNull(), F.lit("bad_sequence"))
               .otherwise(F.lit("new")))
    return (r.withColumn("status", status)
             .select("receipt_no", "receipt_id", "series", "seq",
                     F.when(F.col("has_cursor"), F.col("cursor_seq")).alias("cursor_seq"),
                     "status"))


@job
def voucher_text_cursor(src: Source, cursor: str | None = DEFAULT_TEXT_CURSOR) -> DataFrame:
    """The single-cursor test of text order and numeric order together.

    Kept as an option: with unpadded sequences the text test stalls at digit
    rollovers ('FYR/S/25/1000' sorts before 'FYR/S/25/999'), which is why
    :func:`voucher_after_cursor` compares numbers per series instead.
    """
    cur = (cursor or "").strip(" \t\n\r\x0b\x0c")
    r = representative_headers(src).select("receipt_no", "receipt_id")
    if not cur:
        return r.withColumn("status", F.lit("new"))
    no = F.col("receipt_no")
    if "/" not in cur:
        return r.where(no > F.lit(cur)).withColumn("status", F.lit("new"))
    cur_series = cur[: cur.rfind("/") + 1]
    cur_seq = seq_of(F.lit(cur[cur.rfind("/") + 1:]))
    seq = seq_of(F.substring_index(no, "/", -1))
    in_series = no.startswith(cur_series) & (F.instr(no, "/") > 0) & (no > F.lit(cur))
    return (r.where(in_series & (seq.isNull() | (seq > cur_seq)))
             .withColumn("status", F.when(seq.isNull(), F.lit("bad_sequence"))
                                     .otherwise(F.lit("new"))))


def key_frame(src: Source, keys: Iterable[str] | None) -> DataFrame:
    """Distinct trimmed, non-blank keys as a one-column frame ``key``."""
    values = sorted({k.strip(" \t\n\r\x0b\x0c") for k in (keys or []) if k is not None}
                    - {""})
    schema = T.StructType([T.StructField("key", T.StringType(), False)])
    return src.spark.createDataFrame([(k,) for k in values], schema)


@job
def voucher_by_number(src: Source, keys: Iterable[str] | None = DEFAULT_KEYS) -> DataFrame:
    """Keyed extract: the flat voucher rows of the given receipt numbers."""
    wanted = key_frame(src, keys).withColumnRenamed("key", "receipt_no")
    return voucher_rows(with_numbers(src, wanted)).select(
        F.col("receipt_no").alias("key"), "receipt_id", "receipt_no", "receipt_ts",
        "total_amount", "full_name", "mobile", "method", "amount")


@job
def series_without_cursor(src: Source, cursors: DataFrame | None = None) -> DataFrame:
    """Series present in the source that no cursor covers (new stores, new years)."""
    if cursors is None:
        cursors = destination_high_water(src)
    r = receipts_with_parts(src).where(F.col("series").isNotNull())
    return (r.join(cursors.select("series"), "series", "left_anti")
             .groupBy("series")
             .agg(F.count(F.lit(1)).alias("receipt_count"), F.min("seq").alias("min_seq"),
                  F.max("seq").alias("max_seq"), F.min("receipt_ts").alias("first_ts"),
                  F.max("receipt_ts").alias("last_ts")))


@job
def late_receipts(src: Source) -> DataFrame:
    """Receipts at or below their series cursor that the service does not hold.

    A number cursor never reads these again; only a backfill or a stream
    delivers them.
    """
    r = _with_cursor(src, None).where(F.col("seq").isNotNull() & F.col("has_cursor")
                                      & (F.col("seq") <= F.col("cursor_seq")))
    return (r.join(delivered_numbers(src), "receipt_no", "left_anti")
             .select("receipt_no", "series", "seq", "cursor_seq", "receipt_ts"))
