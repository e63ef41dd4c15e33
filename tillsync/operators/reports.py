"""Reporting jobs over the receipt model: tax returns, sales, payments, data quality.

Each report aggregates with Spark's partial (map-side) aggregation before
its shuffle, so a hot store or a hot item costs one partial row per task,
not one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsync.functions.columns import (blank_to_null, is_ten_digit_mobile, store_of,
                                        strip_edges, utc_date, utc_month)
from tillsync.job import job
from tillsync.operators.documents import receipt_lines, tax_buckets
from tillsync.operators.payments import payment_groups, tender_groups
from tillsync.operators.headers import receipts_with_parts, representative_headers
from tillsync.operators.validate import acceptable, accepted_receipts
from tillsync.sources.tables import Source

DEC29_4 = "decimal(29,4)"
DEC29_2 = "decimal(29,2)"


def _sum0(c: str, dtype: str = DEC29_4) -> F.Column:
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(dtype)


@job
def gst_summary_by_store_month(src: Source) -> DataFrame:
    """Monthly GST return figures per store and rate over accepted receipts.

    Sums the already rounded per-receipt bucket values, so the totals equal
    what the delivered documents state.
    """
    src = acceptable(src)
    acc = accepted_receipts(src).select("receipt_id", "receipt_no", "receipt_ts")
    b = tax_buckets(src).join(acc, "receipt_id")
    return (b.groupBy(store_of("receipt_no").alias("store"),
                      utc_month("receipt_ts").alias("month"), "percentage")
             .agg(F.count(F.lit(1)).alias("receipts"),
                  F.sum("gst").cast(DEC29_2).alias("gst"),
                  F.sum("cgst").cast(DEC29_2).alias("cgst"),
                  F.sum("sgst").cast(DEC29_2).alias("sgst"),
                  F.sum("taxable_amount").cast(DEC29_2).alias("taxable_amount")))


@job
def loyalty_redemption_by_store_month(src: Source) -> DataFrame:
    """Loyalty points redeemed per store and month, as documents report them.

    Points-only receipts are counted separately: documents show no
    redemption for a receipt paid wholly in points.
    """
    p = payment_groups(src).join(
        representative_headers(src).select("receipt_id", "receipt_no", "receipt_ts"),
        "receipt_id")
    points_only = F.coalesce(
        F.forall("tenders", lambda t: F.upper(t["method"]) == F.lit("POINTS")), F.lit(False))
    p = (p.withColumn("redeems", F.col("loyalty_redemptions").isNotNull())
          .withColumn("points_only", points_only)
          .where(F.col("redeems") | F.col("points_only")))
    return (p.groupBy(store_of("receipt_no").alias("store"),
                      utc_month("receipt_ts").alias("month"))
             .agg(F.count_if("redeems").alias("receipts"),
                  F.sum("loyalty_redemptions").cast(DEC29_4).alias("points"),
                  F.count_if("points_only").alias("points_only_receipts")))


@job
def top_items_by_store(src: Source, top: int = 10) -> DataFrame:
    """The best-selling items per store by net amount over accepted receipts.

    Sales are first aggregated to (store, item), whose size is bounded by the
    item catalogue per store, and only then ranked per store.
    """
    src = acceptable(src)
    acc = accepted_receipts(src).select("receipt_id")
    lines = receipt_lines(src).join(acc, "receipt_id")
    per_item = (lines.groupBy(store_of("receipt_no").alias("store"), "item_id")
                     .agg(_sum0("net_amount").alias("net_amount"),
                          _sum0("quantity").alias("quantity"),
                          F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("store").orderBy(F.col("net_amount").desc(), F.col("item_id").asc())
    return (per_item.withColumn("rank", F.row_number().over(w))
                    .where(F.col("rank") <= top)
                    .select("store", "rank", "item_id", "net_amount", "quantity", "lines"))


@job
def item_sales_by_category(src: Source) -> DataFrame:
    """Sales, quantity and tax per item category over all document lines."""
    return (receipt_lines(src)
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("receipt_id").alias("receipts"),
                 _sum0("quantity").alias("quantity"),
                 _sum0("net_amount").alias("net_amount"),
                 _sum0("tax_amount").alias("tax_amount"),
                 _sum0("taxable_amount").alias("taxable_amount")))


def _accepted_tenders(src: Source) -> DataFrame:
    src = acceptable(src)
    acc = accepted_receipts(src).select("receipt_id", "receipt_ts", "series")
    return tender_groups(src).join(acc, "receipt_id")


@job
def payment_mix_by_store_day(src: Source) -> DataFrame:
    """Amount and count by payment method per series and UTC day, accepted receipts."""
    t = (_accepted_tenders(src)
         .select("receipt_id", "series", "receipt_ts", F.explode("tenders").alias("t")))
    return (t.groupBy("series", utc_date("receipt_ts").alias("day"),
                      F.upper(strip_edges(F.col("t.method"))).alias("method"))
             .agg(F.count(F.lit(1)).alias("tenders"),
                  F.count_distinct("receipt_id").alias("receipts"),
                  F.sum(F.coalesce(F.col("t.amount"), F.lit(0))).cast(DEC29_4)
                   .alias("amount")))


@job
def tender_split_patterns(src: Source) -> DataFrame:
    """How accepted receipts are paid: frequency of each set of methods."""
    t = _accepted_tenders(src)
    methods = F.transform("tenders", lambda x: F.coalesce(F.upper(strip_edges(x["method"])),
                                                           F.lit("NULL")))
    amount = F.aggregate("tenders", F.lit(0).cast("decimal(29,4)"),
                         lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0)))
                         .cast("decimal(29,4)"))
    t = t.select(F.array_join(F.array_sort(F.array_distinct(methods)), "+").alias("pattern"),
                 amount.alias("amount"),
                 F.exists("tenders", lambda x: x["amount"] == 0).alias("has_zero"))
    return (t.groupBy("pattern")
             .agg(F.count(F.lit(1)).alias("receipts"),
                  F.sum("amount").cast(DEC29_4).alias("amount"),
                  F.count_if(F.coalesce("has_zero", F.lit(False))).alias("with_zero")))


@job
def header_line_total_mismatch(src: Source, threshold: float | str = "1.00") -> DataFrame:
    """Receipts whose header total differs from their line nets beyond the round-off."""
    lines = (src.voucher_items
             .groupBy(F.col("vchhdrguid").alias("receipt_id"))
             .agg(_sum0("itemnetamount").alias("lines_net"),
                  F.count(F.lit(1)).alias("line_count")))
    r = (representative_headers(src).join(lines, "receipt_id", "left")
         .withColumn("lines_net", F.coalesce("lines_net", F.lit(0)).cast(DEC29_4))
         .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
         .withColumn("difference", (F.col("total_amount") - F.col("lines_net")).cast(DEC29_4)))
    limit = F.lit(str(threshold)).cast("decimal(19,4)")
    return (r.where(F.col("total_amount").isNull() | (F.abs("difference") > limit))
             .select("receipt_no", "total_amount", "lines_net", "difference", "line_count"))


@job
def unknown_item_lines(src: Source) -> DataFrame:
    """Per header, the lines the item-master join loses and their net amount."""
    known = src.item_master.select(F.col("qbguid").alias("k_item")).distinct()
    v = src.voucher_items
    v = (v.join(known, v["itemguid"] == known["k_item"], "left")
          .withColumn("lost", F.col("k_item").isNull()))
    return (v.groupBy(F.col("vchhdrguid").alias("receipt_id"))
             .agg(F.count_if("lost").alias("lost_lines"),
                  F.sum(F.when(F.col("lost"), F.coalesce("itemnetamount", F.lit(0)))
                         .otherwise(F.lit(0))).cast(DEC29_4).alias("lost_net_amount"),
                  F.count(F.lit(1)).alias("all_lines"))
             .where(F.col("lost_lines") > 0))


@job
def unknown_pay_mode_tenders(src: Source) -> DataFrame:
    """Tender rows whose pay mode is not listed; they drop receipts from the extract."""
    modes = src.pay_modes.select(F.col("qbguid").alias("paymodeguid"))
    return (src.tender_details.join(modes, "paymodeguid", "left_anti")
            .groupBy("paymodeguid")
            .agg(F.count(F.lit(1)).alias("tender_rows"),
                 F.count_distinct("vchhdrguid").alias("receipts"),
                 _sum0("receiptamt").alias("amount")))


@job
def party_address_fanout(src: Source) -> DataFrame:
    """Parties with several addresses, their distinct mobiles and the one documents use."""
    a = src.mailing_addresses
    counts = a.groupBy(F.col("linkguid").alias("party_id")).agg(
        F.count(F.lit(1)).alias("address_count"))
    mobiles = (a.select(F.col("linkguid").alias("party_id"),
                        blank_to_null("mobileno").alias("m"))
                .where(F.col("m").isNotNull()).distinct()
                .groupBy("party_id").agg(F.array_sort(F.collect_list("m")).alias("mobiles")))
    ledgers = src.ledgers.select(F.col("qbguid").alias("party_id")).distinct()
    r = (counts.where(F.col("address_count") >= 2)
               .join(ledgers, "party_id")
               .join(mobiles, "party_id", "left")
               .withColumn("mobiles", F.coalesce("mobiles", F.array().cast("array<string>"))))
    return r.select("party_id", "address_count", "mobiles",
                    F.try_element_at("mobiles", F.lit(1)).alias("chosen_mobile"))


@job
def mobile_validation(src: Source) -> DataFrame:
    """Every stored customer mobile checked against the ten-digit rule."""
    trimmed = blank_to_null("mobileno")
    return src.mailing_addresses.select(
        F.col("qbguid").alias("address_id"), F.col("linkguid").alias("party_id"),
        F.col("mobileno").alias("mobile_raw"), trimmed.alias("mobile_trimmed"),
        is_ten_digit_mobile(trimmed).alias("valid"))


def delivery_lags(src: Source) -> DataFrame:
    """Per delivered receipt: series and seconds from receipt time to first delivery."""
    def build():
        first = (src.delivered_receipts
                 .groupBy(strip_edges("receipt_no").alias("receipt_no"))
                 .agg(F.min("received_at").alias("received_at")))
        r = receipts_with_parts(src).where(F.col("receipt_ts").isNotNull())
        lag = (F.unix_micros("received_at") - F.unix_micros("receipt_ts")).cast("double") / 1e6
        return r.join(first, "receipt_no").select("receipt_no", "series",
                                                  lag.alias("lag_seconds"))
    return src.derived("delivery_lags", build)


@job
def delivery_lag_by_series(src: Source) -> DataFrame:
    """Exact delivery lag statistics per series."""
    return (delivery_lags(src).groupBy("series")
            .agg(F.count(F.lit(1)).alias("receipts"), F.avg("lag_seconds").alias("mean_lag"),
                 F.min("lag_seconds").alias("min_lag"), F.max("lag_seconds").alias("max_lag")))


@job
def returns_by_store_month(src: Source) -> DataFrame:
    """Sales and sales returns per store and UTC month from header totals.

    The document type is the second part of the receipt number: 'S' for a
    sale, 'SR' for a sales return (negative amounts). ``return_share`` is the
    returned value over the sold value, both taken as magnitudes; null when
    nothing was sold.
    """
    kind = F.split(F.col("receipt_no"), "/").getItem(1)
    r = (representative_headers(src).where(F.col("receipt_ts").isNotNull())
         .select(store_of("receipt_no").alias("store"), utc_month("receipt_ts").alias("month"),
                 kind.alias("kind"), F.coalesce("total_amount", F.lit(0)).alias("amount")))
    sale, ret = F.col("kind") == "S", F.col("kind") == "SR"
    out = (r.groupBy("store", "month")
            .agg(F.count_if(sale).alias("sale_receipts"),
                 F.count_if(ret).alias("return_receipts"),
                 F.sum(F.when(sale, F.col("amount")).otherwise(F.lit(0))).cast(DEC29_4)
                  .alias("sales_amount"),
                 F.sum(F.when(ret, F.col("amount")).otherwise(F.lit(0))).cast(DEC29_4)
                  .alias("returns_amount")))
    share = F.try_divide(F.abs("returns_amount"), F.abs("sales_amount")).cast("double")
    return (out.where((F.col("sale_receipts") > 0) | (F.col("return_receipts") > 0))
               .withColumn("return_share", share))
