"""Invoice schema adapter: extracts, derived measures, lines, details, documents.

Invoice rows repeat exactly on replay; every job works on distinct invoice
ids. Amount defaults follow the source's SQL: ``z(x)`` is ``x`` or 0 when
null, and rounding is half away from zero on exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.functions.columns import (blank_to_null, halve, iso_utc, round_money,
                                        strip_edges, timestamp_literal, utc_month,
                                        zero_if_null as z)
from tillsync.job import job
from tillsync.operators.documents import GST_DETAIL, empty_array
from tillsync.sources.tables import Source

DEFAULT_SINCE = "2026-03-01T00:00:00Z"
DEFAULT_PAGE = 50
DEFAULT_AS_OF = "2026-04-15T00:00:00Z"
DEFAULT_NUMBER_CURSOR = "NYT/INV/000500"

INVOICE_GST_DETAIL = T.StructType([
    T.StructField("percentage", T.DecimalType(19, 1)),
    *GST_DETAIL.fields[1:]])


def distinct_invoices(src: Source) -> DataFrame:
    """Sales invoices with repeated id rows counted once (copies are identical)."""
    return src.derived("distinct_invoices",
                       lambda: src.sales_invoices.dropDuplicates(["id"]))


def _extract_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("invoice_id"), F.col("invnumber").alias("bill_number"),
                     F.col("date").alias("invoice_date"),
                     F.col("grandtotal").alias("grand_total"),
                     F.col("customername").alias("customer_name"),
                     F.col("customermobile").alias("customer_mobile"),
                     F.col("creator").alias("created_by"))


@job
def invoices_since(src: Source, since=DEFAULT_SINCE, limit: int = DEFAULT_PAGE) -> DataFrame:
    """Time-cursor page: the oldest ``limit`` invoices after ``since``, by (date, id).

    The filter runs before deduplication so it reaches the scan; the page is
    a top-k (no global sort) and counts invoices, not joined rows. Paging
    with the (date, id) of the last row loses no tie.
    """
    rows = src.sales_invoices.where(F.col("date") > timestamp_literal(since))
    page = rows.dropDuplicates(["id"]).orderBy("date", "id").limit(limit)
    w = Window.orderBy("invoice_date", "invoice_id")
    return (_extract_columns(page)
            .withColumn("rank", F.row_number().over(w))
            .select("rank", "invoice_id", "bill_number", "invoice_date", "grand_total",
                    "customer_name", "customer_mobile", "created_by"))


@job
def invoices_last_day(src: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoices from 24 hours before ``as_of`` onward (no upper bound)."""
    start = timestamp_literal(as_of) - F.expr("INTERVAL 24 HOURS")
    rows = src.sales_invoices.where(F.col("date") >= start)
    return _extract_columns(rows.dropDuplicates(["id"]))


@job
def invoices_after_number(src: Source, cursor: str = DEFAULT_NUMBER_CURSOR) -> DataFrame:
    """Invoices whose number sorts after ``cursor`` in binary text order."""
    rows = src.sales_invoices.where(F.col("invnumber") > F.lit(cursor))
    return _extract_columns(rows.dropDuplicates(["id"]))


def measure_columns() -> dict[str, F.Column]:
    """The six derived invoice amounts by output name."""
    dt, gt = F.col("discounttotal"), F.col("grandtotal")
    pct = F.try_divide(F.lit(100) * dt, gt + dt)
    return {
        "tax_grand_total": z(round_money("taxgrandtotal")).cast("decimal(19,2)"),
        "item_total_amt": z(round_money(F.col("itemtotal") - dt)).cast("decimal(19,2)"),
        "change_due": z(F.col("receivedamount") - gt).cast("decimal(19,4)"),
        "offer_discount": (z(dt) - z("spotdiscountamount")).cast("decimal(19,4)"),
        "basic_total": z(gt - F.col("taxgrandtotal")).cast("decimal(19,4)"),
        "discount_total_per": z(F.round(pct, 2)).cast("decimal(19,2)"),
    }


@job
def invoice_measures(src: Source) -> DataFrame:
    """Derived invoice amounts: tax, item total after discount, change, offer, basic, discount %."""
    return distinct_invoices(src).select(
        F.col("id").alias("invoice_id"), *[c.alias(n) for n, c in measure_columns().items()])


@job
def invoice_attributes(src: Source) -> DataFrame:
    """Invoice header attributes with null defaults; text passes through untouched."""
    def dec0(c):
        return z(c).cast("decimal(19,4)")

    return distinct_invoices(src).select(
        F.col("id").alias("invoice_id"), F.col("invnumber").alias("bill_number"),
        F.col("date").alias("invoice_date"), "creator",
        F.col("salestype").alias("payment_type"),
        dec0("discounttotal").alias("discount_total"),
        dec0("grandtotal").alias("grand_total"),
        dec0("invoiceleveltax").alias("invoice_level_tax"),
        dec0("receivedamount").alias("received_amount"),
        dec0("roundoffamount").alias("round_off_amount"),
        dec0("earnedloyaltypoints").alias("points_earned"),
        dec0("currentloyaltypoints").alias("current_points"),
        F.coalesce("couponnumber", F.lit("0")).alias("coupon_number"),
        dec0("coupondiscount").alias("coupon_discount"),
        dec0("storecreditused").alias("store_credit_used"),
        F.coalesce("taxdetailstring", F.lit("")).alias("tax_detail_string"),
        F.coalesce("paymentdetailstring", F.lit("")).alias("payment_detail_string"),
        F.col("freightamount").alias("delivery_charge"),
        F.col("packingamount").alias("packaging_charge"),
        F.col("totalitemqty").alias("total_item_qty"),
        F.col("numberofitems").alias("number_of_items"),
        F.col("locationname").alias("location_name"),
        F.col("documentprefix").alias("document_prefix"),
        F.col("registernumber").alias("register_number"),
        F.col("customername").alias("customer_name"),
        F.col("customermobile").alias("customer_mobile"),
        F.col("loyaltyexpirydate").alias("expiry_date"))


def _line_measures(with_base_prices: bool) -> list:
    rate = (F.col("taxpercent") + F.col("advancetax1percent") + F.col("advancetax2percent")
            + F.col("advancetax3percent") + F.col("advancetax4percent")
            + F.col("advancetax5percent"))
    cols = [
        F.col("name").alias("item_name"),
    ]
    if with_base_prices:
        cols.append(F.col("name").alias("item_description"))
    cols += [
        "quantity", "barcode",
        F.coalesce(F.when(F.col("itemid").isNotNull(), F.col("hsnsac")), F.lit("")).alias("hsn"),
        z("mrp").cast("decimal(19,4)").alias("mrp"),
        round_money("price").alias("final_price"),
    ]
    if with_base_prices:
        cols += [z(round_money("basicprice")).cast("decimal(19,2)").alias("basic_price"),
                 z(round_money("pricefromdb")).cast("decimal(19,2)").alias("price_from_db")]
    cols += [
        z(round_money("discountedamount")).cast("decimal(19,2)").alias("discounted_amount"),
        z(round_money("totalamount")).cast("decimal(19,2)").alias("item_total_amount"),
        z(round_money(rate, 1)).cast("decimal(19,1)").alias("tax_percentage"),
    ]
    return cols


def _invoice_ids(src: Source) -> DataFrame:
    return distinct_invoices(src).select(F.col("id").alias("invoice_id"))


@job
def invoice_lines_outer(src: Source) -> DataFrame:
    """Invoice lines numbered per invoice; an invoice without lines gets a placeholder."""
    lines = src.invoice_lines.withColumnRenamed("id", "line_id") \
                             .withColumnRenamed("salesinvoiceid", "invoice_id")
    j = _invoice_ids(src).join(lines, "invoice_id", "left")
    w = Window.partitionBy("invoice_id").orderBy(F.col("line_id").asc_nulls_last())
    return j.select("invoice_id", F.row_number().over(w).alias("serial_number"), "line_id",
                    *_line_measures(False))


def _inner_lines(src: Source) -> DataFrame:
    """Lines are numbered before they meet their invoices, so one sort serves both steps.

    A semi-join would be moved below the numbering again; ids are distinct, so an
    inner join keeps the same lines.
    """
    lines = src.invoice_lines.select(F.col("salesinvoiceid").alias("invoice_id"),
                                     F.col("id").alias("line_id"), *_line_measures(True))
    w = Window.partitionBy("invoice_id").orderBy("line_id")
    numbered = lines.where(F.col("invoice_id").isNotNull()).withColumn(
        "serial_number", F.row_number().over(w))
    return numbered.join(_invoice_ids(src), "invoice_id").select(
        "invoice_id", "serial_number", *lines.columns[1:])


@job
def invoice_lines_inner(src: Source) -> DataFrame:
    """Lines of invoices that have them, with base prices; no placeholder rows."""
    return src.derived("invoice_lines_inner", lambda: _inner_lines(src))


def _header_for_detail(src: Source) -> DataFrame:
    return distinct_invoices(src).select(
        F.col("id").alias("invoice_id"), F.col("invnumber").alias("bill_number"),
        z("grandtotal").cast("decimal(19,4)").alias("grand_total"),
        *[measure_columns()[n].alias(n)
          for n in ("tax_grand_total", "change_due", "discount_total_per")])


DETAIL_LINE_FIELDS = ("item_name", "quantity", "barcode", "hsn", "mrp", "final_price",
                      "discounted_amount", "item_total_amount", "tax_percentage")


@job
def invoice_detail_full(src: Source) -> DataFrame:
    """One row per outer invoice line with header attributes and measures repeated."""
    lines = invoice_lines_outer(src)
    w = Window.partitionBy("invoice_id")
    lines = lines.withColumn("item_count", F.count(F.lit(1)).over(w).cast("int"))
    return (lines.join(_header_for_detail(src), "invoice_id")
                 .select("invoice_id", "serial_number", "bill_number", "grand_total",
                         "tax_grand_total", "change_due", "discount_total_per", "item_count",
                         *DETAIL_LINE_FIELDS))


@job
def invoice_detail_reduced(src: Source) -> DataFrame:
    """Header fields of the reduced source mode plus inner lines, one row per line.

    An invoice without lines yields a single row with serial number 0 and
    null line fields.
    """
    fields = ("item_name", "quantity", "barcode", "hsn", "mrp", "final_price", "basic_price",
              "price_from_db", "discounted_amount", "item_total_amount", "tax_percentage")
    w = Window.partitionBy("invoice_id")
    lines = invoice_lines_inner(src).select(
        "invoice_id", "serial_number", *fields,
        F.count(F.lit(1)).over(w).cast("int").alias("item_count"))
    return _header_for_detail(src).join(lines, "invoice_id", "left").select(
        "invoice_id", F.coalesce("serial_number", F.lit(0)).alias("serial_number"), "bill_number",
        "grand_total", "tax_grand_total", "change_due", "discount_total_per",
        F.coalesce("item_count", F.lit(0)).alias("item_count"), *fields)


def invoice_document_frame(src: Source) -> DataFrame:
    """Receipt documents built from invoices under the voucher totals and tax rules."""
    def build():
        lines = invoice_lines_inner(src)
        rate = F.col("tax_percentage")
        taxable = F.round(F.try_divide(F.col("item_total_amount") * F.lit(100),
                                       F.lit(100) + rate), 2)
        lines = (lines.withColumn("taxable", taxable.cast("decimal(19,2)"))
                      .withColumn("tax", (F.col("item_total_amount") - F.col("taxable"))
                                  .cast("decimal(19,2)")))
        buckets = (lines.groupBy("invoice_id", F.col("tax_percentage").alias("percentage"))
                        .agg(F.sum(z("tax")).alias("t"), F.sum(z("taxable")).alias("b"),
                             F.count(F.lit(1)).alias("n"),
                             F.sum(z("quantity")).alias("qty"),
                             F.sum(z("final_price")).alias("price")))
        detail = F.struct(F.col("percentage"), round_money(halve("t")).alias("cgst"),
                          round_money(halve("t")).alias("sgst"), round_money("t").alias("gst"),
                          round_money("b").alias("taxableAmount"))
        totals = (buckets.groupBy("invoice_id")
                  .agg(F.sum("n").cast("int").alias("total_item"),
                       F.sum("qty").cast("decimal(29,4)").alias("total_quantity"),
                       F.sum("price").cast("decimal(29,2)").alias("pre_discount_total"),
                       F.sum(round_money("t")).cast("decimal(29,2)").alias("total_tax"),
                       F.sort_array(F.collect_list(detail))
                        .cast(T.ArrayType(INVOICE_GST_DETAIL)).alias("gst_details")))
        inv = distinct_invoices(src).where(F.col("invnumber").isNotNull())
        head = inv.select(
            F.col("invnumber").alias("receipt_no"), F.col("id").alias("invoice_id"),
            F.col("date").alias("invoice_ts"),
            iso_utc("date").alias("date"), F.col("grandtotal").alias("total_amount"),
            F.col("salestype").alias("mode"),
            z("roundoffamount").cast("decimal(19,4)").alias("adjustment"),
            z("discounttotal").cast("decimal(19,4)").alias("discount"),
            z("receivedamount").cast("decimal(19,4)").alias("received"),
            z(F.col("receivedamount") - F.col("grandtotal")).cast("decimal(19,4)")
             .alias("balance"),
            F.col("customername").alias("customer_name"),
            blank_to_null("customermobile").alias("mobile_number"))
        d = head.join(totals, "invoice_id", "left")
        return (d.withColumn("total_item", F.coalesce("total_item", F.lit(0)))
                 .withColumn("total_quantity",
                             F.coalesce("total_quantity", F.lit(0)).cast("decimal(29,4)"))
                 .withColumn("pre_discount_total",
                             F.coalesce("pre_discount_total", F.lit(0)).cast("decimal(29,2)"))
                 .withColumn("total_tax", F.coalesce("total_tax", F.lit(0)).cast("decimal(29,2)"))
                 .withColumn("gst_details",
                             F.coalesce("gst_details", empty_array(INVOICE_GST_DETAIL))))
    return src.derived("invoice_document_frame", build)


@job
def invoice_documents(src: Source) -> DataFrame:
    """One receipt document per invoice: totals, tax by rate, single tender, customer."""
    return invoice_document_frame(src).select(
        "receipt_no", "invoice_id", "date", "total_amount", "total_item", "total_quantity",
        "pre_discount_total", "total_tax", "mode", "gst_details", "adjustment", "discount",
        "received", "balance", "customer_name", "mobile_number")


def invoice_payload_column() -> F.Column:
    """JSON body of an invoice document; a single tender, so ``mode`` is always set."""
    doc = F.struct(
        F.struct(F.col("receipt_no").alias("receiptNo"), F.col("date"),
                 F.lit("In-Store").alias("typeOfOrder"),
                 F.lit("Sales").alias("invoiceType")).alias("receiptDetails"),
        F.struct(F.lit("INR").alias("currency"), F.lit(True).alias("isGstIncluded"),
                 F.col("total_item").alias("totalItem"),
                 F.col("pre_discount_total").alias("preDiscountTotal"),
                 F.col("total_quantity").alias("totalQuantity"),
                 F.col("total_tax").alias("totalTax"),
                 F.col("total_amount").alias("totalAmount"),
                 F.lit(None).cast("decimal(19,4)").alias("loyaltyRedemptions"),
                 F.array().cast("array<struct<method:string,amount:decimal(19,4)>>")
                  .alias("splitPayments"),
                 F.col("mode"), F.col("adjustment"), F.col("discount"),
                 F.col("discount").alias("totalSavings"), F.col("received"),
                 F.col("balance")).alias("payment"),
        F.col("gst_details").alias("gstDetails"),
        F.struct(F.col("customer_name").alias("name"), F.lit("91").alias("countryCode"),
                 F.col("mobile_number").alias("mobileNumber"),
                 F.col("mobile_number").isNotNull().alias("whatsappOptIn"))
         .alias("customerInfo"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


@job
def invoice_coupon_usage(src: Source) -> DataFrame:
    """Coupon use per store location and month: invoices, discount, anonymous share."""
    inv = distinct_invoices(src).where(F.col("couponnumber").isNotNull())
    return (inv.groupBy(F.col("locationname").alias("location_name"),
                        utc_month("date").alias("month"))
               .agg(F.count(F.lit(1)).alias("invoices"),
                    F.sum(z("coupondiscount")).cast("decimal(29,4)").alias("coupon_discount"),
                    F.count_distinct(strip_edges("couponnumber")).alias("distinct_coupons"),
                    F.count_if(F.col("customername").isNull()).alias("anonymous")))


@job
def hsn_tax_summary(src: Source) -> DataFrame:
    """Taxable value and tax per HSN code, UTC month and rate: the HSN table of a GST return.

    Lines are those of invoices that have them; taxable value and tax follow
    the invoice documents (tax included in the line total). Lines without an
    item link report the empty HSN code.
    """
    lines = invoice_lines_inner(src)
    rate = F.col("tax_percentage")
    taxable = F.round(F.try_divide(F.col("item_total_amount") * F.lit(100),
                                   F.lit(100) + rate), 2).cast("decimal(19,2)")
    dates = distinct_invoices(src).select(F.col("id").alias("invoice_id"), "date")
    j = (lines.withColumn("taxable", taxable)
              .withColumn("tax", (F.col("item_total_amount") - F.col("taxable"))
                          .cast("decimal(19,2)"))
              .join(dates, "invoice_id"))
    return (j.groupBy("hsn", utc_month("date").alias("month"), "tax_percentage")
             .agg(F.count_distinct("invoice_id").alias("invoices"),
                  F.count(F.lit(1)).alias("lines"),
                  F.sum(z("quantity")).cast("decimal(29,4)").alias("quantity"),
                  F.sum(z("taxable")).cast("decimal(29,2)").alias("taxable_value"),
                  F.sum(z("tax")).cast("decimal(29,2)").alias("tax")))
