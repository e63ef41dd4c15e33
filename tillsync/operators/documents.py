"""Receipt document assembly.

A receipt document carries the header, the ordered item list, totals, tax by
rate with equal central and state halves, the payment split with loyalty
redemption, and the customer block. Every part is an aggregate keyed by the
representative header id (``receipt_id``): lines and tenders are shuffled
once on that key, aggregated in place, and the parts are joined on the same
key, so assembly adds no further exchange. Lines and tenders are aggregated
before they meet, so lines never multiply by tenders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.functions.columns import halve, iso_utc, round_money
from tillsync.job import job
from tillsync.operators.extract import voucher_line_frame
from tillsync.operators.headers import representative_headers
from tillsync.operators.payments import TENDER, empty_array, payment_groups, tender_groups
from tillsync.operators.validate import (DEFAULT_CUTOFF, DEFAULT_PREFIXES, acceptable,
                                         accepted_receipts, party_info)
from tillsync.session import fresh_folder
from tillsync.sinks.state_tables import write_run
from tillsync.sources.tables import Source

# Fixed document values of the receiving service.
TYPE_OF_ORDER = "In-Store"
INVOICE_TYPE = "Sales"
CURRENCY = "INR"
COUNTRY_CODE = "91"
GST_DETAIL = T.StructType([
    T.StructField("percentage", T.DecimalType(19, 4)),
    T.StructField("cgst", T.DecimalType(19, 2)),
    T.StructField("sgst", T.DecimalType(19, 2)),
    T.StructField("gst", T.DecimalType(19, 2)),
    T.StructField("taxableAmount", T.DecimalType(19, 2))])


def receipt_keys(src: Source) -> DataFrame:
    return representative_headers(src).select("receipt_id", "receipt_no")


def receipt_lines(src: Source) -> DataFrame:
    """Lines of each receipt's representative header, with its receipt number."""
    return src.derived("receipt_lines",
                       lambda: voucher_line_frame(src).join(receipt_keys(src), "receipt_id"))


@job
def receipt_tenders(src: Source) -> DataFrame:
    """Tender rows grouped by receipt, without the address fan-out."""
    return tender_groups(src).join(receipt_keys(src), "receipt_id").select(
        "receipt_no", "tender_count", "tenders")


@job
def split_payments(src: Source) -> DataFrame:
    """Usable tenders as the split list when a receipt has several, else the mode."""
    return payment_groups(src).join(receipt_keys(src), "receipt_id").select(
        "receipt_no", "tender_count", "split_payments", "mode")


@job
def loyalty_redemptions(src: Source) -> DataFrame:
    """Points redeemed: the amount of the first split tender paid in points."""
    return payment_groups(src).join(receipt_keys(src), "receipt_id").select(
        "receipt_no", "loyalty_redemptions")


# ---------------------------------------------------------------- tax and totals

def tax_buckets(src: Source) -> DataFrame:
    """Per receipt id and rate: rounded GST, halves, taxable amount and line sums.

    Halves are taken from the exact unrounded sum and rounded half away from
    zero on decimals, so results do not depend on summation order. ``lines``
    holds the lines themselves, for the documents' item lists.
    """
    def build():
        lines = voucher_line_frame(src).withColumn("gst_amount", F.col("tax_amount"))
        b = (lines.groupBy("receipt_id",
                           F.coalesce("tax_rate", F.lit(0)).cast("decimal(19,4)")
                            .alias("percentage"))
                  .agg(F.sum(F.coalesce("tax_amount", F.lit(0))).alias("t"),
                       F.sum(F.coalesce("taxable_amount", F.lit(0))).alias("b"),
                       F.count(F.lit(1)).alias("n"),
                       F.sum(F.coalesce("quantity", F.lit(0))).alias("qty"),
                       F.sum(F.coalesce("unit_price", F.lit(0))).alias("price"),
                       F.collect_list(F.struct(*_item_sort_key())).alias("lines")))
        return b.select("receipt_id", "percentage",
                        round_money("t").alias("gst"),
                        round_money(halve("t")).alias("cgst"),
                        round_money(halve("t")).alias("sgst"),
                        round_money("b").alias("taxable_amount"),
                        "n", "qty", "price", "lines")
    return src.derived("tax_buckets", build)


@job
def tax_by_rate(src: Source) -> DataFrame:
    """Per receipt and tax rate: GST, its central and state halves, taxable amount."""
    return tax_buckets(src).join(receipt_keys(src), "receipt_id").select(
        "receipt_no", "percentage", "gst", "cgst", "sgst", "taxable_amount")


def line_totals(src: Source) -> DataFrame:
    """Per header id with lines: totals, the sorted ``gst_details`` and the ``items`` in order.

    Lines are aggregated per (header id, rate) and then per header id before
    meeting the receipt model: pre-aggregation shrinks the largest table to
    one row per header before any join. Totals and items come from the same
    aggregation, so that the lines are shuffled once for both.
    """
    def build():
        detail = F.struct(F.col("percentage"), F.col("cgst"), F.col("sgst"), F.col("gst"),
                          F.col("taxable_amount").alias("taxableAmount"))
        return (tax_buckets(src)
                .groupBy("receipt_id")
                .agg(F.sum("n").cast("int").alias("total_item"),
                     F.sum("qty").cast("decimal(29,4)").alias("total_quantity"),
                     F.sum("price").cast("decimal(29,4)").alias("pre_discount_total"),
                     F.sum("gst").cast("decimal(29,2)").alias("total_tax"),
                     F.sort_array(F.collect_list(detail)).cast(T.ArrayType(GST_DETAIL))
                      .alias("gst_details"),
                     F.sort_array(F.flatten(F.collect_list("lines"))).alias("ordered"))
                .withColumn("items", _item_list("ordered")).drop("ordered"))
    return src.derived("line_totals", build)


def _zero_totals(df: DataFrame) -> DataFrame:
    return (df.withColumn("total_item", F.coalesce("total_item", F.lit(0)))
              .withColumn("total_quantity",
                          F.coalesce("total_quantity", F.lit(0)).cast("decimal(29,4)"))
              .withColumn("pre_discount_total",
                          F.coalesce("pre_discount_total", F.lit(0)).cast("decimal(29,4)"))
              .withColumn("total_tax", F.coalesce("total_tax", F.lit(0)).cast("decimal(29,2)"))
              .withColumn("gst_details",
                          F.coalesce("gst_details", empty_array(GST_DETAIL))))


@job
def receipt_totals(src: Source) -> DataFrame:
    """Per receipt: line count, quantity, undiscounted total (unit prices) and tax."""
    r = receipt_keys(src).join(line_totals(src), "receipt_id", "left")
    return _zero_totals(r).select("receipt_no", "total_item", "total_quantity",
                                  "pre_discount_total", "total_tax")


# ---------------------------------------------------------------- customer

def customer_frame(src: Source) -> DataFrame:
    """Per receipt whose party is a ledger with an address: name, mobile, opt-in."""
    def build():
        r = representative_headers(src).select("receipt_id", "receipt_no", "party_id")
        p = party_info(src).where(F.col("has_address"))
        return (r.join(p, "party_id")
                 .select("receipt_id", "receipt_no", "name",
                         F.lit(COUNTRY_CODE).alias("country_code"), "mobile_number",
                         F.col("mobile_number").isNotNull().alias("whatsapp_opt_in")))
    return src.derived("customer_frame", build)


@job
def customer_blocks(src: Source) -> DataFrame:
    """Per receipt: party name, country code, one usable mobile and its opt-in.

    No placeholder number is invented for a missing mobile, and opt-in is
    true only when a mobile exists.
    """
    return customer_frame(src).drop("receipt_id")


# ---------------------------------------------------------------- items

ITEM_FIELDS = ("serial_no", "name", "quantity", "unit_price", "discount", "discount_pct",
               "bill_discount", "net_amount", "brand", "category", "taxable_amount",
               "gst_amount")
ITEM_JSON_NAMES = ("serialNo", "name", "quantity", "unitPrice", "discount",
                   "discountPercentage", "billDiscount", "netAmount", "brand", "category",
                   "taxableAmount", "gstAmount")


def _item_sort_key() -> list:
    """The fields of a line, each after its null flag: sorted as a struct, nulls come last."""
    return [c for f in ITEM_FIELDS for c in (F.col(f).isNull().alias(f"{f}__null"), F.col(f))]


def _item_list(ordered: str) -> F.Column:
    return F.transform(ordered, lambda e: F.struct(
        *[e[c].alias(n) for c, n in zip(ITEM_FIELDS, ITEM_JSON_NAMES)]))


def item_arrays(src: Source) -> DataFrame:
    """Per header id: the document's item list in position order.

    Lines are collected per header and ordered by serial number, then every
    other field, nulls last. One aggregation, no window or global sort.
    """
    def build():
        lines = voucher_line_frame(src).withColumn("gst_amount", F.col("tax_amount"))
        items = (lines.groupBy("receipt_id")
                      .agg(F.sort_array(F.collect_list(F.struct(*_item_sort_key())))
                            .alias("ordered")))
        return items.select("receipt_id", _item_list("ordered").alias("items"))
    return src.derived("item_arrays", build)


@job
def document_items(src: Source) -> DataFrame:
    """One row per item position of each receipt's document."""
    items = item_arrays(src).join(receipt_keys(src), "receipt_id")
    exploded = items.select("receipt_no", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "receipt_no", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col(f"item.{n}").alias(c) for c, n in zip(ITEM_FIELDS, ITEM_JSON_NAMES)])


# ---------------------------------------------------------------- documents

DOCUMENT_COLUMNS = ("receipt_id", "receipt_no", "receipt_ts", "date", "type_of_order",
                    "invoice_type", "currency", "is_gst_included", "total_amount", "total_item",
                    "total_quantity", "pre_discount_total", "total_tax", "loyalty_redemptions",
                    "mode", "split_payments", "gst_details", "customer_name", "country_code",
                    "mobile_number", "whatsapp_opt_in", "items")


def _assemble(d: DataFrame) -> DataFrame:
    d = _zero_totals(d).withColumn(
        "split_payments", F.coalesce("split_payments", empty_array(TENDER)))
    return d.select(
        "receipt_id", "receipt_no", "receipt_ts",
        iso_utc("receipt_ts").alias("date"),
        F.lit(TYPE_OF_ORDER).alias("type_of_order"),
        F.lit(INVOICE_TYPE).alias("invoice_type"),
        F.lit(CURRENCY).alias("currency"),
        F.lit(True).alias("is_gst_included"),
        "total_amount", "total_item", "total_quantity", "pre_discount_total", "total_tax",
        "loyalty_redemptions", "mode", "split_payments", "gst_details",
        F.col("name").alias("customer_name"),
        F.lit(COUNTRY_CODE).alias("country_code"),
        "mobile_number",
        F.col("mobile_number").isNotNull().alias("whatsapp_opt_in"),
        F.coalesce("items", F.array().cast(d.schema["items"].dataType)).alias("items"))


def documents_for(src: Source, receipts: DataFrame) -> DataFrame:
    """Document columns for given receipts (``receipt_id``, ``receipt_no``,
    ``receipt_ts``, ``total_amount``, ``party_id``), keyed by ``receipt_id``."""
    party = party_info(src).where(F.col("has_address")).select("party_id", "name",
                                                               "mobile_number")
    pay = payment_groups(src).select("receipt_id", "split_payments", "mode",
                                     "loyalty_redemptions")
    d = (receipts.select("receipt_id", "receipt_no", "receipt_ts", "total_amount", "party_id")
                 .join(party, "party_id", "left")
                 .join(pay, "receipt_id", "left")
                 .join(line_totals(src), "receipt_id", "left"))
    return _assemble(d)


def document_rows(src: Source, facts: DataFrame) -> DataFrame:
    """Documents for rows of the validated receipt model (party and payments joined)."""
    acc = facts.select("receipt_id", "receipt_no", "receipt_ts", "total_amount", "name",
                       "mobile_number", "split_payments", "mode", "loyalty_redemptions")
    return _assemble(acc.join(line_totals(src), "receipt_id", "left"))


def document_frame(src: Source, prefixes=DEFAULT_PREFIXES, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Accepted receipts with every document part, keyed by ``receipt_id``.

    Validation already joined party and payments; only the line totals are
    added here, on the same header-id key.
    """
    def build():
        sub = acceptable(src, prefixes, cutoff)
        return document_rows(sub, accepted_receipts(sub, prefixes, cutoff))
    return src.derived(f"document_frame:{tuple(prefixes)}:{cutoff}", build)


@job
def receipt_documents(src: Source, prefixes=DEFAULT_PREFIXES,
                      cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One document per new, valid, undelivered receipt (flat columns)."""
    return document_frame(src, prefixes, cutoff).drop("receipt_id", "receipt_ts",
                                                      "country_code", "items")


def payload_column(d: DataFrame) -> F.Column:
    """JSON body of a document; ``mode`` only when the split list is empty.

    Null values are written as null, never dropped; any key not listed here
    (credentials included) is absent.
    """
    def body(with_mode: bool):
        payment = [F.col("currency"), F.col("is_gst_included").alias("isGstIncluded"),
                   F.col("total_item").alias("totalItem"),
                   F.col("pre_discount_total").alias("preDiscountTotal"),
                   F.col("total_quantity").alias("totalQuantity"),
                   F.col("total_tax").alias("totalTax"),
                   F.col("total_amount").alias("totalAmount"),
                   F.col("loyalty_redemptions").alias("loyaltyRedemptions"),
                   F.col("split_payments").alias("splitPayments")]
        if with_mode:
            payment.append(F.col("mode"))
        doc = F.struct(
            F.struct(F.col("receipt_no").alias("receiptNo"), F.col("date"),
                     F.col("type_of_order").alias("typeOfOrder"),
                     F.col("invoice_type").alias("invoiceType")).alias("receiptDetails"),
            F.col("items"),
            F.struct(*payment).alias("payment"),
            F.col("gst_details").alias("gstDetails"),
            F.struct(F.col("customer_name").alias("name"),
                     F.col("country_code").alias("countryCode"),
                     F.col("mobile_number").alias("mobileNumber"),
                     F.col("whatsapp_opt_in").alias("whatsappOptIn")).alias("customerInfo"))
        return F.to_json(doc, {"ignoreNullFields": "false"})
    return F.when(F.size("split_payments") == 0, body(True)).otherwise(body(False))


def payloads_for(docs: DataFrame) -> DataFrame:
    """Documents (as from :func:`documents_for`) encoded as JSON."""
    return docs.select("receipt_id", "receipt_no", "receipt_ts", "total_item", "total_tax",
                       "loyalty_redemptions", payload_column(docs).alias("payload"))


def outbox_frame(src: Source, prefixes=DEFAULT_PREFIXES, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Accepted documents with their JSON payload, keyed by ``receipt_id``."""
    return payloads_for(document_frame(src, prefixes, cutoff))


@job
def receipt_json_outbox(src: Source, prefixes=DEFAULT_PREFIXES, cutoff=DEFAULT_CUTOFF,
                        state_dir: str | None = None, run_id: int = 1) -> DataFrame:
    """Each receipt document encoded as the JSON body the receiving service accepts.

    The payloads are written to the outbox table of ``state_dir`` under
    ``run_id`` (a rerun of the run replaces its earlier output) and returned
    from there.
    """
    state_dir = state_dir or fresh_folder(src.spark, "outbox")
    stored = write_run(outbox_frame(src, prefixes, cutoff).withColumn("attempt", F.lit(1)),
                       state_dir, "outbox", run_id, phase="new")
    return stored.select("receipt_no", "payload")
