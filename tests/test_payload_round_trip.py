"""The JSON outbox round-trips to exactly the documents and items it encodes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsync.operators import documents
from tillsync.sources.tables import Source


def test_payload_parses_back_to_documents(spark, sf001):
    src = Source(spark, sf001)
    docs = documents.receipt_documents(src)
    outbox = documents.receipt_json_outbox(src)
    # infer the schema from the longest payload, whose lists are not empty
    longest = outbox.orderBy(F.length("payload").desc()).first().payload
    doc_schema = outbox.select(F.schema_of_json(F.lit(longest))).first()[0]
    parsed = outbox.select("receipt_no", F.from_json("payload", doc_schema).alias("p"))
    assert parsed.where(F.col("p").isNull()).count() == 0
    flat = parsed.select(
        "receipt_no",
        F.col("p.receiptDetails.date").alias("date"),
        F.col("p.payment.totalItem").alias("total_item"),
        F.col("p.payment.totalTax").cast("decimal(29,2)").alias("total_tax"),
        F.col("p.payment.totalAmount").cast("decimal(19,4)").alias("total_amount"),
        F.col("p.payment.preDiscountTotal").cast("decimal(29,4)").alias("pre_discount_total"),
        F.col("p.customerInfo.mobileNumber").alias("mobile_number"),
        F.size("p.gstDetails").alias("buckets"),
        F.size("p.items").alias("items"))
    expected = docs.select("receipt_no", "date", "total_item", "total_tax", "total_amount",
                           "pre_discount_total", "mobile_number",
                           F.size("gst_details").alias("buckets"),
                           F.col("total_item").alias("items"))
    assert flat.count() == expected.count()
    assert flat.exceptAll(expected).count() == 0
    with_mode = outbox.where(F.col("payload").contains('"mode":')).count()
    empty_split = docs.where(F.size("split_payments") == 0).count()
    assert with_mode == empty_split
