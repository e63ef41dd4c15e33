"""One canonical receipt header frame across both source schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import blank_to_null, strip_edges, with_number_parts
from tillsync.job import job
from tillsync.operators.documents import customer_frame
from tillsync.operators.headers import representative_headers
from tillsync.operators.invoices import distinct_invoices
from tillsync.sources.tables import Source

UNIFIED_COLUMNS = ("source", "receipt_id", "receipt_no", "series", "seq", "receipt_ts",
                   "total_amount", "customer_name", "mobile")


@job
def unified_receipts(src: Source) -> DataFrame:
    """Voucher and invoice receipts in one header frame; rows never merge across sources."""
    cust = customer_frame(src).select("receipt_id", F.col("name").alias("customer_name"),
                                      F.col("mobile_number").alias("mobile"))
    v = (representative_headers(src).join(cust, "receipt_id", "left")
         .select(F.lit("voucher").alias("source"), "receipt_id", "receipt_no", "receipt_ts",
                 "total_amount", "customer_name", "mobile"))
    i = (distinct_invoices(src).where(F.col("invnumber").isNotNull())
         .select(F.lit("invoice").alias("source"),
                 F.col("id").cast("string").alias("receipt_id"),
                 strip_edges("invnumber").alias("receipt_no"),
                 F.col("date").alias("receipt_ts"), F.col("grandtotal").alias("total_amount"),
                 F.col("customername").alias("customer_name"),
                 blank_to_null("customermobile").alias("mobile")))
    return with_number_parts(v.unionByName(i)).select(*UNIFIED_COLUMNS)
