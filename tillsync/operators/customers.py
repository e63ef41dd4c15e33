"""Customer profiles built from the purchases of both source schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import blank_to_null, is_ten_digit_mobile
from tillsync.job import job
from tillsync.operators.invoices import distinct_invoices
from tillsync.operators.unified import unified_receipts
from tillsync.sources.tables import Source


def _current_points(src: Source) -> DataFrame:
    """Per mobile, the points balance that its latest invoice with one states."""
    invoices = distinct_invoices(src).where(F.col("currentloyaltypoints").isNotNull()
                                            & F.col("invnumber").isNotNull())
    return (invoices.groupBy(blank_to_null("customermobile").alias("mobile"))
            .agg(F.max_by("currentloyaltypoints", F.struct("date", "id")).alias("points")))


@job
def customer_profile_build(src: Source) -> DataFrame:
    """One profile per ten-digit mobile: latest name, points, money spent and purchases.

    Returns reduce the money spent. The latest purchase has the greatest time;
    ties go to the voucher source, then to the greatest receipt id.
    """
    voucher = F.col("source") == "voucher"
    latest = F.struct("receipt_ts", voucher, F.when(voucher, F.col("receipt_id")),
                      F.when(~voucher, F.col("receipt_id").cast("long")))
    name = F.col("customer_name")
    people = (unified_receipts(src).where(is_ten_digit_mobile("mobile")).groupBy("mobile")
              .agg(F.max_by(name, F.when(name != "", latest)).alias("full_name"),
                   F.sum(F.coalesce("total_amount", F.lit(0))).alias("total_spent"),
                   F.count(F.lit(1)).alias("receipts"),
                   F.max("receipt_ts").alias("last_purchase_at")))
    return people.join(_current_points(src), "mobile", "left").select(
        "mobile", "full_name",
        F.coalesce("points", F.lit(0)).cast("decimal(19,4)").alias("current_points"),
        F.col("total_spent").cast("decimal(29,4)").alias("total_spent"),
        "receipts", "last_purchase_at")
