"""Reconciliation of what this side recorded with what the other side holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import blank_to_null
from tillsync.job import job
from tillsync.operators.documents import receipt_tenders
from tillsync.operators.headers import representative_headers
from tillsync.operators.payments import POINTS_METHOD
from tillsync.operators.requests import first_submissions, screen
from tillsync.sources.tables import Source


@job
def delivery_reconciliation(src: Source) -> DataFrame:
    """Per receipt number, whether the attempt log and the receiving service agree.

    'missing_at_service' receipts were lost after delivery; 'not_logged' ones
    were sent outside the sync; 'record_mismatch' ones are held under other
    record ids only. Both sides are reduced to one row a record id first.
    """
    held = src.delivered_receipts.select(
        blank_to_null("receipt_no").alias("receipt_no"), "record_id",
        F.col("received_at").alias("held_at"), F.lit(None).cast("timestamp").alias("logged_at"),
        F.lit(True).alias("held"))
    logged = (src.delivery_attempts.where(F.col("outcome").isin("delivered", "already_exists"))
              .select(blank_to_null("receipt_no").alias("receipt_no"), "record_id",
                      F.lit(None).cast("timestamp").alias("held_at"),
                      F.col("attempted_at").alias("logged_at"), F.lit(False).alias("held")))
    records = (held.unionByName(logged).where(F.col("receipt_no").isNotNull())
               .groupBy("receipt_no", "record_id")
               .agg(F.bool_or("held").alias("held"), F.bool_or(~F.col("held")).alias("logged"),
                    F.min("held_at").alias("held_at"), F.max("logged_at").alias("logged_at")))
    known = F.col("record_id").isNotNull()
    numbers = records.groupBy("receipt_no").agg(
        F.bool_or("held").alias("held"), F.bool_or("logged").alias("logged"),
        F.count_if(known & F.col("held")).alias("service_records"),
        F.count_if(known & F.col("logged")).alias("logged_records"),
        F.count_if(known & F.col("held") & F.col("logged")).alias("common"),
        F.min("held_at").alias("first_received_at"), F.max("logged_at").alias("last_logged_at"))
    status = (F.when(~F.col("held"), F.lit("missing_at_service"))
               .when(~F.col("logged"), F.lit("not_logged"))
               .when((F.col("logged_records") > 0) & (F.col("common") == 0),
                     F.lit("record_mismatch"))
               .otherwise(F.lit("matched")))
    return numbers.select("receipt_no", status.alias("status"), "service_records",
                          "logged_records", "first_received_at", "last_logged_at")


def points_in(text: Column) -> Column:
    """Requested points as a number; text that is none counts as 0."""
    number = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]{1,4})?\z"), text.try_cast("decimal(29,4)"))
    return F.coalesce(number, F.lit(0)).cast("decimal(29,4)")


@job
def loyalty_redemption_reconciliation(src: Source) -> DataFrame:
    """Per receipt number, points asked for at the counter and points paid on the receipt.

    Finds redemptions without a payment ('not_paid'), payments without a
    redemption ('not_requested') and requests that name no known receipt.
    """
    asked = (screen(first_submissions(src.portal_requests))
             .where((F.col("kind") == "loyalty_redeem") & F.col("accepted")
                    & F.col("receipt_no").isNotNull())
             .groupBy("receipt_no")
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.sum(points_in(F.col("points"))).alias("points_requested")))
    points = F.filter("tenders", lambda t: F.upper(t["method"]) == F.lit(POINTS_METHOD))
    paid = (receipt_tenders(src).select("receipt_no", points.alias("points"))
            .where(F.size("points") > 0)
            .select("receipt_no", F.aggregate(
                "points", F.lit(0).cast("decimal(29,4)"),
                lambda total, t: (total + F.coalesce(t["amount"], F.lit(0)))
                .cast("decimal(29,4)")).alias("points_paid")))
    known = representative_headers(src).select("receipt_no", F.lit(True).alias("known"))
    status = (F.when(F.col("known").isNull(), F.lit("unknown_receipt"))
               .when(F.col("points_paid").isNull(), F.lit("not_paid"))
               .when(F.col("requests").isNull(), F.lit("not_requested"))
               .otherwise(F.lit("both")))

    def amount(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("decimal(29,4)").alias(name)

    return (asked.join(paid, "receipt_no", "full_outer").join(known, "receipt_no", "left")
            .select("receipt_no", status.alias("status"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    amount("points_requested"), amount("points_paid")))
