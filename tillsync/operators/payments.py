"""Tenders grouped per header id: counts, sorted tender lists, split and loyalty.

Tenders are aggregated by header id before they meet the receipt model, so
the join that follows carries one row per header instead of one per tender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.sources.tables import Source

# Upper-cased tender method that marks a loyalty-points redemption.
POINTS_METHOD = "POINTS"

TENDER = T.StructType([T.StructField("method", T.StringType()),
                       T.StructField("amount", T.DecimalType(19, 4))])


def empty_array(element: T.DataType):
    return F.array().cast(T.ArrayType(element))


def tender_groups(src: Source) -> DataFrame:
    """Per header id: tender count and tenders (known pay modes) sorted by (method, amount)."""
    def build():
        t = (src.tender_details
             .join(src.pay_modes.select(F.col("qbguid").alias("paymodeguid"),
                                        F.col("paymodename").alias("method")),
                   "paymodeguid")
             .select(F.col("vchhdrguid").alias("receipt_id"), "method",
                     F.col("receiptamt").alias("amount")))
        return (t.groupBy("receipt_id")
                 .agg(F.count(F.lit(1)).cast("int").alias("tender_count"),
                      F.sort_array(F.collect_list(F.struct("method", "amount")))
                       .cast(T.ArrayType(TENDER)).alias("tenders")))
    return src.derived("tender_groups", build)


def _usable(t) -> F.Column:
    return (t["method"].isNotNull() & (t["method"] != "")
            & t["amount"].isNotNull() & (t["amount"] != 0))


def payment_groups(src: Source) -> DataFrame:
    """Tender groups with ``split_payments``, ``mode`` and ``loyalty_redemptions``.

    The split list holds the usable tenders (method present, amount present
    and not zero; negative amounts count) when the header has several tender
    rows, else it is empty and ``mode`` is the first tender's method. The
    redemption is the first split tender whose upper-cased method is POINTS.
    """
    def build():
        g = tender_groups(src)
        split = F.when(F.col("tender_count") > 1, F.filter("tenders", _usable)) \
                 .otherwise(empty_array(TENDER))
        g = g.withColumn("split_payments", split)
        mode = F.when(F.size("split_payments") == 0,
                      F.try_element_at("tenders", F.lit(1))["method"])
        points = F.try_element_at(
            F.filter("split_payments", lambda t: F.upper(t["method"]) == F.lit(POINTS_METHOD)),
            F.lit(1))["amount"]
        return (g.withColumn("mode", mode)
                 .withColumn("loyalty_redemptions", points))
    return src.derived("payment_groups", build)
