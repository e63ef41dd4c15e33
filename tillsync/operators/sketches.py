"""Approximate aggregates for reach, latency and popularity at scale.

Each uses a mergeable sketch inside one aggregation: every task builds a
small fixed-size sketch of its rows and only the sketches are shuffled, so
memory and network stay flat however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import is_ten_digit_mobile, store_of, utc_month
from tillsync.job import job
from tillsync.operators.documents import customer_frame
from tillsync.operators.headers import representative_headers
from tillsync.operators.reports import delivery_lags
from tillsync.sources.tables import Source


@job
def distinct_mobiles_by_store_approx(src: Source, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct valid customer mobiles per store and month (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    estimates well inside a 5% band.
    """
    c = customer_frame(src).where(is_ten_digit_mobile("mobile_number"))
    r = representative_headers(src).select("receipt_id", "receipt_ts").join(
        c.select("receipt_id", "receipt_no", "mobile_number"), "receipt_id")
    return (r.groupBy(store_of("receipt_no").alias("store"),
                      utc_month("receipt_ts").alias("month"))
             .agg(F.count(F.lit(1)).alias("receipts"),
                  F.approx_count_distinct("mobile_number", rsd).alias("distinct_mobiles")))


@job
def delivery_lag_quantiles_approx(src: Source, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery lag per series.

    ``percentile_approx`` keeps a bounded summary per group whose rank error
    is at most n / accuracy.
    """
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    return (delivery_lags(src).groupBy("series")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("series", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


@job
def heavy_hitter_items_approx(src: Source, min_share: float = 0.01,
                              max_tracked: int = 16384) -> DataFrame:
    """Items on at least ``min_share`` of all lines, in one pass with bounded error.

    A single global aggregation computes the exact row count and a
    frequent-items sketch (``approx_top_k``) tracking ``max_tracked`` keys,
    whose count error is at most about 3.5 / max_tracked of all rows. Keys
    are kept when their estimate reaches the threshold less that error, so
    none above the threshold is missed; null item ids count as one key.
    """
    error = 3.5 / max_tracked
    k = int(1.0 / max(min_share - error, 1e-6)) + 1
    top = F.expr(f"approx_top_k(itemguid, {k}, {max_tracked})")
    agg = src.voucher_items.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    hits = agg.select("n", F.explode("top").alias("h"))
    cut = F.col("n") * F.lit(min_share - error / 2)
    return (hits.where(F.col("h.count") >= cut)
                .select(F.col("h.item").alias("item_id"),
                        F.col("h.count").cast("bigint").alias("lines"),
                        (F.col("h.count") / F.col("n")).cast("double").alias("share")))
