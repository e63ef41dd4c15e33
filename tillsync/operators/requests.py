"""Bulk screening and enrichment of customer, coupon and loyalty requests.

Portal requests arrive as raw strings. Screening normalises every field and
reports the first rule each request breaks, per request kind, in a single
projection; enrichment attaches profiles and balances by mobile number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsync.functions.columns import blank_to_null, is_ten_digit_mobile
from tillsync.job import job
from tillsync.session import fresh_folder
from tillsync.sinks.state_tables import write_run
from tillsync.sources.tables import Source

REQUEST_TEXT_FIELDS = ("request_id", "kind", "coupon_code", "mobile", "purchase_amount",
                       "receipt_no", "points", "otp", "reference_number")
SCREENED_COLUMNS = ("request_id", "requested_at", "kind", "coupon_code", "mobile",
                    "purchase_amount", "accepted", "reason")
# Request kinds whose only rule is a valid mobile.
MOBILE_ONLY_KINDS = ("customer_lookup", "loyalty_check", "loyalty_redeem")
LOYALTY_KINDS = ("loyalty_check", "loyalty_redeem")


def normalise_requests(df: DataFrame) -> DataFrame:
    """Trim every text field of edge white space (empty as null); upper-case coupons."""
    for name in REQUEST_TEXT_FIELDS:
        if name in df.columns:
            df = df.withColumn(name, blank_to_null(name))
    return df.withColumn("coupon_code", F.upper("coupon_code"))


def screen(df: DataFrame) -> DataFrame:
    """Normalised requests with ``reason`` (first rule broken) and ``accepted``."""
    r = normalise_requests(df)
    kind, coupon, mobile = F.col("kind"), F.col("coupon_code"), F.col("mobile")
    amount, otp, ref = F.col("purchase_amount"), F.col("otp"), F.col("reference_number")
    bad_mobile = ~is_ten_digit_mobile(mobile)
    bad_if_given = mobile.isNotNull() & bad_mobile
    reason = (
        F.when(kind.isin(*MOBILE_ONLY_KINDS),
               F.when(bad_mobile, F.lit("invalid_mobile")))
         .when(kind == "coupon_check",
               F.when(coupon.isNull(), F.lit("missing_coupon"))
                .when(bad_if_given, F.lit("invalid_mobile"))
                .when(amount.isNull(), F.lit("missing_amount")))
         .when(kind == "otp_send",
               F.when(coupon.isNull(), F.lit("missing_coupon"))
                .when(bad_if_given, F.lit("invalid_mobile")))
         .when(kind == "otp_verify",
               F.when(coupon.isNull(), F.lit("missing_coupon"))
                .when(otp.isNull(), F.lit("missing_otp"))
                .when(ref.isNull(), F.lit("missing_reference")))
         .when(kind == "coupon_redeem",
               F.when(coupon.isNull(), F.lit("missing_coupon"))
                .when(mobile.isNull(), F.lit("missing_mobile"))
                .when(amount.isNull(), F.lit("missing_amount")))
         .otherwise(F.lit("unknown_kind")))
    return r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


@job
def request_screening(src: Source, state_dir: str | None = None, run_id: int = 1) -> DataFrame:
    """Every request normalised, with the first rule it breaks (null when accepted).

    Rejected requests are written with their reason to the request
    quarantine table of ``state_dir`` (run-keyed, so a rerun replaces them).
    """
    rows = screen(src.portal_requests).select(*SCREENED_COLUMNS)
    state_dir = state_dir or fresh_folder(src.spark, "requests")
    write_run(rows.where(~F.col("accepted")).select("request_id", "requested_at", "kind",
                                                     "reason"),
              state_dir, "requests_quarantine", run_id)
    return rows


def first_submissions(df: DataFrame) -> DataFrame:
    """One row per request id: the earliest submission, with the submission count."""
    rest = [c for c in df.columns if c not in ("request_id",)]
    pick = F.min_by(F.struct(*rest), F.struct(*rest))
    return (df.groupBy("request_id")
              .agg(pick.alias("r"), F.count(F.lit(1)).alias("submissions"))
              .select("request_id", "r.*", "submissions"))


@job
def request_resubmission_dedup(src: Source) -> DataFrame:
    """Requests submitted more than once collapsed to their first submission."""
    return first_submissions(src.portal_requests)


@job
def requests_by_kind_day(src: Source) -> DataFrame:
    """Daily request volume per kind with accepted, rejected and distinct ids."""
    s = screen(src.portal_requests)
    return (s.groupBy(F.to_date(F.to_utc_timestamp("requested_at", F.current_timezone()))
                      .alias("day"), "kind")
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("accepted"),
                  F.count_if(~F.col("accepted")).alias("rejected"),
                  F.count_distinct("request_id").alias("distinct_ids")))


@job
def top_requesting_mobiles(src: Source, top: int = 10) -> DataFrame:
    """The mobiles sending the most requests, a check for shared counters and abuse.

    Aggregated per mobile first; the top-k then runs over one row per mobile
    (``TakeOrderedAndProject``), never over all requests.
    """
    s = normalise_requests(src.portal_requests).where(is_ten_digit_mobile("mobile"))
    counts = s.groupBy("mobile").agg(F.count(F.lit(1)).alias("requests"),
                                     F.count_distinct("kind").alias("kinds"))
    best = counts.orderBy(F.col("requests").desc(), F.col("mobile").asc()).limit(top)
    w = Window.orderBy(F.col("requests").desc(), F.col("mobile").asc())
    return best.select(F.row_number().over(w).alias("rank"), "mobile", "requests", "kinds")


# ---------------------------------------------------------------- enrichment

def latest_per_mobile(rows: DataFrame, key: str, *values: str) -> DataFrame:
    """Per trimmed mobile, its last updated row; ties go to the greatest key."""
    return (rows.groupBy(blank_to_null("mobile").alias("mobile"))
                .agg(F.max_by(F.struct(*values), F.struct("updated_at", key)).alias("v"))
                .select("mobile", "v.*"))


def enrich_with_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lookup requests with name ('-' when missing), points and spend (0 when missing)."""
    s = screen(requests).where(F.col("kind") == "customer_lookup")
    p = latest_per_mobile(profiles, "profile_id", "full_name", "current_points", "total_spent")
    p = p.select(F.col("mobile").alias("p_mobile"), blank_to_null("full_name").alias("name"),
                 "current_points", "total_spent")
    j = s.join(p, s["mobile"] == p["p_mobile"], "left")
    return j.select("request_id", "requested_at", "mobile", "accepted", "reason",
                    F.col("p_mobile").isNotNull().alias("found"),
                    F.coalesce("name", F.lit("-")).alias("name"),
                    F.coalesce("current_points", F.lit(0)).cast("decimal(19,4)")
                     .alias("current_points"),
                    F.coalesce("total_spent", F.lit(0)).cast("decimal(29,4)")
                     .alias("total_spent"))


def enrich_with_balances(requests: DataFrame, balances: DataFrame) -> DataFrame:
    """Loyalty requests with the redeemable points balance of their mobile (0 when missing)."""
    s = screen(requests).where(F.col("kind").isin(*LOYALTY_KINDS))
    b = latest_per_mobile(balances, "balance_id", "redeemable_points")
    b = b.withColumnRenamed("mobile", "b_mobile")
    j = s.join(b, s["mobile"] == b["b_mobile"], "left")
    return j.select("request_id", "requested_at", "kind", "mobile", "accepted", "reason",
                    F.col("b_mobile").isNotNull().alias("found"),
                    F.coalesce("redeemable_points", F.lit(0)).cast("decimal(19,4)")
                     .alias("redeemable_points"))


@job
def profile_enrichment(src: Source) -> DataFrame:
    """Customer lookup requests enriched with the profile of their mobile."""
    return enrich_with_profiles(src.portal_requests, src.customer_profiles)


@job
def balance_enrichment(src: Source) -> DataFrame:
    """Loyalty requests enriched with the redeemable points of their mobile."""
    return enrich_with_balances(src.portal_requests, src.loyalty_balances)
