"""Ordered receipt validation and the anti-join with delivered receipts.

Each receipt gets the first rule it breaks, in a fixed order: store prefix,
date cutoff, already delivered, completeness. Accepted and rejected receipts
partition the receipt model; rejected ones are kept with their reason
(a quarantine), never dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import (blank_to_null, store_of, strip_edges,
                                        timestamp_literal, utc_date)
from tillsync.job import job
from tillsync.operators.extract import delivered_numbers
from tillsync.operators.headers import receipts_with_parts, representative_headers
from tillsync.operators.payments import payment_groups
from tillsync.operators.subset import receipt_subset
from tillsync.session import fresh_folder
from tillsync.sinks.state_tables import write_run
from tillsync.sources.tables import Source

# Store prefixes accepted for delivery (case-sensitive).
DEFAULT_PREFIXES = ("FYR/S/", "RRG/S/", "DJV/S/", "PCK/S/", "AUZ/S/")

# Receipts dated before this instant are not delivered.
DEFAULT_CUTOFF = "2026-01-01T00:00:00Z"


def party_info(src: Source) -> DataFrame:
    """Per ledger party: name, smallest usable mobile and whether it has an address.

    Addresses are reduced to one row per party before the join, so the
    party frame has exactly one row per ledger id.
    """
    def build():
        addr = (src.mailing_addresses
                .groupBy(F.col("linkguid").alias("party_id"))
                .agg(F.min(blank_to_null("mobileno")).alias("mobile_number"),
                     F.count(F.lit(1)).alias("addresses")))
        return (src.ledgers.select(F.col("qbguid").alias("party_id"),
                                   F.col("ledgername").alias("name"))
                .join(addr, "party_id", "left")
                .select("party_id", "name", "mobile_number",
                        F.col("addresses").isNotNull().alias("has_address")))
    return src.derived("party_info", build)


def receipt_facts(src: Source) -> DataFrame:
    """The receipt model with everything validation and documents need, in one frame.

    Representative headers (already partitioned by receipt number) meet the
    delivered numbers first, then the party (one row per party), then the
    payment groups keyed by header id. The receipt model is computed once
    and every later step derives from this frame.
    """
    def build():
        r = receipts_with_parts(src)
        held = delivered_numbers(src).select(F.col("receipt_no").alias("__held"))
        r = (r.join(held, r["receipt_no"] == held["__held"], "left")
              .withColumn("delivered", F.col("__held").isNotNull()).drop("__held"))
        party = party_info(src).withColumnRenamed("party_id", "__party")
        r = (r.join(party, r["party_id"] == party["__party"], "left")
              .withColumn("party_known", F.col("__party").isNotNull())
              .withColumn("has_address", F.coalesce("has_address", F.lit(False)))
              .drop("__party"))
        pay = payment_groups(src)
        r = (r.join(pay, "receipt_id", "left")
              .withColumn("has_tender", F.col("tender_count").isNotNull()))
        return r
    return src.derived("receipt_facts", build)


def has_prefix(prefixes: Sequence[str]) -> Column:
    return reduce(or_, [F.col("receipt_no").startswith(p) for p in prefixes], F.lit(False))


def passes_number_and_date(prefixes: Sequence[str], cutoff) -> Column:
    """Whether a receipt passes the rules that its own header decides."""
    recent = F.col("receipt_ts") >= timestamp_literal(cutoff)
    return has_prefix(prefixes) & F.coalesce(recent, F.lit(False))


def with_open_lines(src: Source, prefixes: Sequence[str] = DEFAULT_PREFIXES,
                    cutoff=DEFAULT_CUTOFF) -> Source:
    """``src`` with the lines and tenders of only those receipts that may still be accepted.

    All headers stay, so every receipt can be validated: one that its number or
    date rules out gets that reason whatever its tenders are.
    """
    still_open = representative_headers(src).where(passes_number_and_date(prefixes, cutoff))
    return receipt_subset(src, still_open).with_tables(voucher_headers=src.voucher_headers)


def validated(src: Source, prefixes: Sequence[str] = DEFAULT_PREFIXES,
              cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Receipt facts with ``accepted`` and ``reject_reason`` (first failed rule)."""
    def build():
        r = receipt_facts(src)
        cut = timestamp_literal(cutoff)
        reason = (F.when(~has_prefix(prefixes), F.lit("bad_prefix"))
                   .when(F.col("receipt_ts").isNull() | (F.col("receipt_ts") < cut),
                         F.lit("before_cutoff"))
                   .when(F.col("delivered"), F.lit("already_delivered"))
                   .when(~(F.col("party_known") & F.col("has_address") & F.col("has_tender")),
                         F.lit("incomplete")))
        return (r.withColumn("reject_reason", reason)
                 .withColumn("accepted", F.col("reject_reason").isNull()))
    key = f"validated:{tuple(prefixes)}:{cutoff}"
    return src.derived(key, build)


def acceptable(src: Source, prefixes: Sequence[str] = DEFAULT_PREFIXES,
               cutoff=DEFAULT_CUTOFF) -> Source:
    """``src`` without the receipts that their number or date alone rules out.

    Prefix, cutoff and delivered numbers are tested on raw header rows, and
    lines and tenders are narrowed to the headers left, so that aggregations
    touch open receipts only. A header older than the cutoff can't represent
    an accepted receipt, because the latest header of a number represents it.
    """
    def build():
        h = src.voucher_headers
        number = strip_edges("voucherno")
        known = reduce(or_, [number.startswith(p) for p in prefixes], F.lit(False))
        held = delivered_numbers(src)
        h = (h.where((F.col("dateinsert") >= timestamp_literal(cutoff)) & known)
              .join(held, number == held["receipt_no"], "left_anti"))
        ids = h.select(F.col("qbguid").alias("__id"))
        items, tenders = src.voucher_items, src.tender_details
        return src.with_tables(
            voucher_headers=h,
            voucher_items=items.join(ids, items["vchhdrguid"] == ids["__id"], "left_semi"),
            tender_details=tenders.join(ids, tenders["vchhdrguid"] == ids["__id"], "left_semi"),
            # None of the receipts left is delivered.
            delivered_receipts=src.delivered_receipts.where(F.lit(False)))
    return src.derived(f"acceptable:{tuple(prefixes)}:{cutoff}", build)


def accepted_receipts(src: Source, prefixes: Sequence[str] = DEFAULT_PREFIXES,
                      cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Accepted receipts of the receipt model (all its columns)."""
    return validated(src, prefixes, cutoff).where(F.col("accepted"))


def validation_rows(src: Source, prefixes: Sequence[str] = DEFAULT_PREFIXES,
                    cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return validated(src, prefixes, cutoff).select(
        "receipt_no", "receipt_id", "receipt_ts", "accepted", "reject_reason", "series", "seq")


@job
def receipt_validation(src: Source, prefixes: Sequence[str] = DEFAULT_PREFIXES,
                       cutoff=DEFAULT_CUTOFF, state_dir: str | None = None,
                       run_id: int = 1) -> DataFrame:
    """One row per receipt: accepted, or the first rule it breaks.

    Rejected receipts are written with their reason to the quarantine table
    of ``state_dir`` (run-keyed, so a rerun replaces its own rows).
    """
    rows = validation_rows(src, prefixes, cutoff)
    state_dir = state_dir or fresh_folder(src.spark, "validation")
    write_run(rows.where(~F.col("accepted"))
                  .select("receipt_no", "receipt_id", "series", "seq",
                          F.col("reject_reason").alias("reason")),
              state_dir, "quarantine", run_id)
    return rows.drop("series", "seq")


@job
def undelivered_receipts(src: Source) -> DataFrame:
    """Receipts whose trimmed number the receiving service does not hold."""
    return (representative_headers(src)
            .join(delivered_numbers(src), "receipt_no", "left_anti")
            .select("receipt_no", "receipt_id", "receipt_ts"))


@job
def incomplete_receipts(src: Source) -> DataFrame:
    """Receipts the inner-joined source extract would drop, and what they lack."""
    r = receipt_facts(src)
    missing_party = F.col("party_id").isNull() | ~F.col("party_known")
    return (r.select("receipt_no", "receipt_id",
                     missing_party.alias("missing_party"),
                     (~missing_party & ~F.col("has_address")).alias("missing_address"),
                     (~F.col("has_tender")).alias("missing_tender"))
             .where(F.col("missing_party") | F.col("missing_address") | F.col("missing_tender")))


@job
def receipt_rejections_by_store_day(src: Source) -> DataFrame:
    """Rejected receipts per series, UTC day and reason, with their header totals."""
    v = validated(src).where(~F.col("accepted"))
    return (v.groupBy("series", utc_date("receipt_ts").alias("day"), "reject_reason")
             .agg(F.count(F.lit(1)).alias("receipts"),
                  F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(29,4)")
                   .alias("amount")))


@job
def undelivered_backlog_by_store(src: Source) -> DataFrame:
    """Per store: accepted receipts still waiting for delivery, their value and age span."""
    acc = accepted_receipts(acceptable(src))
    return (acc.groupBy(store_of("receipt_no").alias("store"))
               .agg(F.count(F.lit(1)).alias("receipts"),
                    F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(29,4)")
                     .alias("total_amount"),
                    F.min("receipt_ts").alias("oldest_receipt_ts"),
                    F.max("receipt_ts").alias("newest_receipt_ts")))
