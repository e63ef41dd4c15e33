"""Manual backfill of given receipt numbers and standalone delivery of the outbox."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import strip_edges
from tillsync.job import job
from tillsync.operators.documents import document_rows, outbox_frame, payloads_for
from tillsync.operators.extract import DEFAULT_KEYS, delivered_numbers, key_frame
from tillsync.operators.headers import representative_headers
from tillsync.operators.subset import receipt_subset, with_numbers
from tillsync.operators.validate import validated
from tillsync.plans.sync import open_run
from tillsync.session import fresh_folder
from tillsync.sinks.delivery import Journal, deliver
from tillsync.sources.tables import SCHEMAS, Source


@job
def receipt_backfill(src: Source, keys: Iterable[str] | None = DEFAULT_KEYS,
                     state_dir: str | None = None, transport=None) -> DataFrame:
    """Sync given receipt numbers regardless of the cursor and report the real outcome.

    Status per key, first that applies: 'already_delivered', 'not_found', the
    receipt's validation reason, else 'sent' (its document is delivered and
    the attempt logged). The stored cursor is left alone.
    """
    state_dir = state_dir or fresh_folder(src.spark, "backfill")
    run = open_run(src, state_dir, "backfill", resume=False)
    # The keys come as an argument, so every task can hold them. The wanted receipts' headers are
    # stored: Spark then knows how few they are and shuffles no other lines or tenders.
    k = F.broadcast(key_frame(src, keys))
    numbers = k.select(F.col("key").alias("receipt_no"))
    headers = run.step("headers", lambda: with_numbers(src, numbers).voucher_headers.select(
        "*", strip_edges("voucherno").alias("receipt_no"), F.lit(None).alias("attempt"),
        F.lit(None).alias("looks")), "backfill")
    delivered = src.delivered_receipts
    wanted = src.with_tables(
        voucher_headers=headers.select(*SCHEMAS["voucher_headers"].fieldNames()),
        delivered_receipts=delivered.join(
            k, strip_edges(delivered["receipt_no"]) == k["key"], "left_semi"))
    wanted = receipt_subset(wanted, representative_headers(wanted))
    v = validated(wanted)
    held = delivered_numbers(wanted).select(F.col("receipt_no").alias("held"))

    def checked() -> DataFrame:
        j = (k.join(held, k["key"] == held["held"], "left")
              .join(v, k["key"] == v["receipt_no"], "left"))
        status = (F.when(F.col("held").isNotNull(), F.lit("already_delivered"))
                   .when(F.col("receipt_id").isNull(), F.lit("not_found"))
                   .otherwise(F.coalesce("reject_reason", F.lit("sent"))))
        docs = payloads_for(document_rows(wanted, v.where("accepted")))
        rows = j.select(F.col("key").alias("receipt_no"), "receipt_id", "series", "seq",
                        status.alias("status"), "receipt_ts")
        return rows.join(docs.drop("receipt_no", "receipt_ts"), "receipt_id", "left")

    extract = run.step("extract", checked, "backfill")
    sent = F.col("status") == "sent"
    outbox = run.step("outbox", lambda: extract.where(sent).withColumn("attempt", F.lit(1)),
                      "backfill")
    run.step("attempts", lambda: deliver(outbox, transport, run.run_id, "backfill", journal=Journal(
        state_dir, run.run_id, "backfill")), "backfill")
    run.finish()
    return extract.select(F.col("receipt_no").alias("key"), "status", "receipt_id",
                          F.when(sent, F.col("total_tax")).alias("total_tax"))


@job
def delivery_outcomes(src: Source, state_dir: str | None = None, transport=None,
                      max_concurrency: int | None = None) -> DataFrame:
    """Post every outbox document once and return one outcome row per receipt.

    Outcomes are 'delivered' (with the service's record id), 'already_exists'
    (final, neither success nor failure) or 'failed' with an error class of
    'api', 'network' or 'request'.
    """
    spark = src.spark
    state_dir = state_dir or fresh_folder(spark, "delivery")
    run = open_run(src, state_dir, "delivery", resume=False)
    outbox = run.step("outbox", lambda: outbox_frame(src).withColumn("attempt", F.lit(1)), "new")
    stored = run.step("attempts", lambda: deliver(outbox, transport, run.run_id, "new", max_concurrency,
                                                  Journal(state_dir, run.run_id, "new")), "new")
    run.finish()
    return stored.drop("phase")
