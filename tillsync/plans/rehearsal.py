"""Rehearsals of delivery against recorded answers of the receiving service.

Each job runs the real delivery code on new state, but its posts are answered
from ``service_responses``. Use them to see what an outage, or a change of the
retry rules, does to every receipt before anything is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import series_of
from tillsync.job import job
from tillsync.operators.documents import receipt_totals
from tillsync.operators.headers import representative_headers
from tillsync.operators.subset import receipt_subset, with_numbers
from tillsync.plans import backfill
from tillsync.plans.sync import voucher_sync
from tillsync.session import fresh_folder
from tillsync.sinks.delivery import RecordedAnswers
from tillsync.sinks.state_tables import read_state
from tillsync.sources.tables import Source
from tillsync.streaming.sync_stream import latest_emissions, start_voucher_sync_stream


@job
def recorded_delivery_outcomes(src: Source) -> DataFrame:
    """One outcome row per waiting receipt document, had it been posted once."""
    return backfill.delivery_outcomes(src, transport=RecordedAnswers(src.service_responses))


@job
def voucher_sync_second_run(src: Source) -> DataFrame:
    """What the next scheduled sync posts after one with failures.

    Two runs on one state over unchanged tables. One row per receipt that the
    second one posts, with this post's outcome, the document's totals and the
    stored cursor of the receipt's series afterwards.
    """
    spark, transport = src.spark, RecordedAnswers(src.service_responses)
    state = fresh_folder(spark, "second_run")
    voucher_sync(src, state, transport=transport)
    run_id = voucher_sync(src, state, transport=transport)[2]
    part = f"run_id={run_id}"
    posted = read_state(spark, state, "outbox", part).select("receipt_no", "receipt_id")
    outcomes = read_state(spark, state, "attempts", part).select(
        "receipt_no", "attempt", "outcome", "error_class")
    cursors = read_state(spark, state, "cursors", part).select(
        "series", F.col("new_seq").alias("cursor_seq"))
    chosen = with_numbers(src, posted)
    totals = receipt_totals(receipt_subset(chosen, representative_headers(chosen)))
    return (posted.join(outcomes, "receipt_no")
            .join(totals.select("receipt_no", "total_item", "total_tax"), "receipt_no", "left")
            .withColumn("series", series_of("receipt_no")).join(cursors, "series", "left")
            .select("receipt_no", "attempt", "outcome", "error_class", "total_item", "total_tax",
                    "cursor_seq"))


@job
def voucher_sync_stream_retries(src: Source, max_files_per_trigger: int | None = None) -> DataFrame:
    """The last post of every receipt once the stream has settled all failures.

    The stream is started again from its checkpoint until its last batch left
    nothing to repeat.
    """
    spark, transport = src.spark, RecordedAnswers(src.service_responses)
    state = fresh_folder(spark, "stream_retries")
    waiting = True
    while waiting:
        query = start_voucher_sync_stream(src, state, f"{state}/checkpoint", transport,
                                          {"availableNow": True},
                                          max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()
        if query.lastProgress is not None:  # else no batch was due yet
            batch_id = query.lastProgress["batchId"]
            left = read_state(spark, state, "waiting", f"run_id={batch_id}")
            waiting = not left.isEmpty()
    last = (read_state(spark, state, "attempts").groupBy("receipt_no")
            .agg(F.max_by(F.struct("attempt", "outcome", "error_class", "record_id"), "run_id")
                 .alias("a")))
    receipts = latest_emissions(read_state(spark, state, "results"))
    return receipts.join(last, "receipt_no").select(
        "receipt_no", F.col("a.attempt").alias("attempts"), "a.outcome", "a.error_class",
        "a.record_id", "total_tax")
