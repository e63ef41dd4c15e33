"""Sync state derived from the append-only delivery attempt log and the destination.

Nothing is updated in place: the retry queue, dead letters, run outcomes,
statistics and cursors are all views over the attempt log (one row per
delivery attempt) and over what the receiving service holds. A replayed
write that stored a row twice changes none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import strip_edges, with_number_parts
from tillsync.job import job
from tillsync.operators.extract import destination_high_water, voucher_after_cursor
from tillsync.session import fresh_folder
from tillsync.sinks.state_tables import STATE_SCHEMAS, read_state, write_run
from tillsync.sources.tables import Source

# Attempts per receipt before it becomes a dead letter.
MAX_ATTEMPTS = 3

ATTEMPT_COLUMNS = ("run_id", "receipt_no", "receipt_ts", "attempt", "attempted_at", "outcome",
                   "error_class", "error", "record_id")


def attempt_log(src: Source) -> DataFrame:
    return src.delivery_attempts


def distinct_attempts(src: Source) -> DataFrame:
    """The attempt log without exact repeats (nulls compare equal)."""
    return attempt_log(src).select(*ATTEMPT_COLUMNS).distinct()


@job
def attempt_log_dedup(src: Source, target_dir: str | None = None) -> DataFrame:
    """Rewrite the attempt log without rows that a replayed write stored twice.

    The compacted log is written to ``target_dir``, replacing an earlier
    compaction there, and returned from it. The input log is never modified.

    Its files hold consecutive runs, so a reader of one run skips the others by
    the files' statistics. A folder a run would mean a file for every few rows.
    """
    target_dir = target_dir or fresh_folder(src.spark, "attempt_log")
    path = f"{target_dir.rstrip('/')}/attempt_log"
    (distinct_attempts(src).repartitionByRange("run_id", "receipt_no")
        .sortWithinPartitions("run_id", "receipt_no").write.mode("overwrite").parquet(path))
    stored = src.spark.read.schema(STATE_SCHEMAS["attempt_log"]).parquet(path)
    return stored.select(*ATTEMPT_COLUMNS)


def latest_attempts(src: Source, log: DataFrame | None = None) -> DataFrame:
    """Per receipt number, its latest attempt row by (attempted_at, attempt, run_id).

    ``max_by`` over the ordering plus the remaining columns picks one row per
    receipt in a single aggregation; exact repeats are interchangeable.
    """
    log = attempt_log(src) if log is None else log
    order = F.struct("attempted_at", "attempt", "run_id", "outcome", "error_class", "error",
                     "record_id", "receipt_ts")
    row = F.struct(*[c for c in ATTEMPT_COLUMNS if c != "receipt_no"])
    return (log.groupBy("receipt_no").agg(F.max_by(row, order).alias("l"))
               .select("receipt_no", "l.*"))


def retry_frame(src: Source, log: DataFrame | None = None,
                max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    latest = latest_attempts(src, log)
    return (latest.where((F.col("outcome") == "failed") & (F.col("attempt") < max_attempts))
                  .select("receipt_no", "receipt_ts",
                          (F.col("attempt") + 1).alias("next_attempt"),
                          F.col("error_class").alias("last_error_class"),
                          F.col("error").alias("last_error"),
                          F.col("attempted_at").alias("last_attempted_at")))


@job
def retry_queue(src: Source, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Receipts due another attempt: latest attempt failed, fewer than the limit made."""
    return retry_frame(src, None, max_attempts)


@job
def dead_letters(src: Source, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Receipts that exhausted their attempts; they are skipped from now on."""
    latest = latest_attempts(src).where((F.col("outcome") == "failed")
                                        & (F.col("attempt") >= max_attempts))
    failures = (attempt_log(src).where(F.col("outcome") == "failed")
                .select(*ATTEMPT_COLUMNS).distinct()
                .groupBy("receipt_no").agg(F.count(F.lit(1)).alias("failures")))
    return (latest.join(failures, "receipt_no", "left")
                  .select("receipt_no", "receipt_ts", F.col("attempt").alias("attempts"),
                          F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                          F.col("error").alias("last_error"),
                          F.col("attempted_at").alias("last_attempted_at")))


@job
def run_outcomes(src: Source) -> DataFrame:
    """Per run: receipts delivered, failed, recovered on retry and already present.

    Receipts are first reduced to one flag row per (run, receipt), so counts
    are of distinct receipts without a distinct-count per column.
    """
    log = attempt_log(src)
    first = F.col("attempt") == 1
    per_receipt = (log.groupBy("run_id", "receipt_no")
                   .agg(F.max((F.col("outcome") == "delivered") & first).alias("s"),
                        F.max((F.col("outcome") == "failed") & first).alias("f"),
                        F.max((F.col("outcome") == "delivered") & ~first).alias("r"),
                        F.max((F.col("outcome") == "failed") & ~first).alias("rf"),
                        F.max(F.col("outcome") == "already_exists").alias("a"),
                        F.min("attempted_at").alias("started_at"),
                        F.max("attempted_at").alias("ended_at")))
    return (per_receipt.groupBy("run_id")
            .agg(F.count_if("s").alias("succeeded"), F.count_if("f").alias("failed"),
                 F.count_if("r").alias("recovered"), F.count_if("rf").alias("retry_failed"),
                 F.count_if("a").alias("already_exists"),
                 F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")))


def _last_synced(log: DataFrame) -> DataFrame:
    ok = log.where(F.col("outcome").isin("delivered", "already_exists"))
    pick = F.max_by(F.struct("receipt_no", "receipt_ts", "run_id"),
                    F.struct(F.col("receipt_ts"), -F.col("run_id"), F.col("receipt_no")))
    return (ok.agg(pick.alias("p"))
              .where(F.col("p").isNotNull())
              .select(F.col("p.receipt_no").alias("last_receipt_no"),
                      F.col("p.receipt_ts").alias("last_receipt_ts"),
                      F.col("p.run_id").alias("run_id")))


@job
def last_synced_receipt(src: Source) -> DataFrame:
    """The latest receipt by receipt time confirmed delivered or already present.

    Ties go to the earliest run (the first processed wins), then the greatest
    number. A single global aggregation; no sort.
    """
    return _last_synced(attempt_log(src))


@job
def sync_statistics(src: Source, max_attempts: int = MAX_ATTEMPTS,
                    state_dir: str | None = None) -> DataFrame:
    """Cumulative statistics in one row.

    With ``state_dir`` they include the posts of the runs, or of the stream's
    batches, that keep their state there.

    The figures come from different grains (runs, receipts, rows); each is
    reduced to a one-row partial frame and the partials are combined by a
    union and a final aggregate rather than by joins.
    """
    if state_dir is not None:
        own = read_state(src.spark, state_dir, "attempts").select(*ATTEMPT_COLUMNS)
        src = src.with_tables(delivery_attempts=attempt_log(src).select(*ATTEMPT_COLUMNS)
                              .unionByName(own))
    log = attempt_log(src)
    runs = run_outcomes(src).agg(
        F.sum("succeeded").alias("total_synced"), F.sum("failed").alias("total_failed"),
        F.sum("recovered").alias("total_recovered"))
    latest = latest_attempts(src, log).where(F.col("outcome") == "failed").agg(
        F.count(F.lit(1)).alias("queue_size"),
        F.count_if(F.col("attempt") >= max_attempts).alias("dead_letters"))
    rows = log.agg(
        F.max_by("error", F.when(F.col("outcome") == "failed",
                                 F.struct("attempted_at", "run_id", "receipt_no")))
         .alias("last_error"),
        F.max("attempted_at").alias("last_run_at"))
    synced = _last_synced(log).select(F.col("last_receipt_no").alias("last_synced_receipt_no"))
    parts = (runs.unionByName(latest, allowMissingColumns=True)
                 .unionByName(rows, allowMissingColumns=True)
                 .unionByName(synced, allowMissingColumns=True))
    return parts.agg(
        F.coalesce(F.max("total_synced"), F.lit(0)).cast("bigint").alias("total_synced"),
        F.coalesce(F.max("total_failed"), F.lit(0)).cast("bigint").alias("total_failed"),
        F.coalesce(F.max("total_recovered"), F.lit(0)).cast("bigint").alias("total_recovered"),
        F.coalesce(F.max("queue_size"), F.lit(0)).cast("bigint").alias("queue_size"),
        F.coalesce(F.max("dead_letters"), F.lit(0)).cast("bigint").alias("dead_letters"),
        F.max("last_error").alias("last_error"),
        F.max("last_run_at").alias("last_run_at"),
        F.max("last_synced_receipt_no").alias("last_synced_receipt_no"))


def stored_progress(src: Source, log: DataFrame | None = None) -> DataFrame:
    """Per series, the greatest integer sequence our attempt log has reached."""
    log = attempt_log(src) if log is None else log
    parts = with_number_parts(log.select(strip_edges("receipt_no").alias("receipt_no")))
    return (parts.where(F.col("series").isNotNull() & F.col("seq").isNotNull())
                 .groupBy("series").agg(F.max("seq").alias("stored_seq")))


def resolve_cursors(destination: DataFrame, stored: DataFrame) -> DataFrame:
    """Per series: the lower of the destination and stored sequences, nulls ignored."""
    d = destination.select(F.col("series").alias("d_series"),
                           F.col("cursor_seq").alias("destination_seq"))
    s = stored.select(F.col("series").alias("s_series"), "stored_seq")
    j = d.join(s, d["d_series"] == s["s_series"], "full_outer")
    origin = (F.when(F.col("destination_seq").isNotNull() & F.col("stored_seq").isNotNull(),
                     F.lit("both"))
               .when(F.col("destination_seq").isNotNull(), F.lit("destination"))
               .otherwise(F.lit("stored")))
    return j.select(F.coalesce("d_series", "s_series").alias("series"), "destination_seq",
                    "stored_seq", F.least("destination_seq", "stored_seq").alias("cursor_seq"),
                    origin.alias("origin"))


@job
def cursor_resolution(src: Source) -> DataFrame:
    """Per series, the read cursor: the lower of destination and stored progress.

    A receipt sent by hand with a high number cannot move the cursor past
    receipts our own log has not reached, so nothing is skipped; rereading is
    safe because delivered receipts are filtered out.
    """
    return resolve_cursors(destination_high_water(src), stored_progress(src))


def advance_cursors(previous: DataFrame, extracted: DataFrame) -> DataFrame:
    """New stored cursor per series: never backward, moved to the highest extracted seq."""
    top = (extracted.where(F.col("seq").isNotNull())
           .groupBy("series")
           .agg(F.min_by(F.struct("seq", "receipt_no"),
                         F.struct(-F.col("seq"), F.col("receipt_no"))).alias("t")))
    p = previous.select("series", F.col("cursor_seq").alias("previous_seq"),
                        F.col("cursor_receipt_no"))
    j = p.join(top, "series", "left")
    new_seq = F.greatest("previous_seq", F.col("t.seq"))
    moved = F.coalesce(F.col("t.seq") > F.col("previous_seq"), F.lit(False))
    return j.select("series", "previous_seq", new_seq.alias("new_seq"),
                    F.when(moved, F.col("t.receipt_no")).otherwise(F.col("cursor_receipt_no"))
                     .alias("new_receipt_no"),
                    moved.alias("moved"))


@job
def cursor_advance(src: Source, state_dir: str | None = None, run_id: int = 1) -> DataFrame:
    """Per series with a cursor: the stored cursor after a run over the new receipts.

    The new cursors are written to the cursor table of ``state_dir`` under
    ``run_id`` (an upsert by series: the latest run's row per series is the
    stored cursor) and returned from there. Call it only after the run's
    outcomes and rejections are written, as the sync run does.
    """
    extracted = voucher_after_cursor(src).where(F.col("status") == "new")
    advanced = advance_cursors(destination_high_water(src), extracted)
    state_dir = state_dir or fresh_folder(src.spark, "cursors")
    stored = write_run(advanced, state_dir, "cursors", run_id)
    return stored.select("series", "previous_seq", "new_seq", "new_receipt_no", "moved")


@job
def delivery_failure_rates_by_day(src: Source) -> DataFrame:
    """Daily delivery health: attempts by outcome and failures by error class.

    Exact repeated log rows count once; the day is the UTC date of the
    attempt. ``failure_rate`` is failed attempts over all attempts.
    """
    log = distinct_attempts(src)
    failed = F.col("outcome") == "failed"
    day = F.to_date(F.to_utc_timestamp("attempted_at", F.current_timezone()))
    return (log.groupBy(day.alias("day"))
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count_if(F.col("outcome") == "delivered").alias("delivered"),
                    F.count_if(failed).alias("failed"),
                    F.count_if(F.col("outcome") == "already_exists").alias("already_exists"),
                    F.count_if(failed & (F.col("error_class") == "api")).alias("api_failures"),
                    F.count_if(failed & (F.col("error_class") == "network"))
                     .alias("network_failures"),
                    F.count_if(failed & (F.col("error_class") == "request"))
                     .alias("request_failures"))
               .withColumn("failure_rate",
                           (F.col("failed") / F.col("attempts")).cast("double")))
