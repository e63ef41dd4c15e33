"""The voucher sync as a continuous stream over newly landed headers.

The stream's own progress (its checkpoint) replaces the number cursor, so
late and backdated receipts are still delivered. The latest header of every
receipt number is kept as keyed state, and only numbers whose latest header has
changed reach a micro-batch. Each micro-batch:

1. takes these receipts and those that the batch before left waiting: failed
   deliveries, up to three attempts each, and incomplete receipts, whose lines
   or tenders may land a little after their header;
2. validates and assembles their documents against the other tables as they
   stand, with lines and tenders narrowed to them before any aggregation;
3. writes the outbox, posts it, and writes the attempt and result rows;
4. stores the receipts still waiting, for the next batch.

No batch reads headers or posts of earlier ones. A batch that is replayed after
a stop reads its finished steps back and keeps the answers it has received.
A receipt saved again under a newer header is emitted again; readers take
its last emission (:func:`latest_emissions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsync.functions.columns import strip_edges
from tillsync.job import job
from tillsync.operators.documents import document_rows, payloads_for
from tillsync.operators.state import MAX_ATTEMPTS
from tillsync.operators.validate import (DEFAULT_CUTOFF, DEFAULT_PREFIXES, validated,
                                         with_open_lines)
from tillsync.session import fresh_folder
from tillsync.sinks.delivery import Journal, deliver
from tillsync.sinks.state_tables import Run, read_state
from tillsync.sources.tables import SCHEMAS, Source
from tillsync.streaming.sources import read_table_stream

RESULT_COLUMNS = ("receipt_no", "series", "seq", "status", "total_item", "total_tax",
                  "loyalty_redemptions")
HEADER_COLUMNS = SCHEMAS["voucher_headers"].fieldNames()


def latest_headers(headers: DataFrame) -> DataFrame:
    """Per receipt number its latest header, and whether that header is new.

    On a stream this is an aggregate whose state outlives batches and restarts.
    All rows of a batch arrive at the batch's time, so the latest header is new
    if it has arrived when the number was last seen. Of repeated rows the first
    one counts.
    """
    rows = headers.select(strip_edges("voucherno").alias("receipt_no"), *HEADER_COLUMNS,
                          F.current_timestamp().alias("arrived"))
    order = F.struct(F.col("dateinsert").isNotNull(),
                     F.coalesce(F.col("dateinsert"), F.lit(0).cast("timestamp")),
                     F.col("qbguid"), -F.unix_micros("arrived"))
    latest = (rows.where(F.col("receipt_no").isNotNull() & (F.col("receipt_no") != ""))
              .groupBy("receipt_no")
              .agg(F.max_by(F.struct(*HEADER_COLUMNS, "arrived"), order).alias("h"),
                   F.max("arrived").alias("seen")))
    return latest.select("receipt_no", *[f"h.{c}" for c in HEADER_COLUMNS],
                         (F.col("h.arrived") == F.col("seen")).alias("is_new"))


def _batch_handler(src: Source, state_dir: str, transport, prefixes, cutoff, max_attempts):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(spark, state_dir, batch_id, "stream")
        waiting = read_state(spark, state_dir, "waiting", f"run_id={batch_id - 1}").drop("run_id")

        def chosen() -> DataFrame:
            new = batch.where("is_new").drop("is_new").withColumns(
                {"attempt": F.lit(0), "looks": F.lit(0)})
            return new.unionByName(waiting.join(new.select("receipt_no"), "receipt_no",
                                                "left_anti"))

        headers = run.step("headers", chosen)
        hsrc = src.with_tables(voucher_headers=headers.select(*HEADER_COLUMNS))
        bsrc = with_open_lines(hsrc, prefixes, cutoff)
        ok = F.col("status") == "accepted"

        def validation() -> DataFrame:
            v = validated(bsrc, prefixes, cutoff)
            # No number cursor here, so an unparsable sequence is no reason to hold a receipt.
            docs = payloads_for(document_rows(bsrc, v.where("accepted")))
            v = v.select("receipt_no", "receipt_id", "series", "seq", "receipt_ts",
                         F.coalesce("reject_reason", F.lit("accepted")).alias("status"))
            return v.join(docs.select("receipt_id", "total_item", "total_tax",
                                      "loyalty_redemptions", "payload"), "receipt_id", "left")

        extract = run.step("extract", validation)
        outbox = run.step("outbox", lambda: extract.where(ok).join(
            headers.select("receipt_no", (F.col("attempt") + 1).alias("attempt")), "receipt_no"),
            "stream")
        sent = run.step("attempts", lambda: deliver(
            outbox, transport, batch_id, "stream", journal=Journal(state_dir, batch_id, "stream")),
            "stream")

        def left() -> DataFrame:
            failed = sent.where((F.col("outcome") == "failed") & (F.col("attempt") < max_attempts))
            again = failed.select("receipt_no", "attempt", F.lit(0).alias("looks")).unionByName(
                extract.where(F.col("status") == "incomplete").join(
                    headers.select("receipt_no", "attempt", (F.col("looks") + 1).alias("looks")),
                    "receipt_no").where(F.col("looks") < max_attempts)
                .select("receipt_no", "attempt", "looks"))
            return headers.drop("attempt", "looks").join(again, "receipt_no")

        run.step("waiting", left)
        run.step("results", lambda: extract)
        figures = extract.agg(F.count(F.lit(1)), F.count_if(ok)).first()
        run.finish(figures[0], figures[1], figures[0] - figures[1])

    return handle


def start_voucher_sync_stream(src: Source, state_dir: str, checkpoint_dir: str,
                              transport=None, trigger: dict | None = None,
                              prefixes=DEFAULT_PREFIXES, cutoff=DEFAULT_CUTOFF,
                              max_files_per_trigger: int | None = None,
                              max_attempts: int = MAX_ATTEMPTS):
    """Start the stream; by default a micro-batch every five minutes.

    Failed deliveries are sent again with the next batch. The state holds one
    header a receipt number; keep it in RocksDB (as ``build_session`` does), which
    spills to disk. A clock that adds no
    rows makes one due at every trigger, also when no headers arrive.
    """
    headers = read_table_stream(src.spark, src.base_dir, "voucher_headers",
                                max_files_per_trigger)
    clock = src.spark.readStream.format("rate").load().where(F.lit(False))
    stream = headers.unionByName(clock.select(*[
        F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["voucher_headers"].fields]))
    writer = (latest_headers(stream).writeStream.outputMode("update")
              .foreachBatch(_batch_handler(src, state_dir, transport, prefixes, cutoff,
                                           max_attempts))
              .option("checkpointLocation", checkpoint_dir))
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def latest_emissions(results: DataFrame) -> DataFrame:
    """Per receipt number, its last emitted row; only accepted receipts have documents."""
    w = Window.partitionBy("receipt_no").orderBy(F.col("run_id").desc())
    last = results.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return last.where(F.col("status") == "accepted").select(*RESULT_COLUMNS)


@job
def voucher_sync_stream(src: Source, state_dir: str | None = None, transport=None) -> DataFrame:
    """Run the sync stream over everything landed now and return the last emissions."""
    spark = src.spark
    state_dir = state_dir or fresh_folder(spark, "voucher_stream")
    q = start_voucher_sync_stream(src, state_dir, f"{state_dir}/checkpoint", transport,
                                  {"availableNow": True})
    q.awaitTermination()
    return latest_emissions(read_state(spark, state_dir, "results"))
