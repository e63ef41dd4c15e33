"""Continuous request screening with resubmission dedup bounded by a watermark.

A submission is dropped when the same request id was submitted at most ten
minutes before it. Two interchangeable ways keep the per-id state:

- ``batch_table`` (default, all in the JVM): each micro-batch finds every
  submission's predecessor, the previous row of the same id in the batch
  (a window in time order) or else the last time kept in a small state
  table, and writes the state pruned to the last ten minutes of event time
  as a new batch-keyed partition. A replayed batch rewrites its own output
  and state partitions.
- ``state_store``: ``applyInPandasWithState`` with an event-time timeout;
  exact too, but it runs Python once per request id and batch.

Either way the state holds only ids seen within the window of the newest
event time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillsync.job import job
from tillsync.operators.requests import SCREENED_COLUMNS, screen
from tillsync.session import fresh_folder
from tillsync.sources.tables import SCHEMAS, Source
from tillsync.streaming.sources import read_table_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUP_WINDOW = pd.Timedelta(minutes=10)
DEDUP_DELAY = "10 minutes"
STATE_SCHEMA = "last_seen timestamp"


def _as_utc_naive(value) -> pd.Timestamp:
    t = pd.Timestamp(value)
    return t.tz_convert(None) if t.tzinfo is not None else t


def _dedup_group(key, batches: Iterator[pd.DataFrame], state: GroupState):
    if state.hasTimedOut:
        state.remove()
        return
    frames = [f for f in batches if len(f)]
    if not frames:
        return
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    last = _as_utc_naive(state.get[0]) if state.exists else None
    if len(pdf) == 1:
        t = _as_utc_naive(pdf["requested_at"].iloc[0])
        kept = pdf if last is None or t - last > DEDUP_WINDOW else pdf.iloc[0:0]
        last = t
    else:
        pdf = pdf.sort_values("requested_at", kind="stable")
        keep = []
        for value in pdf["requested_at"]:
            t = _as_utc_naive(value)
            keep.append(last is None or t - last > DEDUP_WINDOW)
            last = t
        kept = pdf[keep]
    state.update((last.to_pydatetime(),))
    state.setTimeoutTimestamp(int((last + DEDUP_WINDOW).timestamp() * 1000))
    if len(kept):
        yield kept


def deduplicated_requests(stream: DataFrame) -> DataFrame:
    """Requests without resubmissions that follow within the window."""
    return (stream.withWatermark("requested_at", DEDUP_DELAY)
                  .groupBy("request_id")
                  .applyInPandasWithState(_dedup_group, SCHEMAS["portal_requests"],
                                          STATE_SCHEMA, "append",
                                          GroupStateTimeout.EventTimeTimeout))


WINDOW_SECONDS = int(DEDUP_WINDOW.total_seconds())
DEDUP_STATE_SCHEMA = T.StructType([T.StructField("request_id", T.StringType()),
                                   T.StructField("last_seen", T.TimestampType()),
                                   T.StructField("batch_id", T.LongType())])


def _batch_dedup(output_dir: str, state_dir: str):
    """foreachBatch handler of the ``batch_table`` method."""
    others = [c for c in SCHEMAS["portal_requests"].fieldNames() if c != "request_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            previous = (spark.read.schema(DEDUP_STATE_SCHEMA).parquet(state_dir)
                        .where(F.col("batch_id") == batch_id - 1)
                        .select("request_id", "last_seen"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            previous = spark.createDataFrame([], DEDUP_STATE_SCHEMA).drop("batch_id")
        w = Window.partitionBy("request_id").orderBy(*others)
        rows = (batch.withColumn("prev_ts", F.lag("requested_at").over(w))
                     .join(previous, "request_id", "left"))
        prior = F.coalesce("prev_ts", "last_seen")
        gap = F.unix_micros("requested_at") - F.unix_micros(prior)
        # A submission older than the last one seen came late and repeats nothing.
        kept = rows.where(prior.isNull() | (gap < 0) | (gap > F.lit(WINDOW_SECONDS * 1_000_000)))
        (screen(kept.select(*SCHEMAS["portal_requests"].fieldNames()))
            .select(*SCREENED_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(output_dir))
        seen = (batch.groupBy("request_id").agg(F.max("requested_at").alias("last_seen"))
                     .unionByName(previous)
                     .groupBy("request_id").agg(F.max("last_seen").alias("last_seen")))
        newest = seen.agg(F.max("last_seen")).first()[0]
        if newest is not None:
            seen = seen.where(F.col("last_seen") >= F.lit(newest) - F.expr(
                f"INTERVAL {WINDOW_SECONDS} SECONDS"))
        (seen.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(state_dir))

    return handle


def start_request_screening(src: Source, output_dir: str, checkpoint_dir: str,
                            trigger: dict | None = None, dedup: str = "batch_table",
                            state_dir: str | None = None,
                            max_files_per_trigger: int | None = None):
    """Start the screening stream; returns the running ``StreamingQuery``."""
    stream = read_table_stream(src.spark, src.base_dir, "portal_requests",
                               max_files_per_trigger)
    if dedup == "state_store":
        screened = screen(deduplicated_requests(stream)).select(*SCREENED_COLUMNS)
        writer = (screened.writeStream.format("parquet").outputMode("append")
                  .option("path", output_dir))
    else:
        state_dir = state_dir or f"{checkpoint_dir.rstrip('/')}-dedup-state"
        writer = stream.writeStream.foreachBatch(_batch_dedup(output_dir, state_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


@job
def request_screening_stream(src: Source, output_dir: str | None = None,
                             checkpoint_dir: str | None = None,
                             dedup: str = "batch_table") -> DataFrame:
    """Screen all requests available now as a stream and return the screened rows.

    The checkpoint makes a restart resume where it stopped; outputs are
    committed once per batch (batch-keyed partitions or the file sink's
    log), so requests are neither repeated nor lost.
    """
    base = fresh_folder(src.spark, "request_stream")
    output_dir = output_dir or f"{base}/out"
    checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    q = start_request_screening(src, output_dir, checkpoint_dir, {"availableNow": True}, dedup)
    q.awaitTermination()
    return src.spark.read.parquet(output_dir).select(*SCREENED_COLUMNS)
