"""Streaming dedup of landed voucher headers.

The source sometimes returns a header row twice. Repeats are dropped with
``dropDuplicatesWithinWatermark`` keyed by header id. The watermark is on
arrival time (the micro-batch's ingestion time), not on the receipt's insert
time: backdated receipts arrive days late and a watermark on their own time
would discard them as late data. Dedup state is kept for one day of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.job import job
from tillsync.session import fresh_folder
from tillsync.sources.tables import SCHEMAS, Source
from tillsync.streaming.sources import read_table_stream

DEDUP_DELAY = "1 day"


def deduplicated_headers(stream: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    cols = SCHEMAS["voucher_headers"].fieldNames()
    return (stream.withColumn("arrived_at", F.current_timestamp())
                  .withWatermark("arrived_at", delay)
                  .dropDuplicatesWithinWatermark(["qbguid"])
                  .select(*cols))


@job
def voucher_header_stream_dedup(src: Source, output_dir: str | None = None,
                                checkpoint_dir: str | None = None) -> DataFrame:
    """Stream all landed headers once, dropping repeated header rows."""
    base = fresh_folder(src.spark, "header_stream")
    output_dir = output_dir or f"{base}/out"
    checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    stream = read_table_stream(src.spark, src.base_dir, "voucher_headers")
    q = (deduplicated_headers(stream).writeStream.format("parquet").outputMode("append")
         .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return src.spark.read.schema(SCHEMAS["voucher_headers"]).parquet(output_dir)
