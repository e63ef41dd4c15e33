"""Jobs that keep what they produce: quarantines, outbox, compacted log, cursor table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tillsync.operators import documents, requests, state, validate
from tillsync.sinks.state_tables import read_state
from tillsync.sources.tables import Source


def test_rejected_receipts_are_quarantined(spark, sf0001):
    src = Source(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="q-")
    rows = validate.receipt_validation(src, state_dir=folder)
    q = read_state(spark, folder, "quarantine")
    assert q.count() == rows.where(~F.col("accepted")).count() > 0
    assert q.join(rows.where("accepted"), "receipt_no").count() == 0


def test_outbox_rerun_replaces_its_rows(spark, sf0001):
    src = Source(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="o-")
    first = documents.receipt_json_outbox(src, state_dir=folder, run_id=7).count()
    again = documents.receipt_json_outbox(Source(spark, sf0001), state_dir=folder, run_id=7)
    assert again.count() == first
    assert read_state(spark, folder, "outbox").count() == first


def test_attempt_log_compaction_drops_only_exact_repeats(spark, sf0001):
    src = Source(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="log-")
    compact = state.attempt_log_dedup(src, target_dir=folder)
    log = src.delivery_attempts
    assert compact.count() == log.distinct().count()
    assert compact.exceptAll(log.distinct()).count() == 0
    # the input log is untouched
    assert src.delivery_attempts.count() == log.count()


def test_compacted_log_has_few_files_however_many_runs(spark, tmp_path):
    log = spark.range(4000).select(
        F.col("id").alias("run_id"), F.format_string("FYR/S/25/%d", "id").alias("receipt_no"),
        F.timestamp_seconds("id").alias("receipt_ts"), F.lit(1).alias("attempt"),
        F.timestamp_seconds("id").alias("attempted_at"), F.lit("delivered").alias("outcome"),
        *[F.lit(None).cast("string").alias(c) for c in ("error_class", "error", "record_id")])
    src = Source(spark, None, {"delivery_attempts": log.unionByName(log)})
    compact = state.attempt_log_dedup(src, target_dir=str(tmp_path))
    assert compact.count() == 4000
    assert len(list(tmp_path.rglob("*.parquet"))) <= 8


def test_cursor_table_is_stored(spark, sf0001):
    src = Source(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="c-")
    rows = state.cursor_advance(src, state_dir=folder, run_id=3)
    stored = read_state(spark, folder, "cursors")
    assert stored.count() == rows.count() > 0
    assert stored.select("run_id").distinct().first()[0] == 3


def test_rejected_requests_are_quarantined(spark, sf0001):
    src = Source(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="r-")
    rows = requests.request_screening(src, state_dir=folder)
    q = read_state(spark, folder, "requests_quarantine")
    assert q.count() == rows.where(~F.col("accepted")).count() > 0
