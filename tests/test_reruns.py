"""Landing and log compaction replace what an earlier run wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsync.operators.state import attempt_log_dedup
from tillsync.plans.landing import land_tables, read_landed
from tillsync.sources.tables import Source


def test_landing_again_drops_dates_that_are_gone(spark, sf0001, tmp_path):
    source, target = Source(spark, sf0001), str(tmp_path)
    land_tables(source, target, ["voucher_headers"])
    late = source.voucher_headers.where(F.col("dateinsert") >= "2026-01-01")
    land_tables(source.with_tables(voucher_headers=late), target, ["voucher_headers"])
    assert read_landed(spark, target, "voucher_headers").count() == late.count()


def test_compacting_again_drops_runs_that_are_gone(spark, sf0001, tmp_path):
    source, target = Source(spark, sf0001), str(tmp_path)
    runs = attempt_log_dedup(source, target_dir=target).select("run_id").distinct().count()
    first = source.delivery_attempts.agg(F.min("run_id")).first()[0]
    rest = source.delivery_attempts.where(F.col("run_id") > first)
    again = attempt_log_dedup(source.with_tables(delivery_attempts=rest), target_dir=target)
    assert again.select("run_id").distinct().count() == runs - 1
