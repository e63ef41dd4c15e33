"""Syncs shuffle voucher lines once, and touch few rows when they are about few receipts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.fixtures import header, tiny_source
from tillsync.operators.documents import outbox_frame
from tillsync.operators.validate import with_open_lines
from tillsync.plans.backfill import receipt_backfill
from tillsync.sinks.state_tables import read_state
from tillsync.sources.tables import Source


def test_totals_and_items_of_documents_share_one_pass_over_the_lines(spark, sf0001):
    plan = outbox_frame(Source(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation .*itemguid", plan)) == 1


def test_backfill_stores_the_headers_of_its_keys_only(spark, sf0001, tmp_path):
    key = Source(spark, sf0001).voucher_headers.where("voucherno LIKE 'FYR/S/%'").select(
        F.trim("voucherno")).first()[0]
    receipt_backfill(spark, sf0001, keys=[key, "NOPE/1"], state_dir=str(tmp_path)).collect()
    stored = read_state(spark, str(tmp_path), "headers").select("receipt_no").distinct()
    assert [r[0] for r in stored.collect()] == [key]


def test_lines_of_ruled_out_receipts_are_not_read_for_documents(spark):
    lines = [(h, "I1", None, 1, *[None] * 9) for h in ("H1", "H2", "H3")]
    src = tiny_source(spark, voucher_items=lines, voucher_headers=[
        header("H1", "FYR/S/25/1", "2026-02-01"), header("H2", "XXX/S/25/1", "2026-02-01"),
        header("H3", "FYR/S/25/2", "2025-02-01")])
    narrowed = with_open_lines(src)
    assert [r.vchhdrguid for r in narrowed.voucher_items.collect()] == ["H1"]
    assert narrowed.voucher_headers.count() == 3
