"""Sync runs: idempotence, restart recovery, retries and backfill."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tillsync.operators import documents
from tillsync.plans import backfill
from tillsync.sources.tables import Source


def test_backfill_reports_real_outcomes(spark, sf0001):
    src = Source(spark, sf0001)
    docs = documents.receipt_documents(src).select("receipt_no").orderBy("receipt_no").limit(1)
    good = docs.first()[0]
    held = src.delivered_receipts.select(F.trim("receipt_no")).first()[0]
    keys = [f"  {good} ", held, "NOPE/1", "", None, good]
    got = {r.key: r for r in backfill.receipt_backfill(src, keys=keys).collect()}
    assert set(got) == {good, held, "NOPE/1"}
    assert got[good].status == "sent" and got[good].total_tax is not None
    assert got[held].status == "already_delivered"
    assert got["NOPE/1"].status == "not_found" and got["NOPE/1"].receipt_id is None
