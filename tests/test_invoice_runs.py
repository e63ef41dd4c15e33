"""Invoice sync runs: statuses, stored cursor and resuming after it."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from tillsync.operators import invoices
from tillsync.plans import invoice_sync
from tillsync.sinks.state_tables import read_state
from tillsync.sources.tables import Source


def test_invoice_run_statuses_and_outbox(spark, sf0001):
    src = Source(spark, sf0001)
    state = tempfile.mkdtemp(prefix="inv-")
    rows = invoice_sync.invoice_sync_run(src, state_dir=state)
    inv = src.sales_invoices.dropDuplicates(["id"])
    assert rows.count() == inv.count()
    docs = invoices.invoice_documents(src)
    acc = rows.where(F.col("status") == "accepted")
    j = acc.join(docs.select("invoice_id", F.col("total_tax").alias("t"),
                             F.col("total_item").alias("n")), "invoice_id")
    assert j.count() == acc.count()
    assert j.where((F.col("t") != F.col("total_tax")) | (F.col("n") != F.col("total_item"))) \
            .count() == 0
    outbox = read_state(spark, state, "outbox").where(F.col("phase") == "invoice")
    assert outbox.count() == acc.count()
    body = json.loads(outbox.first().payload)
    assert body["payment"]["splitPayments"] == [] and "mode" in body["payment"]
    cursor = read_state(spark, state, "invoice_cursor").first()
    top = inv.orderBy(F.col("date").desc(), F.col("id").desc()).first()
    assert (cursor.last_date, cursor.last_id) == (top.date, top.id)


def test_resume_reads_only_invoices_after_the_stored_cursor(spark, sf0001):
    src = Source(spark, sf0001)
    state = tempfile.mkdtemp(prefix="inv-resume-")
    mid = (src.sales_invoices.dropDuplicates(["id"]).where(F.col("date").isNotNull())
           .orderBy("date", "id").collect())
    pivot = mid[len(mid) // 2]
    first = invoice_sync.invoice_sync_run(src, since=pivot.date, state_dir=state)
    assert first.count() > 0
    again = invoice_sync.invoice_sync_run(Source(spark, sf0001), state_dir=state, resume=True)
    assert again.count() == 0
