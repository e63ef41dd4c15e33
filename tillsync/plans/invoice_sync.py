"""Batch sync of the invoice source with a (date, id) time cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import strip_edges, timestamp_literal
from tillsync.job import job
from tillsync.operators.extract import delivered_numbers
from tillsync.operators.invoices import invoice_document_frame, invoice_payload_column
from tillsync.operators.validate import DEFAULT_CUTOFF
from tillsync.plans.sync import open_run
from tillsync.session import fresh_folder
from tillsync.sinks.state_tables import read_state
from tillsync.sources.tables import Source


@job
def invoice_sync_run(src: Source, since=None, state_dir: str | None = None,
                     cutoff=DEFAULT_CUTOFF, resume: bool = False) -> DataFrame:
    """Extract invoices after ``since`` (all when null), skip delivered numbers, build documents.

    Writes one JSON payload per accepted invoice to the outbox and stores the
    latest (date, id) reached as the invoice cursor. With ``resume`` and no
    ``since``, the run continues after the stored cursor of ``state_dir``,
    comparing (date, id) pairs so that invoices sharing a timestamp with the
    last one are neither skipped nor read twice.
    """
    spark = src.spark
    state_dir = state_dir or fresh_folder(spark, "invoice_sync")
    inv = src.sales_invoices.where(F.col("invnumber").isNotNull())
    if since is not None:
        inv = inv.where(F.col("date") > timestamp_literal(since))
    elif resume:
        last = (read_state(spark, state_dir, "invoice_cursor")
                .orderBy(F.col("run_id").desc()).limit(1).collect())
        if last:
            d, i = last[0]["last_date"], last[0]["last_id"]
            after = (F.col("date") > F.lit(d)) | ((F.col("date") == F.lit(d)) & (F.col("id") > i))
            inv = inv.where(after)
    inv = inv.dropDuplicates(["id"])
    held = delivered_numbers(src).select(F.col("receipt_no").alias("held"))
    j = inv.join(held, strip_edges("invnumber") == held["held"], "left")
    status = (F.when(F.col("held").isNotNull(), F.lit("already_delivered"))
               .when(F.col("date").isNull() | (F.col("date") < timestamp_literal(cutoff)),
                     F.lit("before_cutoff"))
               .otherwise(F.lit("accepted")))
    rows = j.select(F.col("id").alias("invoice_id"), F.col("invnumber").alias("receipt_no"),
                    "date", status.alias("status"))
    run = open_run(src, state_dir, "invoice", resume=False)
    # Lines are narrowed to the accepted invoices before they are aggregated.
    accepted = rows.where(F.col("status") == "accepted").select(F.col("invoice_id").alias("__id"))
    invoices, lines = src.sales_invoices, src.invoice_lines
    docs = invoice_document_frame(src.with_tables(
        sales_invoices=invoices.join(accepted, invoices["id"] == accepted["__id"], "left_semi"),
        invoice_lines=lines.join(accepted, lines["salesinvoiceid"] == accepted["__id"],
                                 "left_semi")))
    payload = (docs
               .select("receipt_no", F.col("invoice_id").cast("string").alias("receipt_id"),
                       F.col("invoice_ts").alias("receipt_ts"), F.lit(1).alias("attempt"),
                       invoice_payload_column().alias("payload")))
    run.step("outbox", lambda: payload, "invoice")
    last = rows.agg(F.max_by(F.struct("date", "invoice_id"), F.struct("date", "invoice_id"))
                    .alias("m"))
    run.step("invoice_cursor", lambda: last.where(F.col("m").isNotNull()).select(
        F.col("m.date").alias("last_date"), F.col("m.invoice_id").alias("last_id")))
    run.finish()
    stats = docs.select("invoice_id", "total_item", "total_tax", "mode")
    ok = F.col("status") == "accepted"
    return (rows.join(stats, "invoice_id", "left")
                .select("invoice_id", "receipt_no", "status",
                        F.when(ok, F.col("total_item")).alias("total_item"),
                        F.when(ok, F.col("total_tax")).alias("total_tax"),
                        F.when(ok, F.col("mode")).alias("mode")))
