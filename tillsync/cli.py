"""Run one job from the command line and write its result.

    spark-submit --py-files tillsync.zip tillsync/cli.py receipt_documents \\
        --base s3://pos/landed --out s3://pos/reports/documents --format parquet

Jobs that keep state take ``--state`` (default: under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from tillsync.operators import (clusters, documents, extract, headers, invoices, reports,
                                requests, sketches, state, unified, validate)
from tillsync.plans import backfill, invoice_sync, landing, sync
from tillsync.session import build_session
from tillsync.sources.tables import Source
from tillsync.streaming import headers_stream, requests_stream, sync_stream

MODULES = (headers, extract, validate, documents, reports, sketches, clusters, invoices, unified,
           state, requests, sync, backfill, invoice_sync, landing, requests_stream,
           headers_stream, sync_stream)


def available_jobs() -> dict:
    """Public job functions of the package by name (those taking a Source first)."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if getattr(fn, "__wrapped__", None) is not None and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result (omit to print a sample)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--state", help="state folder of stateful jobs")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tillsync-{args.job}")
    fn = jobs[args.job]
    params = {}
    if args.state and "state_dir" in inspect.signature(fn.__wrapped__).parameters:
        params["state_dir"] = args.state
    df = fn(Source(spark, args.base), **params)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
