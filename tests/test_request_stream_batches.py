"""Resubmission dedup across micro-batches, for both ways of keeping the state."""

from __future__ import annotations

import tempfile

import pytest

from tests.fixtures import ts
from tillsync.sources.tables import SCHEMAS, Source
from tillsync.streaming import requests_stream


def _request(rid, when, mobile="9876543210"):
    # made-up portal requests
    return (rid, ts(when), "customer_lookup", None, mobile, None, None, None, None, None)


@pytest.mark.parametrize("dedup", ["batch_table", "state_store"])
def test_resubmissions_across_batches(spark, dedup):
    base = tempfile.mkdtemp(prefix="req-")
    batches = [
        [_request("R1", "2026-01-01T10:00:00"), _request("R2", "2026-01-01T10:01:00")],
        [_request("R1", "2026-01-01T10:05:00"),            # within 10 min of R1: dropped
         _request("R3", "2026-01-01T10:06:00", " 98765 "),
         _request("R3", "2026-01-01T10:06:00", " 98765 ")],  # exact repeat: dropped
        [_request("R1", "2026-01-01T10:14:00"),            # 9 min after the dropped one: dropped
         _request("R2", "2026-01-01T10:16:00")],           # 15 min after R2: a new submission
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["portal_requests"]).coalesce(1).write.parquet(
            f"{base}/portal_requests.parquet/part={i}")
    src = Source(spark, base)
    out, ck = f"{base}/out", f"{base}/ck"
    q = requests_stream.start_request_screening(src, out, ck, {"availableNow": True}, dedup,
                                                max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted((r.request_id, r.requested_at.strftime("%H:%M"), r.accepted, r.reason)
                 for r in spark.read.parquet(out).collect())
    assert got == [("R1", "10:00", True, None), ("R2", "10:01", True, None),
                   ("R2", "10:16", True, None), ("R3", "10:06", False, "invalid_mobile")]
