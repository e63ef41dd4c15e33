"""A party holding most receipts is split over several tasks by adaptive skew-join handling."""

from __future__ import annotations

import contextlib
import io

from tests.fixtures import ADDRESSES, LEDGERS, PAY_MODES, d, header, tiny_source
from tillsync.operators import validate


def test_hot_party_join_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # made-up receipts: party L1 (a walk-in counter) holds 95% of them
        heads = [header(f"H{i}", f"FYR/S/25/{i}", "2026-02-01T10:00:00",
                        party="L1" if i % 20 else f"P{i}") for i in range(1, 4001)]
        tenders = [(f"H{i}", "P1", d(100)) for i in range(1, 4001)]
        ledgers = LEDGERS + [(f"P{i}", f"NAME {i}") for i in range(20, 4001, 20)]
        src = tiny_source(spark, voucher_headers=heads, tender_details=tenders,
                          pay_modes=PAY_MODES, ledgers=ledgers, mailing_addresses=ADDRESSES)
        df = validate.receipt_validation(src)
        rows = df.collect()
        assert sum(1 for r in rows if r.accepted) == 3800
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        assert "skew=true" in out.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
