"""Cursor rules on small hand-built receipts."""

from __future__ import annotations

from tests.fixtures import header, tiny_source
from tillsync.operators import extract, state


def _src(spark):
    heads = [header("A1", "FYR/S/25/998", "2026-01-01T10:00:00"),
             header("A2", "FYR/S/25/999", "2026-01-01T11:00:00"),
             header("A3", "FYR/S/25/1000", "2026-01-01T12:00:00"),
             header("A4", "FYR/S/25/1001A", "2026-01-01T13:00:00"),
             header("A5", "FYR/S/25/X/5", "2026-01-01T13:30:00"),
             header("B1", "RRG/S/25/7", "2026-01-01T14:00:00"),
             header("B2", "RRG/S/25/07", "2026-01-01T14:00:00"),
             header("C1", "NEW/S/26/1", "2026-04-02T10:00:00"),
             header("D1", "12345", "2026-04-02T10:00:00")]
    # made-up destination holdings: FYR up to 999 (twice, one padded), RRG up to 7
    delivered = [("FYR/S/25/999 ", "r1", header("x", "x", "2026-01-02T00:00:00")[2]),
                 ("FYR/S/25/999", "r2", header("x", "x", "2026-01-03T00:00:00")[2]),
                 ("FYR/S/25/12", "r3", header("x", "x", "2026-01-01T00:00:00")[2]),
                 ("RRG/S/25/07", "r4", header("x", "x", "2026-01-01T00:00:00")[2]),
                 ("RRG/S/25/7", "r5", header("x", "x", "2026-01-01T00:00:00")[2]),
                 ("BAD/S/25/9Z", "r6", header("x", "x", "2026-01-01T00:00:00")[2])]
    return tiny_source(spark, voucher_headers=heads, delivered_receipts=delivered)


def test_destination_high_water(spark):
    got = {r.series: r for r in extract.destination_high_water(_src(spark)).collect()}
    assert set(got) == {"FYR/S/25/", "RRG/S/25/"}
    assert got["FYR/S/25/"].cursor_seq == 999 and got["FYR/S/25/"].delivered_count == 2
    assert got["FYR/S/25/"].received_at.day == 3
    assert got["RRG/S/25/"].cursor_receipt_no == "RRG/S/25/07"


def test_numeric_cursor_passes_digit_rollover(spark):
    got = {r.receipt_no: r for r in extract.voucher_after_cursor(_src(spark)).collect()}
    assert got["FYR/S/25/1000"].status == "new"
    assert got["FYR/S/25/1001A"].status == "bad_sequence"
    assert got["NEW/S/26/1"].status == "no_cursor" and got["NEW/S/26/1"].cursor_seq is None
    assert got["12345"].status == "no_cursor"
    assert "FYR/S/25/998" not in got and "FYR/S/25/999" not in got and "RRG/S/25/7" not in got
    # a deeper series is its own series, not a prefix match
    assert got["FYR/S/25/X/5"].status == "no_cursor"


def test_text_cursor_stalls_at_rollover(spark):
    got = {r.receipt_no: r.status
           for r in extract.voucher_text_cursor(_src(spark), cursor=" FYR/S/25/998 ").collect()}
    assert got == {"FYR/S/25/999": "new"}
    assert {r.receipt_no for r in extract.voucher_text_cursor(_src(spark), cursor="").collect()} \
        == {"FYR/S/25/998", "FYR/S/25/999", "FYR/S/25/1000", "FYR/S/25/1001A", "FYR/S/25/X/5",
            "RRG/S/25/7", "RRG/S/25/07", "NEW/S/26/1", "12345"}
    no_slash = {r.receipt_no for r in
                extract.voucher_text_cursor(_src(spark), cursor="NEW").collect()}
    assert no_slash == {"NEW/S/26/1", "RRG/S/25/7", "RRG/S/25/07"}


def test_cursor_advance_moves_forward_only(spark):
    got = {r.series: r for r in state.cursor_advance(_src(spark)).collect()}
    assert got["FYR/S/25/"].new_seq == 1000 and got["FYR/S/25/"].moved
    assert got["FYR/S/25/"].new_receipt_no == "FYR/S/25/1000"
    assert not got["RRG/S/25/"].moved and got["RRG/S/25/"].new_receipt_no == "RRG/S/25/07"
    assert "NEW/S/26/" not in got


def test_series_without_cursor(spark):
    got = {r.series: r for r in extract.series_without_cursor(_src(spark)).collect()}
    assert set(got) == {"NEW/S/26/", "FYR/S/25/X/"}
