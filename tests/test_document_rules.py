"""Receipt document rules on small hand-built receipts."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import (ADDRESSES, ITEMS, LEDGERS, PAY_MODES, d, header, line, tiny_source)
from tillsync.operators import documents, headers


def _payments(spark, tenders):
    heads = [header(f"H{i}", f"FYR/S/25/{i}", "2026-02-01T10:00:00") for i in range(1, 7)]
    src = tiny_source(spark, voucher_headers=heads, pay_modes=PAY_MODES,
                      tender_details=tenders, ledgers=LEDGERS, mailing_addresses=ADDRESSES)
    rows = documents.split_payments(src).join(documents.loyalty_redemptions(src), "receipt_no")
    return {r.receipt_no: r for r in rows.collect()}


def test_split_payments_and_mode(spark):
    got = _payments(spark, [
        ("H1", "P1", d(100)),                          # one tender
        ("H2", "P1", d(100)), ("H2", "P3", d(0)),      # zero points tender is not usable
        ("H3", "P2", d(0)), ("H3", "P1", d(0)),        # nothing usable: first method
        ("H4", "P1", d(-20)), ("H4", "P2", d(120)),    # negative amounts are usable
        ("H5", "P6", d(50)), ("H5", "P1", None),       # empty method, null amount
    ])
    assert got["FYR/S/25/1"].split_payments == [] and got["FYR/S/25/1"].mode == "Cash"
    assert [(t.method, t.amount) for t in got["FYR/S/25/2"].split_payments] == \
        [("Cash", Decimal("100.0000"))]
    assert got["FYR/S/25/2"].mode is None
    assert got["FYR/S/25/3"].split_payments == [] and got["FYR/S/25/3"].mode == "Card"
    assert [t.amount for t in got["FYR/S/25/4"].split_payments] == \
        [Decimal("120.0000"), Decimal("-20.0000")]
    assert got["FYR/S/25/5"].split_payments == [] and got["FYR/S/25/5"].mode == ""


def test_loyalty_redemption_is_first_points_tender(spark):
    got = _payments(spark, [
        ("H1", "P3", d(50)),                                           # points only
        ("H2", "P1", d(100)), ("H2", "P4", d(30)),                     # lower-case points
        ("H3", "P1", d(100)), ("H3", "P5", d(30)),                     # not POINTS
        ("H4", "P1", d(10)), ("H4", "P3", d(40)), ("H4", "P4", d(5)),  # two points tenders
    ])
    assert got["FYR/S/25/1"].loyalty_redemptions is None
    assert got["FYR/S/25/2"].loyalty_redemptions == Decimal("30.0000")
    assert got["FYR/S/25/3"].loyalty_redemptions is None
    assert got["FYR/S/25/4"].loyalty_redemptions == Decimal("40.0000")


def test_tax_halves_round_half_away_from_zero(spark):
    heads = [header("H1", "FYR/S/25/1", "2026-02-01T10:00:00")]
    lines = [line("H1", 1, tax=2.01, base=10, pct=5),
             line("H1", 2, tax=0.25, base=3, pct=12),
             line("H1", 3, tax=1, base=4, pct=None),
             line("H1", 4, item="UNKNOWN", tax=99, base=99, pct=18)]
    src = tiny_source(spark, voucher_headers=heads, voucher_items=lines, item_master=ITEMS)
    got = {r.percentage: r for r in documents.tax_by_rate(src).collect()}
    assert set(got) == {Decimal("0"), Decimal("5"), Decimal("12")}
    assert got[Decimal("5")].cgst == Decimal("1.01") and got[Decimal("5")].gst == Decimal("2.01")
    assert got[Decimal("12")].sgst == Decimal("0.13")
    totals = documents.receipt_totals(src).first()
    assert totals.total_item == 3 and totals.total_tax == Decimal("3.26")
    assert totals.pre_discount_total == Decimal("300.0000")


def test_representative_header_choice(spark):
    heads = [
        header("G1", "FYR/S/25/7 ", "2026-01-05T10:00:00", total=10),
        header("G2", "FYR/S/25/7", "2026-01-06T10:00:00", total=20),   # later: wins
        header("G2", "FYR/S/25/7", "2026-01-06T10:00:00", total=20),   # exact repeat
        header("G3", "fyr/S/25/7", None, total=30),                    # other case, own receipt
        header("G4", "FYR/S/25/8", None, total=40),
        header("G5", "FYR/S/25/8", None, total=50),                    # tie on null: greater id
        header("G6", "  ", "2026-01-06T10:00:00"),                     # blank number ignored
    ]
    src = tiny_source(spark, voucher_headers=heads)
    got = {r.receipt_no: r for r in headers.representative_headers(src).collect()}
    assert set(got) == {"FYR/S/25/7", "fyr/S/25/7", "FYR/S/25/8"}
    assert got["FYR/S/25/7"].receipt_id == "G2" and got["FYR/S/25/7"].header_count == 2
    assert got["FYR/S/25/8"].receipt_id == "G5"


def test_number_parts(spark):
    heads = [header("K1", "DJV/S/25/681A", "2026-01-05T10:00:00"),
             header("K2", "FYR/S/25/007", "2026-01-05T10:00:00"),
             header("K3", "NOSLASH", "2026-01-05T10:00:00"),
             header("K4", "X/S/99999999999999999999", "2026-01-05T10:00:00")]
    src = tiny_source(spark, voucher_headers=heads)
    got = {r.receipt_no: r for r in headers.receipt_number_parts(src).collect()}
    assert (got["DJV/S/25/681A"].series, got["DJV/S/25/681A"].seq) == ("DJV/S/25/", None)
    assert got["FYR/S/25/007"].seq == 7 and not got["FYR/S/25/007"].bad_sequence
    assert got["NOSLASH"].series is None and got["NOSLASH"].seq_text == "NOSLASH"
    assert got["X/S/99999999999999999999"].bad_sequence


def test_json_payload_shape(spark):
    heads = [header("H1", "FYR/S/25/1", "2026-02-01T10:00:00"),
             header("H2", "FYR/S/25/2", "2026-02-01T11:30:00.250", party="L2")]
    tenders = [("H1", "P1", d(100)), ("H2", "P1", d(60)), ("H2", "P3", d(40))]
    lines = [line("H1", 2, tax=1.5, base=98.5, pct=5), line("H1", 1, item="I2", tax=0, base=2)]
    src = tiny_source(spark, voucher_headers=heads, pay_modes=PAY_MODES, tender_details=tenders,
                      ledgers=LEDGERS, mailing_addresses=ADDRESSES, voucher_items=lines,
                      item_master=ITEMS)
    docs = {r.receipt_no: json.loads(r.payload)
            for r in documents.receipt_json_outbox(src).collect()}
    one, two = docs["FYR/S/25/1"], docs["FYR/S/25/2"]
    assert list(one) == ["receiptDetails", "items", "payment", "gstDetails", "customerInfo"]
    assert one["payment"]["mode"] == "Cash" and "mode" not in two["payment"]
    assert [i["serialNo"] for i in one["items"]] == [1, 2]
    assert one["receiptDetails"]["date"] == "2026-02-01T10:00:00.000Z"
    assert two["receiptDetails"]["date"] == "2026-02-01T11:30:00.250Z"
    assert one["customerInfo"] == {"name": "ASHA RAO", "countryCode": "91",
                                   "mobileNumber": "9876543210", "whatsappOptIn": True}
    assert two["customerInfo"]["mobileNumber"] is None
    assert two["customerInfo"]["whatsappOptIn"] is False
    assert two["payment"]["loyaltyRedemptions"] == 40
    assert two["items"] == [] and two["gstDetails"] == []
    assert "apiKey" not in json.dumps(one)


def test_documents_do_not_depend_on_partition_count(spark, sf001):
    from tillsync.sources.tables import Source
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = documents.receipt_json_outbox(Source(spark, sf001)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = documents.receipt_json_outbox(Source(spark, sf001)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_document_laws(spark, sf001):
    from tillsync.operators import validate
    from tillsync.sources.tables import Source
    src = Source(spark, sf001)
    docs = documents.receipt_documents(src)
    accepted = validate.receipt_validation(src).where("accepted")
    assert docs.count() == accepted.count() == docs.select("receipt_no").distinct().count()
    bad = docs.select(F.explode("gst_details").alias("g")).where(
        F.abs(F.col("g.cgst") + F.col("g.sgst") - F.col("g.gst")) > Decimal("0.01"))
    assert bad.count() == 0
    items = documents.document_items(src).groupBy("receipt_no").count()
    totals = documents.receipt_totals(src).where("total_item > 0")
    assert items.join(totals, "receipt_no").where("count != total_item").count() == 0
    assert items.count() == totals.count()
