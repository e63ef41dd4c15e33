"""Small hand-built source tables for rule-level tests.

All names, numbers and ids below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from tillsync.sources.tables import SCHEMAS, Source


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def tiny_source(spark, **rows) -> Source:
    """A Source whose tables are the given rows; missing tables are empty."""
    tables = {}
    for name, schema in SCHEMAS.items():
        tables[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Source(spark, None, tables)


PAY_MODES = [("P1", "Cash"), ("P2", "Card"), ("P3", "Points"), ("P4", "points"),
             ("P5", "Loyalty Points"), ("P6", "")]
LEDGERS = [("L1", "ASHA RAO"), ("L2", None)]
ADDRESSES = [("A1", "L1", " 9876543210\n", "Pune"), ("A2", "L1", "", "Pune"),
             ("A3", "L2", None, "Pune")]


def header(qbguid, number, when, total=100, party="L1"):
    return (qbguid, number, None if when is None else ts(when), d(total), party)


def line(receipt_id, serial, item="I1", qty=1, rate=100, base=None, tax=None, pct=None, net=None):
    return (receipt_id, item, None, serial, d(qty), d(rate), d(base), d(tax), d(pct), d(net),
            d(0), d(0), d(0))


ITEMS = [("I1", "SOAP", "C1", "B1"), ("I2", "RICE", "C2", "B2")]
