"""tillsync: point-of-sale receipt sync and analytics as Spark jobs.

The package reads sales tables of two source schemas (vouchers and invoices),
selects new receipts per series cursor, validates and deduplicates them,
computes tax by rate, payment splits, loyalty redemptions and totals, and
assembles nested receipt documents for delivery with durable, replayable run
state. Every job is a DataFrame plan; see README.md for the catalogue.
"""

from tillsync.session import build_session, state_root
from tillsync.sources.tables import Source

__all__ = ["Source", "build_session", "state_root"]
