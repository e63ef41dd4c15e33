"""The ``sales_invoices`` table, built from the tables of an invoice database.

The database keeps customers, stores, registers, coupons, store credit and
loyalty points apart from the invoices, tied to them by link tables. Every
lookup is reduced to one row an invoice before it is joined, so an invoice
stays one row however many contacts or coupons it has: the linked row with the
smallest id counts. An invoice without a customer, or without any other of
these, stays with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.sources.tables import SCHEMAS

# Link table, its key to the linked table, the linked table, and the columns taken from there.
LINKED = (
    ("salesinvoices_customers", "customerid", "customers",
     {"name": "customername", "mobilenumber": "customermobile"}),
    ("salesinvoices_businesslocations", "businesslocationid", "businesslocations",
     {"locationname": "locationname", "documentprefix": "documentprefix"}),
    ("salesinvoices_cashregisters", "cashregisterid", "cashregisters",
     {"registernumber": "registernumber"}),
    ("salesinvoices_coupons", "couponid", "coupons", {"couponnumber": "couponnumber"}),
    ("couponusagehistories_salesinvoices", "couponusagehistoryid", "couponusagehistories",
     {"discountamount": "coupondiscount"}),
)
# Tables that name the invoice themselves, and the columns taken from them.
TRANSACTIONS = (
    ("storecredittransactions", {"debitamount": "storecreditused"}),
    ("loyaltytransactions", {"expirydate": "loyaltyexpirydate"}),
)


def _first_each(rows: DataFrame, owner: str, key: str, columns: dict[str, str]) -> DataFrame:
    """Per owner, the values of its row with the smallest key."""
    values = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    return (rows.groupBy(F.col(owner).alias("id")).agg(F.min_by(values, key).alias("v"))
                .select("id", "v.*"))


def customers_with_mobile(tables: dict[str, DataFrame]) -> DataFrame:
    """Customers with the mobile of the first contact among their addresses."""
    contacts = tables["contacts"].select(F.col("id").alias("contactid"), "mobilenumber")
    reached = (tables["customers_addresses"].select("customerid", "addressid")
               .join(tables["addresses_contacts"].select("addressid", "contactid"), "addressid")
               .join(contacts, "contactid"))
    mobiles = _first_each(reached, "customerid", "contactid", {"mobilenumber": "mobilenumber"})
    return tables["customers"].select("id", "name").join(mobiles, "id", "left")


def sales_invoices(tables: dict[str, DataFrame]) -> DataFrame:
    """``sales_invoices`` from the database's tables, keyed by their lower-case names.

    The keys are ``salesinvoices``, the tables of ``LINKED`` and
    ``TRANSACTIONS``, and the three that lead from a customer to a mobile:
    ``customers_addresses``, ``addresses_contacts`` and ``contacts``.
    """
    tables = {**tables, "customers": customers_with_mobile(tables)}
    found = tables["salesinvoices"]
    for link, key, name, columns in LINKED:
        target = tables[name].select(F.col("id").alias(key), *columns)
        rows = tables[link].select("salesinvoiceid", key).join(target, key)
        found = found.join(_first_each(rows, "salesinvoiceid", key, columns), "id", "left")
    for name, columns in TRANSACTIONS:
        found = found.join(_first_each(tables[name], "documentidnumber", "id", columns), "id", "left")
    return found.select(*[F.col(f.name).cast(f.dataType)
                          for f in SCHEMAS["sales_invoices"].fields])
