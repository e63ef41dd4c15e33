"""Invoices built from an invoice database's own tables, made up for the test."""

from __future__ import annotations

from tillsync.operators import invoices
from tillsync.sources.invoice_tables import LINKED, TRANSACTIONS, sales_invoices
from tillsync.sources.tables import SCHEMAS, Source


def test_lookups_keep_one_row_an_invoice(spark):
    looked_up = {c for *_, columns in (*LINKED, *TRANSACTIONS) for c in columns.values()}
    own = [f for f in SCHEMAS["sales_invoices"].fields if f.name not in looked_up]
    invoice = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own)
    rest = (None,) * (len(own) - 2)

    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)

    tables = {
        "salesinvoices": table(invoice, (1, "A/1", *rest), (2, "A/2", *rest)),
        "salesinvoices_customers": table("salesinvoiceid long, customerid long", (1, 7)),
        "customers": table("id long, name string", (7, "Asha")),
        "customers_addresses": table("customerid long, addressid long", (7, 70), (7, 71)),
        "addresses_contacts": table("addressid long, contactid long", (70, 1), (71, 2), (71, 3)),
        "contacts": table("id long, mobilenumber string", (1, "9000000002"), (2, "9000000001"), (3, None)),
        "salesinvoices_businesslocations": table("salesinvoiceid long, businesslocationid long",
                                                 (1, 5), (2, 5)),
        "businesslocations": table("id long, locationname string, documentprefix string",
                                   (5, "Main", "A")),
        "salesinvoices_cashregisters": table("salesinvoiceid long, cashregisterid long", (2, 3)),
        "cashregisters": table("id long, registernumber string", (3, "R3")),
        "salesinvoices_coupons": table("salesinvoiceid long, couponid long", (1, 1), (1, 2)),
        "coupons": table("id long, couponnumber string", (1, "C9"), (2, "C2")),
        "couponusagehistories_salesinvoices": table(
            "salesinvoiceid long, couponusagehistoryid long", (1, 4)),
        "couponusagehistories": table("id long, discountamount decimal(19,4)", (4, None)),
        "storecredittransactions": table("id long, documentidnumber long, debitamount int",
                                         (8, 2, 25), (9, 2, 70), (7, 3, 1)),
        "loyaltytransactions": table("id long, documentidnumber long, expirydate timestamp",
                                     (1, 9, None)),
    }
    built = sales_invoices(tables)
    assert built.schema == SCHEMAS["sales_invoices"]
    shown = built.select("id", "customername", "customermobile", "locationname", "registernumber",
                         "couponnumber", "coupondiscount", "storecreditused").orderBy("id")
    assert [tuple(r) for r in shown.collect()] == [
        (1, "Asha", "9000000002", "Main", None, "C9", None, None),
        (2, None, None, "Main", "R3", None, None, 25)]
    assert invoices.invoice_measures(Source(spark, tables={"sales_invoices": built})).count() == 2
