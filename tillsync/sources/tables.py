"""Declared schemas of the point-of-sale source tables and a lazy catalogue.

Every table is read with its declared schema, never inferred, so a column
that changes type upstream fails loudly at the scan instead of silently
changing results downstream. Money, quantities and rates are
``decimal(19,4)``; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
DEC = T.DecimalType(19, 4)
INT = T.IntegerType()
LONG = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Voucher schema: the live source.
    "voucher_headers": _schema(
        ("qbguid", S), ("voucherno", S), ("dateinsert", TS), ("vchnetamount", DEC),
        ("partyguid", S)),
    "ledgers": _schema(("qbguid", S), ("ledgername", S)),
    "mailing_addresses": _schema(("qbguid", S), ("linkguid", S), ("mobileno", S), ("city", S)),
    "tender_details": _schema(("vchhdrguid", S), ("paymodeguid", S), ("receiptamt", DEC)),
    "pay_modes": _schema(("qbguid", S), ("paymodename", S)),
    "voucher_items": _schema(
        ("vchhdrguid", S), ("itemguid", S), ("salemanguid", S), ("serialno", INT),
        ("noofcount", DEC), ("itemrate", DEC), ("itembasevalue", DEC), ("taxamount", DEC),
        ("taxperc", DEC), ("itemnetamount", DEC), ("itemlvldiscamt", DEC),
        ("itemlvldiscperc", DEC), ("doclvldiscamt", DEC)),
    "item_master": _schema(
        ("qbguid", S), ("itemdescription", S), ("class1guid", S), ("class2guid", S)),
    # Invoice schema: one row per invoice with its looked-up attributes.
    "sales_invoices": _schema(
        ("id", LONG), ("invnumber", S), ("date", TS), ("creator", S), ("salestype", S),
        ("taxdetailstring", S), ("paymentdetailstring", S), ("numberofitems", INT),
        ("grandtotal", DEC), ("taxgrandtotal", DEC), ("itemtotal", DEC), ("discounttotal", DEC),
        ("spotdiscountamount", DEC), ("receivedamount", DEC), ("roundoffamount", DEC),
        ("freightamount", DEC), ("packingamount", DEC), ("invoiceleveltax", DEC),
        ("earnedloyaltypoints", DEC), ("currentloyaltypoints", DEC), ("totalitemqty", DEC),
        ("customername", S), ("customermobile", S), ("locationname", S),
        ("documentprefix", S), ("registernumber", S), ("couponnumber", S),
        ("coupondiscount", DEC), ("storecreditused", DEC), ("loyaltyexpirydate", TS)),
    "invoice_lines": _schema(
        ("id", LONG), ("salesinvoiceid", LONG), ("itemid", LONG), ("name", S), ("barcode", S),
        ("hsnsac", S), ("quantity", DEC), ("mrp", DEC), ("price", DEC), ("basicprice", DEC),
        ("pricefromdb", DEC), ("discountedamount", DEC), ("totalamount", DEC),
        ("taxpercent", DEC), ("advancetax1percent", DEC), ("advancetax2percent", DEC),
        ("advancetax3percent", DEC), ("advancetax4percent", DEC), ("advancetax5percent", DEC)),
    # Destination and sync state.
    "delivered_receipts": _schema(("receipt_no", S), ("record_id", S), ("received_at", TS)),
    "delivery_attempts": _schema(
        ("run_id", LONG), ("receipt_no", S), ("receipt_ts", TS), ("attempt", INT),
        ("attempted_at", TS), ("outcome", S), ("error_class", S), ("error", S),
        ("record_id", S)),
    # Portal requests, raw strings as submitted.
    "portal_requests": _schema(
        ("request_id", S), ("requested_at", TS), ("kind", S), ("coupon_code", S), ("mobile", S),
        ("purchase_amount", S), ("receipt_no", S), ("points", S), ("otp", S),
        ("reference_number", S)),
    # What the remote service knows of customers, and how it answers posted receipts.
    "customer_profiles": _schema(
        ("profile_id", LONG), ("mobile", S), ("full_name", S), ("current_points", DEC),
        ("total_spent", DEC), ("updated_at", TS)),
    "loyalty_balances": _schema(
        ("balance_id", LONG), ("mobile", S), ("redeemable_points", DEC), ("updated_at", TS)),
    "service_responses": _schema(
        ("response_id", LONG), ("receipt_no", S), ("attempt", INT), ("sent", T.BooleanType()),
        ("status", INT), ("body", S), ("failure", S)),
}

VOUCHER_TABLES = ("voucher_headers", "ledgers", "mailing_addresses", "tender_details",
                  "pay_modes", "voucher_items", "item_master")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    A table is a Parquet file or a folder of Parquet files; partition
    columns of a partitioned folder are left out, only the declared columns
    are returned.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*schema.fieldNames()) if len(df.columns) != len(schema) else df


class Source:
    """The tables of one landed source folder, read lazily and once.

    Jobs compose through one ``Source`` so that every operator in a plan
    shares the same scan nodes; Spark then reuses exchanges across branches.
    Tables can be overridden with DataFrames (a stream's micro-batch, a JDBC
    read, a test fixture) through ``with_tables``.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._derived: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.base_dir is None:
                raise KeyError(f"table {name} is not available")
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> "Source":
        merged = dict(self._tables)
        merged.update(tables)
        return Source(self.spark, self.base_dir, merged)

    def derived(self, key: str, build) -> DataFrame:
        """Memoise a derived frame so every branch of a plan uses one node."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]
