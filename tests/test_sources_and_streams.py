"""Connectors and streams: JDBC reads, landed copies, and streams equal to batch jobs."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tillsync.operators import documents, requests
from tillsync.operators.state import sync_statistics
from tillsync.plans import landing
from tillsync.sources.jdbc import jdbc_source_tables, read_jdbc, text_predicates
from tillsync.sources.tables import VOUCHER_TABLES, Source, read_table
from tillsync.streaming import headers_stream, requests_stream, sync_stream


def test_jdbc_partitioned_read_round_trip(spark, sf0001):
    # An embedded in-memory Derby database, visible only to this process.
    url = "jdbc:derby:memory:tillsync_test;create=true"
    src = read_table(spark, sf0001, "tender_details").withColumn(
        "row_no", F.monotonically_increasing_id())
    src.write.format("jdbc").option("url", url).option("dbtable", "TENDERS") \
       .option("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver").mode("overwrite").save()
    bounds = src.agg(F.min("row_no"), F.max("row_no")).first()
    back = read_jdbc(spark, url, "TENDERS", "tender_details", partition_column="ROW_NO",
                     lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4,
                     properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    assert back.rdd.getNumPartitions() == 4
    expected = read_table(spark, sf0001, "tender_details")
    assert back.schema == expected.schema
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_jdbc_tables_are_split_on_their_text_keys(spark, sf0001):
    # An embedded in-memory Derby database, visible only to this process.
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    url = "jdbc:derby:memory:tillsync_keys;create=true"
    src, names = Source(spark, sf0001), ["voucher_headers", "tender_details", "pay_modes"]
    one_key = src.pay_modes.withColumn("qbguid", F.lit("it's one key"))
    # made-up keys: a long common start with a quote
    headers = src.voucher_headers.withColumn("qbguid", F.concat(F.lit("it's long/"), "qbguid"))
    # Spark writes no null text to this database.
    src = src.with_tables(pay_modes=one_key.fillna(""), voucher_headers=headers.fillna(""),
                          tender_details=src.tender_details.fillna(""))
    for name in names:
        table = src.table(name).toDF(*[c.upper() for c in src.table(name).columns])
        text = ", ".join(f"{c} VARCHAR(200)" for c, t in table.dtypes if t == "string")
        (table.coalesce(1).write.format("jdbc").option("url", url).option("dbtable", name.upper())
         .options(**driver).option("createTableColumnTypes", text).mode("overwrite").save())
    found = jdbc_source_tables(spark, url, {n: n.upper() for n in names}, driver, 4)
    for name in names:
        back, expected = found[name], src.table(name)
        assert back.dtypes == expected.dtypes and back.count() == expected.count()
        assert back.exceptAll(expected).count() == 0
        sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
        if name != "pay_modes":
            assert len(sizes) >= 4 and max(sizes) < 0.5 * sum(sizes)


def test_every_key_meets_one_condition(spark):
    keys = spark.createDataFrame([(k,) for k in (None, "", "a", "b", "B", "b'c", "é", "z")], "k string")
    for splits in ([], ["b"], ["B", "b", "b'c"], ["b'c", "B", "z"]):  # also in a foreign order
        parts = [keys.where(p.replace("''", "\\'")) for p in text_predicates("k", splits)]
        found = [r.k for p in parts for r in p.collect()]
        assert len(parts) == len(splits) + 1 and Counter(found) == Counter(r.k for r in keys.collect())


def test_landing_copies_every_row_and_replaces_on_rerun(spark, sf0001):
    src = Source(spark, sf0001)
    target = tempfile.mkdtemp(prefix="landed-")
    first = {r.table_name: r for r in landing.landed_source_copy(src, target_dir=target).collect()}
    for name in VOUCHER_TABLES:
        assert first[name].row_count == src.table(name).count()
        copy = landing.read_landed(spark, target, name)
        assert copy.exceptAll(src.table(name)).count() == 0
    dates = src.voucher_headers.select(F.to_date("dateinsert")).distinct().count()
    assert first["voucher_headers"].partitions == dates
    second = {r.table_name: r for r in landing.landed_source_copy(src, target_dir=target).collect()}
    assert first == second


def test_header_stream_keeps_one_row_per_header(spark, sf0001):
    src = Source(spark, sf0001)
    got = headers_stream.voucher_header_stream_dedup(src)
    expected = src.voucher_headers.dropDuplicates(["qbguid"])
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_request_stream_equals_screening_of_first_submissions(spark, sf0001):
    src = Source(spark, sf0001)
    got = requests_stream.request_screening_stream(src)
    first = requests.first_submissions(src.portal_requests).drop("submissions")
    expected = requests.screen(first).select(*requests.SCREENED_COLUMNS)
    assert got.count() == expected.count() == first.count()
    assert got.exceptAll(expected).count() == 0


def test_sync_stream_last_emissions_equal_batch_documents(spark, sf0001):
    src = Source(spark, sf0001)
    got = sync_stream.voucher_sync_stream(src)
    docs = documents.receipt_documents(src).select(
        "receipt_no", "total_item", "total_tax", "loyalty_redemptions")
    assert got.count() == docs.count()
    assert got.select(*docs.columns).exceptAll(docs).count() == 0


def test_jobs_run_on_landed_copies(spark, sf0001):
    src = Source(spark, sf0001)
    target = tempfile.mkdtemp(prefix="landed-src-")
    landing.landed_source_copy(src, target_dir=target).collect()
    for name in ("sales_invoices", "invoice_lines", "delivered_receipts", "delivery_attempts",
                 "portal_requests"):
        src.table(name).write.parquet(f"{target}/{name}.parquet")
    landed = Source(spark, target)
    assert landed.voucher_headers.columns == src.voucher_headers.columns
    a = documents.receipt_documents(landed)
    b = documents.receipt_documents(src)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
