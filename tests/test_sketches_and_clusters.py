"""Approximate aggregates against exact answers; clusters against a brute-force union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillsync.operators import clusters, sketches
from tillsync.operators.documents import customer_frame
from tillsync.operators.headers import representative_headers
from tillsync.operators.reports import delivery_lags
from tillsync.functions.columns import is_ten_digit_mobile, store_of, utc_month
from tillsync.sources.tables import Source


def test_distinct_mobiles_within_five_percent(spark, sf001):
    src = Source(spark, sf001)
    approx = {(r.store, r.month): r for r in
              sketches.distinct_mobiles_by_store_approx(src).collect()}
    c = customer_frame(src).where(is_ten_digit_mobile("mobile_number"))
    r = representative_headers(src).select("receipt_id", "receipt_ts").join(c, "receipt_id")
    exact = {(x.store, x.month): x for x in r.groupBy(
        store_of("receipt_no").alias("store"), utc_month("receipt_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("mobile_number").alias("m")).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert approx[k].receipts == e.n
        assert abs(approx[k].distinct_mobiles - e.m) <= 0.05 * e.m


def test_lag_quantiles_within_one_percent_of_rank(spark, sf001):
    src = Source(spark, sf001)
    lags = {}
    for r in delivery_lags(src).collect():
        lags.setdefault(r.series, []).append(r.lag_seconds)
    for row in sketches.delivery_lag_quantiles_approx(src).collect():
        values = sorted(lags[row.series])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_cover_every_item_over_one_percent(spark, sf001):
    src = Source(spark, sf001)
    v = src.voucher_items
    n = v.count()
    exact = {r.itemguid: r["count"] for r in v.groupBy("itemguid").count().collect()}
    got = {r.item_id: r for r in sketches.heavy_hitter_items_approx(src).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, row in got.items():
        assert abs(row.lines - exact[key]) <= 0.001 * n
        assert abs(row.share - row.lines / n) < 1e-12


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mobile = {}
    for party, mobile in edges:
        find(party)
        if mobile in by_mobile:
            a, b = find(party), find(by_mobile[mobile])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_mobile[mobile] = party
    return {p: find(p) for p in parent}


def test_clusters_match_union_find(spark, sf001):
    src = Source(spark, sf001)
    edges = [(r.party_id, r.mobile) for r in clusters.party_mobile_edges(src).collect()]
    expected = _union_find(edges)
    got = {r.party_id: r for r in clusters.party_mobile_clusters(src).collect()}
    assert set(got) == set(expected)
    for party, root in expected.items():
        assert got[party].cluster_id == root
    sizes = {}
    for party, root in expected.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(got[p].cluster_size == sizes[expected[p]] for p in expected)


def test_clusters_join_chains(spark):
    from tests.fixtures import tiny_source
    # made-up parties chained through shared mobiles: C1-C2 by one number, C2-C3 by another
    src = tiny_source(
        spark, ledgers=[("C1", "A"), ("C2", "B"), ("C3", "C"), ("C4", "D")],
        mailing_addresses=[("a1", "C3", "9000000001", None), ("a2", "C2", "9000000001 ", None),
                           ("a3", "C2", "9000000002", None), ("a4", "C1", "9000000002", None),
                           ("a5", "C4", "0000000000", None), ("a6", "C9", "9000000001", None)])
    got = {r.party_id: r for r in clusters.party_mobile_clusters(src).collect()}
    assert set(got) == {"C1", "C2", "C3"}
    assert {r.cluster_id for r in got.values()} == {"C1"}
    assert all(r.cluster_size == 3 and r.mobiles == 2 for r in got.values())
