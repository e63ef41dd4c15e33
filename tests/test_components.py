"""Connected components, with long chains, against union by hand."""

from __future__ import annotations

import random

from tillsync.operators.clusters import connected_labels
from tillsync.operators.components import connected_components


def expected(pairs: list[tuple]) -> dict:
    root = {n: n for p in pairs for n in p}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in root if find(n) != n}


def test_random_graphs_and_a_long_chain(spark):
    rng = random.Random(4)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(rng.randrange(300), rng.randrange(300))
                                           for _ in range(200)] + [(5, 5), (7, 8), (7, 8)]
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert dict(map(tuple, rows)) == expected(pairs)
    assert len(rows) == len(expected(pairs))


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_chain_of_parties_is_one_cluster(spark):
    """Each mobile joins two neighbours of a chain of 300 parties."""
    rows = [(f"P{i + d:03}", f"M{i}") for i in range(299) for d in (0, 1)]
    labels = connected_labels(spark.createDataFrame(rows, "party_id string, mobile string"))
    assert {r.label for r in labels.collect()} == {"P000"} and labels.count() == 300
