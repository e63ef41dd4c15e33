"""Hash trees, whitening and URL lists against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillsync.llm import dataset_manifest, url_filter, whitening
from tillsync.session import fresh_folder


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a binary tree and, per leaf, the hashes beside its way."""
    ways, at = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in at[i]:
                    ways[leaf] += [nodes[j] for j in pair if j != i]
        at = [[leaf for i in pair for leaf in at[i]] for pair in pairs]
        nodes = [digest("".join(nodes[i] for i in pair)) for pair in pairs]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [2, dataset_manifest.BLOCK_LEVELS])
def test_proofs_equal_a_plain_hash_tree(spark, levels):
    rng = random.Random(levels)
    langs = [None] * 5 + ["en"] * 21 + ["é"] + ["zh", "zh"] + ["de"] * 16
    rows = [(i, rng.choice([None, "web", "é"]), lang, rng.choice([None, i]), rng.choice(["", None, "x" * i]))
            for i, lang in enumerate(langs)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("later", F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1)
                           .otherwise(F.col("n_chars"))).withColumn("size", F.lit("clashes"))
    found = {r.doc_id: r for r in dataset_manifest.build_manifest(
        docs, found={"n_chars": "later"}, levels=levels).withColumn(
            "hashes", dataset_manifest.way_hash(F.col("way"))).collect()}
    assert len(found) == len(rows)
    hashes = {r[0]: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
              for r in rows}
    trees = {lang: sorted(r[0] for r in rows if r[2] == lang) for lang in set(langs)}
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_proofs([hashes[i] for i in ids]) for lang, ids in trees.items()}
    root, over = plain_proofs([built[lang][0] for lang in order])
    for lang, ids in trees.items():
        for i, way in zip(ids, built[lang][1], strict=True):
            row = found[i]
            assert (row.leaf, row.subroot, row.root) == (hashes[i], built[lang][0], root)
            assert row.hashes == digest("".join(way + over[order.index(lang)]))
    changed = {r[0] for r in rows if r[0] % 4 == 0 and r[3] is not None}
    assert {i for i, r in found.items() if not r.verified} == changed
    assert all((r.folded_root == root) == r.verified for r in found.values())


def test_manifest_of_no_rows_and_of_repeated_ids(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    assert not dataset_manifest.build_manifest(spark.createDataFrame([], columns)).collect()
    same = [(None, None, None, None, None)] * 3 + [(1, "a", None, 1, "x")] * 2
    rows = dataset_manifest.build_manifest(spark.createDataFrame(same, columns), levels=1).collect()
    assert len(rows) == 5 and all(r.verified for r in rows)


def vectors(n: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(n)
    return rng.standard_normal((n, width)) * np.linspace(0.4, 0.1, width) + rng.standard_normal(width)


@pytest.mark.parametrize(("n", "width"), [(400, 60), (50, 5)])
def test_whitening_equals_a_full_eigendecomposition(spark, n, width):
    data = vectors(n, width)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(-1, None), (-2, [None] * width), (-3, [float("nan")] * width), (-4, [float("inf")] * width),
           (-5, [1.0]), (None, data[0].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn(
        "x", F.lit("clashes"))
    found = whitening.whiten(frame).collect()
    x = np.floor(np.vstack([data, data[:1]]) * 1024).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    k = min(8, width)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    white = centred @ axes / np.sqrt(values)
    assert len(found) == len(x) * k
    got = np.zeros((len(x), k))
    for r in found:
        i = len(data) if r.vec_id is None else r.vec_id
        got[i, r.component - 1] = r.whitened
        assert r.n == len(x) and r.identity_error < 1e-9
        assert r.deviation == sum(int(v) ** 2 for v in x[i] * len(x) - x.sum(axis=0))
        assert abs(r.explained / (values[r.component - 1] / centred.var(axis=0).sum()) - 1) < 1e-9
    signs = np.sign((got * white).sum(axis=0))
    assert np.abs(got * signs - white).max() < 1e-7


def test_whitening_without_variance_or_rows(spark):
    columns = "vec_id long, embedding array<float>"
    assert not whitening.whiten(spark.createDataFrame([], columns)).collect()
    assert not whitening.whiten(spark.createDataFrame([(1, None)], columns)).collect()
    assert not whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0])] * 4, columns)).collect()
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(9)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, columns)).collect()} == {1}


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[0], [4]])
    assert whitening.deviations(x, 2, [4]) == [16, 16]
    assert whitening.deviations(x, 10 ** 10, [0]) == [0, None]


def plain_verdict(url: str | None, rules: list[tuple]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    for mark in "#?":
        rest = rest.split(mark)[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest.split("/")[0])
    path = rest[len(rest.split("/")[0]):]
    fitting = []
    for rule, verdict in rules:
        own, tail = rule.split("/")[0], rule[len(rule.split("/")[0]):]
        if (host == own or host.endswith("." + own)) and path.startswith(tail):
            fitting.append((len(rule), len(own), rule, verdict))
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_url_rules_equal_a_plain_search(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"), ("bad.net", "block"), ("é.net/é", "block")]
    hosts = ["example.org", "a.example.org", "notexample.org", "ORG", "x.com", "com", "a.b.bad.net",
             "net", "é.net", "", "org:80", "a." * 3000 + "com", ".org"]
    paths = ["", "/", "/es/x?y=/", "/es", "/en/12#z", "/en/2", "/de/", "/fr/?q", "?x=://", "#/de/", "/é/",
             "/" + "long" * 5000]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "://", "a://org/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[0])], "page_id long, url string")
    listed = spark.createDataFrame([*rules, (None, "block"), rules[0]], "rule string, verdict string")
    for file_entries in (3, 100):
        manifest = url_filter.write_list(listed, fresh_folder(spark, "urls"), file_entries)
        found = url_filter.judge_urls(pages.withColumn("host", F.lit(1)), manifest).collect()
        assert len(found) == len(urls) + 1
        for row in found:
            expected = plain_verdict(urls[row.page_id or 0], rules)
            assert (row.host, row.path, row.rule, row.verdict) == expected, urls[row.page_id or 0]


def test_entries_with_equal_digests_are_told_apart(tmp_path):
    rows = pa.table({"digest": [3, 7, 7, 7], "entry": ["a", "b", "c", "d"], "verdict": ["block"] * 4,
                     "lengths": [None] * 4}, url_filter.ENTRY_TYPE)
    with pa.ipc.new_file(str(tmp_path / "list.arrow"), rows.schema) as file:
        file.write_table(rows)
    entries = url_filter.EntryFile(str(tmp_path / "list.arrow"), 3, 7)
    keys = np.array(["d", "x", "a", "b", "c"], object)
    assert entries.rows_of(keys, np.array([7, 7, 3, 7, 8])).tolist() == [3, -1, 0, 1, -1]


def test_urls_without_rules(spark):
    pages = spark.createDataFrame([(1, "https://a.org/b")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    row = url_filter.judge_urls(pages, url_filter.write_list(none, fresh_folder(spark, "urls"))).first()
    assert (row.host, row.rule, row.verdict) == ("a.org", None, "allow")
