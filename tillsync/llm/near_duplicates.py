"""Groups of documents whose word shingles largely agree, found with a count-vector R-tree.

Shingles are hashed into groups and a document becomes the point of its group counts. The sum of the
smaller coordinates of two points is an upper bound of their common shingles, and the upper corner of a
tree node bounds all points below it, so that most pairs are ruled out without a look at their
shingles. Surviving pairs are verified on the full sets.

One tree can't span a corpus. Documents with equal sets are first represented by one of them. Min-hash
bands then tell which documents could be linked at all: the chance that two linked ones share no band is
below one in a billion. Each group that is connected over bands gets its own tree.

Text that many documents share can chain unlike documents into a huge group. Such a group is cut into
blocks, each searched on its own together with the group's first document, which joins the copies of one
text in all blocks. The rest is then searched band by band: only bands whose documents aren't all
joined yet, and there only the documents outside the joined part against the others.

Defined results: null and empty texts are linked with nothing; a text shorter than a shingle is one
shingle; a null ``doc_id`` comes last; repeated rows are equal documents; other columns are left alone
whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, stored, table
from tillsync.llm.repeats import RollingHash, mix, word_elements
from tillsync.operators.components import connected_components

LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
BAND_ROWS, MISS, LEAF, BLOCK_SHINGLES = 5, 1e-9, 16, 1_000_000
NO_ID = (1 << 63) - 1


def shingles(text: bytes, size: int) -> np.ndarray:
    """Distinct hashes of a text's shingles, sorted."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    words = word_elements(data, np.array([len(data)]))[0]
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return np.unique(RollingHash(words).of(starts, np.minimum(starts + size, len(words))))


def band_count(percent: int) -> int:
    """Bands needed so that a linked pair shares one, but for a chance of ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def bands(found: np.ndarray, count: int) -> np.ndarray:
    """A key for every band of smallest hashes."""
    # 32 bits are enough to find the smallest, and numpy multiplies them several at once.
    seeds = mix(np.arange(1, count * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    short = mix(found).astype(np.uint32)
    least = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(found), 2048):
        part = (short[at:at + 2048] ^ seeds[:, None]) * np.uint32(0x9E3779B1)
        np.minimum(least, part.min(axis=1), out=least)
    keys = np.zeros(count, np.uint64)
    for row in least.astype(np.uint64).reshape(count, BAND_ROWS).T:
        keys = mix(keys * np.uint64(31) + row + np.arange(count, dtype=np.uint64))
    return keys.view(np.int64)


class CountTree:
    """An R-tree over points of shingle counts, packed by halving the widest side."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        groups = 1 << int(np.clip(self.sizes.mean(), 32, 1024) - 1).bit_length()
        # One row a document, counted in its hashes' top bits.
        self.points = np.zeros((len(sets), groups), np.int32)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        columns = (np.concatenate(sets) >> np.uint64(64 - groups.bit_length() + 1)).astype(np.int64)
        np.add.at(self.points, (rows, columns), 1)
        self.root = self._node(np.arange(len(sets)))

    def _node(self, members: np.ndarray) -> tuple:
        points = self.points[members]
        upper, below = points.max(axis=0), None
        if len(members) > LEAF:
            side = int((upper - points.min(axis=0)).argmax())
            order = members[np.argsort(points[:, side], kind="stable")]
            below = self._node(order[:len(order) // 2]), self._node(order[len(order) // 2:])
        return upper, int(self.sizes[members].min()), members, below

    def candidates(self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Documents with later ones whose bound allows a link."""
        todo = [(self.root, np.arange(len(self.sizes)))]
        while todo:
            (upper, least, members, below), asking = todo.pop()
            bound = np.minimum(self.points[asking], upper).sum(axis=1)
            asking = asking[bound * (100 + percent) >= percent * (self.sizes[asking] + least)]
            if below:
                todo += [(node, asking) for node in below if len(asking)]
                continue
            for i in members.tolist():
                others = asking[asking > i]
                bound = np.minimum(self.points[others], self.points[i]).sum(axis=1)
                others = others[bound * (100 + percent)
                                >= percent * (self.sizes[others] + self.sizes[i])]
                if len(others):
                    yield i, others


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each document the first one that it is linked with, over any number of links."""
    roots = np.arange(len(sets))
    for i, others in CountTree(sets).candidates(percent) if len(sets) > 1 else ():
        others = others[roots[others] != roots[i]]
        for at in range(0, len(others), 256):  # a few at once, as each link rules out others
            part = others[at:at + 256]
            part = part[roots[part] != roots[i]]
            if not len(part):
                continue
            sizes = np.array([len(sets[j]) for j in part])
            joined = np.concatenate([sets[j] for j in part])
            place = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
            common = np.add.reduceat((sets[i][place] == joined).astype(np.int64),
                                     np.cumsum(sizes) - sizes)
            for j in part[common * (100 + percent) >= percent * (sizes + len(sets[i]))]:
                low, high = sorted((roots[i], roots[j]))
                if low != high:
                    roots[roots == high] = low
    return roots.tolist()


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    count = band_count(percent)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in batch.column("text").to_pylist():
            found = shingles(text or b"", size)
            with np.errstate(over="ignore"):
                both = [int(x.view(np.int64)) for x in (found.sum(), mix(found).sum())]
            out.append((len(found), *both, bands(found, count) if len(found) else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
            pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc"), *columns],
                                          ["doc", "n_shingles", "h1", "h2", "bands"])

    return map_batches(docs, rows,
                       "doc long, n_shingles long, h1 long, h2 long, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.col("text").cast("binary").alias("text"))


def _in_blocks(groups: DataFrame, block: int) -> DataFrame:
    """Deal the documents of each ``group`` to cells (``low``, ``high``) of at most two blocks.

    Every document that is not ``settled`` meets all others of its group in some cell; settled ones
    meet only those of their own block. A group below the block's size has one cell.
    """
    def blocks(which: Column) -> Column:
        size = F.coalesce(F.sum(F.when(which, F.col("n_shingles"))), F.lit(0))
        return F.greatest(F.ceil(size / block), F.lit(1)).cast("int")

    def cells(count: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), cell)

    def cell(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    sizes = groups.groupBy("group").agg(blocks(F.col("settled")).alias("settled_blocks"),
                                        blocks(~F.col("settled")).alias("open_blocks"))
    own = F.pmod(F.xxhash64("doc"), F.when(F.col("settled"), F.col("settled_blocks"))
                 .otherwise(F.col("open_blocks"))).cast("int")
    mine = F.col("own")
    among_open = F.filter(cells("open_blocks", lambda b: cell(-1 - F.least(mine, b),
                                                              F.greatest(mine, b))),
                          lambda c: c["high"] != -1 - c["low"])
    dealt = F.when(F.col("settled"), cells("open_blocks", lambda b: cell(mine, b))).otherwise(
        F.concat(cells("settled_blocks", lambda b: cell(b, mine)), among_open))
    return (groups.join(sizes, "group").withColumn("own", own)
            .select("doc", "group", F.explode(dealt).alias("cell"))
            .select("doc", "group", "cell.low", "cell.high"))


def _unsettled_bands(keys: DataFrame, component: DataFrame) -> DataFrame:
    """Bands whose documents are not all joined yet, as groups; equal ones once.

    ``keys`` has ``doc``, ``n_shingles`` and ``key``. Documents joined with the first are settled.
    """
    rows = (keys.join(component, keys["doc"] == component["node"], "left")
            .select("doc", "n_shingles", "key", F.coalesce("component", "doc").alias("part")))
    bands = (rows.groupBy("key").agg(
        F.min("part").alias("first"), F.max("part").alias("last"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "doc")).alias("b"))
        .where(F.col("first") < F.col("last"))
        .groupBy("first", "n", "a", "b").agg(F.min("key").alias("key")))
    return rows.join(bands.select("key", "first"), "key").select(
        "doc", "n_shingles", F.col("key").alias("group"),
        (F.col("part") == F.col("first")).alias("settled"))


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Search every block: ``doc`` and the smaller document that it is linked with."""
    keys = ["group", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, docs, sets = None, [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*keys, "doc", "text")]
            out = []
            for *at, doc, text in zip(*columns, strict=True):
                if at != key:
                    out += search(docs, sets)
                    key, docs, sets = at, [], []
                docs.append(doc)
                sets.append(shingles(text or b"", size))
            if out:
                yield pairs(out)
        if out := search(docs, sets):
            yield pairs(out)

    def search(docs: list[int], sets: list[np.ndarray]) -> list[tuple]:
        # Rows with one id but other texts stay together through their id.
        filled = [i for i, s in enumerate(sets) if len(s)]
        roots = linked([sets[i] for i in filled], percent)
        return [(docs[i], docs[filled[r]]) for i, r in zip(filled, roots, strict=True)
                if docs[i] != docs[filled[r]]]

    def pairs(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                          ["doc", "linked"])

    return (members.repartition(*keys).sortWithinPartitions(*keys, "doc")
            .mapInArrow(run, "doc long, linked long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    block: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when their shingles' common share is at least ``percent``; the component is
    the smallest ``doc_id`` reachable over links. A tree holds about two blocks of ``block`` shingles.
    """
    texts = _texts(docs)
    signed = stored(_signatures(texts, size, percent), "signatures")
    filled = signed.where("n_shingles > 0")
    first = stored(filled.groupBy("h1", "h2", "n_shingles").agg(
        F.min("doc").alias("first"), F.any_value("bands").alias("bands")), "signatures")
    keys = first.select("first", F.explode("bands").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("first").alias("hub"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    could = connected_components(keys.join(shared, "key").select("first", "hub"))
    groups = could.select(F.col("node").alias("doc"), F.col("component").alias("group"))
    groups = groups.unionByName(groups.select(F.col("group").alias("doc"), "group").distinct())
    groups = groups.join(first.select(F.col("first").alias("doc"), "n_shingles"), "doc")
    cells = _in_blocks(groups.withColumn("settled", F.col("doc") != F.col("group")), block)
    links = stored(_links(texts.join(cells, "doc"), size, percent), "links")
    component = connected_components(links)
    large = groups.groupBy("group").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > block)
    if not large.isEmpty():
        within = groups.join(large.select("group"), "group", "left_semi")
        banded = (within.join(keys.withColumnRenamed("first", "doc"), "doc")
                  .join(shared.select("key"), "key", "left_semi")
                  .groupBy("doc", "key").agg(F.max("n_shingles").alias("n_shingles")))
        cells = _in_blocks(stored(_unsettled_bands(banded, component), "bands"), block)
        more = _links(texts.join(cells, "doc"), size, percent)
        component = connected_components(links.unionByName(more))
    members = (first.join(component, F.col("first") == F.col("node"), "left")
               .select("h1", "h2", "n_shingles",
                       F.coalesce("component", "first").alias("component_id")))
    result = signed.join(members, ["h1", "h2", "n_shingles"], "left")
    return result.select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc"), F.lit(NO_ID)).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component with all its columns: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so an id may be null, repeated or used for several
    texts. Null ids come last; between equal ids the text's hash and the row's number decide.
    """
    rows = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                              F.monotonically_increasing_id().alias("at")), "numbered")
    found = near_duplicates(rows.select(F.col("at").alias("doc_id"), F.col("row.text").alias("text")),
                            size, percent)
    rank = rows.select("at", F.struct(F.col("row.doc_id").isNull().alias("last"), "row.doc_id",
                                      F.xxhash64("row.text").alias("copy"), "at").alias("rank"))
    kept = (found.join(rank, found["doc_id"] == rank["at"]).groupBy("component_id")
            .agg(F.min("rank").alias("rank")).select("rank.at"))
    return rows.join(kept, "at", "left_semi").select("row.*")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every document by four-word shingles that agree to 85 %."""
    return near_duplicates(table(spark, base_dir, "documents"), size=4, percent=85)
