"""A hash tree over a dataset, with a proof for every row.

Every row is a leaf, hashed field by field. Leaves form one binary tree per language, in the order of
their ids, and the trees' roots form one more, so a single root stands for the whole dataset. A row's
proof lists the hashes beside its way up: with them anyone can check a row against the root alone.

Rows are ranked in their tree, and blocks of neighbouring ranks are rolled up: the rank's binary digits
are grouped away one after another, each time nesting two child structs in their parent. All groupings
of a block share one shuffle. Blocks have a fixed size however large a language is; their roots are
rolled up in the same way until each tree has one. A final transform walks down the nested structs and
emits the proofs, without joining leaves to hashes.

Defined results: a null field is written ``-``; a null language has a tree of its own, which comes
first; rows with equal ids are ordered arbitrarily among themselves; an empty table has no rows; columns
that are not hashed are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a block: it holds two to this power leaves.
BLOCK_LEVELS = 9
STEPS = "array<struct<before:string,after:string>>"


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0 by ``place`` within ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks; only row counts per task and tree are combined afterwards.
    """
    kept = stored(rows.withColumn("tie", F.monotonically_increasing_id()), "tree-rows")
    order = ["tree", "place", "tie"]
    # The id is the task's number times 2**33 plus the row's place in the task.
    sorted_rows = stored(kept.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
                         .withColumn("at", F.monotonically_increasing_id())
                         .withColumn("task", F.shiftright("at", 33)), "tree-order")
    spans = sorted_rows.groupBy("tree", "task").agg(F.min("at").alias("first"),
                                                    F.count("*").alias("n"))
    offsets = spans.selectExpr(
        "tree AS t", "task AS k", "sum(n) OVER (PARTITION BY tree) AS size",
        "first - sum(n) OVER (PARTITION BY tree ORDER BY task) + n AS shift")
    joined = sorted_rows.join(offsets, F.col("tree").eqNullSafe(F.col("t"))
                              & (F.col("task") == F.col("k")))
    return joined.withColumn("rank", F.col("at") - F.col("shift")).select(
        *rows.columns, "rank", "size")


def rolled_up(nodes: DataFrame, levels: int) -> DataFrame:
    """One nested ``node`` for each ``block`` of two to the power of ``levels`` ranks of a tree."""
    digits = [f"digit{k}" for k in range(levels)]
    block = ["tree", "size", "block"]
    rows = nodes.select(
        "tree", "size", F.shiftright("rank", levels).alias("block"),
        *[F.shiftright("rank", k).bitwiseAND(F.lit(1)).alias(d) for k, d in enumerate(digits)],
        F.struct("hash", "rank", "item").alias("node")).repartition(*block)
    for k, digit in enumerate(digits):
        pair = rows.groupBy(*block, *digits[k + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("pair"))
        both = F.concat(F.col("pair")[0]["node"]["hash"],
                        F.coalesce(F.get("pair", F.lit(1))["node"]["hash"], F.lit("")))
        # A tree that has come down to one node is finished; until then every node is hashed.
        up = F.when(F.col("size") > 2 ** k, F.sha2(both, 256)).otherwise(both)
        rows = pair.select(*block, *digits[k + 1:], F.struct(
            up.alias("hash"), F.col("pair.node").alias("children")).alias("node"))
    return rows


def _leaves(node: Column, level: int, size: Column, way: Column) -> Column:
    """The leaves under a nested node, each with the hashes beside its way up."""
    if level == 0:
        return F.array(F.struct(node["rank"].alias("rank"), node["item"].alias("item"),
                                way.alias("way")))
    children = node["children"]

    def below(child: Column, place: Column) -> Column:
        step = F.struct(
            F.when(place == 1, children[0]["hash"]).otherwise(F.lit("")).alias("before"),
            F.when(place == 0, F.coalesce(F.get(children, F.lit(1))["hash"], F.lit("")))
            .otherwise(F.lit("")).alias("after"))
        hashed = F.when(size > 2 ** (level - 1), F.array(step)).otherwise(F.array().cast(STEPS))
        return _leaves(child, level - 1, size, F.concat(hashed, way))

    return F.flatten(F.transform(children, below))


def _proven(blocks: DataFrame, levels: int, above: DataFrame) -> DataFrame:
    """Rows of the blocks' leaves, given each block's own way up (``rank`` in ``tree``).

    A block and its way up meet by grouping, two rows a group.
    """
    block = blocks.select("tree", "block", "size", "node")
    ways = above.select("tree", F.col("rank").alias("block"), F.struct("subroot", "root", "way")
                        .alias("above"))
    both = (block.unionByName(ways, allowMissingColumns=True).groupBy("tree", "block")
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "above")]))
    leaves = both.select("tree", "above", F.explode(
        _leaves(F.col("node"), levels, F.col("size"), F.array().cast(STEPS))).alias("leaf"))
    return leaves.select("tree", "leaf.rank", "leaf.item", "above.subroot", "above.root",
                         F.concat("leaf.way", "above.way").alias("way"))


def prove(nodes: DataFrame, levels: int = BLOCK_LEVELS, single: bool = False) -> DataFrame:
    """The way up of every leaf.

    ``nodes`` has ``tree``, ``place`` (the order in the tree), ``hash`` and ``item``, a struct that is
    handed through. Returns ``tree``, ``item``, the tree's ``subroot``, the ``root`` of all trees and
    ``way``: per level the hashes ``before`` and ``after`` the row's own, from the leaf to the root.
    With ``single`` there is one tree only, whose subroot is the root.
    """
    nodes = ranked(nodes)
    biggest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = [stored(rolled_up(nodes, levels), "tree-blocks")]
    while biggest > 2 ** levels:
        biggest = -(-biggest // 2 ** levels)
        tiers.append(stored(rolled_up(tiers[-1].select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / 2 ** levels).alias("size"),
            "node.hash", F.lit(None).cast("int").alias("item")), levels), "tree-blocks"))
    tops = tiers[-1].select("tree", F.lit(0).cast("long").alias("rank"),
                            F.col("node.hash").alias("subroot"))
    if single:
        above = tops.withColumn("root", F.col("subroot")).withColumn(
            "way", F.array().cast(STEPS))
    else:
        over = prove(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                 F.col("subroot").alias("hash"),
                                 F.struct("tree", "subroot").alias("item")), levels, single=True)
        above = stored(over.select("item.tree", F.lit(0).cast("long").alias("rank"), "item.subroot",
                                   "root", "way"), "tree-tops")
    for blocks in reversed(tiers):
        above = _proven(blocks, levels, above)
    return above.drop("rank")


def folded(leaf: Column, way: Column) -> Column:
    """The root that a leaf's hash gives with the hashes beside its way."""
    return F.aggregate(way, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def build_manifest(docs: DataFrame, tree: str = "lang", order: str = "doc_id",
                   fields: Sequence[str] = FIELDS, found: dict[str, str] | None = None,
                   levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``way`` of every row.

    For an audit, ``found`` names columns that hold what a field was found to be later. Each row is
    then hashed again with these values and folded into ``folded_root``, which is the root only if
    nothing has changed; ``verified`` says so.
    """
    now = row_hash([(found or {}).get(f, f) for f in fields])
    nodes = docs.select(F.col(tree).alias("tree"), F.col(order).alias("place"),
                        row_hash(fields).alias("hash"), now.alias("now")).select(
        "tree", "place", "hash", F.struct("place", F.col("hash").alias("leaf"), "now").alias("item"))
    rows = prove(nodes, levels).select(
        F.col("item.place").alias(order), "item.leaf", "subroot", "root", "way",
        folded(F.col("item.now"), F.col("way")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def way_hash(way: Column) -> Column:
    """One hash over all hashes of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(way, lambda s: F.concat(s["before"], s["after"])), ""), 256)
