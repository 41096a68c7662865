"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Each row is a leaf. The rows of one source form a tree in the order of their ids, and the roots
of these trees, in the order of the sources, form the tree above them. A row is proved by the
digests of the nodes beside its way to the root, so a copy of it can be checked without the rest.

All levels are tables. Nodes know their place, so each finds the nodes beside it by an equijoin on
computed places, and the first node of every run emits the parent. No task holds a tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts written one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: Sequence[str | Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stored rows with ``place``, their number from 0 in ascending order, nulls first.

    Rows are dealt out by ranges of the order, so only the size of each range is ordered in one task.
    """
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", ROW_BITS)
    sizes = dealt.groupBy(part.alias("part_")).agg(F.count("*").alias("size_"))
    before = F.sum("size_").over(Window.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part_", F.coalesce(before, F.lit(0)).alias("start_"))
    return (dealt.withColumn("part_", part).join(starts, "part_")
            .withColumn("place", F.col("start_") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1))
            .drop("part_", "start_"))


def grow(nodes: DataFrame, ways: int, largest: int) -> list[DataFrame]:
    """The levels of all trees from ``nodes`` (tree, place, size, digest and other columns), leaves first.

    ``size`` is the number of nodes that the tree has on the level, ``largest`` the greatest one.
    Each level gets ``before`` and ``after``: the digests beside a node in its run of ``ways`` nodes.
    """
    levels = []
    slot = F.col("place") % ways
    while True:
        level = nodes
        for shift in range(1, ways):
            beside = nodes.select("tree", F.col("place").alias("beside_"), F.struct("place", "digest").alias(f"beside_{shift}"))
            level = (level.withColumn("beside_", F.col("place") - slot + (slot + shift) % ways)
                     .join(beside, ["tree", "beside_"], "left").drop("beside_"))
        others = F.array_sort(F.array_compact(F.array(*[f"beside_{shift}" for shift in range(1, ways)])))
        side = lambda keep: F.array_join(F.transform(F.filter(others, keep), lambda n: n["digest"]), "")
        level = stored(level.select(
            *nodes.columns, side(lambda n: n["place"] < F.col("place")).alias("before"),
            side(lambda n: n["place"] > F.col("place")).alias("after")), "merkle_level")
        levels.append(level)
        if largest <= 1:
            return levels
        nodes = level.where((slot == 0) & (F.col("size") > 1)).select(
            "tree", (F.col("place") / ways).cast("long").alias("place"),
            F.ceil(F.col("size") / ways).alias("size"), digest(F.col("before"), F.col("digest"), F.col("after")).alias("digest"))
        largest = -(-largest // ways)


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``top``: the digest that remains of each tree."""
    return reduce(DataFrame.unionAll, [
        level.where("size = 1").select("tree", F.col("digest").alias("top")) for level in levels])


def paths(levels: list[DataFrame], above: DataFrame, ways: int) -> DataFrame:
    """The leaves with ``path``: the digests beside their way up, nearest first, then the path of
    their tree's top in ``above`` (tree, path and other columns, which leaves get as well)."""
    known = None
    more = [c for c in above.columns if c not in ("tree", "path")]
    for level in reversed(levels):
        done = level.where("size = 1").join(above, "tree")
        if known is not None:
            parents = stored(known.select("tree", F.col("place").alias("parent_"), "path", *more), "merkle_paths")
            own = F.array(F.struct("before", "after")).cast(STEPS)
            done = done.unionByName(
                level.where("size > 1").withColumn("parent_", (F.col("place") / ways).cast("long"))
                .join(parents, ["tree", "parent_"]).withColumn("path", F.concat(own, "path")).drop("parent_"))
        known = done
    return known


def manifest(rows: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
             received: Mapping[str, str] | None = None, ways: int = 3) -> DataFrame:
    """Prove every row of a dataset and check the values that a copy of it holds.

    ``columns`` are recorded, in this order. ``received`` names, for recorded columns, the column of
    ``rows`` that holds the copy's value; others are taken as recorded. Returns a row for each row:
    ``key``, ``group``, ``leaf``, ``subroot`` (of its group), ``root``, ``path`` (the digests before and
    after each node on the way to the root), ``folded_root`` (what the copy's row and the path give)
    and ``verified`` (whether that is the root).

    Rows without a group form the first group, rows without a key lead their group, rows with the same
    key follow each other by digest, and an empty text differs from none. No rows give no rows.
    Other columns play no part.
    """
    copy = [(received or {}).get(c, c) for c in columns]
    leaves = stored(rows.select(F.col(group).alias("group_"), F.col(key).alias("key_"), leaf(columns).alias("digest"),
                                leaf(copy).alias("received_")), "merkle_leaves")
    placed = numbered(leaves, ["group_", "key_", "digest"])
    groups = stored(placed.groupBy("group_").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "merkle_groups")
    count, largest = groups.agg(F.count("*"), F.max("size")).first()
    nodes = placed.join(groups.withColumnRenamed("group_", "name_"), F.col("group_").eqNullSafe(F.col("name_"))) \
        .select("tree", (F.col("place") - F.col("tree")).alias("place"), "size", "digest", "group_", "key_", "received_")
    trees = grow(nodes, ways, largest or 0)
    subroots = numbered(tops(trees), ["tree"]).select(
        F.lit(0).alias("tree"), "place", F.lit(count).alias("size"), F.col("top").alias("digest"), F.col("tree").alias("of"))
    crown = grow(subroots, ways, count)
    root = tops(crown).select("tree", F.col("top").alias("root"), F.array().cast(STEPS).alias("path"))
    above = stored(paths(crown, root, ways).select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "merkle_groups")
    folded = F.aggregate("path", F.col("received_"), lambda node, step: digest(step["before"], node, step["after"]))
    return (paths(trees, above, ways).withColumn("folded_root", folded)
            .select(F.col("key_").alias(key), F.col("group_").alias(group), F.col("digest").alias("leaf"), "subroot", "root",
                    "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def proof_digest(path: str = "path") -> Column:
    """One digest over all digests of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
