"""A Merkle tree over the records of a dataset, and proofs that a record is in it.

Records form one tree for each group; the groups' roots form a tree of their
own, whose root stands for the whole dataset. Of a tree's nodes only every
eighth level is stored. A proof needs the levels between as well: they are
computed again from the stored nodes below them, one aligned subtree of up to
256 nodes at a time, and dropped once the proof has what it needs.

Digests are SHA-256 in lower-case hex, and a node is the digest of its
children's digests joined as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.work_tables import saved

LEVELS = 8
WIDTH = 1 << LEVELS


def record_digest(*columns: Column) -> Column:
    """Digest of a record's values in the given order.

    Each value counts as its length in UTF-8 bytes, a colon and its text, and
    a null as ``-``, so no two different records read the same.
    """
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Tree:
    """Trees of one or more groups.

    ``levels`` holds the stored nodes in blocks, from the leaves up, and
    ``roots`` one row for each group: ``grp`` and ``digest``.
    """

    levels: list[DataFrame]
    roots: DataFrame


@dataclass(frozen=True)
class Manifest:
    """The trees of all groups, and the one over their roots."""

    records: Tree
    groups: Tree


def build_manifest(records: DataFrame, key: str, group: str, digest: str = "digest") -> Manifest:
    """Build the trees over records that come with their ``digest``.

    The leaves of a group ascend by ``key``, nulls first, and rows that repeat
    a key by digest. A null ``group`` is a group of its own, the first one.
    The other columns are stored beside the leaves and come back with their
    proofs, so they should be few and small. An empty dataset has no root.
    """
    others = F.struct(*[F.col(name) for name in records.columns if name != digest]).alias("item")
    leaves = records.select(F.col(group).alias("grp"), F.col(key).alias("key"), F.col(digest).alias("digest"), others)
    trees = _grow(saved(leaves, "leaves"))
    tops = trees.roots.select(F.lit(0).alias("grp"), F.col("grp").alias("key"), "digest", F.struct("grp").alias("item"))
    return Manifest(trees, _grow(tops))


def dataset_root(manifest: Manifest) -> str | None:
    """The digest that stands for the whole dataset; null if it is empty."""
    row = manifest.groups.roots.first()
    return row and row.digest


def _placed(rows: DataFrame) -> DataFrame:
    """Number each group's rows from 0 in the order of key and digest, with the group's size as ``n``.

    Sorting deals the rows to tasks by ranges, so a large group is spread over
    many of them; a row's number is its place in its task plus the group's
    rows in earlier tasks. Rows that are equal in all else are dealt by place.
    """
    order = ["grp", "key", "digest", "tie"]
    ranged = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = saved(
        ranged.select("grp", "digest", "item", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "leaves-in-order"
    )
    # one row for each task and group in it
    shares = ranged.groupBy("grp", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("grp")
    before = F.sum("rows").over(group.orderBy("task")) - F.col("rows")
    shares = shares.select(
        F.col("grp").alias("share_grp"), F.col("task").alias("share_task"), (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n")
    )
    same = F.col("grp").eqNullSafe(F.col("share_grp")) & (F.col("task") == F.col("share_task"))
    return ranged.join(shares, same).select("grp", (F.col("row") + F.col("shift")).alias("place"), "n", "digest", "item")


def _grow(rows: DataFrame) -> Tree:
    """Store the leaves and every eighth level above them, up to one node for each group."""
    levels, nodes = [], _placed(rows)
    while True:
        node = F.struct("place", "digest", *([] if levels else ["item"]))
        blocks = nodes.groupBy("grp", "n", F.floor(F.col("place") / WIDTH).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        levels.append(saved(blocks, f"tree-level-{LEVELS * len(levels)}"))
        nodes = _subtree(levels[-1]).select(
            "grp", F.col("block").alias("place"), F.ceil(F.col("n") / WIDTH).alias("n"), F.get(f"level_{LEVELS}", F.lit(0)).alias("digest")
        )
        if (levels[-1].agg(F.max("n")).first()[0] or 0) <= WIDTH:
            return Tree(levels, saved(nodes.select("grp", "digest"), "tree-roots"))


def _subtree(blocks: DataFrame) -> DataFrame:
    """All levels of each block's subtree, as arrays ``level_0`` to ``level_8``.

    A lone last node goes up by itself, but no higher than its group's root:
    a group of few nodes has fewer levels, and the rest repeat its root.
    """
    height = F.ceil(F.log2(F.least("n", F.lit(WIDTH)))).cast("int")
    tree = blocks.select("*", height.alias("height"), F.col("nodes.digest").alias("level_0"))
    for level in range(LEVELS):
        below = F.col(f"level_{level}")
        tree = tree.withColumn(f"level_{level + 1}", F.when(F.col("height") > level, _parents(below)).otherwise(below))
    return tree


def _parents(nodes: Column) -> Column:
    """The digests of every two neighbours, and of a last one alone."""
    lefts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(lefts, lambda at: F.sha2(F.concat(F.get(nodes, at), F.coalesce(F.get(nodes, at + 1), F.lit(""))), 256))


def _sibling(level: int, at: Column) -> Column:
    """The other child of a node's parent, ``level`` levels above the block's node ``at``; empty for a lone one."""
    place = F.shiftright(at, level)
    digest = F.coalesce(F.get(f"level_{level}", place.bitwiseXOR(F.lit(1))), F.lit(""))
    return F.struct((place % 2 == 1).alias("left"), digest.alias("digest"))


def _with_path(node: Column, at: Column, kept: list[str]) -> Column:
    """A node of a block with the steps up to the block's root and from there to the top."""
    own = F.slice(F.array(*[_sibling(level, at) for level in range(LEVELS)]), F.lit(1), F.col("height"))
    return F.struct(*[node[name].alias(name) for name in kept], F.concat(own, "upper_path").alias("path"))


def _paths(tree: Tree, above: DataFrame) -> DataFrame:
    """Continue the path of each group's root down to its leaves.

    ``above`` has ``grp``, ``place`` (0), ``path`` and further columns, which all leaves of a group get.
    """
    further = [name for name in above.columns if name not in ("grp", "place", "path")]
    for level, blocks in reversed(list(enumerate(tree.levels))):
        upper = above.select(F.col("grp").alias("upper_grp"), F.col("place").alias("upper_place"), F.col("path").alias("upper_path"), *further)
        joined = _subtree(blocks).join(upper, F.col("grp").eqNullSafe(F.col("upper_grp")) & (F.col("block") == F.col("upper_place")))

        kept = ["place", "digest", "item"] if level == 0 else ["place"]
        above = joined.select("grp", *further, F.inline(F.transform("nodes", lambda node, at: _with_path(node, at, kept))))
    return above


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """The proof of every record.

    Returns the records' own columns with ``leaf`` (the record's digest),
    ``path``, ``subroot`` (the root of its group) and ``root``. The path has
    one step for each level from the leaf to the root: the sibling's
    ``digest``, which is empty for a lone node, and whether it stands ``left``.
    """
    start = manifest.groups.roots.select(
        "grp", F.lit(0).alias("place"), F.array().cast("array<struct<left:boolean,digest:string>>").alias("path"), F.col("digest").alias("root")
    )
    groups = _paths(manifest.groups, start)
    above = groups.select("item.grp", F.lit(0).alias("place"), "path", F.col("digest").alias("subroot"), "root")
    return _paths(manifest.records, above).select("item.*", F.col("digest").alias("leaf"), "path", "subroot", "root")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a record's digest and its path.

    It equals the dataset's root only if the record is the one that was proven.
    """
    def step(digest: Column, sibling: Column) -> Column:
        joined = F.when(sibling["left"], F.concat(sibling["digest"], digest)).otherwise(F.concat(digest, sibling["digest"]))
        return F.sha2(joined, 256)

    return F.aggregate(path, leaf, step)


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a path, to compare whole proofs by."""
    return F.sha2(F.array_join(path["digest"], ""), 256)
