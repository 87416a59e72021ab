"""A Merkle tree over the rows of a dataset, with a proof for every row.

The rows of a group are the leaves of one tree, in order of their key; the roots of the
groups are the leaves of another. Nodes are hashed in pairs. A row's proof lists the
siblings on its way up, so anyone holding the row, its proof and the root can tell
whether the row still is what it was.

A tree is worked on in blocks of 256 neighbouring leaves, so that a large group is spread
over many tasks. Within a block a node lies in the row of its first leaf: its sibling
is then a fixed number of rows away, which a lag or lead window reads.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import materialize

#: Levels of a tree that are built within one block, and the leaves of a block.
LEVELS = 8
BLOCK = 1 << LEVELS
PROOF = "array<struct<digest:string,left:boolean>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record, in hex: each field as its length in bytes, a colon and its text; null is a dash."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to."""

    def parent(node: Column, sibling: Column) -> Column:
        digest = F.coalesce(sibling["digest"], F.lit(""))
        return F.sha2(F.when(sibling["left"], F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, parent)


def _placed(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, the number of each in its group, ``size``, that of the group, and ``tree``, which names it.

    Trees are named in the order of their groups. Rows are dealt out by range of group and
    order, so only a row for each group and task is needed to number them all.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = nodes.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    numbered = in_order.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number"))
    numbered = materialize(numbered, "ordered-leaves")
    runs = numbered.groupBy(group, "part").agg(F.min("number").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select(
        F.col(group).alias("of"),
        F.col("part").alias("in"),
        (F.sum("n").over(earlier) - F.col("n") - F.col("start")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
        F.min("start").over(whole).alias("tree"),
    )
    runs = materialize(runs, "leaf-runs")
    found = numbered.join(runs, numbered[group].eqNullSafe(runs["of"]) & (numbered["part"] == runs["in"]))
    return found.withColumn("place", F.col("number") + F.col("shift")).drop("of", "in", "part", "number", "shift")


def _moved(move: Callable[[str, int], Column], column: str, rows: int) -> Column:
    """``column`` of the row that lies ``rows`` places away in the same block; ``move`` is a lag or lead."""
    return move(column, rows).over(Window.partitionBy("tree", "block").orderBy("place"))


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` after the levels of a block: their siblings by level, and in a block's first row the block's top."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    for level in range(levels):
        step = 1 << level
        slot, several = F.col("place") % (2 * step), F.col("size") > step
        right, left = _moved(F.lead, "node", step), _moved(F.lag, "node", step)
        nodes = nodes.withColumn(f"sibling_{level}", F.when(several & (slot == 0), right).when(several & (slot == step), left))
        parent = F.sha2(F.concat("node", F.coalesce(f"sibling_{level}", F.lit(""))), 256)
        nodes = nodes.withColumn("node", F.when(several & (slot == 0), parent).otherwise(F.col("node")))
    return nodes


def _descended(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the proof of every row, given that of its block's top in the block's first row."""
    for level in reversed(range(levels)):
        step = 1 << level
        slot, several = F.col("place") % (2 * step), F.col("size") > step
        above = F.when(slot == step, _moved(F.lag, "proof", step)).otherwise(F.col("proof"))
        nodes = nodes.withColumn("proof", above)
        own = F.array(F.struct(F.col(f"sibling_{level}").alias("digest"), (slot == step).alias("left")))
        nodes = nodes.withColumn("proof", F.when(several & (F.col("place") % step == 0), F.concat(own, "proof")).otherwise(F.col("proof")))
    return nodes


def _proven(nodes: DataFrame, within_forest: bool) -> DataFrame:
    """tree, place, row, subroot, root and proof of ``nodes`` (tree, place, size, node, row)."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = min(LEVELS, max(0, largest - 1).bit_length())
    climbed = materialize(_climbed(nodes, levels), "tree-levels")
    tops = climbed.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.lit(None).alias("row")
    )
    none = F.array().cast(PROOF)
    if largest > BLOCK:
        above = _proven(tops, within_forest)
    elif within_forest:
        trees = _placed(tops.select(F.lit(0).alias("forest"), "node", F.struct("tree", "node").alias("row")), "forest", ["row"])
        above = _proven(trees, False).select("row.tree", F.lit(0).alias("place"), F.col("row.node").alias("subroot"), "root", "proof")
    else:
        above = tops.select("tree", "place", F.col("node").alias("subroot"), F.col("node").alias("root"), none.alias("proof"))
    above = above.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
    return _descended(climbed.join(above, ["tree", "block"]), levels).select("tree", "place", "row", "subroot", "root", "proof")


def build_manifest(records: DataFrame, key: str, group: str) -> DataFrame:
    """``records``, which have a digest in ``leaf``, with ``subroot``, ``root`` and ``proof``.

    ``subroot`` is the root of the row's group, ``root`` that of all groups in their order,
    null first. Leaves ascend by ``key``, null first; rows with the same key by their
    digest, so that repeated rows give the same roots in any order. Every two consecutive
    nodes are hashed into one; a last node without a partner is hashed alone. ``proof``
    lists the siblings from the leaf to the root: their digest, null where there is none,
    and whether they stand on the left. Columns already called subroot, root or proof are
    replaced. An empty table gives an empty manifest.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    leaves = records.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("node"), F.struct(*kept).alias("row")
    )
    proven = _proven(_placed(materialize(leaves, "leaves"), "group", ["key", "node"]), True)
    return proven.select(*[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "proof")
