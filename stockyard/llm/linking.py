"""Links the similar ones among documents that share a bucket, without comparing every two of them.

An operator that looks for similar sets puts each set into buckets, so that similar sets
meet in one. In a bucket with many near copies of one text, nearly all are linked
with the one that shares most buckets. So that one is compared with all others first,
and links that only join what is joined already are never looked for.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import components
from stockyard.session import broadcast_ids, materialize, release_shuffles

#: Every two documents of a bucket are looked at once there are at most so many pairs for each row, or after so many rounds.
PAIRS_PER_ROW, ROUNDS = 64, 3


def _neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, size and node, those whose node can have a link in the bucket.

    Linked sets have similar sizes, so a bucket is cut where the next size is too far off,
    and a node alone in what is left goes. Every bucket gets a name made of its nodes, so
    that those with the same nodes become one. A batch's first and last bucket may go on
    outside, so they stay and keep their name.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, n, node = (batch[c].to_numpy() for c in ("bucket", "n", "node"))
        other = np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1])])
        bucket, n, node = bucket[other], n[other], node[other]
        cuts = (bucket[1:] != bucket[:-1]) | (100 * n[:-1] < percent * n[1:])
        begins = np.flatnonzero(np.concatenate([[True], cuts]))
        sizes = np.diff(np.append(begins, len(bucket)))
        mixed = node.view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
        names = np.add.reduceat(mixed ^ (mixed >> np.uint64(28)), begins).view(np.int64)
        names[[0, -1]] = bucket[begins[[0, -1]]]
        stays = sizes > 1
        stays[[0, -1]] = True
        rows = np.repeat(stays, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, sizes)[rows]), pa.array(node[rows])], names=["bucket", "node"])


def shared_buckets(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct (bucket, node) of ``rows`` (bucket, node, n) where another node of the bucket may share ``percent`` of the union.

    ``n`` is the size of the node's set. Buckets with the same nodes become one, so what is
    left hardly grows with the chance that unlike sets share a bucket. Rows are dealt out by range of bucket, size and
    node, which spreads a bucket of very many nodes over several tasks.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["bucket", "n", "node"]
    in_order = rows.select(keys).repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    shared = materialize(in_order.mapInArrow(lambda batches: _neighbours(batches, percent), "bucket bigint, node bigint"), "buckets")
    del in_order
    release_shuffles(spark)
    return shared.distinct()


def _open_buckets(rows: DataFrame) -> DataFrame:
    """Rows (bucket, node, component) of the buckets whose nodes aren't all in one component, with the bucket's ``members``."""
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.min("component").alias("x"), F.max("component").alias("y"))
    still = materialize(rows.join(sizes.where("x < y").select("bucket", "members"), "bucket"), "open-buckets")
    release_shuffles(rows.sparkSession)
    return still


def _likely_pairs(rows: DataFrame, may_be_linked: Callable) -> DataFrame:
    """Distinct pairs (a, b) of nodes of ``rows`` that share a bucket, are in different components and may be linked."""
    others = rows.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "sketch")])
    likely = may_be_linked(*map(F.col, ("n", "sketch", "other_n", "other_sketch")))
    apart = rows.join(others, "bucket").where((F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component")) & likely)
    return apart.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def outline(hashes: np.ndarray) -> bytes:
    """The size of a set, and for each class of hashes one bit: whether the class holds an odd number of them.

    There are four to eight classes for each hash, so an outline takes an eighth of its set at most.
    """
    classes = 1 << max(6, (4 * len(hashes) - 1).bit_length())
    held, times = np.unique(hashes & np.uint64(classes - 1), return_counts=True)
    odd = np.zeros(classes, bool)
    odd[held[times % 2 == 1]] = True
    return len(hashes).to_bytes(8, "little") + np.packbits(odd).tobytes()


def least_difference(a: bytes, b: bytes) -> tuple[int, int]:
    """Hashes that only one of two outlined sets has, at least, and the sum of the sets' sizes.

    A hash that only one set has changes one bit. The longer outline is folded to the shorter one's classes.
    """
    one, other = sorted((np.frombuffer(x, np.uint8, offset=8) for x in (a, b)), key=len)
    folded = np.bitwise_xor.reduce(other.reshape(-1, len(one)), 0)
    return int(np.bitwise_count(one ^ folded).sum()), sum(int.from_bytes(x[:8], "little") for x in (a, b))


def _confirmed(pairs: DataFrame, docs: DataFrame, whole_set: Callable, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets share at least ``percent`` of their union.

    Whole sets are large, so only those of pairs that the sets' outlines allow are brought together.
    """

    def described(text: str | None) -> tuple[bytes, bytes]:
        hashes = whole_set(text)
        return hashes.tobytes(), outline(hashes)

    def may_be_linked(a: bytes, b: bytes) -> bool:
        differing, total = least_difference(a, b)
        return (100 + percent) * differing <= (100 - percent) * total

    def linked(a: bytes, b: bytes) -> bool:
        shared, union = share_of_union(a, b)
        return 100 * shared >= percent * union

    pairs = materialize(pairs, "pairs")
    release_shuffles(docs.sparkSession)
    needed = broadcast_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    found = F.udf(described, "struct<hashes:binary,outline:binary>", useArrow=False)("text").alias("set")
    sets = materialize(docs.join(needed, "doc_id").select(F.col("doc_id").alias("node"), found).select("node", "set.*"), "whole-sets")
    for column, accepts in (("outline", may_be_linked), ("hashes", linked)):
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}")), side)
        accepted = pairs.where(F.udf(accepts, "boolean", useArrow=False)("of_a", "of_b"))
        pairs = materialize(accepted.select("a", "b").distinct(), "links")
    return pairs


def connected(
    rows: DataFrame,
    sketches: DataFrame,
    docs: DataFrame,
    may_be_linked: Callable[[Column, Column, Column, Column], Column],
    whole_set: Callable[[str | None], np.ndarray],
    percent: int,
) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every linked node of ``rows`` (bucket, node).

    Two nodes are linked when they share a bucket and the whole sets of hashes that ``whole_set``
    makes of their texts in ``docs`` (doc_id, text) share ``percent`` of their union. ``sketches`` (node, n,
    sketch) rule most other pairs out: ``may_be_linked`` takes size and sketch of both.
    No link between two components is missed.
    """
    found = None
    rows = _open_buckets(materialize(rows.withColumn("component", F.col("node")), "bucket-nodes"))
    for turn in range(ROUNDS + 1):
        total, pairs = rows.agg(F.count("*"), F.sum("members")).first()
        if not total:
            break
        last = turn == ROUNDS or (turn > 0 and pairs <= PAIRS_PER_ROW * total)
        if last:
            pairs = _likely_pairs(rows.join(sketches, "node"), may_be_linked)
        else:
            shares = rows.groupBy("node").agg(F.count("*").alias("shares"))
            top = F.max(F.struct("shares", "node", "component")).alias("top")
            hubs = rows.join(shares, "node").groupBy("bucket").agg(top)
            hubs = materialize(hubs.select("bucket", F.col("top.node").alias("hub"), F.col("top.component").alias("joined")), "hubs")
            apart = rows.join(hubs, "bucket").where("component != joined")
            pairs = apart.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
            for side in ("a", "b"):
                pairs = pairs.join(sketches.select(F.col("node").alias(side), F.struct("n", "sketch").alias(f"of_{side}")), side)
            likely = may_be_linked(*[F.col(c) for c in ("of_a.n", "of_a.sketch", "of_b.n", "of_b.sketch")])
            pairs = pairs.where(likely).select("a", "b")
        links = _confirmed(pairs, docs, whole_set, percent)
        found = links if found is None else found.union(links)
        if last:
            break
        # The top node of a bucket has met all others there.
        rest = rows.join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti").select("bucket", "node")
        joined = rest.join(components(found), "node", "left")
        rows = _open_buckets(joined.withColumn("component", F.coalesce("component", "node")))
    if found is None:
        return rows.select("node", "component")
    return components(found)


def share_of_union(a: bytes, b: bytes) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sets of 64-bit hashes."""
    one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared, len(one) + len(other) - shared
