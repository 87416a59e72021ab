"""Links documents whose sets of word shingles are similar, by a join on their rarest shingles.

Linked sets differ in few shingles, so they have at least one of their rarest in common,
whatever they contain. Only sets that share one are compared in full.
"""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.linking import connected, share_of_union, shared_buckets
from stockyard.llm.rare_shingles import commonness, rarest
from stockyard.session import materialize

#: 64-bit words of a sketch, which rules out most pairs where they are joined.
SKETCH = 16
DESCRIBED = "struct<n:bigint,digest:binary,set_key:bigint,sketch:array<bigint>,signatures:array<bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, or of all words if there are fewer.

    A to Z count as lower case; only ASCII white space parts words.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = hashes[: len(words) - size + 1].copy()
    for place in range(1, size):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
        runs += hashes[place : place + len(runs)]
    runs = np.sort(_mixed(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def _set_key(hashes: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of 64 * ``SKETCH`` classes of hashes: whether the class holds an odd number of them.

    A shingle that only one of two sets has changes one bit, so sketches differ in no more
    bits than their sets do in shingles.
    """
    odd = np.bincount((hashes % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


class Similarity:
    """Sets are linked when they share at least ``percent`` of their union."""

    def __init__(self, percent: int, common: np.ndarray | None = None):
        self.percent, self.common = percent, common

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        """The rarest shingles of a set by ``common``; linked sets have one in common."""
        return rarest(hashes, self.percent, self.common).view(np.int64)

    def may_be_linked(self, n: Column, bits: Column, other_n: Column, other_bits: Column) -> Column:
        """Whether sizes and sketches of two sets allow a link."""
        near = 100 * F.least(n, other_n) >= self.percent * F.greatest(n, other_n)
        differing = sum(F.bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(SKETCH))
        return near & ((100 + self.percent) * differing <= (100 - self.percent) * (n + other_n))

    def linked(self, a: bytes, b: bytes) -> bool:
        """Whether two sets of hashes are linked."""
        shared, union = share_of_union(a, b)
        return 100 * shared >= self.percent * union


def find_similar(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """For every document: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of distinct ``size``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id that links
    reach, the document's own included. A text with fewer words is one shingle; one
    without words, or null, is linked with nothing. Rows without a doc_id keep none
    unless an equal set has one. Rows that repeat a doc_id count as one document.
    """

    similarity = Similarity(percent, commonness(docs, lambda text: shingles(text, size)))

    def described(text: str | None) -> tuple[int, bytes | None, int | None, list[int], list[int]]:
        hashes = shingles(text, size)
        if not len(hashes):
            return 0, None, None, [], []
        signatures = similarity.signatures(hashes).tolist()
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), _set_key(hashes), sketch(hashes).tolist(), signatures

    found = F.udf(described, DESCRIBED, useArrow=False)("text")
    sets = materialize(docs.select("doc_id", found.alias("set")).select("doc_id", "set.*"), "shingle-sets")
    nodes = sets.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest", "set_key", "n", "sketch")
    nodes = materialize(nodes.agg(F.min("doc_id").alias("node")), "shingle-nodes")
    # Signatures go by the key of their set, so that copies of a set count once.
    signatures = sets.where("doc_id IS NOT NULL").select(F.explode("signatures").alias("bucket"), F.col("set_key").alias("node"), "n")
    rows = shared_buckets(signatures, percent)
    rows = rows.join(nodes.select(F.col("set_key").alias("key"), F.col("node").alias("first")), F.col("node") == F.col("key"))
    linked = connected(
        rows.select("bucket", F.col("first").alias("node")),
        nodes.select("node", "n", "sketch"),
        docs.select("doc_id", "text"),
        similarity.may_be_linked,
        lambda text: shingles(text, size),
        percent,
    )
    ends = nodes.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return sets.join(ends, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
