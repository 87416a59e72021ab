"""Groups near copies of documents by the minima of many hash functions.

The share of hash functions whose minimum over two sets is the same estimates how similar
the sets are. The minima are cut into bands; near copies agree in all minima of some band
and so meet in a bucket. Those that meet another are told apart by their rarest shingles, pairs
whose minima differ too much are ruled out, and the rest are compared on their whole sets. Links are joined by alternating large and small stars.
"""

import functools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.linking import connected, shared_buckets
from stockyard.llm.rare_shingles import commonness
from stockyard.llm.similar_documents import SKETCH as PARITIES
from stockyard.llm.similar_documents import Similarity, shingles, sketch
from stockyard.session import broadcast_ids, materialize

#: Bands and the minima in each. Of pairs that are 80 % similar, one in 20 million shares no band.
BANDS, ROWS = 32, 4
#: Sets are read in pieces of so many hashes, so that a very long text takes no more memory.
PIECE = 4096
#: 64-bit words of a sketch, which holds two bits of every minimum.
SKETCH = BANDS * ROWS // 32
LOW_BITS = 0x5555555555555555
DESCRIBED = "struct<n:bigint,digest:binary,sketch:array<bigint>,bands:array<bigint>,rare:array<bigint>>"


@functools.cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of the hash functions x -> factor * x + offset, modulo 2^64."""
    draw = np.random.Generator(np.random.PCG64(2024))
    factors, offsets = draw.integers(0, 1 << 64, (2, BANDS * ROWS), np.uint64)
    return factors | np.uint64(1), offsets


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set that isn't empty."""
    factors, offsets = _functions()
    pieces = range(0, len(hashes), PIECE)
    return np.min([(hashes[at : at + PIECE, None] * factors + offsets).min(0) for at in pieces], 0)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def describe(hashes: np.ndarray) -> tuple[list[int], list[int]]:
    """Sketch and bands of a set that isn't empty."""
    mixed = _scrambled(minima(hashes))
    pairs_of_bits = (mixed & np.uint64(3)).reshape(SKETCH, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in mixed.reshape(BANDS, ROWS).T:
        bands = _scrambled(bands * np.uint64(0x9E3779B97F4A7C15) + column)
    return np.bitwise_or.reduce(pairs_of_bits, 1).view(np.int64).tolist(), bands.view(np.int64).tolist()


def most_differing(percent: int) -> int:
    """So many minima of linked sets differ at most in the sketch, but for one pair in 10^9."""
    differs = 0.75 * (100 - percent) / 100
    count = BANDS * ROWS
    return int(count * differs + 7 * (count * differs * (1 - differs)) ** 0.5)


def find_near_copies(docs: DataFrame, percent: int = 80, size: int = 4) -> DataFrame:
    """For every row: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct ``size``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id that links
    reach, the document's own included, and that document is the one kept. A to Z count as
    lower case. A text with fewer words is one shingle; one without words, or null, is
    linked with nothing. Rows without a doc_id keep none unless an equal set has one; they
    are never the one kept. Rows that repeat a doc_id count as one document. Other columns are
    left out. Every link that is reported is exact; below 80 percent more would be missed.
    """

    similarity = Similarity(percent, commonness(docs, lambda text: shingles(text, size)))

    def described(text: str | None) -> tuple[int, bytes | None, list[int], list[int], list[int]]:
        hashes = shingles(text, size)
        if not len(hashes):
            return 0, None, [], [], []
        low_bits, bands = describe(hashes)
        both = sketch(hashes).tolist() + low_bits
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), both, bands, similarity.signatures(hashes).tolist()

    def may_be_linked(n: Column, bits: Column, other_n: Column, other_bits: Column) -> Column:
        # Minima estimate the likeness of sets of any size; parities tell short ones apart that are almost alike enough.
        near = similarity.may_be_linked(n, bits, other_n, other_bits)
        changed = [bits[i].bitwiseXOR(other_bits[i]) for i in range(PARITIES, PARITIES + SKETCH)]
        differing = sum(F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(LOW_BITS))) for x in changed)
        return near & (differing <= most_differing(percent))

    found = F.udf(described, DESCRIBED, useArrow=False)("text")
    sets = materialize(docs.select("doc_id", found.alias("set")).select("doc_id", "set.*"), "minima")
    first = F.min(F.struct("doc_id", "n", "sketch", "bands", "rare")).alias("first")
    nodes = sets.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(first)
    described_nodes = nodes.select("digest", F.col("first.doc_id").alias("node"), *[f"first.{c}" for c in ("n", "sketch", "bands", "rare")])
    nodes = materialize(described_nodes, "distinct-sets")
    # Many texts with a common passage can share a band, though few of them are near copies. Those that are share a rare shingle as well.
    near = broadcast_ids(shared_buckets(nodes.select(F.explode("bands").alias("bucket"), "node", "n"), percent).select("node").distinct())
    rows = shared_buckets(nodes.join(near, "node", "left_semi").select(F.explode("rare").alias("bucket"), "node", "n"), percent)
    sketches = nodes.select("node", "n", "sketch")
    groups = connected(rows, sketches, docs.select("doc_id", "text"), may_be_linked, lambda text: shingles(text, size), percent)
    ends = nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sets.join(ends, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")
    )
