"""Names a set of shingles by its rarest ones, so that similar sets meet and few others do.

Two sets that share enough of their union can't differ in all of the few shingles that come
first in an order common to all sets. With the rarest first, texts that only share common
passages seldom meet. How common a shingle is only decides the order, so an estimate will
do: shingles are counted by class, in a table whose size doesn't depend on the documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Row

#: Shingles are counted in so many classes, and the counts travel in blocks.
CLASSES, BLOCK = 1 << 22, 1 << 16


def commonness(docs: DataFrame, whole_set: Callable[[str | None], np.ndarray]) -> np.ndarray:
    """For each class of hashes, eight times the logarithm of how many the sets of all texts in ``docs`` (text) hold."""

    def count(rows: Iterator[Row]) -> Iterator[tuple[int, bytes]]:
        counts = np.zeros(CLASSES, np.uint32)
        for (text,) in rows:
            # A set can hold several hashes of one class; counting them once is near enough.
            counts[whole_set(text) % np.uint64(CLASSES)] += np.uint32(1)
        for number, block in enumerate(counts.reshape(-1, BLOCK)):
            if block.any():
                yield number, np.minimum(block, 255).astype(np.uint8).tobytes()

    def add(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
        sums = {}
        for number, counts in rows:
            sums[number] = sums.get(number, np.uint64(0)) + np.frombuffer(counts, np.uint8)
        for number, total in sums.items():
            yield number, np.minimum(8 * np.log2(1.0 + total), 255).astype(np.uint8).tobytes()

    found = np.zeros((CLASSES // BLOCK, BLOCK), np.uint8)
    # Rows travel in small batches here, so that long texts take little memory.
    counted = docs.select("text").rdd.mapPartitions(count)
    for number, common in counted.partitionBy(CLASSES // BLOCK // 4).mapPartitions(add).collect():
        found[number] = np.frombuffer(common, np.uint8)
    return found.ravel()


def rarest(hashes: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The rarest of a set's sorted hashes, so many that any set with ``percent`` of the union in common has one of them.

    Without ``common``, the smallest hashes count as the rarest.
    """
    most = len(hashes) - -(-percent * len(hashes) // 100) + 1
    if common is None or not len(hashes):
        return hashes[:most]
    return hashes[np.argsort(common[hashes % np.uint64(CLASSES)], kind="stable")[:most]]
