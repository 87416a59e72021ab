"""Packs tokenised documents into training sequences of a fixed length.

Best fit with bounded space: every task keeps a fixed number of sequences open, in
a bitset keyed by their free space, and puts each piece where the least space stays
free. When too many are open, the fullest closes first. Tasks pack what they read,
so no row is shuffled, and each leaves only its last open sequences part-filled.
"""

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "array<struct<start:bigint,length:bigint,token_ids:binary>>"
#: The column that holds a piece's place until it is split in two.
PLACE = "_place"


#: The vocabularies' only special token, whose id follows the merged ones.
END_OF_TEXT = "<|endoftext|>"
#: Longer runs of white space overflow the rank file's encoder, which splits texts by backtracking.
LONG_SPACE = re.compile(r"\s{10000}")


@functools.cache
def byte_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file: a base-64 token and its id on each line."""
    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        merged = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(merged)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merged, special_tokens=special)


@functools.cache
def _plain_encoding(vocabulary: str) -> Tokenizer:
    """The same encoding by a slower library that takes any text."""
    return Tokenizer.from_file(f"{vocabulary}.json")


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of ``text``; the special token in it gets its own id."""
    if LONG_SPACE.search(text):
        return np.array(_plain_encoding(vocabulary).encode(text, add_special_tokens=False).ids)
    return byte_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, with the remainder first."""
    ends = range(n_tokens % capacity or capacity, n_tokens + 1, capacity)
    return [(max(0, end - capacity), min(end, capacity)) for end in ends]


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, token_ids.

    A document is the ids of its text and then ``end_id``; a null text counts as
    empty. Only documents longer than ``capacity`` are cut. ``token_ids`` holds
    unsigned little-endian 32-bit ids. ``vocabulary`` is the path of the vocabulary on every worker, without the
    endings .tiktoken and .json of its two files.
    """

    def pieces(text: str | None) -> list[tuple[int, int, bytes]]:
        ids = np.append(token_ids(text or "", vocabulary), end_id).astype("<u4")
        return [(start, n, ids[start : start + n].tobytes()) for start, n in cut(len(ids), capacity)]

    encoded = F.udf(pieces, PIECES, useArrow=False)("text")
    found = docs.select("doc_id", F.posexplode(encoded).alias("piece", "at"))
    return found.select("doc_id", "piece", "at.*")


class OpenSequences:
    """A bounded number of part-filled sequences, found by free space."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free = 0  # bit n is set when a sequence with n free places is open
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.n_open -= 1
        if not self.by_space[space]:
            self.free ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece in the open sequence it fills best, or in a new one."""
        if fitting := self.free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = 1024, open_sequences: int = 8192) -> DataFrame:
    """``pieces`` with sequence_id and offset, their place in sequences of ``capacity``.

    ``length`` must be from 1 to ``capacity``, else the job fails. Each batch of rows
    is placed from the longest piece to the shortest, which leaves the fewest gaps.
    Columns already called sequence_id or offset are replaced. Python gets only the lengths,
    so the pieces themselves, which can hold all their ids, take no memory there.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            lengths = batch.to_numpy()
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"piece lengths must be from 1 to {capacity}")
            places = np.empty((len(lengths), 2), np.int64)
            for row in np.argsort(-lengths, kind="stable").tolist():
                places[row] = sequences.place(int(lengths[row]))
            yield pa.StructArray.from_arrays([pa.array(places[:, 0]), pa.array(places[:, 1])], names=["sequence_id", "offset"])

    # Placing a piece again would put it elsewhere.
    place = F.arrow_udf(placed, "struct<sequence_id:bigint,offset:bigint>").asNondeterministic()
    return pieces.withColumn(PLACE, place("length")).select(*pieces.columns, f"{PLACE}.*")
