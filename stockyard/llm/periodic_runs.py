"""Finds and collapses stretches of a text that repeat the same words over and over.

A suffix automaton holds every sequence of words of a text, and the tree of its suffix
links is kept as a link-cut tree. Reading the text word by word, the path from the
current end to the root is recoloured with that end; the colours it had, few on average,
tell where its suffixes ended last. A suffix that is longer than the distance to its
last end repeats itself, and grows into a run as more words follow.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and so many repetitions of its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: So many consecutive words of every run occurred one period before.
GRAM = LEAST_WORDS - 1
#: Rounds that narrow down where runs can be. More of them only save time.
ROUNDS = 20
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>"


def _stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """(begin, end) of ranges of words such that every run lies within one of them.

    Where a run goes on, each sequence of ``GRAM`` words was there at most a period ago,
    and a run has ``LEAST_PERIODS`` of them.
    """
    n = len(hashes) - GRAM + 1
    if n < 2:
        return []
    grams = np.zeros(n, np.uint64)
    for place in range(GRAM):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[place : place + n]
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    distance = np.full(n, len(hashes))
    distance[order[1:][again]] = np.diff(order)[again]
    likely = distance < len(hashes)
    for _ in range(ROUNDS):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], likely, [False]])))
        begins, ends = edges[::2], edges[1::2]
        periods = (ends - begins + GRAM - 1) // (LEAST_PERIODS - 1)
        stays = np.zeros(n, bool)
        stays[likely] = distance[likely] <= np.repeat(periods, ends - begins)
        if (stays == likely).all():
            break
        likely = stays
    return [(max(0, b - p), e + GRAM - 1) for b, e, p in zip(begins.tolist(), ends.tolist(), periods.tolist())]


class Suffixes:
    """The suffix automaton of a list of words: suffix link and longest length of each state, and the state of each prefix."""

    def __init__(self, words: list):
        self.link, self.length, self.prefixes = [-1], [0], []
        following: list[dict] = [{}]
        last = 0
        for word in words:
            state = self._add(following, self.length[last] + 1, {})
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = self.link[at]
            if at >= 0:
                target = following[at][word]
                if self.length[target] > self.length[at] + 1:
                    copy = self._add(following, self.length[at] + 1, dict(following[target]))
                    self.link[copy], self.link[target] = self.link[target], copy
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = self.link[at]
                    target = copy
                self.link[state] = target
            else:
                self.link[state] = 0
            self.prefixes.append(state)
            last = state

    def _add(self, following: list[dict], length: int, words: dict) -> int:
        following.append(words)
        self.length.append(length)
        self.link.append(0)
        return len(self.length) - 1


class ColouredPaths:
    """The paths of a tree, each of one colour, as splay trees ordered by depth; only a splay tree's root knows the colour."""

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.above, self.below = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _is_top(self, x: int) -> bool:
        p = self.up[x]
        return p < 0 or (self.above[p] != x and self.below[p] != x)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        p = up[x]
        g = up[p]
        if above[p] == x:
            moved = above[p] = below[x]
            below[x] = p
        else:
            moved = below[p] = above[x]
            above[x] = p
        if moved >= 0:
            up[moved] = p
        if g >= 0:
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        while not self._is_top(x):
            p = self.up[x]
            if self._is_top(p):
                self.colour[x] = self.colour[p]
            else:
                g = self.up[p]
                if self._is_top(g):
                    self.colour[x] = self.colour[g]
                self._rotate(p if (self.above[g] == p) == (self.above[p] == x) else x)
            self._rotate(x)

    def recolour(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Gives the path from ``x`` to the root one colour; returns (lowest node, colour) of each part it had."""
        parts, lower = [], -1
        while x >= 0:
            self._splay(x)
            parts.append((x, self.colour[x]))
            cut = self.below[x]
            if cut >= 0:
                self.colour[cut] = self.colour[x]
            self.below[x] = lower
            lower, x = x, self.up[x]
        self.colour[lower] = colour
        return parts


def _repetitions(words: list) -> dict[tuple[int, int], int]:
    """End of each long enough repetition in ``words``, by its start and period."""
    suffixes = Suffixes(words)
    paths = ColouredPaths(suffixes.link)
    found = {}
    for end, state in enumerate(suffixes.prefixes, 1):
        for lowest, last_end in paths.recolour(state, end):
            period, same = end - last_end, suffixes.length[lowest]
            if last_end >= 0 and same >= (LEAST_PERIODS - 1) * period and same + period >= LEAST_WORDS:
                found[end - same - period, period] = end
    return found


def word_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start and period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = set()
    for begin, stop in _stretches(hashes):
        for (start, period), end in _repetitions(words[begin:stop]).items():
            start, end = start + begin, end + begin
            # A range can cut off a neighbouring run.
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            runs.add((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that lie in a run after its first period."""
    edges = defaultdict(int)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept, at, depth = [], 0, 0
    for place in sorted(edges):
        if not depth:
            kept += words[at:place]
        at, depth = place, depth + edges[place]
    return kept + words[at:]


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length, period), in words from 0, and ``collapsed``, the text without the repetitions.

    A run is a stretch of at least six words and four times its smallest period that no
    neighbouring word extends. Words are parted by ASCII white space and compared exactly;
    in ``collapsed`` they are joined by one space. A null text has no words. Columns
    already called runs or collapsed are replaced.
    """

    def described(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
        words = (text or "").encode().split()
        runs = word_runs(words)
        return runs, b" ".join(collapse(words, runs) if runs else words).decode()

    found = F.udf(described, FOUND, useArrow=False)("text")
    kept = [docs[c] for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, found.alias("runs")).select(
        *[c for c in docs.columns if c not in ("runs", "collapsed")], F.col("runs.text").alias("collapsed"), F.col("runs.runs").alias("runs")
    )
