"""Finds secrets in texts: keyword search, anchored patterns, embedded checksums.

An Aho-Corasick automaton finds every place where a secret can begin. Only there
is the kind's pattern tried, anchored to that place, so ordinary prose is read once
by the automaton and never by the patterns. Tokens that carry a checksum of their
own payload are reported only when it is right.
"""

import functools
import re
import zlib
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
HEX_DIGITS = "0123456789abcdef"
#: A run of hexadecimal digits has no keyword; any of its first four digits together serve as one.
HEX_SEED = 4
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[opsur]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}

SPANS = "array<struct<kind:string,start:int,end:int>>"


def payload_checksum(payload: str) -> str:
    """The six base-62 digits of the payload's CRC-32 that end a checksummed token."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _confirmed(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    if kind == "hex":
        return len(match[0]) >= 24
    return payload_checksum(match[1]) == match[2]


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    words = {word: "assign" for word in ASSIGN_WORDS} | {"akia": "access", "npm_": "npm"}
    words |= {f"gh{x}_": "github" for x in "opsur"}
    words |= {"".join(x): "hex" for x in product(HEX_DIGITS, repeat=HEX_SEED)}
    found = ahocorasick.Automaton()
    for word, kind in words.items():
        found.add_word(word, (len(word) - 1, kind))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """Lower case at unchanged positions."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind.

    Matches of one kind never overlap: the leftmost wins, and a match that fails its
    length or checksum test still uses up its characters. Positions count code points.
    """
    if not text:
        return []
    after = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (reach, kind) in _automaton().iter(_lowered(text)):
        start = last - reach
        if start < after[kind] or not (match := PATTERNS[kind].match(text, start)):
            continue
        after[kind] = match.end()
        if _confirmed(kind, match):
            spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets`` of (kind, start, end) spans.

    A null or empty text has none. A column of ``docs`` that is already called
    ``secrets`` is replaced. Texts reach Python a hundred rows at a time, so memory
    is bounded by the longest texts and not by the partition.
    """
    return docs.withColumn("secrets", F.udf(secret_spans, SPANS, useArrow=False)(F.col(text)))
