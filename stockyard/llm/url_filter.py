"""Allows or blocks pages by their address: path rules first, then a list of hosts.

The list is held as a cascade of Bloom filters. The first holds the listed hosts, the
second the other hosts of the corpus that the first takes for listed, the third the
listed ones that the second takes for others, and so on until no mistake is left. As the
corpus's complete set of hosts is known, membership is exact, and pages are judged
without a join and without a shuffle.
"""

import math
import pickle
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize

#: Hosts per cascade, so that each is built in one small task.
SHARD_HOSTS = 50_000
#: Bytes of cascades that are sent to the tasks at a time.
BROADCAST_BYTES = 64 << 20


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


class Bloom:
    """A Bloom filter; each ``level`` of a cascade hashes differently."""

    def __init__(self, keys: list[str], rate: float, level: int):
        self.level = level
        self.n_bits = max(64, math.ceil(len(keys) * -math.log(rate) / math.log(2) ** 2))
        self.n_hashes = max(1, round(-math.log2(rate)))
        self.bits = bytearray(self.n_bits // 8 + 1)
        for key in keys:
            for place in self._places(key):
                self.bits[place >> 3] |= 1 << (place & 7)

    def _places(self, key: str) -> Iterable[int]:
        step, first = divmod(xxhash.xxh3_128_intdigest(key, self.level), 1 << 64)
        return ((first + i * (step | 1)) % self.n_bits for i in range(self.n_hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[place >> 3] >> (place & 7) & 1 for place in self._places(key))


def build_cascade(listed: list[str], others: list[str]) -> list[Bloom]:
    """Filters that tell ``listed`` from ``others`` without mistakes."""
    levels: list[Bloom] = []
    while listed:
        rate = 0.5 if levels else min(0.5, len(listed) / max(1, len(others)) / math.sqrt(2))
        levels.append(Bloom(listed, rate, len(levels)))
        listed, others = [key for key in others if key in levels[-1]], listed
    return levels


def is_listed(cascade: list[Bloom], key: str) -> bool:
    """Whether ``key``, one of the keys that the cascade was built from, is a listed one."""
    for level, bloom in enumerate(cascade):
        if key not in bloom:
            return level % 2 == 1
    return len(cascade) % 2 == 1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for a null address or one without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def _shard(host: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(host), F.lit(shards))


def filter_urls(pages: DataFrame, rules: list[Rule], listed: Column) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest rule that fits decides; ``rule`` is its host and path, else null. Other
    pages are blocked when their host is listed. ``listed`` is a condition on ``host`` that
    says which of the corpus's hosts the list holds. An empty host is never listed.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.select("*", rule.alias("rule"), verdict.alias("verdict"))

    hosts = judged.where("host != ''").select("host").distinct().withColumn("listed", F.coalesce(listed, F.lit(False)))
    hosts = materialize(hosts, "hosts")
    shards = hosts.count() // SHARD_HOSTS + 1

    def built(keys: pd.DataFrame) -> pd.DataFrame:
        cascade = build_cascade(list(keys.host[keys.listed]), list(keys.host[~keys.listed]))
        return pd.DataFrame({"shard": [keys.shard.iloc[0]], "cascade": [pickle.dumps(cascade)]})

    sharded = hosts.withColumn("shard", _shard(F.col("host"), shards)).groupBy("shard")
    cascades = materialize(sharded.applyInPandas(built, "shard bigint, cascade binary"), "cascades")
    size = cascades.agg(F.sum(F.length("cascade"))).first()[0] or 0
    turns = size // BROADCAST_BYTES + 1
    for turn in range(turns):
        judged = _judge_shards(judged, cascades.where(F.col("shard") % turns == turn), shards, turns, turn)
        if turn + 1 < turns:  # a stage then holds one turn's cascades only
            judged = materialize(judged, "judged-pages")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def _judge_shards(judged: DataFrame, cascades: DataFrame, shards: int, turns: int, turn: int) -> DataFrame:
    """Verdicts of the pages without one whose host belongs to this turn's cascades."""
    held = {row["shard"]: pickle.loads(row["cascade"]) for row in cascades.collect()}
    sent = judged.sparkSession.sparkContext.broadcast(held)

    @F.udf("string", useArrow=False)
    def by_list(host: str, shard: int) -> str:
        return "block" if is_listed(sent.value.get(shard, []), host) else "allow"

    shard = _shard(F.col("host"), shards)
    due = F.col("verdict").isNull() & (F.col("host") != "") & (shard % turns == turn)
    return judged.withColumn("verdict", F.when(due, by_list("host", shard)).otherwise(F.col("verdict")))
