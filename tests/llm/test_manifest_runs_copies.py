"""The dataset manifest, periodic runs and near copies against plain readings, on small odd tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stockyard.llm import linking
from stockyard.llm.merkle_manifest import build_manifest, folded_root, record_digest
from stockyard.llm.near_copies import find_near_copies
from stockyard.llm.periodic_runs import collapse, find_runs, word_runs
from stockyard.llm.similar_documents import find_similar
from stockyard.session import materialize

DOCUMENTS = "doc_id long, text string, lang string, root string, runs string, kept string"


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_confirms_every_row_and_only_as_it_was(spark, empty):
    ids = [None, 5, 5, *range(10, 700)]
    rows = [(i, "é" if n % 3 else None, (None, "de", "en", "en")[n % 4], "old", "r", "k") for n, i in enumerate(ids)] + [(9999, "", "zh", "old", "r", "k")]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("leaf", record_digest(F.col("doc_id"), F.col("text")))
    found = build_manifest(docs, "doc_id", "lang").withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    groups = {}
    for i, text, lang, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*parts(r)))):
        groups.setdefault(lang, []).append(digest(*parts((i, text))))
    subroots = {lang: root_of(leaves) for lang, leaves in groups.items()}
    root = root_of([subroots[lang] for lang in (None, "de", "en", "zh")])
    assert len(found) == len(rows)
    assert {(r["lang"], r["subroot"]) for r in found} == set(subroots.items())
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}
    assert build_manifest(empty.withColumn("leaf", F.lit("x")), "doc_id", "lang").count() == 0


def parts(row):
    return ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]]


def all_runs(words):
    """Every run, by trying every period."""
    n, found = len(words), set()
    for period in range(1, n):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start = at - period
            shorter = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not shorter:
                found.add((start, end - start, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_are_those_found_by_trying_every_period():
    draw = random.Random(4)
    for _ in range(1500):
        words, kinds = [], draw.choice([1, 2, 3, 10])
        for _ in range(draw.randrange(6)):
            unit = [draw.randrange(kinds) for _ in range(draw.randrange(1, 7))]
            words += (unit * draw.randrange(1, 8))[: draw.randrange(1, 60)]
        runs = word_runs(words)
        assert runs == all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in gone]


def test_runs_of_a_table(spark, empty):
    texts = ["a b " * 4, "x\ta\na a a a a", "a a a a a", None, "", "ja " * 100_000]
    docs = spark.createDataFrame([(i, t, None, None, "old", None) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r["doc_id"]: (r["collapsed"], [tuple(x) for x in r["runs"]]) for r in find_runs(docs).collect()}
    assert found == {
        0: ("a b", [(0, 8, 2)]), 1: ("x a", [(1, 6, 1)]), 2: ("a a a a a", []), 3: ("", []), 4: ("", []), 5: ("ja", [(0, 100_000, 1)]),
    }
    assert find_runs(empty).count() == 0


def test_near_copies_match_a_comparison_of_all_pairs(spark, empty):
    draw = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = [None, "", "one two", "One\ttwo", "one two three"]
    for _ in range(150):
        words = list(base if draw.random() < 0.8 else draw.sample(base, 60))
        for _ in range(draw.randrange(7)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, None, None, None, "old") for i, t in enumerate(texts)] + [(None, "one two", *[None] * 4)], DOCUMENTS)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in find_near_copies(docs).collect()}
    assert found.pop(None) == (1, 2, False)
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group)
    assert find_near_copies(empty).count() == 0


def rows_written(monkeypatch, name):
    """The numbers of rows that linking writes for the purpose ``name``, as they come."""
    counts = []

    def counted(df, purpose):
        written = materialize(df, purpose)
        counts.extend([written.count()] * (purpose == name))
        return written

    monkeypatch.setattr(linking, "materialize", counted)
    return counts


def test_texts_with_a_common_passage_are_not_compared_in_pairs(spark, monkeypatch):
    compared = rows_written(monkeypatch, "pairs")
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(25))) for i in range(80)]
    found = find_near_copies(spark.createDataFrame([*rows, (80, rows[7][1] + " end")], "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i for i in range(80)} | {80: 7}
    assert 0 < sum(compared) <= 81


def test_texts_almost_alike_enough_are_not_compared_in_pairs(spark, monkeypatch):
    compared = rows_written(monkeypatch, "pairs")
    draw = random.Random(8)
    texts = []
    for i in range(80):
        words = [f"w{j}" for j in range(150)]
        for at in draw.sample(range(0, 150, 5), 5):
            words[at] = f"own{i}x{at}"
        texts.append(" ".join(words))
    found = find_near_copies(spark.createDataFrame([*enumerate(texts), (80, texts[7] + " end")], "doc_id long, text string"))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    linked = sum(100 * len(a & b) >= 80 * len(a | b) for n, a in enumerate(sets) for b in sets[:n])
    assert found.where("doc_id = 80").first()["component_id"] <= 7
    assert sum(compared) <= 3 * (linked + 81)


def test_unlike_sets_that_share_shingles_leave_their_buckets(spark, monkeypatch):
    met = rows_written(monkeypatch, "bucket-nodes")
    # Each short text shares a passage with one that is three times as long.
    texts = [f"a{i} b{i} c{i} d{i} " + " ".join(f"own{i}x{j}" for j in range(n)) for i in range(100) for n in (8, 32)]
    found = find_similar(spark.createDataFrame([*enumerate(texts), (200, texts[7] + " end")], "doc_id long, text string"), 90, 3)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i for i in range(200)} | {200: 7}
    # The first and last bucket of each of eight tasks are left, whatever they hold.
    assert 2 <= sum(met) <= 40
