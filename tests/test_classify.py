"""The name classifier against a plain-Python version, and its held-out accuracy."""

import os
import random
from collections import Counter, defaultdict

import regex

from stockyard import schemas
from stockyard.operators import classify
from stockyard.plans import queries as Q
from tests.conftest import data_root

MISSING = (None, "", "N/A")


def _clean(value):
    return None if value in MISSING else value


def _distinct(rows):
    """One listing per ticker: the smallest (name, sector, industry, exchange), NULLs first."""
    best = {}
    for ticker, exchange, name, sector, industry in rows:
        name = None if name is None else name.replace("&#39;", "'")
        cand = (name, _clean(sector), _clean(industry), exchange)
        key = tuple((v is not None, v or "") for v in cand)
        if ticker not in best or key < best[ticker][0]:
            best[ticker] = (key, cand)
    return {t: c for t, (_, c) in best.items()}


def _words(name):
    if name is None:
        return set()
    return {w for w in regex.split(r"[^\p{L}\p{N}]+", name.lower()) if w}


def brute_force(rows):
    listings = _distinct(rows)
    training = {t: c for t, c in listings.items() if c[1] is not None and c[2] is not None}
    per_word = defaultdict(Counter)
    for name, sector, industry, _ in training.values():
        for w in _words(name):
            per_word[w][(sector, industry)] += 1
    pairs = Counter((c[1], c[2]) for c in training.values())
    majority = min(pairs, key=lambda p: (-pairs[p], p)) if pairs else (None, None)
    out = {}
    for ticker, (name, sector, industry, _) in listings.items():
        if sector is not None and industry is not None:
            continue
        known = [w for w in _words(name) if w in per_word]
        scores = Counter()
        for w in known:
            total = sum(per_word[w].values())
            for pair, n in per_word[w].items():
                scores[pair] += n / total
        if scores:
            rounded = {p: round(s, 9) for p, s in scores.items()}
            pair = min(rounded, key=lambda p: (-rounded[p], p))
            out[ticker] = (name, *pair, rounded[pair], len(known))
        else:
            out[ticker] = (name, *majority, None, 0)
    return out


def _made_up_listings(seed):
    """Made-up listings for the test: a small shared vocabulary, so words overlap and scores tie."""
    rng = random.Random(seed)
    vocab = ["alpha", "Beta", "GAMMA", "delta", "inc.", "corp", "holdings", "Über", "x1"]
    pairs = [("S1", "I1"), ("S1", "I2"), ("S2", "I1"), ("S3", "I3")]
    rows = []
    for i in range(60):
        name = " ".join(rng.sample(vocab, rng.randint(1, 3)))
        sector, industry = rng.choice(pairs) if rng.random() < 0.7 else rng.choice([(None, None), ("N/A", "I1"), ("S1", "")])
        rows.append((f"T{i}", "NYSE", name, sector, industry))
    rows += [
        ("T3", "AMEX", "aaa first by name", "S9", "I9"),  # a repeated ticker: the smaller name wins
        ("N1", "NYSE", None, None, None),  # no name at all
        ("N2", "NYSE", "", "N/A", "N/A"),  # empty name
        ("N3", "NYSE", " -- ;; ", None, "I1"),  # punctuation only
        ("N4", "NYSE", "unseen words only", None, None),
        ("N5", "NYSE", "Alpha&#39;s beta", "", ""),  # the apostrophe entity is cleaned first
        ("N6", "NYSE", "ALPHA alpha Alpha", None, None),  # repeated word counts once
    ]
    return rows


def test_predictions_equal_plain_python(spark):
    for seed in (1, 2, 3):
        rows = _made_up_listings(seed)
        df = spark.createDataFrame(rows, schemas.LISTINGS)
        got = {r["ticker"]: tuple(r)[1:] for r in classify.classify_missing(df).collect()}
        want = brute_force(rows)
        assert got.keys() == want.keys()
        for ticker, expected in want.items():
            g = got[ticker]
            assert g[:3] == expected[:3] and g[4] == expected[4], (ticker, g, expected)
            assert (g[3] is None) == (expected[3] is None)
            if expected[3] is not None:
                assert abs(g[3] - expected[3]) < 1e-8


def test_shuffle_join_gives_the_same_predictions(spark):
    df = spark.createDataFrame(_made_up_listings(4), schemas.LISTINGS)
    broadcast = sorted(classify.classify_missing(df).collect())
    shuffled = sorted(classify.classify_missing(df, max_rows=0).collect())
    assert broadcast == shuffled


def test_no_training_listing_leaves_predictions_empty(spark):
    rows = [("A", "NYSE", "alpha", None, None), ("B", "NYSE", "beta", "N/A", "")]
    got = classify.classify_missing(spark.createDataFrame(rows, schemas.LISTINGS)).collect()
    assert sorted((r["ticker"], r["sector"], r["industry"], r["known_words"]) for r in got) == [
        ("A", None, None, 0),
        ("B", None, None, 0),
    ]


def test_held_out_accuracy_where_names_carry_industry_words(spark):
    # Made-up company names for the test: a random stem, an industry word and a legal suffix.
    rng = random.Random(7)
    keywords = {
        "bancorp": ("FINANCE", "BANKS"),
        "pipelines": ("ENERGY", "PIPELINES"),
        "railway": ("TRANSPORT", "RAILROADS"),
        "pharma": ("HEALTH", "DRUGS"),
        "software": ("TECH", "SOFTWARE"),
    }
    stems = ["".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)) for _ in range(400)]
    rows = []
    for i, stem in enumerate(stems):
        word = rng.choice(list(keywords))
        suffix = rng.choice(["Inc.", "Corp.", "Ltd.", "Group"])
        sector, industry = keywords[word] if i % 10 else (None, None)
        rows.append((f"K{i}", "NYSE", f"{stem.title()} {word.title()} {suffix}", sector, industry))
    df = spark.createDataFrame(rows, schemas.LISTINGS)
    score = classify.cross_validated_accuracy(df).collect()[0]
    assert score["evaluated"] == sum(1 for r in rows if r[3] is not None)
    assert score["accuracy"] >= 0.95
    assert score["accuracy"] > score["majority_accuracy"] + 0.5
    predicted = {r["ticker"]: (r["sector"], r["industry"]) for r in classify.classify_missing(df).collect()}
    truth = {r[0]: keywords[r[2].split()[1].lower()] for r in rows if r[3] is None}
    assert predicted.keys() == truth.keys()
    assert sum(predicted[t] == truth[t] for t in truth) >= 0.95 * len(truth)


def test_every_classified_listing_is_evaluated_once(spark):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), name)
        if not os.path.isdir(folder):
            continue
        score = Q.classification_accuracy(spark, folder).collect()[0]
        assert score["evaluated"] == Q.classified_listings(spark, folder).count()
        assert 0 <= score["correct"] <= score["evaluated"]
        predicted = Q.missing_classification_model(spark, folder)
        unclassified = Q.distinct_listings(spark, folder).filter("sector IS NULL OR industry IS NULL")
        assert predicted.count() == unclassified.count()
        assert predicted.filter("sector IS NULL OR industry IS NULL").count() == 0
