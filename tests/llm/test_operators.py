"""The corpus operators on small tables with nulls, copies, empty texts and clashing columns."""

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stockyard.llm.content_sort import find_copies
from stockyard.llm.packing import pack, token_pieces
from stockyard.llm.personal_data import find_personal_data, mask
from stockyard.llm.quality_model import quality_score, train_quality_model
from stockyard.llm.repeated_passages import remove_repeats
from stockyard.llm.similar_documents import find_similar
from stockyard.llm.token_quality import judge_fertility
from stockyard.llm.url_filter import Rule, filter_urls

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORDS = "the quick brown fox jumps over a lazy dog while seven grey owls watch from an old oak near our quiet river".split()
LONG = " ".join(f"{w}{i}" for i in range(6) for w in WORDS)
TEXTS = [
    (1, "a  b\tc"),
    (2, "a b c"),
    (2, "a b c"),
    (3, None),
    (4, ""),
    (5, LONG),
    (6, LONG.replace("owls3", "hawks")),
    (7, LONG + "\n" + LONG),
    (None, "a b c"),
    (8, "é" * 5000),
]
DOCUMENTS = "doc_id long, text string, lang string, n_chars long, kept string, component string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, None, "x", "y") for i, t in TEXTS], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_copies(docs, empty):
    rows = find_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    same = [r for r in rows if r["text_sha256"] == hashlib.sha256(b"a b c").hexdigest()]
    assert {(r["keep_id"], r["group_size"]) for r in same} == {(1, 4)}
    assert len(same) == 4 and sum(r["kept"] for r in same) == 1
    assert {r["keep_id"] for r in rows if r["doc_id"] in (3, 4)} == {3}
    assert find_copies(empty).count() == 0


def test_copies_that_fill_several_tasks(spark):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = find_copies(many)
    assert found.where("kept").count() == 1667 + 1
    assert found.where("group_size = 3333 AND keep_id = 1").count() == 3333


def test_similar_documents(docs, empty):
    found = {r["doc_id"]: r["component_id"] for r in find_similar(docs, 80, 5).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, None: 1}
    assert find_similar(empty, 80, 5).count() == 0


def test_similar_documents_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        words = list(base if draw.random() < 0.8 else draw.sample(base, 60))
        for _ in range(draw.randrange(9)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    least = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in find_similar(rows, 90, 3).collect()} == dict(enumerate(least))
    assert 1 < len(set(least)) < len(least)


def test_repeated_passages_go_from_later_documents(docs, empty):
    rows = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert rows[5]["text"] == LONG and rows[5]["n_removed"] == 0 and rows[3]["text"] is None
    passage = "First comes a sentence of nine plain words here. Then another one follows it with even more words. " * 2
    frame = docs.sparkSession.createDataFrame([(1, "Own start. " + passage), (2, passage + "Own end.")], "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in remove_repeats(frame).collect()}
    assert cleaned[2].strip() == "Own end." and cleaned[1].startswith("Own start. First")
    assert remove_repeats(empty).count() == 0


def test_repeated_passages_go_up_to_their_last_sentence(spark):
    passage = "".join(" ".join(f"{name}{i}" for i in range(n)) + ". " for name, n in (("a", 12), ("b", 12), ("c", 6)))
    frame = spark.createDataFrame([(1, passage + "One end."), (2, "Own start. " + passage + "Other end.")], "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in remove_repeats(frame).collect()}
    assert cleaned == {1: passage + "One end.", 2: "Own start. Other end."}


def test_personal_data_is_found_and_masked(spark, empty):
    # Made-up addresses and numbers; the card passes Luhn and the account passes mod 97.
    text = "Mail é a.b@x.org or card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.1, +1 (555) 010-9999, DE89 3704 0044 0532 0130 00"
    frame = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "1" * 100_000, "x")], "doc_id long, text string, email string")
    found = find_personal_data(frame)
    rows = {r["doc_id"]: r["personal_data"] for r in found.collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in rows[1]] == [
        ("email", "a.b@x.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    assert rows[2] == rows[3] == []
    masked = found.where("doc_id = 1").select(mask(F.col("text"), F.col("personal_data"))).first()[0]
    assert masked == "Mail é <EMAIL> or card <CARD>, host 10.0.0.256 and <IP>, <PHONE>, <IBAN>"
    assert find_personal_data(empty).count() == 0


def test_packed_sequences_have_no_gaps(docs, empty):
    pieces = pack(token_pieces(docs, os.path.join(VOCABULARIES, "byte_bpe_50k"), 2, capacity=64), capacity=64)
    by_sequence = {}
    for row in pieces.collect():
        assert len(row["token_ids"]) == 4 * row["length"]
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack(token_pieces(empty, os.path.join(VOCABULARIES, "byte_bpe_50k"), 2)).count() == 0


def test_pieces_are_placed_by_their_lengths_alone(docs, capsys):
    pack(token_pieces(docs, os.path.join(VOCABULARIES, "byte_bpe_50k"), 2)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"ArrowEvalPython \[placed\([^,]*\blength\b[^,]*\)", plan) and "MapInArrow" not in plan


def test_quality_model_separates_noise(spark, empty):
    rows = [(i, " ".join(WORDS[(i * k) % 22] for k in range(1, 40)) + ("!!! $$$ " * 20 if i % 2 else "."), 1 - i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("n_chars", F.length("text").cast("long"))
    model = train_quality_model(docs, docs.where("doc_id < 100").select("doc_id", "quality"))
    right = docs.where("doc_id >= 100").where((quality_score(model) >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 95
    untrained = train_quality_model(empty, docs.select("doc_id", "quality"))
    assert spark.createDataFrame([(None, None)], "text string, n_chars long").select(quality_score(untrained)).first()[0] == 0.5


def test_token_quality_keeps_every_row(docs, empty):
    model = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    rows = judge_fertility(docs, model).collect()
    assert len(rows) == len(TEXTS) and not any(r["kept"] for r in rows if r["doc_id"] in (1, 3, 4, 8))
    assert {r["n_words"] for r in rows if r["doc_id"] == 5} == {len(re.findall(r"\S+", LONG))}
    assert judge_fertility(empty, model).count() == 0


def test_url_rules_and_list(spark):
    urls = ["http://A.Bad.org/x?q", "http://bad.org/ok/1", "https://fine.net?x", "no address", None, "x://listed.net#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/ok/")]
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules, F.col("host") == "listed.net").collect()}
    assert rows == {
        0: ("a.bad.org", "/x", "bad.org/", "block"),
        1: ("bad.org", "/ok/1", "bad.org/ok/", "allow"),
        2: ("fine.net", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("listed.net", "", None, "block"),
    }
