"""Which documents the corpus pipeline drops as copies, and that the others stay where they are."""

import numpy as np
import pytest

from corpus_pipeline import drop_copies, drop_similar
from stockyard.llm.linking import least_difference, outline

DOCUMENTS = "doc_id long, text string"
LONG = " ".join(f"w{i}" for i in range(60))


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small enough to broadcast by itself, as with large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (2, "a  b"), (3, "c"), (4, None), (5, ""), (None, "c"), (None, "d"), (None, "d")]
    kept = drop_copies(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "a b"), (1, "other"), (3, "c"), (4, None), (None, "d")], key=str)


def test_documents_are_not_shuffled_to_drop_similar_ones(spark, no_small_tables, capsys):
    rows = [(1, LONG), (2, LONG + " end"), (3, "alone"), (None, LONG)]
    left = drop_similar(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    left.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, LONG), (3, "alone"), (None, LONG)], key=str)


def test_outlines_tell_long_sets_apart_and_never_overstate():
    draw = np.random.Generator(np.random.PCG64(3))
    hashes = np.unique(draw.integers(0, 1 << 64, 9000, np.uint64))
    for a, b in ((0, 0), (0, 1), (0, 900), (500, 3000), (4000, 5500), (9000, 9000)):
        one, other = hashes[a:], hashes[b:]
        differing, total = least_difference(outline(one), outline(other))
        assert total == len(one) + len(other)
        assert (b - a) / 2 <= differing <= b - a
    assert len(outline(hashes)) <= hashes.nbytes / 8 + 8
