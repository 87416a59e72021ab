"""Quality rules from how well a public vocabulary fits a text.

Natural prose costs a steady number of characters per token in its language. Broken
encodings, symbol noise and shouting cost more tokens, more single-byte tokens, or
use few different ones. The bands of normal values are measured per language and
text length over the whole corpus, so no language is judged by another's norm.
"""

import functools
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5

MEASURED = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "n_tokens:bigint,chars_per_token:double,byte_share:double,entropy:double>"
)
#: Fertility measures with the least width of their band's margin.
MEASURES = {"chars_per_token": 0.2, "byte_share": 0.03, "entropy": 0.4}


@functools.cache
def _vocabulary(model: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """A SentencePiece vocabulary and which of its ids stand for single bytes."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def count_words(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words inside repeated windows.

    Only ASCII white space parts words. A word counts as repeated when any window of
    five words around it occurs again in the text.
    """
    words = text.encode().split()
    blank = sum(map(text.count, WHITE_SPACE))
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated, covered = 0, 0
    times = Counter(windows)
    if len(times) < len(windows):
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + WINDOW - max(start, covered)
                covered = start + WINDOW
    return (
        len(words),
        len(text) - blank,
        sum(map(text.count, SYMBOLS)),
        sum(lines.values()) - len(lines),
        repeated,
    )


def fertility(text: str, model: str) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of single-byte tokens, and token entropy in bits."""
    pieces, is_byte = _vocabulary(model)
    ids = np.array(pieces.encode(text, num_threads=1), np.int64)
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    times = np.bincount(ids)
    shares = times[times > 0] / len(ids)
    return len(ids), len(text) / len(ids), float(is_byte[ids].mean()), float(-(shares * np.log2(shares)).sum())


def judge_fertility(docs: DataFrame, model: str, margin: float = 3.0) -> DataFrame:
    """``doc_id`` with word counts, fertility measures, ``fits`` and ``kept`` for every document.

    ``fits`` is false when a measure lies further outside the quartiles of its language
    and length class than ``margin`` times their distance. Texts of one class have
    token counts with the same number of binary digits; equal texts count once in the
    quartiles, so many copies cannot move them. ``kept`` also needs ten words and at
    most a fifth of the words in repeated windows. Null texts count as empty and are
    not kept; a null language is a language of its own. ``model`` is the SentencePiece
    vocabulary's file on every worker.
    """

    def measured(text: str | None) -> tuple:
        return (*count_words(text or ""), *fertility(text or "", model))

    found = F.udf(measured, MEASURED, useArrow=False)("text")
    rows = docs.select("doc_id", "lang", found.alias("m")).select("doc_id", "lang", "m.*")
    rows = materialize(rows.withColumn("length_class", F.length(F.bin("n_tokens"))), "fertility")
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_band") for m in MEASURES]
    texts = rows.groupBy("lang", "length_class", "n_tokens", "word_chars", *MEASURES).agg(F.lit(1).alias("one"))
    bands = texts.groupBy(F.col("lang").alias("of_lang"), F.col("length_class").alias("of_class")).agg(*quartiles)
    judged = rows.join(
        bands, F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("length_class") == F.col("of_class")), "left"
    )
    fits = F.lit(True)
    for measure, least in MEASURES.items():
        low, high = F.col(f"{measure}_band")[0], F.col(f"{measure}_band")[1]
        width = F.greatest(margin * (high - low), F.lit(least))
        fits &= F.col(measure).between(low - width, high + width)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        *[c for c in rows.columns if c not in ("lang", "length_class")],
        failed.alias("base_failed"),
        fits.alias("fits"),
        (~failed & fits).alias("kept"),
    )
