"""Scores the quality of texts with a factorisation machine.

A text's features are its distinct words, hashed into a fixed number of columns, and
statistics of its structure. The machine adds to their weights an interaction of every
pair of features, the product of two short vectors. The sum over all pairs is half of
(sum of vectors)^2 - sum of squared vectors, so scoring is linear in the text.
"""

import math
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_COLUMNS = 1 << 16
RANK = 4
#: Labelled documents that training reads at most, chosen by a hash of their ids.
TRAINING_ROWS = 8_000
EPOCHS = 12
BATCH = 64
PENALTY = 1e-5
FEATURES = "struct<words:binary,statistics:array<double>>"


def text_features(text: str | None, n_chars: int | None) -> tuple[bytes, list[float]]:
    """Hashed columns of the distinct words, and the text's statistics.

    ``n_chars`` is the length that the document's metadata states. Null texts count as
    empty, a null length as zero.
    """
    text = text or ""
    times = Counter(text.split())
    total = max(1, times.total())
    columns = {zlib.crc32(word.encode("utf-8", "replace")) % WORD_COLUMNS for word in times}
    lines = [line for line in text.split("\n") if line]
    letters = max(1, sum(map(len, times)))
    joined = "".join(times)
    return np.array(sorted(columns), "<u4").tobytes(), [
        math.log1p(len(text)),
        math.log1p(max(0, n_chars or 0)),
        len(times) / total,
        max(times.values(), default=0) / total,
        sum(word.isupper() for word in times) / max(1, len(times)),
        sum(joined.count(c) for c in "#*$%&|<>@{}[]=") / letters,
        sum(joined.count(c) for c in ".,;:!?") / letters,
        times["|"] / total,
        sum(not word[-1].isalnum() for word in times) / max(1, len(times)),
        letters / max(1, len(times)),
        len(set(lines)) / max(1, len(lines)),
        min(len(text) / max(1, len(lines)), 1000.0) / 100,
    ]


class QualityModel(NamedTuple):
    """A trained machine: weights and vectors of word columns and then statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def score(self, words: bytes, statistics: list[float]) -> float:
        """How likely a text with these features is good, from 0 to 1."""
        columns, values = _row(words, statistics, self.centre, self.spread)
        weighted = self.vectors[columns] * values[:, None]
        pairs = (weighted.sum(0) ** 2 - (weighted**2).sum(0)).sum() / 2
        return float(_logistic(self.bias + self.weights[columns] @ values + pairs))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _row(words, statistics, centre, spread) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of one text; its words together weigh as much as one statistic."""
    hashed = np.frombuffer(words, "<u4").astype(np.int64)
    scaled = np.clip((np.array(statistics) - centre) / spread, -4, 4)
    values = np.concatenate([np.full(len(hashed), 1 / math.sqrt(len(hashed) or 1)), scaled])
    return np.concatenate([hashed, WORD_COLUMNS + np.arange(len(scaled))]), values


def fit(rows: list[tuple[bytes, list[float]]], labels: list[int], seed: int = 7) -> QualityModel:
    """The machine that best tells labels 1 from 0, by gradient steps with adapted rates.

    Without rows of both labels it scores every text by their share.
    """
    share = (sum(labels) + 1) / (len(labels) + 2)
    bias = math.log(share / (1 - share))
    width = len(text_features("", 0)[1])
    statistics = np.array([row[1] for row in rows]).reshape(len(rows), width)
    centre = statistics.mean(0) if len(rows) else np.zeros(width)
    spread = statistics.std(0) + 1e-6 if len(rows) else np.ones(width)
    random = np.random.default_rng(seed)
    parameters = np.zeros((WORD_COLUMNS + width, RANK + 1))
    if 0 < sum(labels) < len(labels):
        parameters[:, 1:] = random.normal(0, 0.01, (len(parameters), RANK))
        squares = np.full(parameters.shape, 1e-6)
        texts = [_row(*row, centre, spread) for row in rows]
        wanted = np.array(labels, float)
        for _ in range(EPOCHS):
            for batch in np.array_split(random.permutation(len(texts)), math.ceil(len(texts) / BATCH)):
                columns = np.concatenate([texts[i][0] for i in batch])
                values = np.concatenate([texts[i][1] for i in batch])[:, None]
                begins = np.cumsum([0, *(len(texts[i][0]) for i in batch[:-1])])
                owner = np.repeat(np.arange(len(batch)), [len(texts[i][0]) for i in batch])
                own = parameters[columns]
                sums = np.add.reduceat(own * values, begins)
                squared = np.add.reduceat((own[:, 1:] * values) ** 2, begins)
                scores = bias + sums[:, 0] + ((sums[:, 1:] ** 2) - squared).sum(1) / 2
                error = (_logistic(scores) - wanted[batch])[owner][:, None]
                slopes = np.hstack([values, values * (sums[owner, 1:] - own[:, 1:] * values)])
                used, place = np.unique(columns, return_inverse=True)
                gradient = np.zeros((len(used), RANK + 1))
                np.add.at(gradient, place, error * slopes / len(batch))
                gradient += PENALTY * parameters[used]
                squares[used] += gradient**2
                parameters[used] -= 0.05 * gradient / np.sqrt(squares[used])
                bias -= 0.05 * float((_logistic(scores) - wanted[batch]).mean())
    return QualityModel(bias, parameters[:, 0].copy(), parameters[:, 1:].copy(), centre, spread)


def _features(text: str = "text", n_chars: str = "n_chars") -> Column:
    return F.udf(text_features, FEATURES, useArrow=False)(text, n_chars)


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """A model of ``labels.quality`` (1 good, 0 bad), learned from at most ``rows`` labelled documents.

    The sample is the same on every run. Rows without a document id or quality are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = docs.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id")
    found = texts.select(_features().alias("features"), "quality", "doc_id").collect()
    found.sort(key=lambda row: (row["doc_id"], row["quality"], row["features"]["words"]))
    return fit([tuple(row["features"]) for row in found], [row["quality"] for row in found])


def quality_score(model: QualityModel, text: str = "text", n_chars: str = "n_chars") -> Column:
    """The model's score of a text, from 0 to 1; null and empty texts have one too."""

    def score(text: str | None, n_chars: int | None) -> float:
        return model.score(*text_features(text, n_chars))

    return F.udf(score, "double", useArrow=False)(text, n_chars)
