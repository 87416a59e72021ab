"""Filling in missing sectors and industries from company names.

A token-vote classifier learned from the classified listings. Every distinct
lower-case word of a training name votes for that listing's (sector, industry)
pair; a word's vote for a pair is the share of the training listings holding
the word that have the pair. A listing takes the pair with the largest sum of
votes over its name's words, ties to the smallest (sector, industry); a name
with no word seen in training takes the most common training pair. Sector and
industry are predicted together, so a prediction is always a pair that occurs
among the training listings.

Everything is joins and aggregations keyed by word or ticker. The vote table
has one row per (word, pair) seen in training; it is broadcast only when a
bounded count proves it small, else joined by shuffle, where adaptive execution
splits a frequent word. Vote sums are rounded to nine decimal places, so that
equal sums compare equal whatever the order Spark adds them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.listings import classified_listings, distinct_listings
from stockyard.operators.validation import BROADCAST_MAX_ROWS, has_at_most
from stockyard.session import materialize

PAIR = ["sector", "industry"]
FOLDS = 5
SCORE_DIGITS = 9
#: A word seen with so few listings that it may be there by chance counts for less: votes are shares of
#: the listings holding the word and this many more.
DOUBT = 2
PREDICTION_COLUMNS = ["ticker", "name", "sector", "industry", "score", "known_words"]


def name_words(listings: DataFrame, *keep: str) -> DataFrame:
    """(ticker, *keep, word): the distinct lower-case words of each name.

    Words are runs of letters and digits; a NULL name has no words.
    """
    words = F.array_distinct(F.split(F.lower(F.col("name")), r"[^\p{L}\p{N}]+"))
    return listings.select("ticker", *keep, F.explode(words).alias("word")).filter(F.col("word") != "")


def fit_votes(training: DataFrame) -> DataFrame:
    """(word, sector, industry, vote) from classified listings, one row per ticker.

    The window per word holds one row per pair the word occurs with, never one
    row per listing.
    """
    per_pair = name_words(training, *PAIR).groupBy("word", *PAIR).agg(F.count(F.lit(1)).alias("_n"))
    per_word = F.sum("_n").over(Window.partitionBy("word"))
    return per_pair.select("word", *PAIR, (F.col("_n") / per_word).alias("vote"))


def majority_pair(training: DataFrame) -> tuple[str, str] | None:
    """The most common (sector, industry) of the training listings, ties to the smallest; None when empty."""
    row = training.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), *PAIR).first()
    return None if row is None else (row["sector"], row["industry"])


def predict(
    votes: DataFrame,
    fallback: tuple[str, str] | None,
    listings: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Predicted pair of each listing (one row per ticker of ``listings``).

    ``score`` is the rounded vote sum of the winning pair and ``known_words``
    the number of the name's words seen in training; a listing with none takes
    ``fallback`` with a NULL score.
    """
    table = F.broadcast(votes) if has_at_most(votes, max_rows) else votes
    scored = (
        name_words(listings)
        .join(table, "word")
        .groupBy("ticker", *PAIR)
        .agg(F.sum("vote").alias("_sum"))
        .withColumn("_score", F.round("_sum", SCORE_DIGITS))
    )
    # A known word's votes over all pairs add up to 1, so the pair sums of a
    # listing add up to its number of known words.
    best = scored.groupBy("ticker").agg(
        F.min(F.struct((-F.col("_score")).alias("k"), *PAIR, F.col("_score").alias("s"))).alias("_best"),
        F.round(F.sum("_sum")).cast("int").alias("known_words"),
    )
    sector, industry = fallback if fallback is not None else (None, None)
    return (
        listings.select("ticker", "name")
        .join(best, "ticker", "left")
        .select(
            "ticker",
            "name",
            F.when(F.col("_best").isNull(), F.lit(sector)).otherwise(F.col("_best.sector")).alias("sector"),
            F.when(F.col("_best").isNull(), F.lit(industry)).otherwise(F.col("_best.industry")).alias("industry"),
            F.col("_best.s").alias("score"),
            F.coalesce(F.col("known_words"), F.lit(0)).cast("int").alias("known_words"),
        )
    )


def classify_missing(listings: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Predicted sector and industry of every listed ticker that lacks one, learned from the classified ones."""
    training = classified_listings(listings)
    unclassified = distinct_listings(listings).filter(F.col("sector").isNull() | F.col("industry").isNull())
    return predict(fit_votes(training), majority_pair(training), unclassified, max_rows).select(*PREDICTION_COLUMNS)


def complete_listings(listings: DataFrame, register: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct listings with a missing sector or industry filled in from registered company names.

    ``register`` (ticker, registered_name) may name a ticker several times. What a listing
    has stays as it is; what it lacks comes from the pair of sector and industry that the words
    of its names speak for most, among the pairs of classified listings that agree with the part
    it has. Without a telling word that is the most common such pair. Listings without a
    registered name, or without such a pair, stay as they are; ``filled`` tells which changed.
    """
    chosen = distinct_listings(listings)
    names = register.where(F.trim("registered_name") != "").select("ticker", F.col("registered_name").alias("name"))
    named = names.select("ticker").distinct()
    words = materialize(name_words(names).distinct(), "register-words")
    examples = chosen.where("sector IS NOT NULL AND industry IS NOT NULL").join(named, "ticker", "left_semi")
    lacking = chosen.where("sector IS NULL OR industry IS NULL").join(named, "ticker", "left_semi")
    lacking = lacking.select("ticker", *[F.col(c).alias(f"own_{c}") for c in PAIR])

    together = words.join(examples, "ticker").groupBy("word", *PAIR).agg(F.count("*").alias("n"))
    votes = together.select("word", *PAIR, (F.col("n") / (F.sum("n").over(Window.partitionBy("word")) + DOUBT)).alias("vote"))
    votes = materialize(votes, "register-votes")
    table = F.broadcast(votes) if has_at_most(votes, max_rows) else votes
    agrees = [F.coalesce(F.col(f"own_{c}") == F.col(c), F.lit(True)) for c in PAIR]
    scores = words.join(lacking, "ticker").join(table, "word").where(agrees[0] & agrees[1]).groupBy("ticker", *PAIR).agg(F.sum("vote").alias("votes"))
    best = scores.groupBy("ticker").agg(F.min(F.struct(-F.round("votes", SCORE_DIGITS), *PAIR)).alias("best"))

    # The most common pair of each sector, of each industry and of all.
    pairs = examples.groupBy(*PAIR).agg(F.count("*").alias("n")).withColumn("pair", F.struct(-F.col("n"), *PAIR))
    common = pairs.groupingSets([["sector"], ["industry"], []], *PAIR).agg(F.min("pair").alias("common"))
    common = common.select("common", *[F.col(c).alias(f"of_{c}") for c in PAIR])
    same = [F.col(f"own_{c}").eqNullSafe(F.col(f"of_{c}")) for c in PAIR]
    found = lacking.join(common, same[0] & same[1], "left").join(best, "ticker", "left")
    found = found.select("ticker", *[F.coalesce(f"best.{c}", f"common.{c}").alias(f"new_{c}") for c in PAIR])
    return chosen.join(found, "ticker", "left").select(
        "ticker", "exchange", "name", *[F.coalesce(c, f"new_{c}").alias(c) for c in PAIR], F.col("new_sector").isNotNull().alias("filled")
    )


def fold_of(ticker) -> F.Column:
    """The cross-validation fold of a ticker, fixed by its text alone."""
    return F.pmod(F.xxhash64(F.lit("fold"), ticker), F.lit(FOLDS))


def cross_validated_accuracy(listings: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Accuracy of the classifier over every classified listing, each predicted by a model not trained on it.

    The classified listings are split into five folds by ticker hash; every
    fold is predicted by the model of the other four. One row: listings
    evaluated, correct predictions, accuracy, and the accuracy of always
    answering the most common pair of the other folds. The classified listings
    with their folds are written once to the shared folder, so the ten fold
    plans read one small table instead of each de-duplicating the listings.
    """
    classified = materialize(
        classified_listings(listings).withColumn("_fold", fold_of(F.col("ticker"))), "classified-folds"
    )
    judged = []
    for fold in range(FOLDS):
        training = classified.filter(F.col("_fold") != fold)
        held_out = classified.filter(F.col("_fold") == fold)
        common = majority_pair(training)
        guess = predict(fit_votes(training), common, held_out.select("ticker", "name"), max_rows)
        truth = held_out.select("ticker", F.col("sector").alias("_s"), F.col("industry").alias("_i"))
        hit = (F.col("sector") == F.col("_s")) & (F.col("industry") == F.col("_i"))
        base = (F.lit(common[0]) == F.col("_s")) & (F.lit(common[1]) == F.col("_i")) if common else F.lit(False)
        judged.append(
            guess.join(truth, "ticker").select(
                F.coalesce(hit, F.lit(False)).cast("long").alias("_hit"),
                F.coalesce(base, F.lit(False)).cast("long").alias("_base"),
            )
        )
    rows = judged[0]
    for more in judged[1:]:
        rows = rows.unionByName(more)
    n = F.count(F.lit(1))
    return rows.agg(
        n.alias("evaluated"),
        F.coalesce(F.sum("_hit"), F.lit(0)).alias("correct"),
        F.try_divide(F.sum("_hit"), n).alias("accuracy"),
        F.try_divide(F.sum("_base"), n).alias("majority_accuracy"),
    )
