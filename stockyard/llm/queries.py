"""The corpus queries: each applies one operator to its whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.content_sort import find_copies
from stockyard.llm.near_copies import find_near_copies
from stockyard.llm.packing import pack, token_pieces
from stockyard.llm.personal_data import find_personal_data
from stockyard.llm.piece_codec import decode_pieces, encode_pieces
from stockyard.llm.quality_model import quality_score, train_quality_model
from stockyard.llm.repeated_passages import remove_repeats
from stockyard.llm.secret_spans import find_secrets
from stockyard.llm.similar_documents import find_similar
from stockyard.llm.token_quality import judge_fertility
from stockyard.llm.url_filter import Rule, filter_urls
from stockyard.sources.tables import read_table

#: Ends every document in the packed sequences.
END_OF_DOCUMENT = 2
#: Documents with at least this score count as good.
GOOD_QUALITY = 0.7
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Words in the names of hosts that the block list holds.
UNWANTED_HOSTS = r"(?:^|[.-])(?:adult|ads|bets|casino|pills|spam)(?:[.-]|$)"


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def _vocabulary(name: str) -> str:
    """Path of a public vocabulary, the same on every worker."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 1,024 tokens: its pieces, their places and digests of their ids."""
    documents = read_table(spark, folder, "documents")
    pieces = token_pieces(documents, _vocabulary("byte_bpe_50k"), END_OF_DOCUMENT)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a quarter of them, by a hash of the id, is never learned from."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality_model(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    plain = ("email", "ip", "card", "phone")
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[_count(F.col("personal_data"), kind).alias(f"n_{kind}") for kind in plain],
        F.sha2(_listed(F.filter("personal_data", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays, and how many there are."""
    return find_copies(read_table(spark, folder, "documents"))


def document_token_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and vocabulary fit of every document, and whether it passes the rules."""
    return judge_fertility(read_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the same text."""
    model = _vocabulary("piece_bpe_32k.model")
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", "text", encode_pieces(F.col("text"), model).alias("token_ids")
    )
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        decode_pieces(F.col("token_ids"), model).eqNullSafe(F.col("text")).alias("round_trip"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of documents linked to it by nine tenths of their three-word shingles."""
    return find_similar(read_table(spark, folder, "documents"), percent=90, size=3)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to by four-word shingles, and whether it is the one kept."""
    return find_near_copies(read_table(spark, folder, "documents"), percent=80, size=4)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may enter the corpus: by path rules, else by the list of unwanted hosts."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES, F.col("host").rlike(UNWANTED_HOSTS))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or its own text, already has."""
    return remove_repeats(read_table(spark, folder, "documents"))
