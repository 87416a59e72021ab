"""Cleans a corpus of documents and packs it for training, stage by stage.

``run(spark, folder)`` applies every stage to the documents of ``folder``; what a stage
keeps is written, and the next one reads it. ``STAGES`` names the stages in order. Each
takes (spark, docs, folder); all but the last return the columns of the documents.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.content_sort import find_copies, one_space
from stockyard.llm.packing import pack, token_pieces
from stockyard.llm.personal_data import find_personal_data, mask
from stockyard.llm.quality_model import quality_score, train_quality_model
from stockyard.llm.queries import END_OF_DOCUMENT, GOOD_QUALITY
from stockyard.llm.similar_documents import find_similar
from stockyard.session import broadcast_ids, materialize
from stockyard.sources.tables import read_table

#: The column that names a row by its id and text while copies are dropped.
ROW = "_row"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, scores as good."""
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model) >= GOOD_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text, that with the smallest id; without an id, if no copy has one."""
    found = find_copies(docs)
    # Most ids have no row that goes, so their rows stay without being moved.
    some_go = broadcast_ids(found.where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct())
    whole = docs.where("doc_id IS NOT NULL").join(some_go, "doc_id", "left_anti").select(docs.columns)
    others = docs.join(some_go, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL"))
    kept = found.where("kept").select(F.struct("doc_id", "text_sha256").alias(ROW))
    rows = others.withColumn(ROW, F.struct("doc_id", F.sha2(one_space(F.col("text")), 256).alias("text_sha256")))
    # A row can be repeated, id included.
    return whole.union(rows.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles.

    A document whose id has several texts stays if one of them does; rows without an id stay.
    """
    found = find_similar(docs, percent=80, size=5).groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("goes"))
    return docs.join(broadcast_ids(found.where("goes").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"], docs["text"])
    found = find_personal_data(row).withColumn("masked", mask(F.col("text"), F.col("personal_data")))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.size("personal_data") > 0, F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1,024 tokens: every document's pieces with their ids and places."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack(token_pieces(docs, vocabulary, END_OF_DOCUMENT))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
