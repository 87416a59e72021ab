"""Removes passages that occur in the corpus before.

The shortest long enough run of consecutive sentences is hashed from each sentence where
one can begin, and back from each where one can end, so the runs inside a repeated
passage reach both its first and its last sentence. The hashes of the whole corpus are
sorted, equal ones meet, and all sentences of a run that is not its first occurrence are
removed. Sorting by range of hash and place
spreads a passage that very many documents share over many tasks.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize

#: A sentence ends at a line break or after its closing marks. Commas and semicolons end one too,
#: else a long sentence that was cut at its start or end would hide what it shares.
SENTENCE = re.compile(r"[^.!?,;:\n]*(?:[.!?,;:](?!\s)[^.!?,;:\n]*)*(?:[.!?,;:]+\s*|\n\s*|$)")
#: The shortest run: two sentences and twenty words.
RUN_SENTENCES, RUN_WORDS = 2, 20
RUN = "array<struct<run:bigint,begin:int,end:int>>"


def _shortest(words: list[int]) -> Iterator[tuple[int, int]]:
    """(first, end) of the shortest long enough run from every sentence, given the sentences' numbers of words."""
    end, total = 0, 0
    for first, own in enumerate(words):
        while end < len(words) and (total < RUN_WORDS or end - first < RUN_SENTENCES):
            total += words[end]
            end += 1
        if total < RUN_WORDS or end - first < RUN_SENTENCES:
            break
        yield first, end
        total -= own


def sentence_runs(text: str | None) -> list[tuple[int, int, int]]:
    """(hash, begin, end) of the shortest long enough runs from and up to every sentence; white space doesn't count."""
    sentences = [(m.start(), m.end(), m[0].split()) for m in SENTENCE.finditer(text or "") if m[0].strip()]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(words)) for _, _, words in sentences], np.uint64)
    sizes = [len(words) for _, _, words in sentences]
    runs = set(_shortest(sizes)) | {(len(sizes) - end, len(sizes) - first) for first, end in _shortest(sizes[::-1])}
    return [
        (xxhash.xxh3_64_intdigest(hashes[first:end].tobytes()) - (1 << 63), sentences[first][0], sentences[end - 1][1])
        for first, end in sorted(runs)
    ]


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by run, those next to an equal run, and each batch's first and last."""
    for batch in batches:
        if batch.num_rows:
            run = batch["run"].to_numpy()
            same = run[1:] == run[:-1]
            yield batch.filter(pa.array(np.concatenate([[True], same]) | np.concatenate([same, [True]])))


def without(text: str | None, spans: list[tuple[int, int]] | None) -> str | None:
    """``text`` without the characters in ``spans``, if there are any."""
    if not text or not spans:
        return text
    kept, at = [], 0
    for begin, end in sorted(spans):
        kept.append(text[at : max(at, begin)])
        at = max(at, end)
    return "".join(kept) + text[at:]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For every document: doc_id, text without repeated passages, and n_removed, the characters removed.

    The first occurrence is that in the smallest doc_id, and there the earliest. A null
    text stays null; rows without a doc_id stay as they are.
    """
    found = F.udf(sentence_runs, RUN, useArrow=False)("text")
    runs = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(found).alias("at")).select("doc_id", "at.*")
    runs = materialize(runs, "sentence-runs")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ("run", "doc_id", "begin")
    met = runs.repartitionByRange(tasks, *place).sortWithinPartitions(*place).mapInArrow(_met, runs.schema)
    met = materialize(met, "met-runs")
    firsts = met.groupBy("run").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = met.join(firsts, "run").where(F.struct("doc_id", "begin") > F.col("first"))
    spans = again.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    shorter = F.udf(without, "string", useArrow=False)("text", "spans")
    cleaned = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    cleaned = cleaned.select("doc_id", F.length("text").alias("whole"), shorter.alias("text"))
    return cleaned.select("doc_id", "text", F.coalesce(F.col("whole") - F.length("text"), F.lit(0)).cast("long").alias("n_removed"))
