"""Exact deduplication by sorting the texts themselves.

Sampled splitters deal the normalised texts out by range, each task sorts its range
with spilling to disk, and equal texts end up side by side, where comparing neighbours
in full finds them. Texts are ordered by their first characters, then their digest, so
that the splitters stay short however long the texts are. Ranges are cut by text and
identifier together, so a text with very many copies is spread over many tasks. What such
a text has in each task is added up afterwards: two rows a task at most.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize, release_shuffles

#: Characters of a text that a splitter holds, beside its digest.
SPLITTER_CHARS = 32
RUNS = "doc_id bigint, text_sha256 string, first_id bigint, copies bigint, first boolean, part bigint, edge boolean"


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Single spaces need no replacement, and most white space is single spaces.
    return F.regexp_replace(text, r"[\t-\r][\x20\t-\r]*+|\x20[\x20\t-\r]++", " ")


def _described(rows: pa.Table, sizes: np.ndarray, part: int, first: bool, last: bool) -> pa.Table:
    """``rows`` with their run of equal texts, given the runs' ``sizes``; ``first`` and ``last`` tell whether the task's are among them."""
    begins = np.cumsum(sizes) - sizes
    edge, leads = np.zeros(len(sizes), bool), np.zeros(len(rows), bool)
    edge[0] |= first
    edge[-1] |= last
    leads[begins] = True
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text_sha256": rows["text_sha256"],
            "first_id": rows["doc_id"].take(pa.array(np.repeat(begins, sizes))),
            "copies": np.repeat(sizes, sizes),
            "first": leads,
            "part": np.full(len(rows), part, np.int64),
            "edge": np.repeat(edge, sizes),
        }
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted texts with their run of equal texts: its first id, its size, and whether it may go on next door.

    Only ids and digests of the current run are held back, never its texts.
    """
    part = TaskContext.get().partitionId()
    previous, held, first = None, [], True
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, rows = batch["text"], pa.table({c: batch[c] for c in ("doc_id", "text_sha256")})
        begins = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        if held and texts[0] != previous:
            begins = np.append(0, begins)
        previous = texts[batch.num_rows - 1]
        if len(begins):
            # All runs but the last have ended.
            waiting = sum(map(len, held))
            ended = pa.concat_tables([*held, rows.slice(0, begins[-1])])
            yield from _described(ended, np.diff(begins + waiting, prepend=0), part, first, False).to_batches()
            held, first = [], False
            rows = rows.slice(begins[-1])
        held.append(rows)
    if held:
        rows = pa.concat_tables(held)
        yield from _described(rows, np.array([len(rows)]), part, first, True).to_batches()


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after ``one_space``. Of equal texts the row
    with the smallest id stays (``keep_id``); of repeated rows with that id, one. A row
    without an id stays only where no equal text has one. The digest is that of the
    normalised text in UTF-8.
    """
    texts = docs.select("doc_id", one_space(F.col("text")).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nulls_last = F.col("doc_id").asc_nulls_last()
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    order = (F.left("text", F.lit(SPLITTER_CHARS)), F.col("text_sha256"), nulls_last)
    in_order = texts.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    runs = materialize(in_order.mapInArrow(_runs, RUNS), "copies")
    del in_order
    release_shuffles(docs.sparkSession)
    # A run at the edge of a task's range may go on in the next task: at most two of them a task.
    edges = runs.where("edge AND first").groupBy(F.col("text_sha256").alias("sha"))
    whole = edges.agg(F.min("first_id").alias("least_id"), F.sum("copies").alias("all_copies"), F.min("part").alias("first_part"))
    found = runs.join(F.broadcast(whole), F.col("edge") & (F.col("text_sha256") == F.col("sha")), "left")
    return found.select(
        "doc_id",
        F.coalesce("least_id", "first_id").alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("part") == F.col("first_part"), F.lit(True))).alias("kept"),
        "text_sha256",
    )
