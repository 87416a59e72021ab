"""Keyed tables kept as a per-batch changelog.

Every micro-batch appends the rows it changed to ``<table>/batch=<id>``. A
batch replayed after a restart appends the same rows again, which the read
view folds: the current table is the latest row per key over all batches.
Nothing is deleted, and a key once present stays present.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH = "batch"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by=None) -> str:
    """Append the changed rows of one batch, optionally partitioned within the batch folder."""
    path = f"{table.rstrip('/')}/{BATCH}={batch_id}"
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows one batch appended (its partition columns included in ``schema``)."""
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, table: str, schema: StructType) -> DataFrame | None:
    """Every appended row with its ``batch``; None before the first batch.

    Filters on partition columns of ``schema`` (and semi-joins on them) prune
    the folders read.
    """
    full = StructType(schema.fields + [StructField(BATCH, IntegerType(), True)])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException:
        return None


def fold(log: DataFrame, keys, columns) -> DataFrame:
    """The latest row of every key (highest batch); repeated rows of one batch are equal."""
    others = [c for c in columns if c not in keys]
    latest = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in others])).alias("_latest")
    folded = log.groupBy(*keys).agg(latest)
    return folded.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*columns)


def current(spark: SparkSession, table: str, keys, schema: StructType) -> DataFrame:
    """The latest row of every key over all batches written so far."""
    log = read_log(spark, table, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    return fold(log, keys, [f.name for f in schema.fields])
