"""Text files on disk as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """The lines of text files: file, line_no (from 1), line.

    Large files are read in pieces by many tasks. The lines of every piece are counted first;
    a line's number is its place in its piece after those of the pieces before. Files
    must not change in between.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = raw.groupBy("file", "piece").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    numbered = raw.join(pieces.select("file", "piece", shift.alias("shift")), ["file", "piece"])
    return numbered.select("file", (F.col("number") + F.col("shift")).alias("line_no"), "line")
