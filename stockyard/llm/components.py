"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. Each link is replaced by one at most, and
    the number of rounds grows with the logarithm of the longest path.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
        larger = both.join(least, both["a"] == least["of"]).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        kept = larger.join(least, larger["a"] == least["of"])
        smaller = kept.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
