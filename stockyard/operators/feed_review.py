"""What a feed would change, and what it has changed, in the quote history and the yearly figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import nan_to_null
from stockyard.operators.feed import PRICES, feed_rows, final_versions, utc_date
from stockyard.operators.validation import CURATED_COLUMNS
from stockyard.operators.yearly import TY, with_pct_change, yearly_summary
from stockyard.session import materialize

KEY = ["ticker", "date"]


def audit_history(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """The final feed version of every ticker and date beside the history's quotes, on the dates that the feed has.

    ``status`` tells whether one side lacks the quote, or whether all quotes of the history
    equal the feed's in every price and the volume.
    """
    finals = final_versions(accepted)
    finals = materialize(finals.select(*KEY, F.struct(*[nan_to_null(F.col(c)).alias(c) for c in PRICES[:-1]], PRICES[-1]).alias("final")), "final-quotes")
    values = F.struct(*PRICES)
    stored = history.join(finals.select("date").distinct(), "date", "left_semi").groupBy(*KEY)
    stored = stored.agg(F.count("*").alias("rows"), F.min("close").alias("history_close"), F.min(values).alias("least"), F.max(values).alias("most"))
    same = F.col("least").eqNullSafe(F.col("final")) & F.col("most").eqNullSafe(F.col("final"))
    status = (
        F.when(F.col("rows").isNull(), "feed_only")
        .when(F.col("final").isNull(), "history_only")
        .when(same, "equal")
        .otherwise("different")
    )
    return stored.join(finals, KEY, "full").select(
        *KEY,
        status.alias("status"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("history_rows"),
        "history_close",
        F.col("final.close").alias("feed_close"),
    )


def restatements(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """Change and mean volume per ticker and year as known when the year ended, and as known now.

    Messages that arrived after the year of their date has ended count only for what is known
    now. Only ticker-years with messages are reported, and only their quotes are read.
    """
    late = F.year(utc_date(F.col("arrived_at"))) > F.year("date")
    messages = materialize(accepted.withColumn("year", F.year("date")).withColumn("late", late), "messages")
    touched = messages.groupBy(*TY).agg(F.count_if("late").alias("late_messages"))
    timely = messages.groupBy(*KEY).agg(F.min("late").alias("only_late"))
    kept = history.join(touched, TY, "left_semi").join(timely, KEY, "left").where("only_late IS NULL OR only_late")
    kept = materialize(kept.select(*CURATED_COLUMNS, "only_late"), "kept-quotes")

    def figures(quotes: DataFrame, feed: DataFrame, when: str) -> DataFrame:
        merged = quotes.select(*CURATED_COLUMNS).unionByName(feed_rows(final_versions(feed)).drop("source"))
        summary = with_pct_change(yearly_summary(merged))
        return summary.select(*TY, F.col("perc_dif").alias(f"perc_dif_{when}"), F.col("avg_volume").alias(f"avg_volume_{when}"))

    then = figures(kept, messages.where("NOT late"), "then")
    now = figures(kept.where("only_late IS NULL"), messages, "now")
    return touched.join(then, TY, "left").join(now, TY, "left").select(
        *TY, "perc_dif_then", "perc_dif_now", "avg_volume_then", "avg_volume_now", "late_messages"
    )
