"""How much a stock's close varied within a year, and its deepest fall."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import pct_change
from stockyard.operators.validation import dated_quotes, listed_tickers
from stockyard.operators.yearly import TY

#: Rounding can leave so much deviation between equal changes.
NO_VOLATILITY = 1e-9


def yearly_risk(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listed ticker and year: days with a close, volatility and largest drawdown, in percent.

    A day's close is the lowest positive, finite one. Volatility is the sample deviation of
    the changes from one day with a close to the next, NULL with fewer than two; a
    drawdown is a fall from the highest close so far. Quotes are first folded to one row a
    day, so a window holds 366 rows at most.
    """
    usable = dated_quotes(quotes).where((F.col("close") > 0) & (F.col("close") < math.inf))
    days = usable.groupBy(*TY, "date").agg(F.min("close").alias("close"))
    in_order = Window.partitionBy(*TY).orderBy("date")
    high = F.max("close").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = days.select(
        *TY,
        pct_change(F.lag("close").over(in_order), F.col("close")).alias("change"),
        (100 * (high - F.col("close")) / high).alias("fall"),
    )
    deviation = F.when(F.count("change") >= 2, F.stddev_samp("change"))
    risk = moves.groupBy(*TY).agg(F.count("*").alias("n_days"), deviation.alias("volatility"), F.max("fall").alias("max_drawdown"))
    steady = F.when(F.col("volatility") < NO_VOLATILITY, 0.0).otherwise(F.col("volatility"))
    return risk.join(listed_tickers(listings), "ticker", "left_semi").select(*TY, "n_days", steady.alias("volatility"), "max_drawdown")
