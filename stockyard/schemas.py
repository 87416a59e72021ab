"""Declared schemas of the inputs, the curated layouts and the reports."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Company listings, raw and curated share one layout.
LISTINGS = _schema(
    ("ticker", StringType()),
    ("exchange", StringType()),
    ("name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
)

# Daily quotes as delivered: the date is text so bad dates can be reported.
RAW_QUOTES = _schema(
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("date", StringType()),
)

# Curated quotes: no adjusted close, a parsed date and its year.
CURATED_QUOTES = _schema(
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("date", DateType()),
    ("year", IntegerType()),
)

# The stored quote history: where each quote comes from, and the message that brought it, if any.
QUOTE_HISTORY = StructType(
    CURATED_QUOTES.fields + [StructField("source", StringType(), True), StructField("msg_id", LongType(), True)]
)

# The stored summary that both reports read.
TICKER_YEAR_SUMMARY = _schema(
    ("ticker", StringType()),
    ("year", IntegerType()),
    ("first_date", DateType()),
    ("last_date", DateType()),
    ("first_close", DoubleType()),
    ("last_close", DoubleType()),
    ("min_price", DoubleType()),
    ("max_price", DoubleType()),
    ("total_volume", LongType()),
    ("quote_count", LongType()),
    ("avg_volume", DoubleType()),
)

# Delimited text files seen line by line.
TEXT_LINES = _schema(
    ("line_id", LongType()),
    ("file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Quote messages from the feed, in arrival order.
QUOTE_FEED = _schema(
    ("msg_id", LongType()),
    ("ticker", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("arrived_at", TimestampType()),
)

# Per ticker and year summary written between the two industry passes.
HANDOFF = _schema(
    ("industry", StringType()),
    ("sector", StringType()),
    ("year", IntegerType()),
    ("ticker", StringType()),
    ("first_close_price", DoubleType()),
    ("last_close_price", DoubleType()),
    ("volume", LongType()),
)

STOCK_REPORT = _schema(
    ("ticker", StringType()),
    ("name", StringType()),
    ("year", IntegerType()),
    ("perc_dif", DoubleType()),
    ("min_price", DoubleType()),
    ("max_price", DoubleType()),
    ("avg_volume", DoubleType()),
)

INDUSTRY_REPORT = _schema(
    ("industry", StringType()),
    ("sector", StringType()),
    ("year", IntegerType()),
    ("industry_growth", DoubleType()),
    ("best_grown_stock", StringType()),
    ("stock_growth", DoubleType()),
    ("best_volume_stock", StringType()),
    ("volume", LongType()),
)

VALIDATED_QUOTES = StructType(
    RAW_QUOTES.fields
    + [StructField("valid", BooleanType(), True), StructField("reason", StringType(), True)]
)

# Accepted feed messages: one row per msg_id at its earliest arrival.
FEED_MESSAGES = _schema(
    ("msg_id", LongType()),
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("arrived_at", TimestampType()),
)

# The keyed quote table kept from the feed: one row per ticker and date.
FEED_QUOTES = _schema(
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("msg_id", LongType()),
    ("arrived_at", TimestampType()),
    ("versions", LongType()),
)
