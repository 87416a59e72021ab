"""The feed's effect on yearly figures, completed listings, and timed replicas."""

import datetime as dt
import math

from stockyard import schemas
from stockyard.operators.classify import complete_listings
from stockyard.operators.feed import accepted_messages
from stockyard.operators.feed_review import audit_history, restatements
from stockyard.operators.validation import curate_quotes
from stockyard.plans.quote_history import merge_feed_into_quotes
from stockyard.sources.tables import read_listings, read_quote_feed

REGISTER = "ticker string, registered_name string"


def test_late_messages_change_only_what_is_known_now(spark):
    # Made-up quotes and messages: AA is corrected in time, then late; BB has a late message only.
    listings = spark.createDataFrame([(t, "NYSE", t, "S", "I") for t in ("AA", "BB", "CC")], schemas.LISTINGS)
    quotes = [("AA", 10.0, "2019-01-02"), ("AA", 20.0, "2019-12-30"), ("AA", 5.0, "2018-05-05"), ("CC", 1.0, "2019-01-02")]
    quotes = spark.createDataFrame([(t, c, c, c, c, c, 100, d) for t, c, d in quotes], schemas.RAW_QUOTES)
    utc = dt.timezone.utc
    intime, late = dt.datetime(2019, 12, 31, 23, 59, tzinfo=utc), dt.datetime(2020, 1, 1, tzinfo=utc)
    messages = [(1, "AA", 30.0, "2019-12-30", intime), (2, "AA", 40.0, "2019-12-30", late), (3, "BB", 7.0, "2019-3-1", late), (3, "BB", 7.0, "2019-3-1", late)]
    messages += [(4, "XX", 7.0, "2019-03-01", late), (5, "AA", 7.0, "2019-02-30", late)]
    fields = [f.name for f in schemas.QUOTE_FEED]
    rows = [
        dict(msg_id=i, ticker=t, date=d, open=c, close=c, adj_close=c, low=c, high=c, volume=200, arrived_at=at) for i, t, c, d, at in messages
    ]
    feed = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schemas.QUOTE_FEED)
    found = restatements(curate_quotes(quotes, listings), accepted_messages(feed, listings))
    assert sorted(map(tuple, found.collect())) == [
        ("AA", 2019, 200.0, 300.0, 150.0, 150.0, 1),
        ("BB", 2019, None, 0.0, None, 200.0, 1),
    ]


def test_after_a_merge_an_audit_finds_nothing_to_change(spark, sf_medium):
    accepted = accepted_messages(read_quote_feed(spark, sf_medium), read_listings(spark, sf_medium))
    merged = merge_feed_into_quotes(spark, sf_medium)
    assert {r["status"] for r in audit_history(merged, accepted).select("status").distinct().collect()} <= {"equal", "history_only"}


def test_listings_are_completed_by_the_words_of_registered_names(spark):
    # Made-up companies; half of the pairs share the sector Energy.
    pairs = [("Energy", "Coal", "coking"), ("Energy", "Wind", "turbine"), ("Health", "Drugs", "pharma")]
    rows, names = [], []
    for i in range(30):
        sector, industry, word = pairs[i % 3]
        rows.append((f"T{i}", "NYSE", None, sector, industry))
        names.append((f"T{i}", f"Name{i} {word.upper()}  Corp."))
    rows += [("A", "X", "a", None, None), ("B", "X", "b", "Energy", "N/A"), ("C", "X", "c", "", "Drugs"), ("D", "X", "d", None, None), ("E", "X", "e", "Toys", None), ("F", "X", "f", "Energy", None)]
    names += [("A", "Somewhat Pharma Corp."), ("A", "  "), ("B", "PHARMA turbine"), ("C", "unheard of"), ("D", " "), ("E", "Coking"), ("F", "coking"), ("Z", "coking"), ("A", None)]
    listings, register = spark.createDataFrame(rows * 2, schemas.LISTINGS), spark.createDataFrame(names, REGISTER)
    for max_rows in (10**6, 0):
        found = {r["ticker"]: tuple(r)[3:] for r in complete_listings(listings, register, max_rows).collect()}
        assert len(found) == 36 and found["T0"] == ("Energy", "Coal", False)
        assert [found[t] for t in "ABCDEF"] == [
            ("Health", "Drugs", True),
            ("Energy", "Wind", True),
            ("Health", "Drugs", True),
            (None, None, False),
            ("Toys", None, False),
            ("Energy", "Coal", True),
        ]
    assert complete_listings(listings.limit(0), register).count() == 0
    assert complete_listings(listings, register.limit(0)).where("filled").count() == 0
