"""Places in large groups, levels that add up, risk by a plain reading, and mixed lines told apart completely."""

import statistics

from stockyard import schemas
from stockyard.operators.risk import yearly_risk
from stockyard.plans import queries


def test_risk_of_a_year_with_repeats_gaps_and_missing_closes(spark):
    listings = spark.createDataFrame([("AA", "NYSE", "A", "S", "I")] * 2, schemas.LISTINGS)
    closes = [("2019-01-02", 10.0), ("2019-01-02", 9.0), ("2019-1-3", 12.0), ("2019-02-01", float("nan")), ("2019-03-01", 0.0)]
    closes += [("2019-03-04", None), ("2019-03-05", 6.0), ("2019-12-31", 8.0), ("2020-01-02", 8.0), ("2021-02-30", 5.0)]
    quotes = [("AA", 1.0, c, c, 1.0, 1.0, 1, d) for d, c in closes] + [("BB", 1.0, 1.0, 1.0, 1.0, 1.0, 1, "2019-01-02")]
    rows = {r["year"]: r for r in yearly_risk(spark.createDataFrame(quotes * 2, schemas.RAW_QUOTES), listings).collect()}
    used = [9.0, 12.0, 6.0, 8.0]
    changes = [100 * (b - a) / a for a, b in zip(used, used[1:], strict=False)]
    assert rows.keys() == {2019, 2020}
    assert (rows[2019]["n_days"], rows[2019]["max_drawdown"]) == (4, 50.0)
    assert abs(rows[2019]["volatility"] - statistics.stdev(changes)) < 1e-9
    assert tuple(rows[2020])[2:] == (1, None, 0.0)
