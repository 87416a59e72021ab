"""The named queries stated in plain SQL, for DuckDB over the stored tables as views.

Each constant states what one query returns in plain SQL over the views
``quotes``, ``listings``, ``text_lines`` and ``quote_feed``. The tests run them
next to the Spark queries and compare the results. The SQL is written for
clarity (window functions, self-joins), not for speed.
"""

# Quotes with NaN prices as NULL and the strictly parsed date.
_DATED = r"""
dated AS (
    SELECT ticker,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           volume,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000-')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS pdate
    FROM quotes
)"""

# Quotes whose ticker is listed and whose date is valid.
_COUNTED = r"""
counted AS (
    SELECT ticker, open, close, low, high, volume, pdate AS date, CAST(year(pdate) AS INTEGER) AS year
    FROM dated
    WHERE pdate IS NOT NULL AND ticker IN (SELECT ticker FROM listings)
)"""

# Listings cleaned, then the smallest row per ticker.
_PICKED = r"""
cleaned AS (
    SELECT ticker, exchange,
           replace(name, '&#39;', '''') AS name,
           CASE WHEN sector IS NULL OR sector IN ('', 'N/A') THEN NULL ELSE sector END AS sector,
           CASE WHEN industry IS NULL OR industry IN ('', 'N/A') THEN NULL ELSE industry END AS industry
    FROM listings
),
picked AS (
    SELECT ticker, exchange, name, sector, industry FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker
            ORDER BY name NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST, exchange NULLS FIRST) AS rn
        FROM cleaned)
    WHERE rn = 1
)"""

# Per ticker-year summary over ``counted``.
_SUMMARY = r"""
spans AS (
    SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
           min(low) AS min_price, max(high) AS max_price,
           CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS quote_count,
           CAST(sum(volume) AS DOUBLE) / nullif(count(volume), 0) AS avg_volume
    FROM counted GROUP BY ticker, year
),
close_days AS (
    SELECT ticker, year, min(date) AS d1, max(date) AS d2
    FROM counted WHERE close IS NOT NULL GROUP BY ticker, year
),
boundary AS (
    SELECT c.ticker, c.year,
           min(CASE WHEN q.date = c.d1 THEN q.close END) AS first_close,
           min(CASE WHEN q.date = c.d2 THEN q.close END) AS last_close
    FROM close_days c JOIN counted q ON q.ticker = c.ticker AND q.year = c.year AND q.close IS NOT NULL
    GROUP BY c.ticker, c.year
),
summary AS (
    SELECT s.ticker, s.year, s.first_date, s.last_date, b.first_close, b.last_close,
           s.min_price, s.max_price, s.total_volume, s.quote_count, s.avg_volume,
           100.0 * (b.last_close - b.first_close) / nullif(b.first_close, 0) AS perc_dif
    FROM spans s LEFT JOIN boundary b ON s.ticker = b.ticker AND s.year = b.year
)"""

_BASE = "WITH " + ",".join([_DATED, _COUNTED, _PICKED, _SUMMARY])

# Classified member ticker-years with growth.
_MEMBERS = r""",
members AS (
    SELECT p.industry, p.sector, s.year, s.ticker, s.first_close, s.last_close, s.total_volume,
           s.perc_dif AS growth
    FROM summary s JOIN picked p ON s.ticker = p.ticker
    WHERE p.sector IS NOT NULL AND p.industry IS NOT NULL
),
growth AS (
    SELECT industry, sector, year,
           100.0 * (sum(last_close) FILTER (WHERE first_close IS NOT NULL)
                    - sum(first_close) FILTER (WHERE first_close IS NOT NULL))
                 / nullif(sum(first_close) FILTER (WHERE first_close IS NOT NULL), 0) AS industry_growth
    FROM members GROUP BY industry, sector, year
),
gainers AS (
    SELECT industry, sector, year, ticker AS best_grown_stock, growth AS stock_growth FROM (
        SELECT *, row_number() OVER (PARTITION BY industry, sector, year ORDER BY growth DESC, ticker) AS rn
        FROM members WHERE growth IS NOT NULL)
    WHERE rn = 1
),
leaders AS (
    SELECT industry, sector, year, ticker AS best_volume_stock, total_volume AS volume FROM (
        SELECT *, row_number() OVER (PARTITION BY industry, sector, year ORDER BY total_volume DESC, ticker) AS rn
        FROM members WHERE total_volume IS NOT NULL)
    WHERE rn = 1
),
report AS (
    SELECT g.industry, g.sector, g.year, g.industry_growth, a.best_grown_stock, a.stock_growth,
           l.best_volume_stock, l.volume
    FROM growth g
    LEFT JOIN gainers a USING (industry, sector, year)
    LEFT JOIN leaders l USING (industry, sector, year)
)"""

_REASONS = r"""
WITH tagged AS (
    SELECT q.*, reason IS NULL AS valid
    FROM (
        SELECT *,
               CASE WHEN ticker NOT IN (SELECT ticker FROM listings) THEN 'unknown_ticker'
                    WHEN pdate IS NULL{leap} THEN 'invalid_date' END AS reason
        FROM (
            SELECT *,
                   CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND NOT starts_with(date, '0000-')
                        THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS pdate
            FROM quotes)
    ) q
)"""

VALIDATE_QUOTES = _REASONS.format(leap="") + r"""
SELECT ticker, open, close, adj_close, low, high, volume, date, valid, reason FROM tagged"""

VALIDATE_QUOTES_LEAP_RULE = _REASONS.format(
    leap=" OR (month(pdate) = 2 AND day(pdate) = 29)"
) + r"""
SELECT ticker, open, close, adj_close, low, high, volume, date, valid, reason FROM tagged"""

CURATE_QUOTES = "WITH " + ",".join([_DATED, _COUNTED]) + r"""
SELECT ticker, open, close, low, high, volume, date, year FROM counted"""

CURATE_LISTINGS = "WITH " + _PICKED + r"""
SELECT ticker, exchange, name, sector, industry FROM cleaned"""

DISTINCT_LISTINGS = "WITH " + _PICKED + r"""
SELECT ticker, exchange, name, sector, industry FROM picked"""

CLASSIFIED_LISTINGS = "WITH " + _PICKED + r"""
SELECT ticker, exchange, name, sector, industry FROM picked WHERE sector IS NOT NULL AND industry IS NOT NULL"""

INDUSTRY_MEMBERSHIP = "WITH " + _PICKED + r""",
pairs AS (
    SELECT industry, sector, count(*) AS n_stocks FROM picked
    WHERE sector IS NOT NULL AND industry IS NOT NULL GROUP BY industry, sector
)
SELECT industry, sector, n_stocks, count(*) OVER (PARTITION BY industry) AS n_sectors FROM pairs"""

LISTING_CONFLICTS = r"""
SELECT ticker, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM listings l2 WHERE l2.ticker = l.ticker)) AS n_versions
FROM listings l GROUP BY ticker HAVING count(*) > 1"""

ENRICHED_QUOTES = "WITH " + ",".join([_DATED, _COUNTED, _PICKED]) + r"""
SELECT c.ticker, c.date, c.year, c.open, c.close, c.low, c.high, c.volume, p.name, p.sector, p.industry
FROM counted c JOIN picked p ON c.ticker = p.ticker"""

YEARLY_TICKER_SUMMARY = _BASE + r"""
SELECT ticker, year, first_date, last_date, first_close, last_close, min_price, max_price,
       total_volume, quote_count, avg_volume FROM summary"""

YEARLY_PRICE_RANGE = _BASE + "\nSELECT ticker, year, min_price, max_price FROM summary"
YEARLY_AVG_VOLUME = _BASE + "\nSELECT ticker, year, avg_volume FROM summary"
YEARLY_TOTAL_VOLUME = _BASE + "\nSELECT ticker, year, total_volume FROM summary"
YEARLY_DATE_SPAN = _BASE + "\nSELECT ticker, year, first_date, last_date FROM summary"
YEARLY_FIRST_LAST_CLOSE = _BASE + "\nSELECT ticker, year, first_close, last_close FROM summary"
YEARLY_PCT_CHANGE = _BASE + "\nSELECT ticker, year, perc_dif FROM summary"

STOCK_YEARLY_REPORT = _BASE + r"""
SELECT s.ticker, p.name, s.year, s.perc_dif, s.min_price, s.max_price, s.avg_volume
FROM summary s JOIN picked p ON s.ticker = p.ticker"""

STOCK_YEARLY_REPORT_LEAP_RULE = STOCK_YEARLY_REPORT.replace(
    "WHERE pdate IS NOT NULL AND", "WHERE pdate IS NOT NULL AND NOT (month(pdate) = 2 AND day(pdate) = 29) AND"
)

STOCK_YEARLY_REPORT_LEFT = STOCK_YEARLY_REPORT.replace(
    "WHERE pdate IS NOT NULL AND ticker IN (SELECT ticker FROM listings)", "WHERE pdate IS NOT NULL"
).replace("FROM summary s JOIN picked p", "FROM summary s LEFT JOIN picked p")

STOCK_REPORT_PREVIEW = STOCK_YEARLY_REPORT + "\nORDER BY s.ticker, s.year LIMIT 20"

YEARLY_TOP_GAINERS = _BASE + r""",
ranked AS (
    SELECT s.year, s.ticker, p.name, s.perc_dif,
           row_number() OVER (PARTITION BY s.year ORDER BY s.perc_dif DESC, s.ticker) AS rank
    FROM summary s JOIN picked p ON s.ticker = p.ticker
    WHERE s.perc_dif IS NOT NULL
)
SELECT year, CAST(rank AS INTEGER) AS rank, ticker, name, perc_dif FROM ranked WHERE rank <= 10"""

INDUSTRY_YEARLY_REPORT = _BASE + _MEMBERS + "\nSELECT * FROM report"

INDUSTRY_GROWTH = _BASE + _MEMBERS + "\nSELECT industry, sector, year, industry_growth FROM report"

INDUSTRY_TOP_GAINER = _BASE + _MEMBERS + "\nSELECT industry, sector, year, best_grown_stock, stock_growth FROM report"

INDUSTRY_TOP_VOLUME = _BASE + _MEMBERS + "\nSELECT industry, sector, year, best_volume_stock, volume FROM report"

INDUSTRY_REPORT_PREVIEW = _BASE + _MEMBERS + "\nSELECT * FROM report ORDER BY industry, sector, year LIMIT 20"

_TIES = r""",
top_g AS (SELECT industry, sector, year, max(growth) AS g FROM members GROUP BY ALL),
top_v AS (SELECT industry, sector, year, max(total_volume) AS v FROM members GROUP BY ALL),
tie_g AS (
    SELECT m.industry, m.sector, m.year, m.ticker AS best_grown_stock, m.growth AS stock_growth
    FROM members m JOIN top_g t USING (industry, sector, year) WHERE m.growth = t.g
),
tie_v AS (
    SELECT m.industry, m.sector, m.year, m.ticker AS best_volume_stock, m.total_volume AS volume
    FROM members m JOIN top_v t USING (industry, sector, year) WHERE m.total_volume = t.v
)"""

INDUSTRY_TOP_GAINER_TIES = _BASE + _MEMBERS + _TIES + "\nSELECT * FROM tie_g"

INDUSTRY_YEARLY_REPORT_TIES = _BASE + _MEMBERS + _TIES + r"""
SELECT g.industry, g.sector, g.year, g.industry_growth, a.best_grown_stock, a.stock_growth,
       b.best_volume_stock, b.volume
FROM growth g JOIN tie_g a USING (industry, sector, year) JOIN tie_v b USING (industry, sector, year)"""

UNKNOWN_TICKER_QUOTES = r"""
SELECT ticker, count(*) AS n_rows FROM quotes
WHERE ticker NOT IN (SELECT ticker FROM listings) GROUP BY ticker"""

REJECTED_QUOTE_SUMMARY = _REASONS.format(leap="") + r"""
SELECT reason, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers FROM tagged
WHERE reason IS NOT NULL GROUP BY reason"""

LISTINGS_WITHOUT_QUOTES = "WITH " + _DATED + r"""
SELECT DISTINCT ticker FROM listings
WHERE ticker NOT IN (SELECT ticker FROM dated WHERE pdate IS NOT NULL)"""

DUPLICATE_QUOTE_DATES = "WITH " + ",".join([_DATED, _COUNTED]) + r"""
SELECT ticker, date, count(*) AS n_rows, count(DISTINCT close) AS n_closes,
       min(close) AS min_close, max(close) AS max_close
FROM counted GROUP BY ticker, date HAVING count(*) >= 2"""

# Distinct valid feed messages at their earliest arrival, and the final version per ticker-date.
_FEED = r"""
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY msg_id ORDER BY arrived_at, ticker, date, open, close, adj_close, low, high, volume) AS rn
        FROM quote_feed)
    WHERE rn = 1
),
accepted AS (
    SELECT * FROM (
        SELECT msg_id, ticker,
               CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000-')
                    THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
               open, close, adj_close, low, high, volume, arrived_at
        FROM firsts WHERE ticker IN (SELECT ticker FROM listings))
    WHERE date IS NOT NULL
),
finals AS (
    SELECT ticker, date, open, close, low, high, volume, msg_id, arrived_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY msg_id DESC) AS rn,
               count(*) OVER (PARTITION BY ticker, date) AS versions
        FROM accepted)
    WHERE rn = 1
)"""

_MERGED = r""",
merged AS (
    SELECT ticker, open, close, low, high, volume, date, year, 'history' AS source FROM history h
    WHERE NOT EXISTS (SELECT 1 FROM finals f WHERE f.ticker = h.ticker AND f.date = h.date)
    UNION ALL
    SELECT ticker, open, close, low, high, volume, date, CAST(year(date) AS INTEGER), 'feed' FROM finals
)"""

MERGE_FEED_INTO_QUOTES = (
    "WITH " + ",".join([_DATED, _COUNTED.replace("counted AS", "history AS"), _FEED]) + _MERGED
    + "\nSELECT * FROM merged"
)

STOCK_YEARLY_REPORT_WITH_FEED = (
    "WITH " + ",".join([_DATED, _COUNTED.replace("counted AS", "history AS"), _FEED]) + _MERGED
    + ",\ncounted AS (SELECT * FROM merged),"
    + ",".join([_PICKED, _SUMMARY])
    + r"""
SELECT s.ticker, p.name, s.year, s.perc_dif, s.min_price, s.max_price, s.avg_volume
FROM summary s JOIN picked p ON s.ticker = p.ticker"""
)

FEED_CORRECTIONS = "WITH " + _FEED + r"""
SELECT ticker, date, count(*) AS n_versions,
       first(close ORDER BY msg_id) AS first_close, last(close ORDER BY msg_id) AS final_close
FROM accepted GROUP BY ticker, date HAVING count(*) >= 2"""

FEED_ARRIVAL_LAG = "WITH " + _FEED + r""",
lags AS (SELECT date, date_diff('day', date, CAST(timezone('UTC', arrived_at) AS DATE)) AS lag FROM accepted)
SELECT date, count(*) AS n_messages, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag > 2) AS late_messages
FROM lags GROUP BY date"""

QUOTE_FEED_INGEST = "WITH " + _FEED + r"""
SELECT msg_id, ticker, date, open, close, adj_close, low, high, volume, arrived_at FROM accepted"""

QUOTE_FEED_UPSERT = "WITH " + _FEED + "\nSELECT * FROM finals"

_FEED_COUNTED = r""",
counted AS (
    SELECT ticker,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           volume, date, CAST(year(date) AS INTEGER) AS year
    FROM finals
),"""

STREAMING_STOCK_YEARLY_REPORT = "WITH " + _FEED + _FEED_COUNTED + ",".join([_PICKED, _SUMMARY]) + r"""
SELECT s.ticker, p.name, s.year, s.perc_dif, s.min_price, s.max_price, s.avg_volume
FROM summary s JOIN picked p ON s.ticker = p.ticker"""

STREAMING_INDUSTRY_YEARLY_REPORT = (
    "WITH " + _FEED + _FEED_COUNTED + ",".join([_PICKED, _SUMMARY]) + _MEMBERS + "\nSELECT * FROM report"
)

MARKET_GROWTH_ROLLUP = _BASE + _MEMBERS + r""",
levels AS (
    SELECT year, 'market' AS level, NULL AS sector, NULL AS industry, first_close, last_close, total_volume FROM members
    UNION ALL SELECT year, 'sector', sector, NULL, first_close, last_close, total_volume FROM members
    UNION ALL SELECT year, 'industry', sector, industry, first_close, last_close, total_volume FROM members
)
SELECT year, level, sector, industry,
       100.0 * (sum(last_close) - sum(first_close)) / nullif(sum(first_close), 0) AS growth,
       count(*) AS n_stocks, CAST(sum(total_volume) AS BIGINT) AS volume
FROM levels GROUP BY year, level, sector, industry"""

STOCK_VS_INDUSTRY_REPORT = _BASE + _MEMBERS + r"""
SELECT m.ticker, m.year, m.industry, m.sector, m.growth AS perc_dif, g.industry_growth,
       CASE WHEN m.growth IS NOT NULL THEN 1 + (
           SELECT count(*) FROM members o
           WHERE o.industry = m.industry AND o.sector = m.sector AND o.year = m.year AND o.growth > m.growth) END AS place,
       (SELECT count(o.growth) FROM members o
        WHERE o.industry = m.industry AND o.sector = m.sector AND o.year = m.year) AS n_stocks
FROM members m JOIN growth g USING (industry, sector, year)"""

STOCK_HISTORY_REPORT = _BASE + r""",
closes AS (
    SELECT ticker, min(date) AS d1, max(date) AS d2 FROM counted WHERE close IS NOT NULL GROUP BY ticker
),
ends AS (
    SELECT c.ticker, min(CASE WHEN q.date = d1 THEN q.close END) AS first, min(CASE WHEN q.date = d2 THEN q.close END) AS last
    FROM closes c JOIN counted q ON q.ticker = c.ticker GROUP BY c.ticker
),
best AS (
    SELECT ticker, year, perc_dif, row_number() OVER (PARTITION BY ticker ORDER BY perc_dif DESC, year) AS rn
    FROM summary WHERE perc_dif IS NOT NULL
),
worst AS (
    SELECT ticker, year, perc_dif, row_number() OVER (PARTITION BY ticker ORDER BY perc_dif, year) AS rn
    FROM summary WHERE perc_dif IS NOT NULL
)
SELECT s.ticker, p.name, min(s.year) AS first_year, max(s.year) AS last_year, count(*) AS n_years,
       any_value(100.0 * (e.last - e.first) / nullif(e.first, 0)) AS perc_dif,
       any_value(b.year) AS best_year, any_value(b.perc_dif) AS best_perc_dif,
       any_value(w.year) AS worst_year, any_value(w.perc_dif) AS worst_perc_dif
FROM summary s JOIN picked p USING (ticker)
LEFT JOIN ends e USING (ticker)
LEFT JOIN best b ON b.ticker = s.ticker AND b.rn = 1
LEFT JOIN worst w ON w.ticker = s.ticker AND w.rn = 1
GROUP BY s.ticker, p.name"""

YEARLY_RISK_REPORT = "WITH " + ",".join([_DATED, _COUNTED]) + r""",
days AS (
    SELECT ticker, year, date, min(close) AS close FROM counted
    WHERE close > 0 AND close < 'infinity'::DOUBLE GROUP BY ticker, year, date
),
moves AS (
    SELECT ticker, year, close, lag(close) OVER w AS previous, max(close) OVER w AS high
    FROM days WINDOW w AS (PARTITION BY ticker, year ORDER BY date)
)
SELECT ticker, year, count(*) AS n_days,
       CASE WHEN count(previous) >= 2 THEN
           CASE WHEN stddev_samp(100.0 * (close - previous) / previous) < 1e-9 THEN 0.0
                ELSE stddev_samp(100.0 * (close - previous) / previous) END END AS volatility,
       max(100.0 * (high - close) / high) AS max_drawdown
FROM moves GROUP BY ticker, year"""

GROWTH_MOMENTUM_REPORT = _BASE + r""",
pairs AS (
    SELECT n.year, n.ticker, b.perc_dif AS before, n.perc_dif AS after
    FROM summary n JOIN summary b ON b.ticker = n.ticker AND b.year = n.year - 1
    WHERE isfinite(n.perc_dif) AND isfinite(b.perc_dif)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY before, ticker) - 1 AS p, count(*) OVER (PARTITION BY year) AS n
    FROM pairs
)
SELECT year, CAST(1 + 10 * p // n AS INTEGER) AS tenth, count(*) AS n_stocks, avg(before) AS mean_before, avg(after) AS mean_after
FROM numbered GROUP BY ALL"""

SHARED_TREND_GROUPS = _BASE + r""",
trends AS (SELECT ticker, year, round(perc_dif) AS change FROM summary WHERE isfinite(perc_dif)),
stretches AS (
    SELECT a.year AS first_year, a.change AS change_1, b.change AS change_2, c.change AS change_3, a.ticker,
           count(*) OVER (PARTITION BY a.year, a.change, b.change, c.change) AS n_stocks
    FROM trends a JOIN trends b ON b.ticker = a.ticker AND b.year = a.year + 1
    JOIN trends c ON c.ticker = a.ticker AND c.year = a.year + 2
)
SELECT first_year, change_1, change_2, change_3, ticker, name, n_stocks
FROM stretches JOIN picked USING (ticker) WHERE n_stocks > 1"""

MISSING_TRADING_DAYS = "WITH " + ",".join([_DATED, _COUNTED]) + r""",
days AS (SELECT DISTINCT ticker, date FROM counted),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM days GROUP BY ticker),
dates AS (SELECT date, count(*) AS quoted FROM days GROUP BY date),
trading AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number FROM dates d
    WHERE 2 * quoted >= (SELECT count(*) FROM spans WHERE d.date BETWEEN first AND last)
),
missed AS (
    SELECT s.ticker, t.date, t.number - row_number() OVER (PARTITION BY s.ticker ORDER BY t.date) AS run
    FROM spans s JOIN trading t ON t.date BETWEEN s.first AND s.last ANTI JOIN days d ON d.ticker = s.ticker AND d.date = t.date
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_days FROM missed GROUP BY ticker, run"""

INDUSTRY_DAILY_INDEX = "WITH " + ",".join([_DATED, _COUNTED, _PICKED]) + r""",
closes AS (
    SELECT ticker, date, min(close) AS close FROM counted
    WHERE close > 0 AND close < 'infinity'::DOUBLE GROUP BY ticker, date
),
moves AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before FROM closes),
steps AS (
    SELECT industry, sector, date, count(*) AS n_stocks,
           coalesce(sum(close) FILTER (before IS NOT NULL) / sum(before), 1) AS step
    FROM moves JOIN picked USING (ticker) WHERE industry IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
)
SELECT industry, sector, date, n_stocks,
       100 * product(step) OVER (PARTITION BY industry, sector ORDER BY date) AS index_level
FROM steps"""

FEED_HISTORY_AUDIT = "WITH " + ",".join([_DATED, _COUNTED, _FEED]) + r""",
feed AS (
    SELECT ticker, date, volume, CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(high) THEN high END AS high
    FROM finals
),
stored AS (SELECT * FROM counted WHERE date IN (SELECT date FROM feed))
SELECT ticker, date,
       CASE WHEN count(h.ticker) = 0 THEN 'feed_only' WHEN count(f.ticker) = 0 THEN 'history_only'
            WHEN bool_and(h.open IS NOT DISTINCT FROM f.open AND h.close IS NOT DISTINCT FROM f.close AND h.low IS NOT DISTINCT FROM f.low
                          AND h.high IS NOT DISTINCT FROM f.high AND h.volume IS NOT DISTINCT FROM f.volume) THEN 'equal'
            ELSE 'different' END AS status,
       count(h.ticker) AS history_rows, min(h.close) AS history_close, min(f.close) AS feed_close
FROM stored h FULL JOIN feed f USING (ticker, date) GROUP BY ticker, date"""

# The name classifier: word votes learned from the classified listings, the best vote sum per
# unclassified listing, the most common pair for names without a known word.
MISSING_CLASSIFICATION_MODEL = "WITH " + _PICKED + r""",
training AS (SELECT * FROM picked WHERE sector IS NOT NULL AND industry IS NOT NULL),
target AS (SELECT * FROM picked WHERE sector IS NULL OR industry IS NULL),
train_words AS (
    SELECT DISTINCT ticker, sector, industry, word FROM (
        SELECT ticker, sector, industry, unnest(regexp_split_to_array(lower(name), '[^\p{L}\p{N}]+')) AS word
        FROM training)
    WHERE word <> ''
),
votes AS (
    SELECT word, sector, industry,
           CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY word) AS vote
    FROM train_words GROUP BY word, sector, industry
),
target_words AS (
    SELECT DISTINCT ticker, word FROM (
        SELECT ticker, unnest(regexp_split_to_array(lower(name), '[^\p{L}\p{N}]+')) AS word FROM target)
    WHERE word <> ''
),
scores AS (
    SELECT w.ticker, v.sector, v.industry, round(sum(v.vote), 9) AS score
    FROM target_words w JOIN votes v ON w.word = v.word
    GROUP BY w.ticker, v.sector, v.industry
),
best AS (
    SELECT ticker, sector, industry, score FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY score DESC, sector, industry) AS rn FROM scores)
    WHERE rn = 1
),
known AS (
    SELECT ticker, count(*) AS known_words FROM target_words
    WHERE word IN (SELECT word FROM votes) GROUP BY ticker
),
majority AS (
    SELECT sector, industry FROM training GROUP BY sector, industry
    ORDER BY count(*) DESC, sector, industry LIMIT 1
)
SELECT t.ticker, t.name,
       CASE WHEN b.ticker IS NULL THEN (SELECT sector FROM majority) ELSE b.sector END AS sector,
       CASE WHEN b.ticker IS NULL THEN (SELECT industry FROM majority) ELSE b.industry END AS industry,
       b.score,
       CAST(coalesce(k.known_words, 0) AS INTEGER) AS known_words
FROM target t LEFT JOIN best b ON t.ticker = b.ticker LEFT JOIN known k ON t.ticker = k.ticker"""
