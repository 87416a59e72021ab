"""Plain-Python versions of the yearly reports, used to check the Spark jobs on small inputs."""

import datetime as dt
import math
import re
from collections import defaultdict

DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def parse_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    if y == 0:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def picks(listings):
    """ticker -> (name, sector, industry, exchange) after cleaning, smallest first with NULLs first."""
    best = {}
    for ticker, exchange, name, sector, industry in listings:
        name = None if name is None else name.replace("&#39;", "'")
        sector = None if sector in (None, "", "N/A") else sector
        industry = None if industry in (None, "", "N/A") else industry
        cand = (name, sector, industry, exchange)
        if ticker not in best or _key(cand) < _key(best[ticker]):
            best[ticker] = cand
    return best


def summary(quotes, listings):
    """(ticker, year) -> dict of the summary fields, over counted quotes."""
    listed = {row[0] for row in listings}
    groups = defaultdict(list)
    for ticker, _open, close, _adj, low, high, volume, date in quotes:
        day = parse_date(date)
        if ticker in listed and day is not None:
            groups[(ticker, day.year)].append((day, clean(close), clean(low), clean(high), volume))
    out = {}
    for key, rows in groups.items():
        with_close = [(d, c) for d, c, *_ in rows if c is not None]
        first = min(with_close) if with_close else (None, None)
        last = min(((d, c) for d, c in with_close if d == max(d for d, _ in with_close)), default=(None, None))
        lows = [lo for _, _, lo, _, _ in rows if lo is not None]
        highs = [hi for _, _, _, hi, _ in rows if hi is not None]
        vols = [v for *_, v in rows if v is not None]
        out[key] = {
            "first_close": first[1],
            "last_close": last[1],
            "min_price": min(lows) if lows else None,
            "max_price": max(highs) if highs else None,
            "total_volume": sum(vols) if vols else None,
            "avg_volume": sum(vols) / len(vols) if vols else None,
        }
    return out


def pct(first, last):
    if first is None or last is None or first == 0:
        return None
    return 100.0 * (last - first) / first


def stock_report(quotes, listings):
    names = picks(listings)
    return [
        (t, names[t][0], y, pct(s["first_close"], s["last_close"]), s["min_price"], s["max_price"], s["avg_volume"])
        for (t, y), s in summary(quotes, listings).items()
    ]


def industry_report(quotes, listings):
    names = picks(listings)
    groups = defaultdict(list)
    for (t, y), s in summary(quotes, listings).items():
        _, sector, industry, _ = names[t]
        if sector is not None and industry is not None:
            groups[(industry, sector, y)].append((t, s))
    out = []
    for (industry, sector, y), members in groups.items():
        based = [s for _, s in members if s["first_close"] is not None]
        total_first = sum(s["first_close"] for s in based)
        total_last = sum(s["last_close"] for s in based)
        growth = pct(total_first, total_last) if based else None
        grown = [(-pct(s["first_close"], s["last_close"]), t) for t, s in members if pct(s["first_close"], s["last_close"]) is not None]
        traded = [(-s["total_volume"], t) for t, s in members if s["total_volume"] is not None]
        best_g = min(grown) if grown else None
        best_v = min(traded) if traded else None
        out.append(
            (
                industry,
                sector,
                y,
                growth,
                best_g[1] if best_g else None,
                -best_g[0] if best_g else None,
                best_v[1] if best_v else None,
                -best_v[0] if best_v else None,
            )
        )
    return out
