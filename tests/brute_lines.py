"""A plain-Python reading of the delimited text lines, used to check the Spark readers."""

import datetime as dt
import re

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")

LAYOUTS = {
    "raw/listings-": (",", ["text"] * 5),
    "raw/prices-": (",", ["text", "price", "price", "price", "price", "price", "int64", "text"]),
    "curated/listings-": (";", ["text"] * 5),
    "curated/prices-": (";", ["text", "price", "price", "price", "price", "int64", "date", "int32"]),
}


def split(line, sep):
    """Fields of a line, or None when it is not well formed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != sep:
                return None
            i = j + 1
        else:
            j = line.find(sep, i)
            part = line[i:] if j < 0 else line[i:j]
            if '"' in part:
                return None
            fields.append(None if part == "" else part)
            if j < 0:
                return fields
            i = j + 1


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


def convert(value, kind):
    """(ok, typed value)."""
    if value is None or kind == "text":
        return True, value
    if kind == "price":
        return (True, float(value)) if DECIMAL.fullmatch(value) else (False, None)
    if kind in ("int64", "int32"):
        if not INTEGER.fullmatch(value):
            return False, None
        v = int(value)
        limit = 2**63 if kind == "int64" else 2**31
        return (True, v) if -limit <= v < limit else (False, None)
    if kind == "date":
        d = parse_date(value)
        return (d is not None), d
    raise ValueError(kind)


def check(fields, kinds):
    """(reason, typed fields)."""
    if fields is None or len(fields) != len(kinds):
        return "field_count", None
    typed = []
    for value, kind in zip(fields, kinds):
        ok, v = convert(value, kind)
        if not ok:
            return "bad_value", None
        typed.append(v)
    return None, typed


def read(rows):
    """rows: (file, line_no, line). Returns (records by prefix, faults)."""
    headers = {f: line for f, n, line in rows if n == 1}
    records = {p: [] for p in LAYOUTS}
    faults = []
    for f, n, line in rows:
        prefix = next((p for p in LAYOUTS if f.startswith(p)), None)
        if prefix is None or line == headers.get(f):
            continue
        sep, kinds = LAYOUTS[prefix]
        reason, typed = check(split(line, sep), kinds)
        if reason is None:
            records[prefix].append((f, n, *typed))
        else:
            faults.append((f, n, line, reason))
    return records, faults
