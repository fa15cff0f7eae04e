"""Plain-Python statements of the drop and weather rules, row by row.

They are deliberately simple and slow, independent of the Spark plans, and
serve as the expected results in tests on small tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import json
import re

COLS = ["listing_id", "listing_ts", "location", "make", "model", "vehicle_year", "price_sek", "mileage_km"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\Z")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)\Z")
INT = re.compile(r"^[+-]?\d+\Z")
Q4 = decimal.Decimal("0.0001")


def parse_ts(s):
    if s is None or not ISO.match(s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse_dec(s):
    if s is None or not DEC.match(s):
        return None
    v = decimal.Decimal(s).quantize(Q4, rounding=decimal.ROUND_HALF_UP)
    if abs(v) >= decimal.Decimal(10) ** 14:
        return None
    return v


def parse_int(s):
    if s is None or not INT.match(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def strip_end(line):
    if line.endswith("\r\n"):
        return line[:-2]
    if line.endswith(("\n", "\r")):
        return line[:-1]
    return line


def split_file(text):
    """(header or None, [(line_no, raw, fields)])"""
    if text == "":
        return None, []
    buf = []
    lines = io.StringIO(text, newline="").readlines()
    reader_lines = iter(lines)
    consumed = []

    def gen():
        for line in reader_lines:
            consumed.append(line)
            yield line

    for fields in csv.reader(gen()):
        raw = "\n".join(strip_end(x) for x in consumed)
        consumed.clear()
        if fields:
            buf.append((raw, fields))
    if not buf:
        return [], []
    header = buf[0][1]
    return header, [(i + 1, raw, f) for i, (raw, f) in enumerate(buf[1:])]


def typed(header, fields):
    text = {}
    for c in COLS:
        i = header.index(c)
        v = fields[i] if i < len(fields) else ""
        text[c] = v if v != "" else None
    vals = dict(text)
    vals["listing_ts"] = parse_ts(text["listing_ts"])
    vals["vehicle_year"] = parse_int(text["vehicle_year"])
    vals["price_sek"] = parse_dec(text["price_sek"])
    vals["mileage_km"] = parse_dec(text["mileage_km"])
    empty = any(text[c] is None for c in COLS)
    bad = any(text[c] is not None and vals[c] is None for c in ["listing_ts", "vehicle_year", "price_sek", "mileage_km"])
    return vals, empty, bad


def file_verdict(text):
    """(data_rows, reason, typed rows)"""
    header, recs = split_file(text)
    if text == "":
        return 0, "empty_file", []
    if not all(c in header for c in COLS):
        return len(recs), "missing_column", None
    rows = [(n, raw, *typed(header, f)) for n, raw, f in recs]
    if any(r[3] for r in rows):
        return len(recs), "empty_field", rows
    if any(r[4] for r in rows):
        return len(recs), "bad_value", rows
    ids = [r[2]["listing_id"] for r in rows]
    if len(set(ids)) < len(ids):
        return len(recs), "repeated_key", rows
    return len(recs), None, rows


def winners(drop_rows, order="name"):
    """listing_id -> (values, file_name, arrived_at) of the last applied
    accepted file."""
    accepted = []
    for fn, at, text in drop_rows:
        n, reason, rows = file_verdict(text)
        if reason is None:
            accepted.append((fn, at, rows))
    key = (lambda x: (x[0].encode(), x[1])) if order == "name" else (lambda x: (x[1], x[0].encode()))
    out = {}
    for fn, at, rows in sorted(accepted, key=key):
        for r in rows:
            out[r[2]["listing_id"]] = (r[2], fn, at)
    return out


def load_listings(target_rows, drop_rows, run_ts, order="name"):
    table = {r["listing_id"]: dict(r) for r in target_rows}
    for lid, (vals, fn, _at) in winners(drop_rows, order).items():
        row = dict(vals)
        row["source_file"] = fn
        row["ingested_at"] = run_ts
        table[lid] = row
    return table


MEASURES = ["temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]


def payload_verdict(status, body):
    """(reason, hours, missing, hourly); hours and missing describe the body
    whatever the status."""
    obj = None
    if body is not None:
        try:
            obj = json.loads(body, parse_float=decimal.Decimal)
        except Exception:
            obj = None
    h = obj.get("hourly") if isinstance(obj, dict) else None
    h = h if isinstance(h, dict) else None
    t = h.get("time") if h is not None else None
    hours = len(t) if isinstance(t, list) else None
    missing = sum(1 for m in MEASURES if not isinstance(h.get(m), list)) if h is not None else None
    if status is None:
        return "no_response", hours, missing, h
    if status != 200:
        return "http_error", hours, missing, h
    if not isinstance(obj, dict):
        return "bad_json", hours, missing, h
    if h is None:
        return "no_hourly", hours, missing, h
    if not isinstance(t, list):
        return "no_time", hours, missing, h
    if any(isinstance(h.get(m), list) and len(h[m]) != len(t) for m in MEASURES):
        return "ragged", hours, missing, h
    return None, hours, missing, h


def flatten(payload_rows):
    """Accepted responses (fetch_id once) as dict rows."""
    seen = {}
    for r in payload_rows:
        seen.setdefault(r["fetch_id"], r)
    out = []
    for fid, r in seen.items():
        reason, hours, missing, h = payload_verdict(r["status"], r["body"])
        if reason is not None:
            continue
        for i, t in enumerate(h["time"]):
            row = {
                "fetch_id": fid,
                "requested_at": r["requested_at"],
                "location": r["location"],
                "ts_hour": dt.datetime.strptime(t, "%Y-%m-%dT%H:%M"),
            }
            for m in MEASURES:
                arr = h.get(m)
                v = arr[i] if isinstance(arr, list) else None
                if v is not None:
                    v = int(v) if m == "weather_code" else decimal.Decimal(v).quantize(Q4, rounding=decimal.ROUND_HALF_UP)
                row[m] = v
            out.append(row)
    return out


def load_weather(target_rows, payload_rows, run_ts):
    """(location, hour) -> row after applying the responses in request order."""
    table = {(r["location"], r["ts_hour"]): dict(r) for r in target_rows}
    for row in sorted(flatten(payload_rows), key=lambda r: (r["requested_at"], r["fetch_id"])):
        key = row["location"], row["ts_hour"]
        table[key] = dict(zip(("location", "ts_hour"), key)) | {m: row[m] for m in MEASURES} | {"ingested_at": run_ts}
    return table
