"""Helpers comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["vehicle_listings", "weather_hourly", "drop_files", "weather_payloads", "locations", "consumed_files"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Sao_Paulo'")  # a non-UTC zone: the SQL must not depend on it
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("dec", decimal.Decimal(v).normalize())
    return ("o", v)


def _key(row):
    return tuple((x[0], "") if x[0] == "f" else (x[0], repr(x[1])) for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" or b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"column {c}: spark {x} != duckdb {y}\nspark row {a}\nduckdb row {b}"
