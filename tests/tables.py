"""Reading the test tables in plain Python (UTC-naive timestamps)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(base_dir: str, name: str) -> list[dict]:
    t = pq.read_table(os.path.join(base_dir, f"{name}.parquet"))
    return [{k: _naive(v) for k, v in r.items()} for r in t.to_pylist()]
