"""Requesting hourly weather for every place and landing each response once.

Requests are a DataFrame (one row per place); ``mapInPandas`` calls the
transport for each row, in a capped number of partitions so the service
sees a bounded request rate.  The fetch id is a hash of place and request
time, so a task retried by Spark lands the same id again, and landing
keeps one row per fetch id.  The transport is injectable: the default
issues HTTP GETs; tests pass a fake one and need no server.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from urllib.parse import urlencode

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.store import TableStore
from hourloom.schemas import PAYLOADS
from hourloom.sources.weather import FORECAST_DAYS, PAST_DAYS, REQUEST_VARIABLES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The public forecast endpoint the weather responses come from.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
TIMEOUT_SECONDS = 30

Transport = Callable[[str], tuple]


def request_url(latitude: float, longitude: float) -> str:
    """URL asking for the four hourly variables, two past and two forecast
    days, in GMT."""
    query = urlencode(
        {
            "latitude": f"{latitude:.4f}",
            "longitude": f"{longitude:.4f}",
            "hourly": REQUEST_VARIABLES,
            "past_days": PAST_DAYS,
            "forecast_days": FORECAST_DAYS,
            "timezone": "GMT",
        }
    )
    return f"{FORECAST_URL}?{query}"


def http_transport(url: str) -> tuple:
    """GET ``url``; (status, body), or (None, None) when no response came."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def _call(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for lat, lon in zip(pdf["latitude"], pdf["longitude"]):
                status, body = transport(request_url(float(lat), float(lon)))
                statuses.append(status)
                bodies.append(body)
            out = pdf[["fetch_id", "location", "latitude", "longitude", "requested_at"]].copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            yield out

    return run


def fetch_payloads(locations: DataFrame, requested_at: dt.datetime, transport: Transport = http_transport, max_parallel: int = 4) -> DataFrame:
    """One response row per place, in the weather_payloads shape."""
    req = locations.select(
        F.abs(F.xxhash64("location", F.lit(requested_at).cast("timestamp"))).alias("fetch_id"),
        "location",
        "latitude",
        "longitude",
        F.lit(requested_at).cast("timestamp").alias("requested_at"),
    )
    return req.repartition(max_parallel).mapInPandas(_call(transport), PAYLOADS)


def land_payloads(store: TableStore, fetched: DataFrame, table: str = "weather_payloads") -> DataFrame:
    """Add fetched responses to the landing table, one row per fetch id
    (a re-landed id replaces its earlier copy)."""
    # written first, as each use of the plan would send every request again
    fetched = store.publish(fetched, f"{table}__fetched")
    if store.exists(table):
        kept = store.read(table).join(fetched.select("fetch_id"), "fetch_id", "left_anti")
        fetched = kept.unionByName(fetched)
    return store.publish(fetched.dropDuplicates(["fetch_id"]), table)
