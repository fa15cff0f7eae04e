"""Keeping the hourly fact current while drops and responses stream in.

A streaming aggregate cannot retract a listing that a correction moves to
another hour or place, and a weather revision must refresh a fact row with
no new listing.  So each refresh drains both ingestion streams (trigger
``availableNow``), then rebuilds the fact from the merged raw tables with
the checked rebuild, publishing each fact version atomically.  Run it once
per refresh interval; progress lives in the stream checkpoints and the
versioned tables, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from hourloom.operators.store import TableStore
from hourloom.plans import cycles, loads
from hourloom.streaming.ingest import start_listing_stream, start_weather_stream


def refresh_fact(
    store: TableStore,
    drop_stream: DataFrame,
    payload_stream: DataFrame,
    initial_listings: DataFrame,
    initial_weather: DataFrame,
    checkpoint_root: str,
    run_ts: dt.datetime = loads.DEFAULT_RUN_TS,
) -> DataFrame:
    """Drain both streams, then rebuild and publish the fact; returns it."""
    listing_q = start_listing_stream(drop_stream, store, initial_listings, f"{checkpoint_root}/listings", run_ts)
    weather_q = start_weather_stream(payload_stream, store, initial_weather, f"{checkpoint_root}/weather", run_ts)
    listing_q.awaitTermination()
    weather_q.awaitTermination()
    return cycles.checked_rebuild(store, loads.listings_table(store).read(), loads.weather_table(store).read())
