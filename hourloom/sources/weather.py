"""Weather responses: validation, decoding and flattening of hourly arrays.

A response body holds ``hourly`` with parallel arrays (``time`` and four
measures).  Decoding uses ``from_json`` with an explicit schema; the shape
checks use ``json_object_keys`` so a missing array is told apart from a
JSON null.  Flattening is ``posexplode`` over ``time`` with ``get`` on each
measure by position, so an absent measure gives NULLs instead of losing
rows (``arrays_zip`` would drop them).  Everything is JVM-side and narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.functions.timefns import parse_weather_time
from hourloom.schemas import PRICE

MEASURE_TYPES = {
    "temperature_2m": PRICE,
    "precipitation": PRICE,
    "wind_speed_10m": PRICE,
    "weather_code": T.IntegerType(),
}
MEASURES = list(MEASURE_TYPES)

# Elements are decoded as text and cast one by one, so one that is no number
# costs only its own value.
HOURLY_SCHEMA = T.StructType([T.StructField(name, T.ArrayType(T.StringType())) for name in ["time", *MEASURES]])
BODY_SCHEMA = T.StructType([T.StructField("hourly", HOURLY_SCHEMA)])

# Weather service request: the variables asked for, and the window of days.
REQUEST_VARIABLES = "temperature_2m,precipitation,wind_speed_10m,weather_code"
PAST_DAYS = 2
FORECAST_DAYS = 2


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id (rows sharing a fetch_id are copies)."""
    return payloads.dropDuplicates(["fetch_id"])


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``hourly`` (decoded struct), ``hours``, ``missing_measures``,
    ``reason`` and ``accepted`` to each payload row."""
    body_keys = F.json_object_keys(F.col("body"))
    hourly_text = F.get_json_object(F.col("body"), "$.hourly")
    hourly_keys = F.json_object_keys(hourly_text)
    decoded = payloads.withColumns(
        {
            "_body_keys": F.when(F.col("body").isNotNull(), body_keys),
            "_hourly_keys": F.when(F.col("body").isNotNull(), hourly_keys),
            "hourly": F.from_json(F.col("body"), BODY_SCHEMA)["hourly"],
        }
    )
    present = {m: F.array_contains(F.col("_hourly_keys"), m) & F.col(f"hourly.{m}").isNotNull() for m in MEASURES}
    time_len = F.size(F.col("hourly.time"))
    has_time = F.col("hourly.time").isNotNull()
    ragged = F.lit(False)
    for m in MEASURES:
        ragged = ragged | (present[m] & (F.size(F.col(f"hourly.{m}")) != time_len))
    missing = sum((F.when(present[m], 0).otherwise(1) for m in MEASURES), F.lit(0))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("_body_keys").isNull(), F.lit("bad_json"))
        .when(F.col("_hourly_keys").isNull(), F.lit("no_hourly"))
        .when(~has_time, F.lit("no_time"))
        .when(ragged, F.lit("ragged"))
    )
    return decoded.withColumns(
        {
            "hours": F.when(has_time, time_len).cast("int"),
            "missing_measures": F.when(F.col("_hourly_keys").isNotNull(), missing).cast("int"),
            "reason": reason,
            "accepted": reason.isNull(),
        }
    ).drop("_body_keys", "_hourly_keys")


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Per distinct fetch_id: whether it may load and the first reason not."""
    return decode_payloads(distinct_payloads(payloads)).select(
        "fetch_id", "location", "status", "accepted", "reason", "hours", "missing_measures"
    )


def flatten_decoded(decoded: DataFrame, positions: bool = False) -> DataFrame:
    """One row per time position of accepted decoded payloads, with the
    ``position`` on request.

    Acceptance sits inside the generator (no rows for a NULL array) rather
    than in a filter, which would be pushed below the decoding projection
    and decode every body twice.
    """
    exploded = decoded.select(
        "fetch_id",
        "requested_at",
        "location",
        "hourly",
        F.posexplode(F.when(F.col("accepted"), F.col("hourly.time"))).alias("_pos", "_time"),
    )
    return exploded.select(
        "fetch_id",
        "requested_at",
        "location",
        parse_weather_time(F.col("_time")).alias("ts_hour"),
        # a whole number may be written as 3.0, so all go through the decimal
        *[F.get(F.col(f"hourly.{m}"), F.col("_pos")).try_cast(PRICE).try_cast(t).alias(m) for m, t in MEASURE_TYPES.items()],
        *([F.col("_pos").alias("position")] if positions else []),
    )


def flatten_payloads(payloads: DataFrame, positions: bool = False) -> DataFrame:
    """Accepted responses (a repeated fetch_id once) as one row per
    location and hour; repeated hours across responses all stay."""
    return flatten_decoded(decode_payloads(distinct_payloads(payloads)), positions)
