"""Time helpers.  All jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a zone: Z or a +HH:MM / -HH:MM offset, optional fraction.
ISO_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Zone-less hour stamp of weather responses, read as UTC.
WEATHER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def floor_hour(c: Column | str) -> Column:
    """Start of the UTC hour (session time zone is UTC)."""
    return F.date_trunc("hour", F.col(c) if isinstance(c, str) else c)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with Z or an offset to the instant; anything else NULL."""
    return F.when(text.rlike(ISO_INSTANT_RE), F.try_to_timestamp(text))


def parse_weather_time(text: Column) -> Column:
    """Zone-less weather hour text (YYYY-MM-DDTHH:MM) read as UTC."""
    return F.try_to_timestamp(text, F.lit(WEATHER_TIME_FORMAT))
