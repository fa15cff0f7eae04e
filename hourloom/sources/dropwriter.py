"""Writing listing rows as CSV drop folders, and reading folders back.

A drop is a folder named ``listings_drop_YYYYMMDD_HHMMSS`` after a UTC
stamp; each part file is a headered CSV of the eight listing columns in
table order, quoted only where a field holds a comma, quote or line break
(quotes doubled), with ``listing_ts`` as ISO-8601 UTC with ``Z``.  Spark
names the part files, so the stamp goes on the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.schemas import LISTING_COLUMNS, PRICE
from hourloom.sources import drops as drop_src

DROP_NAME_FORMAT = "listings_drop_%Y%m%d_%H%M%S"
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
CSV_TIME_FORMAT_FRACTION = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _iso_utc(c: str):
    """ISO-8601 UTC text with Z; a fraction of a second only when present."""
    whole = F.pmod(F.unix_micros(c), F.lit(1_000_000)) == 0
    return F.when(whole, F.date_format(c, CSV_TIME_FORMAT)).otherwise(F.date_format(c, CSV_TIME_FORMAT_FRACTION))


def drop_name(stamp: dt.datetime) -> str:
    """Folder name of a drop written at ``stamp`` (UTC)."""
    if stamp.tzinfo is not None:
        stamp = stamp.astimezone(dt.timezone.utc)
    return stamp.strftime(DROP_NAME_FORMAT)


def write_drop(listings: DataFrame, parent: str, stamp: dt.datetime) -> str:
    """Write the eight listing columns as one drop folder under ``parent``;
    returns the folder path.  Text is written exactly (no trimming)."""
    folder = f"{parent.rstrip('/')}/{drop_name(stamp)}"
    out = listings.select(
        *[
            _iso_utc("listing_ts").alias(c) if c == "listing_ts" else F.col(c)
            for c in LISTING_COLUMNS
        ]
    )
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        # a drop file is read back as one text
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(folder)
    )
    return folder


ROWS_PER_FILE = 10_000


def file_base_name() -> Column:
    """Base name of the file a row was read from. Spark URL-encodes names;
    ``+`` is protected before decoding so that it survives."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV part file of a drop folder as a drop row (file_name,
    arrived_at, content), ready for ``parse_drops``."""
    raw = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    return raw.select(
        file_base_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files that ``read_drop_folder`` reads, without reading their text."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    return files.select(file_base_name().alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"))


def round_trip(spark: SparkSession, listings: DataFrame, parent: str, stamp: dt.datetime) -> DataFrame:
    """Write a drop and read it back with the load rules: the typed rows of
    accepted part files, eight columns."""
    folder = write_drop(listings, parent, stamp)
    parsed = drop_src.parse_drops(read_drop_folder(spark, folder))
    rows = drop_src.drop_rows(parsed, accepted_only=True)
    return rows.select(*[F.col(c).cast(PRICE).alias(c) if c in ("price_sek", "mileage_km") else F.col(c) for c in LISTING_COLUMNS])
