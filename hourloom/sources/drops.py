"""CSV listing drops: parsing by header name, typing and per-file validation.

A drop file is one row (file_name, arrived_at, content).  ``parse_drops``
tokenizes each text once and keeps the file's records together as an array,
so every per-file rule (missing column, empty field, bad value, repeated key)
is a higher-order expression over that array: validation needs no shuffle
and no join, and scales with the number of files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.csvtext import tokenize_csv_column
from hourloom.functions.timefns import parse_instant
from hourloom.schemas import LISTING_COLUMNS, PRICE

# Plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"


def _field(fields: Column, pos: Column) -> Column:
    """Text of the header column at 1-based ``pos``; empty or absent is NULL."""
    return F.nullif(F.get(fields, pos - 1), F.lit(""))


def _text_record(r: Column) -> Column:
    """The eight listing fields of one record as text, found by header name
    (positions come from the file's row)."""
    return F.struct(
        r["line_no"].alias("line_no"),
        r["raw"].alias("raw"),
        *[_field(r["fields"], F.col(f"_pos_{c}")).alias(c) for c in LISTING_COLUMNS],
    )


def _typed_record(t: Column) -> Column:
    """Typed values of one text record, NULL where a value does not parse, and
    whether it has an empty field."""
    return F.struct(
        t["line_no"].alias("line_no"),
        t["raw"].alias("raw"),
        t["listing_id"].alias("listing_id"),
        parse_instant(t["listing_ts"]).alias("listing_ts"),
        t["location"].alias("location"),
        t["make"].alias("make"),
        t["model"].alias("model"),
        F.when(t["vehicle_year"].rlike(INTEGER_RE), t["vehicle_year"].try_cast("int")).alias("vehicle_year"),
        F.when(t["price_sek"].rlike(PLAIN_DECIMAL_RE), t["price_sek"].try_cast(PRICE)).alias("price_sek"),
        F.when(t["mileage_km"].rlike(PLAIN_DECIMAL_RE), t["mileage_km"].try_cast(PRICE)).alias("mileage_km"),
        reduce(or_, [t[c].isNull() for c in LISTING_COLUMNS]).alias("has_empty"),
    )


def has_bad(r: Column) -> Column:
    """Whether a record without empty fields has a value that does not parse."""
    return reduce(or_, [r[c].isNull() for c in ("listing_ts", "vehicle_year", "price_sek", "mileage_km")])


def _spread(df: DataFrame) -> DataFrame:
    """Deal files out evenly, into partitions sized by their bytes: a single row
    group can hold thousands of them, and parsing costs far more than moving
    their text."""
    return df.hint("rebalance")


def parse_drops(drop_files: DataFrame) -> DataFrame:
    """One row per drop file with its typed records and verdict.

    Output columns: file_name, arrived_at, content, header_ok, records
    (tokenized), data_rows, rows (array of typed record structs), reason
    (first failing rule or NULL), accepted.  Typing runs in two array
    passes so each value is parsed once.
    """
    tok = tokenize_csv_column(_spread(drop_files), "content")
    positions = {f"_pos_{c}": F.coalesce(F.array_position(F.col("header"), c), F.lit(0)).cast("int") for c in LISTING_COLUMNS}
    tok = tok.withColumns(positions)
    header_ok = F.lit(True)
    for c in LISTING_COLUMNS:
        header_ok = header_ok & (F.col(f"_pos_{c}") > 0)
    texts = tok.withColumn("header_ok", header_ok).withColumn(
        "_texts", F.when(F.col("header_ok"), F.transform(F.col("records"), _text_record))
    )
    typed = texts.withColumn("rows", F.transform(F.col("_texts"), _typed_record)).drop("_texts", *positions.keys())
    data_rows = F.coalesce(F.size(F.col("records")), F.lit(0)).cast("int")
    ids = F.transform(F.col("rows"), lambda r: r["listing_id"])
    reason = (
        F.when(F.col("content") == "", F.lit("empty_file"))
        .when(~F.col("header_ok"), F.lit("missing_column"))
        .when(F.exists(F.col("rows"), lambda r: r["has_empty"]), F.lit("empty_field"))
        .when(F.exists(F.col("rows"), has_bad), F.lit("bad_value"))
        .when(F.size(F.array_distinct(ids)) < F.size("rows"), F.lit("repeated_key"))
    )
    # a column of its own, so that the rules run once for both the reason and the verdict
    return typed.withColumn("reason", reason).select(
        "file_name",
        "arrived_at",
        "content",
        "header_ok",
        "records",
        data_rows.alias("data_rows"),
        "rows",
        "reason",
        F.col("reason").isNull().alias("accepted"),
    )


def for_reuse(parsed: DataFrame) -> DataFrame:
    """Parsed files to keep for several steps: with the text of rejected files
    only, and untyped records only where a header lacks columns."""
    return parsed.withColumns({"content": F.when(~F.col("accepted"), F.col("content")), "records": F.when(~F.col("header_ok"), F.col("records"))})


def marked_lines(files: DataFrame) -> DataFrame:
    """One row per element of ``rows``: the other columns of its file, the
    record as ``r``, and ``repeated``, whether another line of the file has its
    listing_id.

    Sorted by listing_id, equal ones are neighbours, so the time for a file is
    that of one sort however many of its lines repeat.
    """
    others = [c for c in files.columns if c != "rows"]
    by_id = F.sort_array(F.transform("rows", lambda r: F.struct(r["listing_id"].alias("id"), r["line_no"].alias("line_no"), r.alias("r"))))
    ids = files.select(*others, by_id.alias("_lines")).withColumn("_ids", F.transform("_lines", lambda x: x["id"]))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("_ids", 1, F.greatest(F.size("_ids") - 1, F.lit(0))))
    after = F.slice("_ids", 2, F.greatest(F.size("_ids"), F.lit(0)))
    lines = ids.select(*others, F.explode(F.arrays_zip(F.col("_lines").alias("line"), before.alias("before"), after.alias("after"))).alias("_x"))
    same = (F.col("_x.line.id") == F.col("_x.before")) | (F.col("_x.line.id") == F.col("_x.after"))
    # an empty list still has the element before its first
    return lines.where("_x.line IS NOT NULL").select(*others, F.col("_x.line.r").alias("r"), F.coalesce(same, F.lit(False)).alias("repeated"))


def validate_drops(parsed: DataFrame) -> DataFrame:
    """Per-file verdict: file_name, arrived_at, data_rows, accepted, reason."""
    return parsed.select("file_name", "arrived_at", "data_rows", "accepted", "reason")


def drop_rows(parsed: DataFrame, accepted_only: bool = False) -> DataFrame:
    """One typed row per data line of files whose header names all eight
    listing columns (optionally only accepted files).  Values that do not
    parse are NULL; every line is kept, repeats too.

    The file condition sits inside the generator (``explode`` of NULL gives
    no rows) rather than in a filter: a filter on the verdict would be
    pushed below the projection and recompute the record typing.
    """
    keep = F.col("accepted") if accepted_only else F.col("header_ok")
    return parsed.select(
        F.col("file_name").alias("source_file"),
        "arrived_at",
        F.explode(F.when(keep, F.col("rows"))).alias("r"),
    ).select(
        "source_file",
        "arrived_at",
        F.col("r.line_no").alias("line_no"),
        *[F.col(f"r.{c}").alias(c) for c in LISTING_COLUMNS],
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine report: every data line of rejected files that have a
    header, with the first problem found on that line."""
    rej = parsed.where(~F.col("accepted") & (F.col("reason") != "empty_file"))
    missing = rej.where(~F.col("header_ok")).select(
        "file_name",
        "arrived_at",
        F.explode("records").alias("r"),
    ).select(
        "file_name",
        "arrived_at",
        F.col("r.line_no").alias("line_no"),
        F.col("r.raw").alias("raw_line"),
        F.lit("missing_column").alias("problem"),
    )
    typed = marked_lines(rej.where(F.col("header_ok")).select("file_name", "arrived_at", "rows"))
    problem = (
        F.when(F.col("r.has_empty"), F.lit("empty_field"))
        .when(has_bad(F.col("r")), F.lit("bad_value"))
        .when(F.col("repeated"), F.lit("repeated_key"))
        .otherwise(F.lit("file_rejected"))
    )
    lines = typed.select(
        "file_name",
        "arrived_at",
        F.col("r.line_no").alias("line_no"),
        F.col("r.raw").alias("raw_line"),
        problem.alias("problem"),
    )
    return missing.unionByName(lines)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Rejected files with their reason and text, for the quarantine folder."""
    return parsed.where(~F.col("accepted")).select("file_name", "arrived_at", "reason", "data_rows", "content")
