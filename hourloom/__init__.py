"""hourloom: hourly listings-and-weather analytics on Apache Spark.

The package turns arriving CSV listing drops and JSON weather responses into
keyed raw tables, then into an hourly fact of listing counts, average prices
and weather per location, with reports, quality checks, streaming ingestion
and analytics on top.  Every job is a DataFrame plan; I/O stays at the edges.

Layout:
  functions/  column helpers (time, exact decimal means, CSV tokenizing)
  sources/    table readers, drop-file parsing and validation, weather decoding
  operators/  keyed merges, quality checks, global ranking, table publishing
  plans/      the jobs: models, loads, cycles, reports, analytics
  streaming/  Structured Streaming ingestion and running counts
"""

from hourloom.session import configure, work_root

__all__ = ["configure", "work_root"]
