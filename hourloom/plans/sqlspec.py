"""Expected-result SQL: DuckDB statements of what a query returns, kept
beside the plans as ``sql/<query>.sql`` and used by the tests to check each
Spark plan against an independent engine over the same tables."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL stating the result of query ``name``."""
    return resources.files("hourloom.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Queries that have expected-result SQL."""
    folder = resources.files("hourloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
