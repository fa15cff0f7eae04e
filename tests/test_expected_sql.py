"""Every query with expected-result SQL returns the same rows as DuckDB running
that SQL over the same tables, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from hourloom import jobs
from hourloom.plans.sqlspec import expected_sql, expected_sql_names
from tests.compare import assert_same_rows, duck

NAMES = expected_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base)
    con = duck(base)
    rel = con.execute(expected_sql(name))
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert df.columns == duck_cols
    assert_same_rows(df.collect(), duck_rows, df.columns)
