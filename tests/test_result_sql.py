"""Every ready-made run equals its SQL statement of the result, evaluated by DuckDB."""

from __future__ import annotations

import pytest

from tidemark import runs
from tidemark.sql import result_sql, result_sql_all

from .rowcompare import diff, duck_rows, spark_rows

NAMES = sorted(result_sql_all())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_run_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(runs, name)(spark, base)
    cols, want = duck_rows(result_sql(name), base)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = diff(spark_rows(df), want)
    assert not problem, problem
