"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starloom import jobs, reference_sql
from tests.conftest import assert_same, duck

SQL = reference_sql.all_sql()

@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small, name):
    con = duck(small)
    assert_same(getattr(jobs, name)(spark, small), con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows_match_reference_sql(spark, odd, name):
    """Nulls, repeated rows and keys, and a zone lookup with differing lines for one id."""
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), SQL[name])
