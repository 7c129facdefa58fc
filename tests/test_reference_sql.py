"""Each query against its DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from gtmflow.plans import queries
from gtmflow.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(queries, name)(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(queries, name)(spark, odd), SQL[name], odd)
