"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "leads",
    "opportunities",
    "opportunity_updates",
    "opportunity_reps",
    "lead_touches",
    "expenses_advertising",
    "expenses_salary_and_commissions",
]


def duckdb_rows(sql: str, location: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, location: str) -> None:
    cols, expected = duckdb_rows(sql, location)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert_close([tuple(r) for r in spark_df.collect()], expected)


def assert_close(got: list[tuple], want: list[tuple]) -> None:
    """The same rows in any order; numbers may differ by a billionth."""
    def key(row: tuple) -> tuple:
        numbers = [v for v in row if isinstance(v, (float, decimal.Decimal))]
        return repr([_norm(v) for v in row if not isinstance(v, (float, decimal.Decimal))]), [float(v) for v in numbers]

    def alike(a: tuple, b: tuple) -> bool:
        return a[0] == b[0] and len(a[1]) == len(b[1]) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or x != x and y != y for x, y in zip(*(r[1] for r in (a, b)), strict=True))

    got, want = sorted(map(key, got)), sorted(map(key, want))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    different = [(a, b) for a, b in zip(got, want, strict=True) if not alike(a, b)]
    assert not different, f"{len(different)} rows differ, such as {different[:3]}"
