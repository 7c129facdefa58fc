"""Table-level cleansing jobs replace the chosen columns in place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gtmflow.operators import cleansing


def test_jobs_replace_columns_in_place(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [("a", "0024-03-05", "US$1\u00a0234,56", "12,5", "3.0", "['x', 'y']", "2024-03-05T10:00:00Z", " open ", "Jan-24")],
        "id string, d string, money string, sales string, n string, items string, ts string, status string, m string",
    )
    out = cleansing.repair_dates(df, ["d"])
    out = cleansing.parse_money(out, ["money"])
    out = cleansing.parse_decimal_comma(out, ["sales"])
    out = cleansing.parse_counts(out, ["n"])
    out = cleansing.parse_lists(out, ["items"])
    out = cleansing.coerce_timestamps(out, ["ts"])
    out = cleansing.normalize_labels(out, ["status", "items"])
    out = cleansing.parse_months(out, ["m"])
    assert out.columns == df.columns
    r = out.first()
    assert (r.d, r.money, r.sales, r.n) == (dt.date(2024, 3, 5), Decimal("1234.56"), 12.5, 3)
    assert (r.items, r.ts, r.status, r.m) == ('["X","Y"]', dt.datetime(2024, 3, 5, 10), "OPEN", dt.date(2024, 1, 1))


def test_fill_defaults_and_dedupe(spark):
    df = spark.createDataFrame([("a", None, None), ("a", None, None), ("b", 2.0, 3)], "id string, sales double, locations bigint")
    filled = cleansing.fill_defaults(df, {"sales": 0, "locations": 1})
    assert sorted(tuple(r) for r in cleansing.dedupe_rows(filled).collect()) == [("a", 0.0, 1), ("b", 2.0, 3)]


def test_unknown_column_is_an_error(spark):
    with pytest.raises(ValueError):
        cleansing.parse_counts(spark.createDataFrame([("1",)], "n string"), ["m"])
