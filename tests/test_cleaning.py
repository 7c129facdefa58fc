"""Edge cases of the per-column parsers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gtmflow.functions import (
    coerce_timestamp,
    normalize_label,
    parse_count,
    parse_decimal_comma,
    parse_list,
    parse_money,
    parse_month,
    repair_date,
)

NBSP = "\u00a0"


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text", ["0024-03-05", "2024-03-05", "24-03-05"])
def test_repair_date_damaged_century(spark, text):
    assert one(spark, text, repair_date) == dt.date(2024, 3, 5)


def test_repair_date_forces_the_2000s(spark):
    assert one(spark, "1998-03-05", repair_date) == dt.date(2098, 3, 5)
    assert one(spark, None, repair_date) is None


@pytest.mark.parametrize("text", ["0024-02-30", "2024-03-05 10:00:00", ""])
def test_repair_date_strict_fails(spark, text):
    with pytest.raises(Exception):
        one(spark, text, repair_date)
    assert one(spark, text, lambda c: repair_date(c, strict=False)) is None


@pytest.mark.parametrize("text,expected", [("Jan-24", dt.date(2024, 1, 1)), ("JAN-24", dt.date(2024, 1, 1)),
                                           ("jan-24", dt.date(2024, 1, 1)), ("Jan-98", dt.date(2098, 1, 1))])
def test_parse_month(spark, text, expected):
    assert one(spark, text, parse_month) == expected


@pytest.mark.parametrize("text,expected", [
    (f"US$1{NBSP}234,56", Decimal("1234.56")),
    ("US$1,234", Decimal("1.23")),
    (f"-US$5,00", Decimal("-5.00")),
    ("US$1,234.56", None),
    ("US$1 234,56", None),
    ("US$99999999999,00", None),
    ("", None),
    ("n/a", None),
    (None, None),
])
def test_parse_money(spark, text, expected):
    assert one(spark, text, parse_money) == expected


@pytest.mark.parametrize("text,expected", [("1234,5", 1234.5), ("3000", 3000.0), ("1e3", 1000.0), ("abc", None),
                                           ("", None), ("nan", None), ("inf", None), ("12f", None),
                                           (f"12{NBSP}345,00", None)])
def test_parse_decimal_comma(spark, text, expected):
    assert one(spark, text, parse_decimal_comma) == expected


@pytest.mark.parametrize("text,expected", [("3", 3), ("3.0", 3), ("2.5", 3), ("-2.5", -3), ("n/a", None), (None, None)])
def test_parse_count(spark, text, expected):
    assert one(spark, text, parse_count) == expected


@pytest.mark.parametrize("text,expected", [
    ("['a', 'b']", ["a", "b"]),
    (None, []), ("NaN", []), (" null ", []), ("[ ]", []), ("['']", []), ("[' ']", []),
    ('["Joe\'s"]', []), ("['a', None]", []), ("['a'] x", []), ("['a',]", []),
    ('[""]', [""]),
    ("'solo'", ["solo"]), ("7", ["7"]), ("true", ["true"]), ("1e5", ["1e5"]), ("{'a': 1}", []),
    ("['a'] ['b']", []), ("['a'],['b']", []), ("['a'] junk]", []), ("['a']]", []), ("['a'],'end'", []), ("['a'", []), ("[]x", []),
    ("\t['a']", ["a"]), ("['a']\n", ["a"]), ("[1e5, 2.50, 'x, 3, y']", ["1e5", "2.50", "x, 3, y"]), ("[01]", []), ("[NaN]", []),
    ("['Crêperie', ' Thai ']", ["Crêperie", " Thai "]),
])
def test_parse_list(spark, text, expected):
    assert one(spark, text, parse_list) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05T23:30:00-08:00", dt.datetime(2024, 3, 5, 23, 30)),
    ("2025-07-02T10:58:52Z", dt.datetime(2025, 7, 2, 10, 58, 52)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-03-05 10:00:00", dt.datetime(2024, 3, 5, 10)),
])
def test_coerce_timestamp(spark, text, expected):
    assert one(spark, text, coerce_timestamp) == expected


@pytest.mark.parametrize("text", ["junk", "03/05/2024", "2024", "2024-01", "2024-1-2", "2024-01-2 10:00:00"])
def test_coerce_timestamp_strict_fails(spark, text):
    with pytest.raises(Exception):
        one(spark, text, coerce_timestamp)


def test_normalize_label_keeps_tabs_and_nbsp(spark):
    assert one(spark, " closed won ", normalize_label) == "CLOSED WON"
    assert one(spark, "\tReferral", normalize_label) == "\tREFERRAL"
    assert one(spark, f"Facebook{NBSP}", normalize_label) == f"FACEBOOK{NBSP}"
    assert one(spark, "Straße", normalize_label) == "STRASSE"
    assert one(spark, "", normalize_label) == ""
