"""Table-cleansing jobs: apply one parser to chosen columns of a DataFrame.

Each job replaces the named columns in place (same names, same position) and leaves the other
columns as they are, so staging models and ad-hoc cleaning compose the same parsers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtmflow.functions import cleaning


def _apply(df: DataFrame, cols: Iterable[str], parse: Callable[[str], Column]) -> DataFrame:
    wanted = set(cols)
    missing = wanted - set(df.columns)
    if missing:
        raise ValueError(f"no such columns: {', '.join(sorted(missing))}")
    return df.select([parse(c).alias(c) if c in wanted else F.col(f"`{c}`") for c in df.columns])


def repair_dates(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Damaged-century date text to dates (``0024-03-05`` -> 2024-03-05)."""
    return _apply(df, cols, lambda c: cleaning.repair_date(c, strict))


def parse_months(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """``Mon-yy`` labels to the first day of the month."""
    return _apply(df, cols, lambda c: cleaning.parse_month(c, strict))


def parse_money(df: DataFrame, cols: Iterable[str], symbol: str = "US$") -> DataFrame:
    """Money text to decimal(12,2); unreadable text gives NULL."""
    return _apply(df, cols, lambda c: cleaning.parse_money(c, symbol))


def parse_decimal_comma(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Decimal-comma text to double; unreadable text gives NULL."""
    return _apply(df, cols, cleaning.parse_decimal_comma)


def parse_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Whole-number text to bigint, rounding half away from zero; else NULL."""
    return _apply(df, cols, cleaning.parse_count)


def parse_lists(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Python-style list text to ``array<string>``, never NULL."""
    return _apply(df, cols, cleaning.parse_list)


def coerce_timestamps(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Timestamp text (ISO, offset dropped without shifting) to ``timestamp_ntz``."""
    return _apply(df, cols, lambda c: cleaning.coerce_timestamp(c, strict))


def normalize_labels(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim ASCII spaces and upper-case; array columns become upper-cased compact JSON."""
    types = dict(df.dtypes)
    return _apply(df, cols, lambda c: cleaning.normalize_list(c) if types[c].startswith("array") else cleaning.normalize_label(c))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default, keeping the column's type."""
    types = dict(df.dtypes)
    return _apply(df, defaults, lambda c: F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows identical in every column (arrays included); never keyed by an id."""
    return df.distinct()
