"""Parsing of raw extract text into typed values.

Each builder takes a column (name or Column) and returns a Column, so the parsing runs inside
whole-stage code generation with the rest of the projection. ``strict=True`` builders fail the
job on unreadable non-null text (Spark's ``raise_error``), independent of the session's ANSI
setting; ``strict=False`` returns NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal notation, optional sign; nothing else is a number here.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A decimal number without exponent or spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Money after the symbol and U+00A0 are removed: optional leading minus, no spaces.
MONEY_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A lone JSON number or boolean.
JSON_LITERAL_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false)\s*$"
# A number that is an item of a JSON array: an even number of quotes follows it.
JSON_NUMBER_ITEM = r'(?<=[\[,])(\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]])(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A list of quoted items that hold no quotes, escapes or control characters, the first not blank.
PLAIN_LIST = r"(?s)^\[ *'(?! *')[^'\"\\\x00-\x1F]*+'(?: *, *'[^'\"\\\x00-\x1F]*+')*+ *\]\z"
# A date written in full, whatever follows.
DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"

NBSP = "\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(raw: Column, parsed: Column, what: str, strict: bool) -> Column:
    if not strict:
        return parsed
    message = F.concat(F.lit(f"unreadable {what}: "), raw.cast("string"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def repair_date(c: str | Column, strict: bool = True) -> Column:
    """Date text with a damaged century: keep the last 8 characters, prefix ``20``, read as
    ``yyyy-MM-dd``. ``0024-03-05``, ``2024-03-05`` and ``24-03-05`` all give 2024-03-05."""
    raw = _col(c).cast("string")
    parsed = F.try_to_date(F.concat(F.lit("20"), F.right(raw, F.lit(8))), "yyyy-MM-dd")
    return _strict(raw, parsed, "date", strict)


def parse_month(c: str | Column, strict: bool = True) -> Column:
    """Month label ``Mon-yy`` in any case, read as the first day of that month in 20yy."""
    raw = _col(c).cast("string")
    parsed = F.try_to_date(F.concat(F.lit("01-"), raw), "dd-MMM-yy")
    return _strict(raw, parsed, "month", strict)


def parse_money(c: str | Column, symbol: str = "US$", precision: int = 12, scale: int = 2) -> Column:
    """Money text such as ``US$12 345,67`` (U+00A0 thousands, decimal comma) to an exact
    decimal. The comma is always the decimal mark; anything else unreadable gives NULL."""
    text = F.translate(F.replace(_col(c).cast("string"), F.lit(symbol), F.lit("")), "," + NBSP, ".")
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_decimal_comma(c: str | Column) -> Column:
    """Number with a decimal comma (``8203,40``) to double; ``nan``, ``inf``, ``12f`` and
    text with spaces give NULL."""
    text = F.translate(_col(c).cast("string"), ",", ".")
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_count(c: str | Column) -> Column:
    """Whole number as text (``3`` or ``3.0``), rounded half away from zero; else NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_list(c: str | Column) -> Column:
    """Python-style list text (``['Pizza', 'Thai']``) to ``array<string>``, never NULL.

    NULL, ``nan``/``null`` (trimmed, any case) and ``[]``/``['']`` once white space is removed
    give ``[]``. Otherwise the text is trimmed, every ``'`` becomes ``"`` and it is read as a
    JSON array of strings; a lone JSON scalar becomes a one-item array; anything else gives
    ``[]`` (an apostrophe inside an item therefore empties the list). Numbers keep their text.

    Spark's JSON functions stop after the first value and ignore what follows, so the text is
    read as the first item of an outer array whose last item must be found behind it.
    Most lists hold plain quoted items only; those are cut out, which takes a fraction of the time.
    """
    raw = _col(c).cast("string")
    empty = F.array().cast("array<string>")
    trimmed = F.trim(raw)
    squeezed = F.regexp_replace(raw, r"\s", "")
    is_empty_form = raw.isNull() | F.lower(trimmed).isin("nan", "null") | squeezed.isin("[]", "['']")
    js = F.translate(trimmed, "'", '"')
    js = F.when(js.rlike(r"[\[,]\s*-?[0-9]"), F.regexp_replace(js, JSON_NUMBER_ITEM, '$1"$2"')).otherwise(js)
    options = {"allowNonNumericNumbers": "false"}
    outer = F.from_json(F.concat(F.lit("["), js, F.lit(',"end"]')), "array<string>", options)
    value = F.when((F.size(outer) == 2) & (F.get(outer, F.lit(1)) == "end"), F.get(outer, F.lit(0)))
    as_array = (
        F.when(js.rlike(r"^\s*\["), F.from_json(value, "array<string>", options))
        .when(value.isNotNull() & js.rlike(r'^\s*"'), F.array(value))
        .when(value.isNotNull() & js.rlike(JSON_LITERAL_PATTERN), F.array(F.regexp_replace(js, r"\s", "")))
    )
    plain = F.regexp_extract_all(trimmed, F.lit("'([^']*)'"), F.lit(1))
    return (
        F.when(raw.isNull() | (raw == "[]"), empty).when(trimmed.rlike(PLAIN_LIST), plain)
        .when(is_empty_form, empty).otherwise(F.coalesce(as_array, empty))
    )


def coerce_timestamp(c: str | Column, strict: bool = True) -> Column:
    """Timestamp text without zone: ISO date or date-time with a space or ``T``. A zone offset
    is dropped without shifting and a date gives midnight. The date must be written in full:
    ``2024``, ``2024-01`` and ``2024-1-2`` are unreadable."""
    raw = _col(c).cast("string")
    parsed = F.when(raw.rlike(DATE_PATTERN), raw.try_cast("timestamp_ntz"))
    return _strict(raw, parsed, "timestamp", strict)


def normalize_label(c: str | Column) -> Column:
    """Trim ASCII spaces (tabs and U+00A0 stay) and upper-case; NULL and empty text stay."""
    return F.upper(F.trim(_col(c).cast("string")))


def normalize_list(c: str | Column) -> Column:
    """A parsed list written as compact JSON and upper-cased: ``["PIZZA"]``, ``[]``."""
    return F.upper(F.trim(F.to_json(_col(c))))
