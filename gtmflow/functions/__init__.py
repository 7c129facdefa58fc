"""Column-expression builders: parsing of raw text and rule-based classification."""

from gtmflow.functions.cleaning import (
    coerce_timestamp,
    normalize_label,
    normalize_list,
    parse_count,
    parse_decimal_comma,
    parse_list,
    parse_money,
    parse_month,
    repair_date,
)
from gtmflow.functions.rules import CHANNEL_RULES, REASON_RULES, classify

__all__ = [
    "CHANNEL_RULES",
    "REASON_RULES",
    "classify",
    "coerce_timestamp",
    "normalize_label",
    "normalize_list",
    "parse_count",
    "parse_decimal_comma",
    "parse_list",
    "parse_money",
    "parse_month",
    "repair_date",
]
