"""Ordered substring rules that classify free text into groups; the first match wins.

The rules are tested against normalised (upper-cased) text. Substrings over-match on purpose:
``IG`` catches ``CAMPAIGN`` and ``NEIGHBOR`` but not ``INSTAGRAM``; ``POS`` catches
``POSTPONED``. Pass another rule list to change the classification.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = list[tuple[tuple[str, ...], str]]

# Lead-source text -> channel group, in priority order.
CHANNEL_RULES: Rules = [
    (("FACEBOOK", "IG"), "PAID_SOCIAL"),
    (("COLD CALL",), "OUTBOUND"),
    (("MEDIA",), "MEDIA"),
    (("YOUTUBE",), "VIDEO"),
    (("GOOGLE",), "SEARCH"),
    (("REFERRAL",), "REFERRAL"),
    (("WORD OF MOUTH",), "WOM"),
]

# Loss-reason text -> reason group, in priority order.
REASON_RULES: Rules = [
    (("NO DEMO HELD",), "NO_SHOW"),
    (("NO DECISION", "NON-RESPONSIVE"), "NO_DECISION"),
    (("PRICE",), "PRICE"),
    (("POS",), "POS_INTEGRATION"),
    (("MISSING FEATURES",), "FEATURE_GAP"),
    (("NOT A DECISION MAKER",), "NON_DM"),
    (("BAD FIT",), "BAD_FIT"),
    (("LOST TO COMPETITOR",), "COMPETITOR"),
]

DEFAULT_GROUP = "OTHER"


def classify(c: str | Column, rules: Rules, default: str = DEFAULT_GROUP) -> Column:
    """Group of the first rule with a substring contained in ``c``, else ``default``.

    A NULL input gives ``default`` too; callers that need NULL to stay NULL guard it.
    """
    text = F.col(c) if isinstance(c, str) else c
    expr = None
    for needles, group in rules:
        hit = reduce(lambda a, b: a | b, [text.contains(n) for n in needles])
        expr = F.when(hit, F.lit(group)) if expr is None else expr.when(hit, F.lit(group))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def rule_groups(rules: Rules, default: str = DEFAULT_GROUP) -> list[str]:
    """Every group a rule list can produce, in rule order, the default last."""
    seen: list[str] = []
    for _, group in rules:
        if group not in seen:
            seen.append(group)
    if default not in seen:
        seen.append(default)
    return seen
