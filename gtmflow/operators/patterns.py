"""What occurs together: tools that restaurants combine, and ways deals take through the stages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.functions.cleaning import parse_list
from gtmflow.operators.changefeed import KEY, STAMP, stage_changes

LEAST = 5  # a pattern needs this many leads or deals, whatever their total


def _support(total: int, percent: float) -> tuple[int, float]:
    """The smallest count that is frequent, and the share that makes MLlib, which rounds its
    product with the total up, use exactly that count."""
    least = max(LEAST, -int(-total * percent // 100))
    return least, min(1.0, (least - 0.5) / max(total, 1))


def marketplace_bundles(leads: DataFrame, percent: float = 1) -> DataFrame:
    """Marketplaces and ordering tools that the same leads list, as rules: of the leads with all
    of ``antecedent``, the share ``confidence`` has ``consequent`` too, ``lift`` times its share
    among all leads. ``leads`` have the whole set.

    A lead's items are those of both lists over all its rows. Sets of any size count that at
    least ``percent`` of the leads with an item hold, and no fewer than LEAST."""
    items = F.concat(parse_list("marketplaces_used"), parse_list("online_ordering_used"))
    baskets = leads.select("lead_id", items.alias("items")).groupBy("lead_id").agg(
        F.array_compact(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    baskets = baskets.where(F.size("items") > 0).select("items").checkpoint()
    total = baskets.count()
    least, support = _support(total, percent)
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0).fit(baskets).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.get("consequent", F.lit(0)).alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("leads"), "confidence", "lift",
    ).where(F.col("leads") >= least)


def stage_path_patterns(updates: DataFrame, percent: float = 0.5) -> DataFrame:
    """Orders of two or more stages that many deals go through, other stages between them or not.

    A deal's path is its stages in the order it entered them, unknown ones left out. Patterns of
    any length count that at least ``percent`` of all paths contain, and no fewer than LEAST.
    Only changes of stage are gathered per deal, not its versions."""
    steps = stage_changes(updates).where(F.col("to_stage").isNotNull())
    path = F.array_sort(F.collect_list(F.struct(STAMP, "to_stage")))["to_stage"]
    paths = steps.groupBy(KEY).agg(path.alias("path")).select(F.transform("path", lambda s: F.array(s)).alias("sequence")).checkpoint()
    total, longest = paths.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("sequence")), F.lit(1))).first()
    least, support = _support(total, percent)
    found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(paths)
    return found.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("pattern"), F.col("freq").alias("opportunities"), (F.col("freq") / total).alias("share"))
