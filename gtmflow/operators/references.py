"""Repair of lead references that name an opportunity by the short form of its id.

CRM ids have 15 case-sensitive characters. Their 18-character form adds a checksum of the
capital letters, so that it stays unique where case is lost; exports mix both forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtmflow.operators.quality import orphan_lead_references

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CHECK_CHARACTERS = CAPITALS + "012345"  # one for each set of capitals among five characters


def full_id(c: str) -> Column:
    """The 18-character form of a 15-character id; any other text stays as it is."""
    short = F.col(c).rlike("^[A-Za-z0-9]{15}$") & (F.char_length(c) == 15)
    capitals = F.translate(F.regexp_replace(c, "[^A-Z]", "0"), CAPITALS, "1" * len(CAPITALS))
    checks = [
        F.substring(F.lit(CHECK_CHARACTERS), F.conv(F.reverse(F.substring(capitals, start, 5)), 2, 10).cast("int") + 1, F.lit(1))
        for start in (1, 6, 11)
    ]
    return F.when(short, F.concat(c, *checks)).otherwise(F.col(c))


def repaired_references(fact_lead_df: DataFrame, fact_opportunity_df: DataFrame) -> DataFrame:
    """Every lead reference without an opportunity, and the one it means (``repaired_id``): the
    opportunity with the same full id, NULL if there is none."""
    orphans = orphan_lead_references(fact_lead_df, fact_opportunity_df).withColumn("_full", full_id("converted_opportunity_id"))
    known = fact_opportunity_df.groupBy(full_id("opportunity_id").alias("_full")).agg(F.min("opportunity_id").alias("repaired_id"))
    return orphans.join(known, "_full", "left").select("lead_id", "converted_opportunity_id", "repaired_id")


def with_repaired_references(fact_lead_df: DataFrame, repairs: DataFrame) -> DataFrame:
    """The lead fact with repaired references, all else unchanged.

    Repairs are one row per broken id, a small part of all ids; leads without a reference, most
    of them, keep out of the join."""
    meant = repairs.where("repaired_id IS NOT NULL").groupBy("converted_opportunity_id").agg(F.first("repaired_id").alias("repaired_id"))
    key = F.coalesce("converted_opportunity_id", F.concat(F.lit("none "), F.xxhash64("lead_id").cast("string"))).alias("_reference")
    rows = fact_lead_df.select("*", key)
    joined = rows.join(meant.withColumnRenamed("converted_opportunity_id", "_reference"), "_reference", "left")
    repaired = F.coalesce("repaired_id", "converted_opportunity_id").alias("converted_opportunity_id")
    return joined.select(*[repaired if c == "converted_opportunity_id" else F.col(c) for c in fact_lead_df.columns])
