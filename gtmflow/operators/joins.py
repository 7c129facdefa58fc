"""Join helpers.

A lookup table is joined without a hint: Spark broadcasts it when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans the join from
the actual shuffle size at runtime, falling back to a sort-merge join beyond that threshold.
That runtime check costs no extra job, unlike counting the table first. Tables whose size is
bounded by construction (for example one row per rule group) are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(df: DataFrame, lookup: DataFrame, on: Column) -> DataFrame:
    """Left join ``df`` to a lookup table; the strategy follows the table's size."""
    return df.join(lookup, on, "left")
