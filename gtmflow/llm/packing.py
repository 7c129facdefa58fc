"""Batches of documents of similar length, with as little padding as the lengths allow.

The lengths of the whole corpus form one histogram of at most ``context`` entries. Dynamic
programming over it finds the bucket boundaries that minimise padding, and inside each bucket
documents are numbered and cut into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 512  # parts of a bucket that are numbered side by side


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` ranges of the sorted ``lengths`` so that padding every
    item to its range's bound costs least."""
    n = len(lengths)
    items = np.append(0, np.cumsum(counts, dtype=np.float64))
    cost = np.append(0.0, lengths * items[1:])  # one bucket for the first i lengths
    cuts = []
    for _ in range(1, min(buckets, n)):
        best, cut = cost.copy(), np.full(n + 1, -1)
        for i in range(1, n + 1):
            total = cost[:i] + lengths[i - 1] * (items[i] - items[:i])
            k = int(total.argmin())
            if total[k] < best[i]:
                best[i], cut[i] = total[k], k
        cost = best
        cuts.append(cut)
    bounds, i = [], n
    while i > 0:
        bounds.append(int(lengths[i - 1]))
        k = -1
        while cuts and k < 0:
            k = int(cuts.pop()[i])
        i = max(k, 0)
    return bounds[::-1]


def pack(
    lengths: DataFrame, *, id_col: str = "doc_id", length_col: str = "n_tokens", budget: int = 65536, context: int = 8192, buckets: int = 12
) -> DataFrame:
    """One row per part of a document: id, part, start, n_tokens, bucket_length and batch.

    A document longer than ``context`` tokens is cut into parts of that size and a rest; start is
    the first token of the part. Every part of a bucket is padded to bucket_length, and a batch
    (numbered from 0 in its bucket) holds as many parts as ``budget`` padded tokens allow, at
    least one; only a bucket's last batch is not full. A document without tokens, or with a null
    length, keeps one row with a null bucket and batch. Repeated rows and null ids are packed
    like any other; other columns are not looked at."""
    rows = lengths.select(F.col(id_col).alias("id"), F.coalesce(length_col, F.lit(0)).cast("long").alias("total"))
    parts = rows.withColumn("part", F.explode(F.expr(f"sequence(0L, greatest(total - 1, 0L) div {context})"))).select(
        "id", "part", (F.col("part") * context).alias("start"), F.least(F.lit(context), F.col("total") - F.col("part") * context).alias("n_tokens"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    histogram = parts.where("n_tokens > 0").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n")).orderBy("n_tokens").collect()
    bounds = boundaries(*(np.array([r[i] for r in histogram], np.int64) for i in (0, 1)), buckets)
    ranges = F.array(*map(F.lit, bounds)).cast("array<long>")
    parts = parts.withColumn("bucket_length", F.when(F.col("n_tokens") > 0, F.array_min(F.filter(ranges, lambda b: b >= F.col("n_tokens")))))
    parts = parts.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(SLICES)))
    # Slices times buckets bounds this table, whatever the corpus holds.
    before = parts.groupBy("bucket_length", "slice").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("bucket_length").orderBy("slice")) - F.col("n")
    ).drop("n")
    place = F.row_number().over(Window.partitionBy("bucket_length", "slice").orderBy("row")) - 1
    numbered = parts.withColumn("place", place).alias("p").join(
        F.broadcast(before.alias("b")), F.expr("p.bucket_length = b.bucket_length AND p.slice = b.slice"), "left"
    ).select("p.*", "before")
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket_length")))
    return numbered.select(
        F.col("id").alias(id_col), "part", "start", "n_tokens", "bucket_length",
        F.floor((F.col("before") + F.col("place")) / room).alias("batch"),
    )
