"""Hard negatives of labelled vectors, by Fagin's threshold algorithm.

For each anchor, its positives are the nearest vectors of its label, and the negatives of a
positive are the nearest vectors of other labels whose score lies in a window below that of the
positive. Both searches read one sorted list of candidates per dimension, from the end that the
sign of the anchor's component favours, and score every candidate that turns up. No unread
candidate can score higher than the threshold, the score of a vector made of the values read
last, so the search ends once the threshold falls below the worst score still of use.

Candidates are held in blocks, each with its own lists, and anchors are asked in groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtmflow.llm.vectors import is_finite, matrix

SCALE = 256  # components become whole numbers of this fraction
LARGEST = 2**15  # vectors with components from here on take no part, as scores could leave 64 bits
BLOCK = 16_384  # candidates that share their lists
ANCHORS = 1024  # anchors asked at once


def best_in_windows(x: np.ndarray, lists: np.ndarray, ids: np.ndarray, usable: np.ndarray, anchor: np.ndarray, windows: list[dict], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Positions of the ``k`` best usable candidates in each window of scores, best first and ties
    by id, and the scores. ``lists``: positions in ascending order of each component."""
    up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
    if not anchor.any():
        down = np.arange(1)  # every score is 0: read any list to its end
    sides = np.append(up, down)
    seen, scores = np.zeros(len(x), bool), np.zeros(len(x), x.dtype)
    start, end = 0, min(16, len(x))
    while True:
        read = np.hstack([lists[start:end, up], lists[len(x) - end:len(x) - start, down][::-1]])
        fresh = np.zeros(len(x), bool)
        fresh[read] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        scores[fresh] = x[fresh] @ anchor
        threshold = x[read[-1], sides] @ anchor[sides]
        if end == len(x) or threshold < max(w["high"] for w in windows):
            rows, found = np.flatnonzero(seen & usable), []
            for window in windows:
                inside = rows[(scores[rows] >= window["low"]) & (scores[rows] <= window["high"])]
                if len(inside) > k:
                    inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                found.append(inside[np.lexsort((ids[inside], -scores[inside]))][:k])
                if end < len(x) and threshold >= (scores[found[-1][-1]] if len(found[-1]) == k else window["low"]):
                    break
            else:
                return found, scores
        start, end = end, min(3 * end, len(x))


def answer(held: pa.Table, asked: pa.Table, size: int, k: int, same_label: bool) -> pa.Table:
    """The best candidates of one block for one group of anchors."""
    out = {"anchor_id": [], "window": [], "id": [], "score": []}
    if len(held) and len(asked):
        x, anchors = matrix(held["v"], size), matrix(asked["v"], size)
        if max((x * x).sum(1).max(), (anchors * anchors).sum(1).max()) >= 2**53:  # beyond this, doubles aren't exact
            x, anchors = x.astype(np.int64), anchors.astype(np.int64)
        lists = np.argsort(x, axis=0, kind="stable").astype(np.int32)
        ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
        for name, label, anchor, windows in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), anchors, asked["windows"].to_pylist(), strict=True):
            found, scores = best_in_windows(x, lists, ids, ids != name if same_label else labels != label, anchor, windows, k)
            for window, rows in zip(windows, found, strict=True):
                out["anchor_id"] += [name] * len(rows)
                out["window"] += [window["number"]] * len(rows)
                out["id"] += ids[rows].tolist()
                out["score"] += scores[rows].astype(np.int64).tolist()
    return pa.table({name: pa.array(values, pa.int32() if name == "window" else pa.int64()) for name, values in out.items()})


def nearest(rows: DataFrame, asked: DataFrame, size: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, place, id, score): the ``k`` best ``rows`` in each window of every row
    of ``asked``, all of the anchor's label or all of other labels."""
    if same_label:
        blocks = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        sizes = asked.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / ANCHORS).alias("groups")).join(blocks, "label").withColumn("area", F.col("label"))
    else:
        counts = {"area": 0, "blocks": -(-rows.count() // BLOCK), "groups": -(-asked.count() // ANCHORS)}

    def dealt(table: DataFrame, own: str, count: str, other: str, others: str) -> DataFrame:
        table = table.join(sizes, "label") if same_label else table.withColumns({name: F.lit(n).cast("long") for name, n in counts.items()})
        table = table.withColumn(own, F.pmod(F.xxhash64("id"), count)).withColumn(other, F.explode(F.expr(f"sequence(0L, {others} - 1)")))
        return table.select([F.col(c).alias(c) for c in table.columns]).groupBy("area", "block", "group")  # new names, as both sides stem from one table

    held, questions = dealt(rows, "block", "blocks", "group", "groups"), dealt(asked, "group", "groups", "block", "blocks")
    found = held.cogroup(questions).applyInArrow(lambda a, b: answer(a, b, size, k, same_label), "anchor_id long, window int, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, between: tuple[int, int] = (50, 95),
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components become floor(256 * x), and a score is the whole-number inner product with the
    anchor; ties go to the smaller id. Positives are the ``positives`` best other rows of the
    anchor's label. For each, the ``negatives`` best rows of other labels are returned whose score
    is ``between`` these percentages of the positive's, both included; with a negative positive
    score there are none. ``anchors``: a condition on the rows of ``vectors``.

    Rows with a null id or label, or a vector that is null, holds null or non-finite components
    or components of LARGEST or more, or has another length than most, take no part. Of rows that
    repeat an id, one does. An empty table gives an empty result."""
    whole = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * SCALE))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(vector_col, LARGEST)
    rows = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).dropDuplicates(["id"]).checkpoint()
    size = rows.agg(F.mode(F.size("v"))).first()[0] or 1
    rows = rows.where(F.size("v") == size)
    asked, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    anything = F.array(F.struct(F.lit(0).alias("number"), F.lit(-2**62).alias("low"), F.lit(2**62).alias("high")))
    liked = nearest(rows, asked.withColumn("windows", anything), size, positives, True).select(
        "anchor_id", F.col("place").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = F.expr(f"({between[0]} * positive_score + 99) div 100"), F.expr(f"{between[1]} * positive_score div 100")
    windows = liked.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("window").alias("number"), low.alias("low"), high.alias("high"))).alias("windows"))
    found = nearest(rows, asked.join(windows, "id"), size, negatives, False)
    return found.join(liked, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
