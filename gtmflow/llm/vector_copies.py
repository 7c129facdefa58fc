"""Near-duplicate vectors by Euclidean p-stable hashing.

Two vectors of length 1 whose cosine is c lie sqrt(2 - 2c) apart. Each of several tables cuts a
few random projections of every vector into cells; vectors that share all cells of a table share
a bucket. Vectors that only met by chance are put aside by a short code, a further set of
projections, so the vectors themselves travel only to buckets in which they have company. There,
exact cosines decide. A pair counts in the first table in which it meets, so none counts twice.

Equal vectors are handled once. Links are counted where they are found and only a spanning forest
of them leaves a task, so a large group of near copies is never written out as pairs. A bucket
too large for one task is cut into blocks that are compared two at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmflow.llm.neighbours import chi_square_bound
from gtmflow.llm.text import mix
from gtmflow.llm.vectors import is_sound, matrix
from gtmflow.operators.graph import smallest_reachable

WIDTH = 4.0  # of a cell, in distances at the threshold
MISSED = 0.005  # share of the pairs at the very threshold that no table brings together
COMPANY = 512  # vectors at right angles to one that share its bucket, on average
CODE = 32  # projections in the short code, one byte each
STEPS = 25  # of a code's value to 1, so that five standard deviations fit a byte
BLOCK = 2048  # vectors compared at once, on either side
TASK = 65_536  # bucket entries that one task compares


def same_cell(width: float) -> float:
    """Probability that two points share a cell ``width`` times as wide as their distance."""
    inside = math.erf(width / math.sqrt(2))
    return inside - math.sqrt(2 / math.pi) / width * (1 - math.exp(-width * width / 2))


class Hashing:
    def __init__(self, size: int, n: int, distance: float):
        near, far = same_cell(WIDTH), same_cell(WIDTH * distance / math.sqrt(2))
        self.per_table = max(1, math.ceil(math.log(max(n / COMPANY, 1)) / -math.log(far)))
        self.tables = math.ceil(math.log(MISSED) / math.log1p(-near**self.per_table))
        rng = np.random.default_rng(5)
        self.cells = rng.standard_normal((size, self.tables * self.per_table)) / (WIDTH * distance)
        self.shifts = rng.random(self.tables * self.per_table)
        self.code = rng.standard_normal((size, CODE)) * STEPS

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """One 64-bit bucket name per vector and table."""
        cells = np.floor(unit @ self.cells + self.shifts).astype(np.int64).view(np.uint64).reshape(len(unit), self.tables, self.per_table)
        names = np.broadcast_to(np.arange(1, self.tables + 1, dtype=np.uint64), (len(unit), self.tables)).copy()
        for i in range(self.per_table):
            names = mix(names ^ cells[:, :, i]) + cells[:, :, i]
        return names.view(np.int64)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(unit @ self.code), -127, 127).astype(np.int8)


def unit_vectors(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True, initial=0)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def meetings(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows to compare with each other, and whether both sides are the same rows."""
    cell, side = table["cell"].to_numpy(), table["side"].to_numpy()
    order = np.argsort(cell, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        if len(rows):
            yield rows[side[rows] <= 0], rows[side[rows] >= 0], not side[rows].any()


def forest(match: np.ndarray) -> np.ndarray:
    """For every member of a square table of links, the first member it is connected with."""
    group = np.arange(len(match))
    for i in np.flatnonzero(match.any(1)):
        joined = np.unique(np.append(group[match[i]], group[i]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def in_blocks(entries: DataFrame, n: int) -> DataFrame:
    """Bucket entries (bucket, c, ...) with company, dealt into cells and tasks: a bucket is one
    cell, or if it is large, one per pair of its blocks."""
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = entries.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("c"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cell = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumns({"cell": cell, "side": F.signum(F.col("block") - F.col("other")).cast("int")}).drop("blocks", "block", "other").withColumn(
        "task", F.pmod("cell", F.lit(math.ceil(n / TASK))))


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", percent: int = 90) -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id and kept.

    Rows are linked if the cosine of their vectors, in double precision, is at least ``percent`` /
    100. n_links counts the other rows linked directly, component_id is the smallest id reachable
    over links, and kept marks the rows that have it. Of the pairs at the very threshold a share
    of MISSED is not found; closer pairs are missed far less, and no link found is wrong.

    Vectors that are null, empty or zero, hold null or non-finite components or have another
    length than most link with nothing, as do rows with a null id (component_id null, kept true).
    Rows that repeat an id are rows of their own. An empty table gives an empty result. Other
    columns are not looked at."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    usable = F.col("id").isNotNull() & is_sound("x")
    rows = rows.withColumn("same", F.when(usable, F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))))
    classes = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("x").alias("x"))
    facts = classes.agg(F.count(F.lit(1)).alias("n"), F.mode(F.size("x")).alias("size")).first()
    size = facts.size or 1
    distance = math.sqrt(2 - percent / 50)
    hashing = Hashing(size, facts.n, distance)
    entries = facts.n * hashing.tables + 1

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_vectors(matrix(batch.column("x"), size))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(hashing.buckets(unit)), pa.list_(pa.int64())), pa.array([c.tobytes() for c in hashing.codes(unit)], pa.binary())],
                names=[*batch.schema.names, "buckets", "code"])

    numbered = classes.where(F.size("x") == size).withColumn("c", F.monotonically_increasing_id())
    fields = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in numbered.schema)}, buckets array<long>, code binary"
    marked = numbered.mapInArrow(sketch, fields).checkpoint()

    limit = chi_square_bound(0.9999, CODE) * (distance * STEPS) ** 2

    def with_company(table: pa.Table) -> pa.Table:
        code = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(-1, CODE).astype(np.float32)
        length = (code * code).sum(1)
        found = np.zeros(len(code), bool)
        for a, b, same in meetings(table):
            close = length[a, None] + length[b] - 2 * (code[a] @ code[b].T) <= limit
            if same:
                np.fill_diagonal(close, False)
            found[a] |= close.any(1)
            found[b] |= close.any(0)
        return table.select(["bucket", "turn", "c"]).filter(pa.array(found))

    spread = marked.select("c", "code", F.posexplode("buckets").alias("turn", "bucket"))
    company = in_blocks(spread, entries).groupBy("task").applyInArrow(with_company, "bucket long, turn int, c long").distinct().checkpoint()

    def links(table: pa.Table) -> pa.Table:
        unit = unit_vectors(matrix(table["x"], size))
        buckets = np.asarray(table["buckets"].combine_chunks().flatten()).reshape(-1, hashing.tables)
        weight, turn, c = (table[k].to_numpy() for k in ("n", "turn", "c"))
        counts, hubs = np.zeros(len(c), np.int64), c.copy()
        for a, b, same in meetings(table):
            match = unit[a] @ unit[b].T >= percent / 100
            if same:
                match = np.triu(match, 1)
            for before in range(turn[a[0]] if len(a) and match.any() else 0):
                match &= buckets[a, before][:, None] != buckets[b, before]
            counts[a] += match @ weight[b]
            counts[b] += weight[a] @ match
            if not same:
                a, match = np.append(a, b), np.pad(match, ((0, len(b)), (len(a), 0)))
            hubs[a] = c[a[forest(match)]]
        found = counts > 0
        return pa.table({"c": c[found], "links": counts[found], "hub": hubs[found]})

    held = in_blocks(company, entries).join(marked.select("c", "n", "x", "buckets"), "c")
    found = held.groupBy("task").applyInArrow(links, "c long, links long, hub long").checkpoint()
    groups = smallest_reachable(found.select(F.col("c").alias("src"), F.col("hub").alias("dst"))).select(F.col("node").alias("c"), "component")
    placed = marked.select("same", "c", "id", "n").join(groups, "c", "left").withColumn("component", F.coalesce("component", "c"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    counted = placed.join(found.groupBy("c").agg(F.sum("links").alias("links")), "c", "left").join(smallest, "component").select(
        "same", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(counted, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
