"""Nearest vectors by inner product, through a few random projections and a kd-tree.

Vectors get one more component that makes the largest inner product the smallest distance, and
are projected onto ``DIMENSIONS`` Gaussian directions. Such projections are stable: the squared
projected distance over the squared true distance follows a chi-square distribution. A query
takes the leaves of the tree in the order of their projected distance, computes true inner
products there, and stops once a vector nearer than the worst one found would only with
probability 1 - ``SURE`` lie as far away as the next leaf.

The upper levels of the tree, from a bounded sample, deal all vectors into cells that are
searched side by side. A query first searches its own cell, then the cells that the test leaves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
SURE = 0.98
SAMPLE = 20_000  # vectors that shape the upper tree; all vectors are indexed
PER_CELL = 8192
MOST_CELLS = 1024
MOST_QUERIES = 65_536  # about so many are searched for at once in a cell; more take turns
LEAF = 128


def chi_square_bound(p: float, m: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of ``m`` (even) degrees stays below with probability p."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(m // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def split(points: np.ndarray, depth: int) -> list[np.ndarray]:
    """Index arrays of the 2**depth leaves of a kd-tree cut at the medians of the widest axis."""
    leaves = [np.arange(len(points))]
    for _ in range(depth):
        halves = []
        for rows in leaves:
            axis = int(np.ptp(points[rows], axis=0).argmax()) if len(rows) else 0
            rows = rows[np.argsort(points[rows, axis], kind="stable")]
            halves += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        leaves = halves
    return [rows for rows in leaves if len(rows)]


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    return sum(np.maximum(np.maximum(low[:, j] - points[:, j, None], points[:, j, None] - high[:, j]), 0) ** 2 for j in range(points.shape[1]))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products added up in component order, so that equal vectors score exactly alike."""
    total = np.zeros((len(queries), len(vectors)))
    for j in range(queries.shape[1]):
        total += queries[:, j, None] * vectors[None, :, j]
    return total


class Projection:
    def __init__(self, size: int, largest: float):
        self.directions = np.random.default_rng(11).standard_normal((size + 1, DIMENSIONS))
        self.largest = largest

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.largest - (x * x).sum(1), 0))
        return x @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def queries(self, x: np.ndarray) -> np.ndarray:
        return x @ self.directions[:-1]

    def reach(self, x: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared projected distance at which the test stops, given the worst score kept."""
        true = np.maximum(self.largest + (x * x).sum(1) - 2 * scores, 0)
        return true * chi_square_bound(SURE) + 1e-9


def search(project: Projection, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, worst: np.ndarray, k: int):
    """The best ``k`` ids and scores of each query among ``x``; ``worst``: the score to beat."""
    points, sought = project.vectors(x), project.queries(q)
    leaves = split(points, max(0, math.ceil(math.log2(len(x) / LEAF))))
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    far = box_distances(sought, low, high)
    order = np.argsort(far, axis=1, kind="stable")
    best = np.full((len(q), k), -np.inf)
    names = np.full((len(q), k), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for turn in range(len(leaves)):
        limit = np.maximum(best[active, -1], worst[active])
        stop = np.where(np.isfinite(limit), project.reach(q[active], np.where(np.isfinite(limit), limit, 0)), np.inf)
        active = active[far[active, order[active, turn]] <= stop]
        if not len(active):
            break
        turns = order[active, turn]
        for leaf in np.unique(turns):
            who, rows = active[turns == leaf], leaves[leaf]
            scores = products(q[who], x[rows])
            scores[query_ids[who, None] == ids[rows]] = -np.inf
            every = np.concatenate([best[who], scores], axis=1)
            named = np.concatenate([names[who], np.broadcast_to(ids[rows], scores.shape)], axis=1)
            first = np.lexsort((named, -every), axis=1)[:, :k]
            best[who], names[who] = np.take_along_axis(every, first, 1), np.take_along_axis(named, first, 1)
    return names, best


def nearest(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each row of ``queries``: query_id, rank, id and score.

    Nearest means the largest inner product, in double precision; ties go to the smaller id, and
    a row is never its own neighbour. Rows whose id is null, or whose vector is null, empty,
    zero or holds null or non-finite components, take no part, nor do vectors of another length
    than most. Repeated ids must have equal vectors and count once. Results are approximate:
    each true neighbour is missed with a probability of about 1 - SURE at most."""
    def clean(rows: DataFrame) -> DataFrame:
        sound = F.expr("forall(x, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('inf')) AND exists(x, c -> c != 0)")
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x")).where(
            F.col("id").isNotNull() & F.col("x").isNotNull() & sound).dropDuplicates(["id"])

    empty = "query_id long, rank int, id long, score double"
    indexed = clean(vectors)
    facts = indexed.agg(F.count(F.lit(1)).alias("n"), F.mode(F.size("x")).alias("size"), F.max(F.expr("aggregate(x, 0D, (a, c) -> a + c * c)")).alias("largest")).first()
    if not facts.n:
        return vectors.sparkSession.createDataFrame([], empty).withColumnRenamed("id", id_col)
    same = F.size("x") == facts.size
    indexed, queries = indexed.where(same), clean(queries).where(same)
    project = Projection(facts.size, facts.largest)
    sample = np.array([r.x for r in indexed.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()])
    points = project.vectors(sample)
    depth = min(int(math.log2(MOST_CELLS)), int(math.log2(len(sample))), max(0, math.ceil(math.log2(facts.n / PER_CELL))))
    centres = np.array([points[rows].mean(0) for rows in split(points, depth)])

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.array(column.to_pylist(), np.float64).reshape(-1, facts.size)

    def assign(batches):
        for batch in batches:
            p = project.vectors(matrix(batch.column(1)))
            cell = ((p[:, None] - centres) ** 2).sum(2).argmin(1) if len(p) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(list(p), pa.list_(pa.float64()))], names=["id", "x", "cell", "p"])

    dealt = indexed.mapInArrow(assign, "id long, x array<double>, cell int, p array<double>").checkpoint()
    corners = [f(F.col("p")[j]).alias(f"{name}{j}") for name, f in (("low", F.min), ("high", F.max)) for j in range(DIMENSIONS)]
    # At most MOST_CELLS rows. A cell that many (also equal) vectors share is searched in parts.
    cells = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * PER_CELL)).cast("int").alias("parts"), *corners).orderBy("cell").collect()
    low, high = (np.array([[r[f"{name}{j}"] for j in range(DIMENSIONS)] for r in cells]) for name in ("low", "high"))

    def per_cell(numbers: dict[int, int]) -> Column:
        """The number of the row's cell; 1 where none is given."""
        return F.coalesce(F.element_at(F.create_map(*[F.lit(v) for pair in {-1: 1, **numbers}.items() for v in pair]), F.col("cell")), F.lit(1))

    parts = per_cell({r.cell: r.parts for r in cells})
    blocks = dealt.select("cell", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), "id", "x")

    def visits(first: bool):
        def run(batches):
            for batch in batches:
                q = matrix(batch.column(1))
                far = box_distances(project.queries(q), low, high)
                home = np.arange(len(cells)) == far.argmin(1)[:, None] if len(q) else np.zeros((0, len(cells)), bool)
                worst = batch.column(2).to_numpy(zero_copy_only=False)
                rows, at = np.nonzero(home if first else ~home & (far <= np.where(
                    np.isfinite(worst), project.reach(q, np.where(np.isfinite(worst), worst, 0)), np.inf)[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array([cells[i].cell for i in at], pa.int32()), *batch.take(pa.array(rows)).columns], names=["cell", "id", "x", "worst"])
        return run

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(asked) and len(held):
            ids, x = held["id"].to_numpy(), matrix(held["x"])
            for i in range(0, len(asked), 2048):
                part = asked.slice(i, 2048)
                names, scores = search(project, ids, x, part["id"].to_numpy(), matrix(part["x"]), part["worst"].to_numpy(), k)
                rows, at = np.nonzero(np.isfinite(scores))
                for name, values in zip(out, (part["id"].to_numpy()[rows], names[rows, at], scores[rows, at]), strict=True):
                    out[name].append(values)
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.float64() if n == "score" else pa.int64()) for n, v in out.items()})

    def answers(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInArrow(visits(first), "cell int, id long, x array<double>, worst double")
        turns = per_cell({r.cell: math.ceil(r["count"] / MOST_QUERIES) for r in sent.groupBy("cell").count().collect()})
        sent = sent.withColumn("turn", F.pmod(F.xxhash64("id"), turns).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        held = blocks.withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1)))
        task = ["cell", "part", "turn"]
        return sent.groupBy(task).cogroup(held.groupBy(task)).applyInArrow(compare, "query_id long, id long, score double")

    def top(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    home = top(answers(queries.withColumn("worst", F.lit(float("-inf"))), True)).checkpoint()
    bounds = home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))
    rest = queries.join(bounds, "id", "left").select("id", "x", F.coalesce("worst", F.lit(float("-inf"))).alias("worst"))
    found = top(home.drop("rank").unionByName(answers(rest, False)))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
