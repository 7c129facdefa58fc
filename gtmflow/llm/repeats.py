"""Passages that occur more than once in a corpus, by a depth-limited radix sort of suffixes.

Sorting all suffixes by their first ``length`` symbols, most significant digit first, puts equal
windows of that length side by side: they are the repeated passages, and no suffix has to be
ordered any deeper. Each pass here groups what is left by one more digit and drops what is
alone in its group.

Not every suffix has to enter the first pass. A window is filed under its anchor, the position
inside it whose short gram hashes lowest; equal windows choose equal anchors, so one record per
anchor stands for all consecutive windows that share it. The passes then are:

1. anchors with the same gram, and among them those whose whole run of windows is equal;
2. for runs that are only partly equal, ever shorter stretches of windows, down to one window.

A pass keeps one record per distinct stretch, so a passage copied many times costs no more than
its distinct surroundings. All grouping is done by partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gtmflow.llm.text import BASE, byte_codes, mix, powers, raw_texts, word_hashes

DIGITS = (64, 8, 1)  # windows per stretch in the passes after the first
_INVERSE = np.uint64(pow(BASE, -1, 2**64))


class SliceHash:
    """Hashes of any slices of one sequence, each in constant time."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * powers(n), out=self.total[1:])
        self.back = np.full(n + 1, _INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.total[stop] - self.total[start]) * self.back[start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(codes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(position, first window, last window, gram hash, hash of the run) of each anchor."""
    if len(codes) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    hashed = SliceHash(codes)
    at = np.arange(len(codes) - gram + 1)
    grams = hashed(at, at + gram)
    # Ordered by the upper half of the hash, then by place: the same choice in equal windows.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = sliding_min(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    place = chosen[first].astype(np.int64)
    return place, first, last, grams[place], hashed(first, last + length)


class Unit:
    """What a passage is measured in. ``width``: bytes per symbol in a stored context."""

    def __init__(self, name: str, length: int):
        self.name, self.length = name, length
        self.gram, self.width = (max(1, length // 8), 1) if name == "bytes" else (max(1, length // 6), 8)

    def symbols(self, raw: bytes) -> tuple[np.ndarray, bytes | np.ndarray]:
        """A code per symbol, and the sequence whose slices are stored as contexts."""
        if self.name == "bytes":
            return byte_codes(raw), raw
        words = word_hashes(raw, lower=False)[2]
        return words, words

    def spans(self, raw: bytes, runs: np.ndarray) -> np.ndarray:
        """Byte ranges of symbol ranges; a run of words takes the white space after it along."""
        if self.name == "bytes" or not len(runs):
            return runs
        starts = word_hashes(raw, lower=False)[0]
        return np.append(starts, len(raw))[runs]


def merged(runs: np.ndarray) -> np.ndarray:
    """Overlapping or touching (start, stop) ranges joined, in order."""
    if not len(runs):
        return runs.reshape(0, 2)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    new = np.append(True, runs[1:, 0] > reach[:-1])
    return np.stack([runs[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(runs) - 1)]], axis=1)


def anchor_table(docs: DataFrame, id_type: T.DataType, unit: Unit) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(unit.symbols(raw)[0], unit.length, unit.gram) for raw in raw_texts(batch.column(1))]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            place, first, last, gram, whole = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(place, pa.int64()), pa.array(place - first, pa.int32()),
                 pa.array(place - last, pa.int32()), pa.array(np.asarray(gram, np.uint64).view(np.int64)),
                 pa.array(np.asarray(whole, np.uint64).view(np.int64))],
                names=["id", "place", "high", "low", "inner", "outer"],
            )

    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("place", T.LongType()), T.StructField("high", T.IntegerType()),
        T.StructField("low", T.IntegerType()), T.StructField("inner", T.LongType()), T.StructField("outer", T.LongType()),
    ])
    return docs.mapInArrow(run, schema)


def with_contexts(docs: DataFrame, open_runs: DataFrame, unit: Unit) -> DataFrame:
    """The symbols that the windows of each open run cover, cut from their documents."""
    runs = open_runs.groupBy("id").agg(F.collect_list(F.struct("place", "high", "low", "told")).alias("runs"))
    joined = docs.join(runs, "id").select("runs", "text", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten()
            place, high, low = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            parts, k = [], 0
            for raw, n in zip(raw_texts(batch.column(1)), counts, strict=True):
                sequence = unit.symbols(raw)[1]
                parts += [bytes(sequence[place[i] - high[i]:place[i] - low[i] + unit.length]) for i in range(k, k + n)]
                k += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(np.repeat(np.arange(len(batch)), counts))), *flat.flatten(), pa.array(parts, pa.binary())],
                names=["id", "place", "high", "low", "told", "context"],
            )

    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("place", T.LongType()), T.StructField("high", T.IntegerType()),
        T.StructField("low", T.IntegerType()), T.StructField("told", T.BooleanType()), T.StructField("context", T.BinaryType()),
    ])
    return joined.mapInArrow(run, schema)


def stretches(runs: DataFrame, size: int, unit: Unit) -> DataFrame:
    """Cut runs of windows at multiples of ``size`` and hash what their windows cover.

    Window ``o`` starts ``o`` symbols before the anchor; the context starts with window ``top``.
    inner covers what all ``size`` windows of the stretch have in common, outer what those
    present cover together."""
    width, length = unit.width, unit.length
    cut = runs.withColumn("part", F.explode(F.expr(f"sequence(low div {size}, high div {size})"))).select(
        "run", "told", "top", "context", F.expr(f"cast(part * {size} as int)").alias("base"),
        F.expr(f"least(high, cast(part * {size} + {size - 1} as int))").alias("high"), F.expr(f"greatest(low, cast(part * {size} as int))").alias("low"),
    )
    outer = f"substring(context, (top - high) * {width} + 1, (high - low + {length}) * {width})"
    inner = f"substring(context, (top - base) * {width} + 1, {(length - size + 1) * width})"
    return cut.select("run", "told", "high", "low", F.expr(f"xxhash64(base, {inner})").alias("inner"), F.expr(f"xxhash64(high, low, {outer})").alias("outer"))


def repeated_runs(docs: DataFrame, unit: Unit) -> DataFrame:
    """(id, start, stop) symbol ranges, possibly overlapping, that cover all repeated windows."""
    length = unit.length
    span = [(F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + length).alias("stop")]
    # Finding the anchors again is cheaper than storing them.
    marks = anchor_table(docs, docs.schema["id"].dataType, unit)
    groups = marks.groupBy("inner", "outer").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "place", "high", "low")).alias("one"))
    grams = groups.groupBy("inner").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).where("total > 1")
    groups = groups.join(grams.drop("total"), "inner").checkpoint()
    found = marks.join(groups.where("n > 1").select("inner", "outer"), ["inner", "outer"], "left_semi").select("id", *span)
    # One record of each distinct run goes on; told: its windows are known to be repeated.
    opened = with_contexts(docs, groups.where("kinds > 1").select("one.*", (F.col("n") > 1).alias("told")), unit)
    opened = opened.withColumn("run", F.monotonically_increasing_id()).checkpoint()
    contexts = opened.select("run", F.col("high").alias("top"), "context")
    left = opened.select("run", F.col("high").alias("top"), "context", "high", "low", "told")
    repeated = None
    sizes = [size for size in DIGITS if size == 1 or size <= length // 2]
    for size in sizes:
        cut = stretches(left, size, unit).checkpoint()
        one = F.struct("run", "high")
        groups = cut.groupBy("inner", "outer").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("keeper"))
        kinds = groups.groupBy("inner").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total")).where("total > 1")
        cut = cut.join(groups.join(kinds.drop("total"), "inner"), ["inner", "outer"])
        matched = cut.where("n > 1 AND NOT told").select("run", "high", "low")
        repeated = repeated.unionByName(matched) if repeated else matched
        if size > 1:
            kept = cut.where((F.col("kinds") > 1) & (one == F.col("keeper"))).select("run", "high", "low", (F.col("told") | (F.col("n") > 1)).alias("told"))
            left = kept.join(contexts, "run")
    return found.unionByName(repeated.join(opened.select("run", "id", "place"), "run").select("id", *span))


def without_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", unit: str = "bytes", length: int = 400,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_removed, n_spans, spans and the remaining bytes.

    Removes every byte that lies in a window of ``length`` bytes (or ``length`` words) that also
    starts anywhere else in the corpus, in the same document or another; windows never cross
    documents and are judged on the input. spans lists the removed (start, stop) byte ranges.
    A null or empty text has no bytes. Every row counts as a document, also one that repeats
    another or has a null id. The columns named in ``carry`` come along in a struct ``row``;
    others are not looked at."""
    measure = Unit(unit, length)
    # The text's hash tells rows apart that share an id.
    source = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("id"), F.col(text_col).alias("text"),
                         F.struct(F.lit(0).alias("_"), *(carry or [])).alias("row"))
    runs = repeated_runs(source.drop("row"), measure)
    runs = runs.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    joined = source.join(runs, "id", "left").select("id", "text", "runs", "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            lists = batch.column(2)
            flat = lists.flatten()
            ranges = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1).astype(np.int64)
            stops = np.cumsum([n or 0 for n in lists.value_lengths().to_pylist()])
            for raw, start, stop in zip(raw_texts(batch.column(1)), np.append(0, stops[:-1]), stops, strict=True):
                gone = merged(measure.spans(raw, merged(ranges[start:stop])))
                left = [0, *gone.ravel().tolist(), len(raw)]
                sizes.append(len(raw))
                removed.append(int((gone[:, 1] - gone[:, 0]).sum()))
                spans.append([{"start": a, "stop": b} for a, b in gone.tolist()])
                kept.append(b"".join(raw[a:b] for a, b in zip(left[::2], left[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary()), batch.column(3)],
                names=["id", "n_bytes", "n_removed", "spans", "kept", "row"],
            )

    schema = T.StructType([
        T.StructField("id", source.schema["id"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
        T.StructField("kept", T.BinaryType()), source.schema["row"],
    ])
    return joined.mapInArrow(cut, schema).select(
        F.col("id.id").alias(id_col), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "spans", "kept",
        *([F.struct(*[F.col("row")[c].alias(c) for c in carry]).alias("row")] if carry else []),
    )
