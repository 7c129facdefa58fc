"""Near-duplicate documents by min-max hashing.

Every document's distinct word shingles are hashed under many permutations, and both
the smallest and the largest value of each are kept, so a signature holds two values per hash
evaluated. Signatures are cut into bands; documents that agree on a whole band are candidates.
Candidates that are connected, however loosely, form a family, and inside a family every pair
is compared on its full shingle sets, so no link found by the bands is guessed or lost.

Documents with equal shingle sets are handled once. A family too large for one task is cut into
blocks that are compared two at a time, so neither many copies nor many variants of one text
meet in a single task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gtmflow.llm.text import mix, raw_texts, shingles, word_hashes
from gtmflow.operators.graph import smallest_reachable

PERMUTATIONS = 112  # more for similarities of a few percent
MISSED = 0.001  # the bands miss a pair at the threshold with a lower probability than this
BLOCK = 1_000_000  # shingles compared in one task, on either side


@lru_cache
def banding(percent: int) -> tuple[np.ndarray, int]:
    """The permutations' factors, and the most signature values per band that find a pair whose
    similarity is ``percent`` / 100."""
    alike = min(percent, 99) / 100
    n = max(PERMUTATIONS, math.ceil(math.log(MISSED) / math.log1p(-alike) / 2) + 1)
    odd = np.random.default_rng(7).integers(0, 2**32, n, dtype=np.uint32) | np.uint32(1)
    return odd, next(rows for rows in range(n, 0, -1) if (1 - alike**rows) ** (2 * n // rows) < MISSED)


def signature(items: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of the hashes under each permutation."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(odd), 2**32 - 1, np.uint32)
    high = np.zeros(len(odd), np.uint32)
    for i in range(0, len(short), 4096):
        values = odd[:, None] * short[None, i:i + 4096]
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    return np.concatenate([low, high])


def band_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit key per band of the signature."""
    odd, rows = banding(percent)
    # Neighbouring rows come from different permutations: a band never holds both ends of one.
    bands = signature(items, odd).astype(np.uint64)[:2 * len(odd) // rows * rows].reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for row in bands.T:
        keys = mix(keys ^ row) + row
    return keys.view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per document: shingle count, a digest of the whole set and the band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for raw in raw_texts(batch.column(1)):
                items = shingles(word_hashes(raw)[2], words)
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                keys.append(band_keys(items, percent) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_digest", "bands"],
            )

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_digest", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Group number of each set after joining all pairs whose Jaccard similarity reaches
    ``percent``. With two sides, only pairs across them are compared."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[i] for i in order], side[order]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(len(values), bool)
    group = np.arange(len(sets))
    crossing = side.min() != side.max()
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i, upto in enumerate(last):
        # Sets already in one group need no comparison, so many variants of one text cost little.
        apart = group[i + 1:upto] != group[i]
        if crossing:
            apart &= side[i + 1:upto] != side[i]
        rest = i + 1 + np.flatnonzero(apart)
        if not len(rest):
            continue
        mine = codes[ends[i] - sizes[i]:ends[i]]
        stops = np.cumsum(sizes[rest])
        places = np.arange(stops[-1]) + np.repeat(ends[rest] - stops, sizes[rest])
        here[mine] = True
        shared = np.add.reduceat(here[codes[places]], stops - sizes[rest], dtype=np.int64)
        here[mine] = False
        found = np.unique(group[rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]])
        if len(found):
            group[np.isin(group, found)] = group[i]
    out = np.empty_like(group)
    out[order] = group
    return out


def verified_links(docs: DataFrame, families: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """(src, dst) links that connect what is truly similar inside each family.

    ``families``: (id, n_shingles, family)."""
    id_type = docs.schema[id_col].dataType

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(word_hashes(raw)[2], words).tobytes() for raw in raw_texts(batch.column(5))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(items, pa.binary())], names=["family", "low", "high", "id", "side", "items"])

    def compare(table: pa.Table) -> pa.Table:
        items = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
        group = linked(items, table["side"].to_numpy(), percent)
        first = np.full(len(items), -1)
        first[group[::-1]] = np.arange(len(items))[::-1]
        hub = first[group]
        other = np.flatnonzero(hub != np.arange(len(items)))
        ids = table["id"]
        return pa.table({"src": ids.take(pa.array(other)), "dst": ids.take(pa.array(hub[other]))})

    total = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    members = families.join(total, "family").withColumn("side", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("family", id_type), T.StructField("low", T.IntegerType()), T.StructField("high", T.IntegerType()),
        T.StructField("id", id_type), T.StructField("side", T.IntegerType()), T.StructField("items", T.BinaryType()),
    ])
    blocks = members.join(source, "id").select(
        "family", F.lit(0).alias("low"), "blocks", "id", "side", "text"
    ).mapInArrow(sets, schema)
    pairs = blocks.select(
        "family", "id", "side", "items", F.explode(F.expr("sequence(0, high - 1)")).alias("other")
    ).select("family", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "id", "side", "items")
    out = T.StructType([T.StructField("src", id_type), T.StructField("dst", id_type)])
    return pairs.groupBy("family", "low", "high").applyInArrow(compare, out)


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id and kept.

    Documents are linked if their sets of distinct ``words``-word shingles (A-Z in lower case,
    split at ASCII white space) have a Jaccard similarity of at least ``percent`` / 100.
    component_id is the smallest id reachable over links and kept marks the document that has
    it. A text of fewer words is one shingle; a null, empty or blank text has none, is linked
    with nothing and kept. A row with a null id is its own group (component_id null, kept true).
    Rows that repeat an id are taken as one document. Other columns are not looked at."""
    marks = sketches(docs, id_col, text_col, words, percent).checkpoint()
    sets = marks.where(F.col("set_digest").isNotNull() & F.col("id").isNotNull()).groupBy("set_digest").agg(
        F.min("id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    banded = sets.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub != last")
    candidates = banded.join(shared.select("band", "hub"), "band").select(F.col("rep").alias("src"), F.col("hub").alias("dst"))
    families = smallest_reachable(candidates).select(F.col("node").alias("id"), F.col("component").alias("family"))
    families = families.join(sets.select(F.col("rep").alias("id"), "n_shingles"), "id")
    links = smallest_reachable(verified_links(docs, families, id_col, text_col, words, percent))
    found = sets.select("set_digest", "rep").join(links, F.col("rep") == F.col("node"), "left").select(
        "set_digest", F.coalesce("component", "rep").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return marks.drop("bands").join(found, "set_digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
