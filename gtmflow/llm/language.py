"""Language of texts by interpolated Kneser-Ney character models.

Each language has a trigram model over its letters, learned from all labelled texts. Letters
fall into 127 classes (a-z alone, all others by hash), so a language has at most 2**21 trigrams
and the models stay small whatever the corpus holds; they are kept as sorted arrays of trigram
codes with a column of log-probabilities per language. The language with the lowest
cross-entropy per character wins. How high that is for texts of a language is measured on the
labelled texts themselves and calibrates the score, by which foreign texts can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = 128  # class 0 is anything between words


@lru_cache(1)
def letter_classes() -> np.ndarray:
    classes = np.zeros(0x110000, np.int64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = ord(c.lower()[0])
            classes[i] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (CLASSES - 27)
    return classes


def trigrams(text: str) -> np.ndarray:
    """Codes of three characters in a row; what is not a letter counts as one gap."""
    chars = letter_classes()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    if not chars.any():
        return np.empty(0, np.int64)
    chars = np.concatenate([[0], chars, [0]])
    chars = chars[np.append(True, (chars[1:] != 0) | (chars[:-1] != 0))]
    return (chars[:-2] * CLASSES + chars[1:-1]) * CLASSES + chars[2:]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, code, n) over all texts of (text, lang)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes = trigrams(text)
                if lang not in totals:
                    totals[lang] = np.zeros(CLASSES**3, np.int32)
                np.add.at(totals[lang], codes, 1)
        for lang, total in totals.items():
            codes = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(total[codes], pa.int64())], names=["lang", "code", "n"])

    return labelled.select("text", "lang").mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def discount(counts: np.ndarray) -> float:
    """The absolute discount that the numbers of once and twice seen items suggest."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


class Models:
    """Log-probabilities of trigrams: a sorted array of codes for those seen, and what is needed
    to back off for the rest."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.codes = np.unique(np.concatenate([codes for codes, _ in counts.values()]))
        self.seen = np.empty((len(self.codes), len(counts)), np.float32)
        self.context = np.empty((CLASSES**2, len(counts)), np.float32)
        self.pair = np.empty((CLASSES**2, len(counts)), np.float32)
        for k, lang in enumerate(self.languages):
            codes, n = counts[lang]
            # A pair counts by the characters it was seen after, a letter by the pairs it ends.
            pairs = np.bincount(codes % CLASSES**2, minlength=CLASSES**2).reshape(CLASSES, CLASSES).astype(float)
            ends = (pairs > 0).sum(0)
            single = (ends + 0.5) / (ends + 0.5).sum()
            d, total = discount(pairs[pairs > 0]), pairs.sum(1, keepdims=True)
            pair = np.where(total > 0, (np.maximum(pairs - d, 0) + d * (pairs > 0).sum(1, keepdims=True) * single) / np.maximum(total, 1), single)
            d = discount(n)
            after = np.bincount(codes // CLASSES, n, CLASSES**2)
            kinds = np.bincount(codes // CLASSES, minlength=CLASSES**2)
            context = np.where(after > 0, d * kinds / np.maximum(after, 1), 1.0)
            probability = context[self.codes // CLASSES] * pair.ravel()[self.codes % CLASSES**2]
            at = np.searchsorted(self.codes, codes)
            probability[at] += (n - d) / after[codes // CLASSES]
            self.seen[:, k], self.context[:, k], self.pair[:, k] = np.log(probability), np.log(context), np.log(pair.ravel())

    def entropies(self, codes: np.ndarray) -> np.ndarray:
        """Cross-entropy per character under each language, in nats."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        new = self.codes[at] != codes
        total = self.seen[at[~new]].sum(0, dtype=np.float64)
        if new.any():
            total += (self.context[codes[new] // CLASSES] + self.pair[codes[new] % CLASSES**2]).sum(0, dtype=np.float64)
        return -total / len(codes)


def predict_languages(
    docs: DataFrame, labelled, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per row of ``docs``: id, labelled, lang_pred, score and entropy.

    ``labelled`` is a condition for the rows to learn from; of these, rows with a null text or
    language teach nothing. The language of other rows is never looked at. score is between 0
    and 1 and falls as a text's cross-entropy rises above what is usual in its language; below
    0.5 it lies more than four standard deviations above the mean. A text that is null or has no
    letter, or any text if nothing was learned, gives ``und`` with score 0. Ties go to the first
    language by name. Rows may repeat, ids may be null, and other columns are not looked at."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.when(labelled, F.col(lang_col)).alias("lang"), F.coalesce(labelled, F.lit(False)).alias("labelled"),
    )
    found = trigram_counts(rows.where("lang IS NOT NULL AND text IS NOT NULL")).toPandas()
    counts = {lang: (part["code"].to_numpy(), part["n"].to_numpy()) for lang, part in found.groupby("lang")}
    models = docs.sparkSession.sparkContext.broadcast(Models(counts) if counts else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, entropy = [], []
            for text in batch.column(1).to_pylist():
                codes = trigrams(text or "") if models.value else ()
                values = models.value.entropies(codes) if len(codes) else None
                best.append("und" if values is None else models.value.languages[int(values.argmin())])
                entropy.append(None if values is None else float(values.min()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(best, pa.string()), pa.array(entropy, pa.float64())],
                                             names=["id", "lang", "labelled", "lang_pred", "entropy"])

    schema = T.StructType([rows.schema["id"], rows.schema["lang"], T.StructField("labelled", T.BooleanType()),
                           T.StructField("lang_pred", T.StringType()), T.StructField("entropy", T.DoubleType())])
    scored = rows.mapInArrow(run, schema).checkpoint()
    usual = scored.where("lang = lang_pred").groupBy("lang_pred").agg(F.avg("entropy").alias("mean"), F.stddev_pop("entropy").alias("spread"))
    excess = (F.col("entropy") - F.coalesce("mean", "entropy")) / F.greatest(F.coalesce("spread", F.lit(0.1)), F.lit(0.01))
    return scored.join(F.broadcast(usual), "lang_pred", "left").select(
        F.col("id").alias(id_col), "labelled", "lang_pred", F.coalesce(1 / (1 + F.exp(excess - 4)), F.lit(0.0)).alias("score"), "entropy"
    )
