"""Token counts under a sentencepiece BPE vocabulary, by merging many words at once.

Words are held as one ragged numpy array of symbols. Each round finds the best-ranked adjacent
pair of every word and merges all of them together; when no pair is left, the surviving symbols
are counted. A word is merged once per worker and looked up from then on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # stands for a blank in the vocabulary
REMEMBERED = 500_000  # words kept per worker; a full memory is emptied, which only costs time
NONE = np.int64(2**62)


class PieceCounter:
    """Counts what the model's own encoder would return, for models that only mark blanks."""

    def __init__(self, model: bytes):
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(spm.get_piece_size())
        special = [i for i in ids if spm.is_unknown(i) or spm.is_control(i) or spm.is_byte(i) or spm.is_unused(i)]
        pieces = {spm.id_to_piece(i): spm.get_score(i) for i in sorted(set(ids) - set(special))}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that reach over a blank are not supported")
        letters = sorted({c for p in pieces for c in p} - set(pieces))
        number = {p: i for i, p in enumerate([*pieces, *letters])}
        self.size = len(number)
        self.of_char = np.full(0x110000, -1, np.int64)
        self.weight = np.where(np.arange(0x110000) < 0x80, 1, np.where(np.arange(0x110000) < 0x800, 2, np.where(np.arange(0x110000) < 0x10000, 3, 4)))
        for p, i in number.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
                if p in pieces:
                    self.weight[ord(p)] = 1
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted(
            (number[p[:k]] * self.size + number[p[k:]], order[score], number[p])
            for p, score in pieces.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.known: dict[str, int] = {}

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NONE where the two do not merge."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        hit = self.pairs[at] == keys
        return np.where(hit, self.ranks[at], NONE), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of symbols that survive in each non-empty word."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols, weights, owner = self.of_char[chars], self.weight[chars], np.repeat(np.arange(len(words)), lengths)
        totals = np.zeros(len(words), np.int64)
        ranks, merged = self.lookup(symbols, np.append(symbols[1:], -1))
        ranks[np.append(owner[1:] != owner[:-1], True)] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            spans = np.diff(starts, append=len(symbols))
            open_words = best < NONE
            if not open_words.all():
                stay = np.repeat(open_words, spans)
                np.add.at(totals, owner[~stay], weights[~stay])
                symbols, weights, owner, ranks, merged = (x[stay] for x in (symbols, weights, owner, ranks, merged))
                best, spans = best[open_words], spans[open_words]
                if not len(symbols):
                    break
            places = np.flatnonzero(ranks == np.repeat(best, spans))
            first = places[np.append(True, owner[places[1:]] != owner[places[:-1]])]  # leftmost of equals
            symbols[first], weights[first] = merged[first], 1
            stay = np.ones(len(symbols), bool)
            stay[first + 1] = False
            symbols, weights, owner, ranks, merged = (x[stay] for x in (symbols, weights, owner, ranks, merged))
            first -= np.arange(len(first))
            for left in (first, first[first > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                ranks[left], merged[left] = self.lookup(symbols[left], symbols[right])
                ranks[left[(owner[left] != owner[right]) | (left == right)]] = NONE
        return totals

    def count(self, texts: list[str]) -> list[int]:
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            words = text.split(" ") if text else []
            if "" in words:  # blanks in a row stay with the word after them, which may merge with one
                words = [w[1:] if w[1:2] != " " else w for w in re.findall(" +[^ ]*", " " + text)]
            split.append(words)
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*split))
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            marked = [w.replace(" ", SPACE) if w[:1] == " " else SPACE + w for w in part]
            self.known.update(zip(part, self.merge(marked).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(1)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, n_bytes (UTF-8) and n_tokens of the whole text.

    Counts equal those of the sentencepiece library for the model in ``model_file`` (read where
    this function is called), without begin or end tokens. Null and empty texts have none.
    Rows may repeat, ids may be null, and other columns are not looked at."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = [n for i in range(0, len(texts), 500) for n in counter(model).count(texts[i:i + 500])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
