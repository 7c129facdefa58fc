"""Secrets in texts: a keyword automaton finds where to look, anchored patterns decide.

One pass of an Aho-Corasick automaton marks every place where a secret of some kind could begin.
Only there is the kind's pattern tried, and kinds that embed a checksum must also pass it. Bare
hexadecimal runs have no keyword and are found by their own scan.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def long_value(m: re.Match) -> bool:
    return len(m[2]) >= 12


def long_key(m: re.Match) -> bool:
    return len(m[0]) >= 18


def crc_token(m: re.Match) -> bool:
    """The last six characters are the CRC-32 of the thirty before, in base 62."""
    value = 0
    for c in m[1][30:]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(m[1][:30].encode())


def signed_json(m: re.Match) -> bool:
    """The first part of a web token is a JSON object that names its algorithm."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
    except (ValueError, TypeError):
        return False


def closed(m: re.Match) -> bool:
    """The next end line is that of a private key. The pattern also matches without one, so that
    no stretch is searched again from a later begin line."""
    return m[1] is not None


def always(m: re.Match) -> bool:
    return True


# Kind: keywords in any letter case, keywords as they are, pattern, and what a match must pass.
KINDS = {
    "assign": (("pass", "secr", "toke", "api"), (),
               r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", long_value),
    "access": ((), ("AKIA",), r"AKIA[A-Z0-9]+", long_key),
    "hex": ((), (), r"[0-9a-f]{16,}", always),
    "github": ((), ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])", crc_token),
    "npm": ((), ("npm_",), r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])", crc_token),
    "web_token": ((), ("eyJ",), r"(eyJ[A-Za-z0-9_-]+)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", signed_json),
    "private_key": ((), ("-----BEGIN ",), r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[^-]+(?:-(?!----END )[^-]*)*(-----END (?:[A-Z]+ )*PRIVATE KEY-----)?", closed),
}


class Scanner:
    def __init__(self) -> None:
        self.patterns = {kind: re.compile(pattern, re.ASCII) for kind, (_, _, pattern, _) in KINDS.items()}
        self.keywords = ahocorasick.Automaton()
        for kind, (folded, exact, _, _) in KINDS.items():
            for word in folded:
                for letters in product(*((c, c.upper()) for c in word)):
                    self.keywords.add_word("".join(letters), (kind, len(word) - 1))
            for word in exact:
                self.keywords.add_word(word, (kind, len(word) - 1))
        self.keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) in code points, by start, then in the order of KINDS."""
        found = [(m.start(), m.end(), "hex") for m in self.patterns["hex"].finditer(text)]
        done = dict.fromkeys(KINDS, 0)
        for last, (kind, back) in self.keywords.iter(text):
            if last - back < done[kind]:
                continue
            if match := self.patterns[kind].match(text, last - back):
                done[kind] = match.end()
                if KINDS[kind][3](match):
                    found.append((match.start(), match.end(), kind))
        rank = {kind: i for i, kind in enumerate(KINDS)}
        return sorted(found, key=lambda x: (x[0], rank[x[2]]))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, *, text_col: str = "text", spans_col: str = "secrets", redacted_col: str | None = None) -> DataFrame:
    """``docs`` with the secrets of each whole text: kind, start and end in code points.

    Spans of one kind never overlap; different kinds may. ``redacted_col``, if given, receives
    the text with every secret replaced by ``[SECRET]``. A null or empty text has no secrets and
    stays as it is. A column that already has one of the new names is replaced; rows repeat and
    ids may be null."""
    columns = [c for c in docs.columns if c not in (spans_col, redacted_col) or c == text_col]
    kept = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [scanner.spans(t) if t else [] for t in texts]
            clean = [redact(t, s) if s else t for t, s in zip(texts, found, strict=True)] if redacted_col else [None] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in found],
                                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(clean, pa.string())],
                names=["row", "spans", "clean"],
            )

    out = kept.select("row", F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("string").alias("clean")).schema
    rest = [F.col(f"row.`{c}`").alias(c) for c in columns if c != redacted_col]
    new = [F.col("spans").alias(spans_col)] + ([F.col("clean").alias(redacted_col)] if redacted_col else [])
    return kept.mapInArrow(run, out).select(*rest, *new)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each stretch covered by spans replaced once."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
