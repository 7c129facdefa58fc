"""Byte-level BPE through a sentencepiece model that is written from the vocabulary alone.

Every byte is mapped to a printable character, so each token becomes a piece of such characters.
A piece's score is its negative rank, which makes the encoder merge in the order of the ranks,
and normalisation is the identity. Texts are cut by the split pattern, each part is encoded on
its own, and decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

# Contractions, letters, numbers, other characters (each with a blank before it), white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED = 100_000  # parts kept per worker; a full memory is emptied, which only costs time
PRINTABLE = 0x4E00  # byte b becomes the letter PRINTABLE + b


@lru_cache(1)
def read_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file, each line base64 and rank, in the order of their ranks."""
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, content.splitlines()) if token)
    if [r for r, _ in ranks] != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranks]


def printable(tokens: list[bytes]) -> list[str]:
    """Each token with its bytes as letters."""
    letters = (np.frombuffer(b"".join(tokens), np.uint8) + np.uint16(PRINTABLE)).astype("<u2").tobytes().decode("utf-16-le")
    return [letters[a:b] for a, b in pairwise(accumulate(map(len, tokens), initial=0))]


def serialised(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece i + 1 is token i."""
    model = model_format.ModelProto()
    model.pieces.add(piece="<unknown>", score=0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    for rank, piece in enumerate(printable(tokens)):
        model.pieces.add(piece=piece, score=-rank)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_piece = "<unknown>"
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteEncoder:
    def __init__(self, content: bytes):
        tokens = read_ranks(content)
        self.whole = {token: np.int32(i).tobytes() for i, token in enumerate(tokens)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=serialised(tokens))
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        parts = [self.split.findall(t) for t in texts]
        new = set().union(*parts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*parts)
        rest = []
        for part in new:
            token = self.whole.get(part.encode())  # a part that is a token is never cut
            if token:
                self.known[part] = token
            else:
                rest.append(part)
        mapped = printable([p.encode() for p in rest])
        for part, ids in zip(rest, self.pieces.encode(mapped, num_threads=1), strict=True):
            self.known[part] = (np.array(ids, np.int32) - 1).astype(np.int32).tobytes()
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


@lru_cache(1)
def encoder(content: bytes) -> ByteEncoder:
    return ByteEncoder(content)


def encode(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``ids``, the token ids of the whole text.

    ``rank_file`` is read where this function is called. Text that spells a special token is
    ordinary text. Null and empty texts give no ids. Rows may repeat, ids may be null, and other
    columns are not looked at."""
    with open(rank_file, "rb") as f:
        content = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = encoder(content).encode([t or "" for t in part.column(1).to_pylist()])
                stops = np.cumsum([0, *map(len, ids)]).astype(np.int32) // 4
                flat = np.frombuffer(b"".join(ids), np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(stops), pa.array(flat))], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, *, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its ids stand for; null ids give null. An existing column of
    the new name is replaced."""
    with open(rank_file, "rb") as f:
        content = f.read()
    columns = [c for c in encoded.columns if c != bytes_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(content)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = part.column(part.num_columns - 1)
                flat, counts = ids.flatten().to_numpy(), ids.value_lengths().to_pylist()
                stops = accumulate(n or 0 for n in counts)
                decoded = [None if n is None else b"".join(map(tokens.__getitem__, flat[stop - n:stop].tolist())) for n, stop in zip(counts, stops, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(decoded, pa.binary())], names=[*columns, bytes_col])

    rows = encoded.select(*columns, F.col(ids_col).alias("ids of the text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(bytes_col, T.BinaryType())])
    return rows.mapInArrow(run, schema)
