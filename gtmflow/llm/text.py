"""Words and hashes of whole texts as numpy arrays, for operators that run on Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# ASCII white space: the only characters that separate words here.
SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers never vanish modulo 2**64

_codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_word_codes = _codes.copy()
_word_codes[list(SPACES)] = 0
_lower_codes = _word_codes.copy()
_lower_codes[65:91] = _word_codes[97:123]
_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (every input bit reaches every output bit)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_codes(raw: bytes) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _codes[np.frombuffer(raw, np.uint8)]


def word_hashes(raw: bytes, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte and 64-bit hash of every word; ``lower`` folds A-Z first."""
    data = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    np.logical_not(_is_space[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    gaps = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    codes = (_lower_codes if lower else _word_codes)[data[starts[0]:]]
    return starts, ends, mix(np.add.reduceat(codes * powers(int(gaps.max()))[place], starts - starts[0]))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct hashes of ``n`` consecutive words; shorter texts count as one shingle."""
    if not len(words):
        return words
    size = max(len(words) - n + 1, 1)
    total = np.zeros(size, np.uint64)
    for i, factor in enumerate(powers(n + 1)[1:]):
        part = words[i:i + size]
        total[:len(part)] += part * factor
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null gives no bytes."""
    return [x or b"" for x in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]
