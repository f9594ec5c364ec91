"""Words of many texts at once, as 64-bit codes computed on Arrow buffers with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
capitals count as small letters.  In UTF-8 each of these is decided by single
bytes, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
# Bytes handled at a time: the working arrays then stay in the processor's cache.
CHUNK = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[65:91] = _IN_WORD[128:] = True

# Random values of the bytes and an odd base (3 modulo 8) for polynomial codes modulo 2**64.
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C1B
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * CHUNK), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that all their bits depend on all of the input."""
    codes = (codes ^ (codes >> U64(31))) * U64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> U64(29))


class Prefixes:
    """Sums over a byte buffer from which the code of any of its substrings follows."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 or binary bytes of all values on end and the n + 1 offsets; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text makes a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that copies of a batch stay small."""
    for batch in batches:
        for first, last in chunks(buffers(batch[column])[1], size):
            yield batch.slice(first, last - first)


@dataclass
class Words:
    """Words of texts ``first`` to ``last``: bytes, code and number of each, and where each text's words begin."""

    first: int
    last: int
    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    text_start: np.ndarray
    prefixes: Prefixes


def words(texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = _IN_WORD.__getitem__) -> Iterator[Words]:
    """All words of all texts, some texts at a time; ``in_word`` tells which bytes belong to words."""
    data, offsets = buffers(texts)
    for first, last in chunks(offsets):
        raw = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        inside = in_word(raw)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        # Words end with their text.
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(raw))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        prefixes = Prefixes(LOWER[raw])
        yield Words(
            first, last, start, end, prefixes.codes(start, end), np.searchsorted(start, bounds), prefixes
        )
