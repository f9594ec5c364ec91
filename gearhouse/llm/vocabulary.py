"""Numbered words of many texts at once, computed on the texts' bytes.

Only A to Z become small letters.  The texts of a task pass by in slices of a
bounded number of words, each with a list of its own distinct words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gearhouse.llm.words import LOWER, buffers, chunks, words

# Bytes of the texts of one slice.
SLICE = 1 << 23


@dataclass
class Slice:
    """Rows of one batch, their distinct words, and which word each place of each text holds."""

    rows: pa.RecordBatch
    words: pa.Array
    ids: np.ndarray
    ends: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The row of each place."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def slices(batches: Iterator[pa.RecordBatch], inside: Callable[[np.ndarray], np.ndarray], *, last: str | None = None) -> Iterator[Slice]:
    """Words of the column ``text``, NULL counting as empty; ``inside`` tells which bytes belong to words.

    Every text ends with the word ``last``, if given, which no text may hold.
    """
    for batch in batches:
        for first, end in chunks(buffers(batch["text"])[1], SLICE):
            rows = batch.slice(first, end - first)
            data, offsets = buffers(rows["text"])
            parts = [(w.codes, w.start + offsets[w.first], w.end + offsets[w.first]) for w in words(rows["text"], inside)]
            codes, start, stop = (np.concatenate(c) for c in zip(*parts, strict=True))
            _, one, ids = np.unique(codes, return_index=True, return_inverse=True)
            # The letters of one occurrence of each word, on end.
            bounds = np.concatenate([[0], np.cumsum(stop[one] - start[one])])
            letters = LOWER[data[np.arange(bounds[-1]) + np.repeat(start[one] - bounds[:-1], np.diff(bounds))]]
            found = pa.StringArray.from_buffers(len(one), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters))
            ends = np.searchsorted(start, offsets[1:])
            if last is not None:
                ids = np.insert(ids, ends, len(one))
                found, ends = pa.concat_arrays([found, pa.array([last])]), ends + np.arange(1, len(ends) + 1)
            yield Slice(rows, found, ids, ends)
