"""Benchmark passages in documents: a prefix-filtered join over item-sized windows.

A window is ten consecutive words of a benchmark item, or all words of a
shorter item.  The words of a window are ordered by how rare they are in the
documents, and the rarest is its necessary prefix: only where it occurs can
the window occur.  The word's place in the window then bounds the possible
start, and all words are compared.

The benchmark is worked off in blocks of bounded size.  Each block is sent to
every task and meets all documents in two scans, one to count words and one to
join; the documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.words import U64, words

WINDOW = 10
# Rows of (window, item) sent to the tasks at a time; about 100 bytes each.
BLOCK_ROWS = 500_000

RANGES = "array<struct<start:int,end:int>>"


def benchmark_windows(items: DataFrame, item_id: str, text: str, window: int = WINDOW) -> DataFrame:
    """Distinct (codes, item) rows; items that are NULL, empty or without words have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"]):
                ids, codes = [], []
                for i in range(part.last - part.first):
                    own = part.codes[part.text_start[i] : part.text_start[i + 1]].view(np.int64)
                    for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                        ids.append(batch["item"][part.first + i].as_py())
                        codes.append(own[at : at + window])
                yield pa.record_batch(
                    [pa.array(ids, pa.string()), pa.array(codes, pa.list_(pa.int64()))], names=["item", "codes"]
                )

    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return rows.where("item is not null").mapInArrow(cut, "item string, codes array<bigint>").distinct()


class _Block:
    """Windows of one block as arrays, with the words that must be counted."""

    def __init__(self, rows: list, window: int) -> None:
        self.items = np.array([row["item"] for row in rows], dtype=object)
        self.length = np.array([len(row["codes"]) for row in rows], dtype=np.int64)
        self.codes = np.zeros((len(rows), window), dtype=np.uint64)
        for i, row in enumerate(rows):
            self.codes[i, : self.length[i]] = np.array(row["codes"], dtype=np.int64).view(np.uint64)
        self.known = np.arange(window) < self.length[:, None]
        self.vocabulary = np.unique(self.codes[self.known])

    def order(self, counts: np.ndarray) -> None:
        """Order each window's words by rarity and index the windows by the rarest."""
        often = counts[np.searchsorted(self.vocabulary, self.codes).clip(max=len(self.vocabulary) - 1)]
        self.ranked = np.argsort(np.where(self.known, often, np.iinfo(np.int64).max), axis=1, kind="stable")
        prefix = np.take_along_axis(self.codes, self.ranked[:, :1], axis=1)[:, 0]
        by = np.argsort(prefix, kind="stable")
        for name in ("items", "length", "codes", "ranked"):
            setattr(self, name, getattr(self, name)[by])
        self.prefix, self.first = np.unique(prefix[by], return_index=True)
        self.size = np.diff(np.append(self.first, len(by)))


def _look_up(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``codes`` whose value is in the sorted ``table``, and where it is there."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.zeros(1 << 18, dtype=bool)
    bits[table >> U64(46)] = True
    maybe = np.flatnonzero(bits[codes >> U64(46)])
    at = np.searchsorted(table, codes[maybe]).clip(max=len(table) - 1)
    same = table[at] == codes[maybe]
    return maybe[same], at[same]


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        total = np.zeros(len(table), dtype=np.int64)
        for batch in batches:
            for part in words(batch["text"]):
                total += np.bincount(_look_up(table, part.codes)[1], minlength=len(table))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    counts = np.zeros(len(vocabulary), dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def _join(codes: np.ndarray, text_start: np.ndarray, block: SimpleNamespace) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, window) of every window that occurs."""
    at, prefix = _look_up(block.prefix, codes)
    times = block.size[prefix]
    at = np.repeat(at, times)
    row = np.repeat(block.first[prefix] - np.cumsum(times) + times, times) + np.arange(times.sum())
    text = np.searchsorted(text_start, at, side="right") - 1
    start = at - block.ranked[row, 0]
    fits = (start >= text_start[text]) & (start + block.length[row] <= text_start[text + 1])
    text, start, row = text[fits], start[fits], row[fits]
    for k in range(1, block.codes.shape[1]):
        place = block.ranked[row, k]
        over = place >= block.length[row]
        same = over | (codes[np.where(over, start, start + place)] == block.codes[row, place])
        text, start, row = text[same], start[same], row[same]
    return text, start, row


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, hits, items``.

    ``hits`` are the ranges of words inside any occurring window, merged and in
    order; ``items`` are the ids, as sorted strings, of items with such a
    window.  NULL and empty texts, and an empty benchmark, give empty lists.
    ``doc_id`` must be unique.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    windows = benchmark_windows(benchmark, item_id, item_text, window)
    blocks = max(1, -(-windows.count() // block_rows))
    windows = windows.withColumn("block", F.pmod(F.xxhash64("codes", "item"), F.lit(blocks)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, hits {RANGES}, items array<string>"

    def scan(number: int) -> DataFrame:
        block = _Block(windows.where(F.col("block") == number).select("item", "codes").collect(), window)
        block.order(_count_words(docs, block.vocabulary) if len(block.vocabulary) else np.zeros(1, np.int64))
        shared = docs.sparkSession.sparkContext.broadcast(SimpleNamespace(**vars(block)))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, hits, items = [], [], []
                for part in words(batch["text"]):
                    text_no, start, row = _join(part.codes, part.text_start, shared.value)
                    n_words.append(np.diff(part.text_start))
                    edges = np.zeros(len(part.codes) + 1, dtype=np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + shared.value.length[row], -1)
                    covered = np.cumsum(edges) > 0
                    found = dict.fromkeys(text_no.tolist())
                    for i in range(part.last - part.first):
                        if i not in found:
                            hits.append([])
                            items.append([])
                            continue
                        own = np.concatenate([[False], covered[part.text_start[i] : part.text_start[i + 1]], [False]])
                        turns = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2).tolist()
                        hits.append([{"start": a, "end": b} for a, b in turns])
                        items.append(sorted(set(shared.value.items[row[text_no == i]].tolist())))
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
                        pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=["doc_id", "n_words", "hits", "items"],
                )

        return docs.mapInArrow(mark, schema)

    found = scan(0)
    if blocks == 1:
        return found
    for number in range(1, blocks):
        found = found.unionByName(scan(number))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def _merged(ranges):
    """Union of sorted ranges."""
    return F.aggregate(
        ranges,
        F.expr(f"cast(array() as {RANGES})"),
        lambda done, r: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= r["start"]),
            F.concat(
                F.slice(done, F.lit(1), F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], r["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.array_append(done, r)),
    )


def n_hit(hits):
    """Number of words inside the ranges."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
