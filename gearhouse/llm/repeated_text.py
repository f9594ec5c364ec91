"""Passages that occur more than once anywhere in a corpus, found with suffix arrays and cut out.

A byte is repeated if a string of ``length`` bytes around it starts at another
place too.  Every such string belongs to its anchor, the short string inside it
with the lowest hash; equal strings have equal anchors, so only strings with
a common anchor need to be compared, and most anchors occur once.  The
surroundings of each shared anchor are cut into cells of eight bytes, counted
from the anchor, and one suffix array over the cells brings equal strings
together.

Equal surroundings count as one, so the copies of a popular passage cost one
comparison.  An anchor with very many different surroundings is not handled in
one task: its strings are matched by their digests in a grouped count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.id_filter import id_filter, passing, slot
from gearhouse.llm.runs import runs
from gearhouse.llm.suffix_array import suffix_array
from gearhouse.llm.words import U64, Prefixes, buffers, chunks, mix
from gearhouse.sources.store import materialize

LENGTH = 200
ANCHOR = 20
CELL = 8
# Different surroundings of one anchor that a task compares at most, and cells per suffix array.
MOST_ALIKE = 20_000
CELLS = 50_000

ANCHORS = "key bigint, code bigint, start int, n int, phase int"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_anchors(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, key, code, start, n, phase) of each run of strings with one anchor.

    ``n`` strings start from byte ``start`` on; ``code`` tells their whole
    surroundings apart, ``phase`` the anchor's place among cells.
    """
    data, offsets = buffers(texts)
    for first, last in chunks(offsets):
        raw = data[offsets[first] : offsets[last]]
        if len(raw) < length:
            continue
        bounds = offsets[first : last + 1] - offsets[first]
        sums = Prefixes(raw)
        at = np.arange(len(raw) - ANCHOR + 1)
        keys = sums.codes(at, at + ANCHOR)
        # The place in the low bits makes the first of equal anchors the lowest.
        low = _lowest(keys >> U64(31) << U64(31) | at.astype(np.uint64), length - ANCHOR + 1)
        anchor = (low & U64((1 << 31) - 1)).astype(np.int64)
        fits = np.zeros(len(anchor) + 1, dtype=np.int64)
        some = np.flatnonzero(np.diff(bounds) >= length)
        fits[bounds[some]] += 1
        fits[bounds[some + 1] - length + 1] -= 1
        inside = np.cumsum(fits)[:-1] > 0
        new = np.append(True, anchor[1:] != anchor[:-1])
        new[bounds[some]] = True
        start = np.flatnonzero(new & inside)
        stops = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + 1
        n = stops - start
        text = np.searchsorted(bounds, start, side="right") - 1
        yield (
            first + text,
            keys[anchor[start]].view(np.int64),
            sums.codes(start, start + n + length - 1).view(np.int64),
            start - bounds[text],
            n,
            (anchor[start] - start) % CELL,
        )


def repeated_starts(contents: list[bytes], counts: np.ndarray, phases: np.ndarray, length: int) -> list[np.ndarray]:
    """For each surroundings, which of its first ``count`` strings of ``length`` bytes occur again in any of them."""
    pads = (-phases) % CELL
    sizes = np.array([len(c) for c in contents]) + pads
    cells = -(-sizes // CELL) + 1  # one empty cell ends each
    base = np.concatenate([[0], np.cumsum(cells)])
    raw = b"".join(b"\0" * p + c + b"\0" * (m * CELL - s) for p, c, m, s in zip(pads, contents, cells, sizes, strict=True))
    cell = np.frombuffer(raw, dtype=">u8").astype(np.uint64)
    symbols = np.unique(cell, return_inverse=True)[1] + 1
    symbols[base[1:] - 1] = 0
    order = suffix_array(symbols)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))

    # Common bytes of neighbours in the order, as far as they matter: whole cells first, then the next cell.
    whole = (length - CELL + 1) // CELL
    sums = Prefixes(symbols.astype(">u4").view(np.uint8))
    heads = sums.codes(4 * np.arange(len(cell)), 4 * np.minimum(np.arange(len(cell)) + whole, len(cell)))
    following = np.concatenate([cell, np.zeros(whole + 1, np.uint64)])
    common = np.full(len(order), -1, dtype=np.int64)
    same = np.flatnonzero(heads[order[1:]] == heads[order[:-1]]) + 1
    common[same] = whole * CELL
    for more in range(2):
        a, b = following[np.minimum(order[same] + whole + more, len(following) - 1)], following[np.minimum(order[same - 1] + whole + more, len(following) - 1)]
        differs = a ^ b
        equal = np.full(len(same), CELL)
        for byte in range(CELL):
            equal = np.where((equal == CELL) & (differs >> U64(56 - 8 * byte) & U64(255) > 0), byte, equal)
        common[same] += equal
        same = same[equal == CELL]

    owner = np.repeat(np.arange(len(contents)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    byte = offset + pads[owner]
    first_cell = -(-byte // CELL)
    before = first_cell * CELL - byte
    at = base[owner] + first_cell
    found = np.zeros(len(owner), dtype=bool)
    for t in range(CELL):
        mine = np.flatnonzero(before == t)
        group = np.cumsum(common < length - t).astype(np.uint64)[rank[at[mine]]]
        left = cell[np.maximum(at[mine] - 1, 0)] & U64((1 << 8 * t) - 1)
        _, which, times = np.unique(mix(mix(left + U64(1)) * U64(3) + group), return_inverse=True, return_counts=True)
        found[mine] = times[which] > 1
    return np.split(found, np.cumsum(counts)[:-1])


def _stretches(found: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))).reshape(-1, 2)
    return [{"from": a, "to": b} for a, b in edges.tolist()]


STRETCHES = "array<struct<from:int,to:int>>"
_STRETCHES = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def _compare(length: int, cells: int):
    """Repeated strings of sorted surroundings; whole anchors are gathered until a suffix array is full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def flush() -> pa.RecordBatch:
            table = pa.concat_tables(held)
            found = repeated_starts(table["content"].to_pylist(), np.array(table["n"]).astype(np.int64), np.array(table["phase"]).astype(np.int64), length)
            keys, codes = (table[c].combine_chunks() for c in ("key", "code"))
            return pa.record_batch([keys, codes, pa.array(map(_stretches, found), _STRETCHES)], names=["key", "code", "again"])

        size = 0
        for group in runs(batches, ["key"]):
            held.append(group)
            size += len(group) * (length + 100) // CELL
            if size >= cells:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run


def cut_repeats(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, most_alike: int = MOST_ALIKE
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept, removed``.

    Texts are taken as UTF-8 bytes, NULL as none.  Every byte inside a string
    of ``length`` bytes that also starts elsewhere, in the same text or
    another, goes; ``removed`` holds the maximal ranges and ``kept`` the bytes
    left of a text that lost some, NULL for all others.  Texts shorter than
    ``length`` stay whole.  Rows that repeat an id and a text are copies of
    each other.  ``length`` is at least 40.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
    ).withColumn("row", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, *columns in find_anchors(batch["text"], length):
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                values = [pa.array(c).cast(kind) for c, kind in zip(columns, types, strict=True)]
                index = pa.array(where)
                yield pa.record_batch([batch["row"].take(index), *values], names=["row", "key", "code", "start", "n", "phase"])

    # Computed twice, which is cheaper than to store or shuffle the anchors that occur once.
    all_anchors = rows.where(F.length("text") >= length).select("row", "text").mapInArrow(anchors, f"row bigint, {ANCHORS}")
    shared = all_anchors.groupBy("key").count().where("count > 1").select("key")
    places = materialize(all_anchors.join(shared, "key"))

    # One occurrence stands for all equal surroundings.
    alike = places.groupBy("key", "code").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "n", "phase")).alias("one")
    )
    alike = materialize(alike.select("key", "code", "times", "one.*"))
    different = alike.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    pieces = alike.join(different, "key")

    def texts_of(wanted: DataFrame) -> DataFrame:
        """The texts of the rows in ``wanted``, and by chance few others."""
        ids = docs.sparkSession.sparkContext.broadcast(id_filter(wanted, "row"))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield passing(batch, ids.value).select(["row", "text"])

        return rows.select("row", "text", slot("row").alias("slot")).mapInArrow(choose, "row bigint, text binary")

    wanted = pieces.groupBy("row").agg(F.collect_list(F.struct("key", "code", "kinds", "start", "n", "phase")).alias("parts"))
    content = materialize(
        texts_of(alike)
        .join(wanted, "row")
        .dropDuplicates(["row"])
        .select("text", F.explode("parts").alias("p"))
        .select("p.*", F.substr("text", F.col("p.start") + 1, F.col("p.n") + length - 1).alias("content"))
    )

    by_array = (
        content.where(F.col("kinds") <= most_alike)
        .select("key", "code", "n", "phase", "content")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_compare(length, CELLS), f"key bigint, code bigint, again {STRETCHES}")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, code, n, body in zip(*(batch[c].to_pylist() for c in ("key", "code", "n", "content")), strict=True):
                marks = [hashlib.md5(body[i : i + length], usedforsecurity=False).digest() for i in range(n)]
                yield pa.record_batch([pa.array([key] * n), pa.array([code] * n), pa.array(range(n), pa.int32()), pa.array(marks)], names=["key", "code", "at", "mark"])

    marks = content.where(F.col("kinds") > most_alike).mapInArrow(digests, "key bigint, code bigint, at int, mark binary")
    twice = marks.groupBy("mark").count().where("count > 1").select("mark")
    by_digest = marks.join(twice, "mark").select(
        "key", "code", F.array(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("again")
    )
    copied = alike.where("times > 1").select("key", "code", F.array(F.struct(F.lit(0).alias("from"), F.col("n").alias("to"))).alias("again"))
    again = by_array.union(by_digest).union(copied).where(F.size("again") > 0)
    spans = materialize(
        places.join(again, ["key", "code"])
        .select("row", F.explode("again").alias("a"), "start")
        .select("row", (F.col("start") + F.col("a.from")).alias("from"), (F.col("start") + F.col("a.to") + length - 1).alias("to"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for body, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                gone: list[dict[str, int]] = []
                for span in found:
                    if gone and span["from"] <= gone[-1]["to"]:
                        gone[-1]["to"] = max(gone[-1]["to"], span["to"])
                    else:
                        gone.append(span)
                edges = [0, *(x for span in gone for x in (span["from"], span["to"])), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(gone)
            yield pa.record_batch([batch["row"], pa.array(kept, pa.binary()), pa.array(removed, _STRETCHES)], names=["cut_row", "kept", "removed"])

    shortened = texts_of(spans).join(spans, "row").dropDuplicates(["row"]).mapInArrow(
        cut, f"cut_row bigint, kept binary, removed {STRETCHES}"
    ).withColumn("cut_sha256", F.sha2("kept", 256))  # before the join, which then moves the bytes only if they are asked for
    whole = rows.select("doc_id", "row", F.length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return whole.join(shortened, F.col("row") == F.col("cut_row"), "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(gone, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_sha256", "whole").alias("kept_sha256"),
        "kept",
        "removed",
    )
