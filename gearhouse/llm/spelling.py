"""Spelling variants: words one edit apart, found along a sorted vocabulary.

In sorted order words with a common beginning are neighbours, so the part of
the edit matrix that belongs to this beginning is worked out once for all of
them; only a band of three cells a row matters to a single edit.  Where the
lengths of common prefixes (LCPs) say that the list branches, the band is
carried on into each branch, and once all three cells exceed one edit the
whole range of words behind that prefix is skipped.

Two words that differ by one edit agree before and behind it.  Words are
therefore dealt to tasks by what is left of them without one of three parts,
and each list holds only words that agree outside that part.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.vocabulary import Slice, slices
from gearhouse.sources.store import materialize

PARTS = 3
# Words of one sorted list that are compared at a time, and places of the list handled by one numpy call.
LIST = 1 << 17


# --- words and how often they occur -----------------------------------------------


def latin(text: np.ndarray) -> np.ndarray:
    """Which bytes belong to A to Z, in either case, or to U+00C0 to U+00FF, all of which begin with the byte C3."""
    inside = ((text | 32) >= 97) & ((text | 32) <= 122) | (text == 0xC3)
    inside[1:] |= text[:-1] == 0xC3
    return inside


def _crc_step() -> np.ndarray:
    """What one more zero byte does to each low byte of a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _checksums(part: Slice, prefixes: list[bytes]) -> np.ndarray:
    """CRC-32 of each word of a slice behind its row's prefix.

    The checksum of two strings on end is that of the first, moved on by the
    length of the second, combined with that of the second: no string is
    built for any place.
    """
    words = part.words.cast(pa.binary()).to_pylist()
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    own = np.array([zlib.crc32(w) for w in words], dtype=np.uint32)
    moved = np.array([zlib.crc32(p) for p in prefixes], dtype=np.uint32)
    step, out, row = _crc_step(), own[part.ids], part.row
    length = lengths[part.ids]
    order = np.argsort(length, kind="stable")
    bounds = np.flatnonzero(np.diff(length[order], prepend=-1))
    at = 0
    for low, high in zip(bounds, [*bounds[1:], len(order)], strict=True):
        places = order[low:high]
        while at < length[places[0]]:
            moved = step[moved & np.uint32(255)] ^ (moved >> np.uint32(8))
            at += 1
        out[places] ^= moved[row[places]]
    return out


def word_counts(docs: DataFrame, *, slip: int = 31) -> DataFrame:
    """``word, n`` for all runs of Latin letters in ``docs``, A to Z as small letters.

    Where ``slip`` divides the CRC-32 of ``<doc_id>:<run>``, the run loses the
    letter at that checksum's remainder by its length, as typing slips do; 0
    leaves all runs as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, latin):
            sound = np.ones(len(part.ids), dtype=bool)
            slipped: Counter[str] = Counter()
            if slip:
                checksum = _checksums(part, [f"{i}:".encode() for i in part.rows["doc_id"].to_pylist()])
                sound = checksum % slip != 0
                words = part.words.to_pylist()
                length = np.array([len(w) for w in words], dtype=np.int64)
                lost = np.stack([part.ids[~sound], checksum[~sound] % length[part.ids[~sound]]])
                for i, at, n in zip(*(x.tolist() for x in _counted(lost)), strict=True):
                    slipped[words[i][:at] + words[i][at + 1 :]] += n
            n = np.bincount(part.ids[sound], minlength=len(part.words))
            yield pa.record_batch([part.words, pa.array(n)], names=["word", "n"])
            columns = [pa.array(list(slipped), pa.string()), pa.array(list(slipped.values()), pa.int64())]
            yield pa.record_batch(columns, names=["word", "n"])

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return found.where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct columns of two rows of whole numbers and how often each occurs."""
    codes, n = np.unique(pairs[0].astype(np.int64) << 32 | pairs[1], return_counts=True)
    return codes >> 32, codes & 0xFFFFFFFF, n


# --- words one edit apart -----------------------------------------------------------


def near_pairs(letters: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of words one edit apart, the shorter word first and words of equal length both ways.

    ``letters`` holds distinct words of two lengths, filled up with zeros, in
    sorted order within each ``group``; only words of a group are compared.
    """
    n, width = letters.shape
    short = width - 1
    # First column in which a word differs from the one before it; -1 where a group begins.
    differs = letters[1:] != letters[:-1]
    lcp = np.where(group[1:] == group[:-1], differs.argmax(axis=1), -1)
    lcp = np.concatenate([[-1], lcp])
    first = np.flatnonzero(lcp == -1)
    last = np.append(first[1:], n)
    where = np.repeat(np.arange(len(first)), last - first)
    query = np.flatnonzero((length == short) & ((last - first)[where] > 1))
    # Each state is a word, a range of the list with a common prefix, and the band of the edit matrix behind it.
    low, high = first[where[query]], last[where[query]]
    band = np.tile(np.array([[3], [0], [1]], dtype=np.int8), len(query))
    padded = np.pad(letters, ((0, 0), (1, 2)))
    found = [(query[:0], query[:0])]
    for depth in range(width if len(query) else 0):
        branches = np.flatnonzero(lcp <= depth)
        begin, end = np.searchsorted(branches, low), np.searchsorted(branches, high)
        times = end - begin
        state = np.repeat(np.arange(len(query)), times)
        branch = begin[state] + np.arange(len(state)) - np.repeat(np.cumsum(times) - times, times)
        query, low, band = query[state], branches[branch], band[:, state]
        high = np.append(branches, n)[branch + 1]
        letter = letters[low, depth]
        diagonal = band + (padded[query[None, :], depth + np.arange(3)[:, None]] != letter)
        behind = np.minimum(diagonal[0], band[1] + 1)
        level = np.minimum(np.minimum(diagonal[1], band[2] + 1), behind + 1)
        ahead = np.minimum(diagonal[2], level + 1)
        band = np.stack([behind, level, ahead])
        # Words that end here leave the list; ranges beyond one edit are skipped.
        alive = (band.min(axis=0) <= 1) & (letter != 0)
        if depth == short - 1:
            done = alive & (length[low] == short) & (level == 1)
            found.append((query[done], low[done]))
        elif depth == short:
            done = alive & (behind == 1)
            found.append((query[done], low[done]))
        query, low, high, band = query[alive], low[alive], high[alive], band[:, alive]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of a sorted partition, many at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= LIST:
            table = pa.Table.from_batches(held)
            key = np.array(table["key"])
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(held)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _lists(batches):
        short, part, group = (np.array(table[c]) for c in ("short", "part", "key"))
        words, n = table["word"].combine_chunks(), np.array(table["n"])
        for size in np.unique(short).tolist():
            own = np.flatnonzero(short == size)
            if len(own) < 2:
                continue
            text = words.take(pa.array(own)).to_pylist()
            letters = np.array([w.encode("latin-1") for w in text], dtype=f"S{size + 1}")
            letters = letters.view(np.uint8).reshape(-1, size + 1)
            a, b = near_pairs(letters, np.array([len(w) for w in text]), group[own])
            # A pair that agrees outside several parts counts in that of its first difference alone.
            before = (letters[a] != letters[b]).argmax(axis=1)
            home = np.searchsorted([i * size // PARTS for i in range(PARTS)], before, side="right") - 1
            counts = part[own[a]] == home
            a, b = a[counts], b[counts]
            longer = letters[b, -1] != 0
            a, b = own[a], own[b]
            yield from _told(words, n, a, b)
            yield from _told(words, n, b[longer], a[longer])


def _told(words: pa.Array, n: np.ndarray, word: np.ndarray, near: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch([words.take(pa.array(word)), words.take(pa.array(near)), pa.array(n[near])], names=["word", "near", "near_n"])


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """``word, near, near_n`` for all words of ``vocabulary`` (``word, n``) that are one edit apart, both ways."""
    # A list holds words of two lengths, so that each word meets longer and shorter ones.
    shorter = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda c: c >= shortest))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    dealt = vocabulary.select("word", "n", shorter.alias("short")).select("*", parts.alias("part"))
    before = F.expr(f"left(word, part * short div {PARTS})")
    behind = F.expr(f"right(word, short - (part + 1) * short div {PARTS})")
    keyed = dealt.withColumn("key", F.xxhash64("short", "part", before, behind))
    lists = keyed.repartition("key").sortWithinPartitions("key", "word")
    return lists.mapInArrow(_match, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that forms lead to; each step doubles the length of the way covered."""
    ways = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while not ways.where("open").isEmpty():
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(
            ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open"))
        )
    return ways.select("word", "root")


def variants(counts: DataFrame, *, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of ``counts`` (``word, n``): ``word, form, root, n, n_near, form_n``.

    Words are strings of Latin letters; those under ``shortest`` letters or
    ``least`` occurrences are left out, and no word may come twice.  Two words are near if one
    inserted, deleted or replaced letter turns one into the other.  ``form`` is
    the most frequent near word (the first in order on a tie), if it occurs
    at least ``ratio`` times as often; ``root`` is the word at the end of the
    chain of forms, the word itself if it has none.
    """
    vocabulary = materialize(counts.where((F.length("word") >= shortest) & (F.col("n") >= least)).select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary, shortest).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
