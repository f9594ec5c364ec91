"""Toxicity of texts, scored after undoing the usual disguises of words.

Leetspeak, letters drawn apart and repeated letters are a noisy channel.  A
disguised word is a lattice of the characters it may stand for, and Viterbi's
algorithm finds the likeliest reading under a character model counted over the
whole corpus.  The restored text is then scored by its most telling word, as
learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.words import U64, Words, buffers, chunks, portions, words
from gearhouse.sources.store import materialize

# What a character may stand for in a disguised word.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
# Log-probabilities of the channel: a substitute, a repeated letter, a gap between letters.
SUBSTITUTE, REPEAT, GAP = -1.0, -1.5, -0.2

# Words that mix letters with their substitutes, repeat a letter three times, or are drawn apart.
DISGUISED = re.compile(
    r"(?<![^\W_])[^\W\d_](?:(?P<gap>[ .*_-])[^\W\d_])(?:(?P=gap)[^\W\d_]){2,}(?![^\W_])"
    r"|[0-9@$!|+]*[^\W\d_]+[0-9@$!|+]+(?:[^\W\d_]+[0-9@$!|+]*)*(?<![!$+|@])|[0-9@$!|+]+[^\W\d_]+(?![^\W_])"
    r"|[^\W_]*?([^\W\d_])\2\2[^\W_]*"
)

SYMBOLS = 28  # a word's border, a to z, any other letter
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27
_CLASS = np.zeros(256, dtype=np.uint8)  # 1 letters, 2 substitutes
_CLASS[97:123] = _CLASS[65:91] = _CLASS[128:] = 1
_CLASS[[ord(c) for c in STANDS_FOR]] = 2

# Labelled texts used at most, and places for the counts of their words.
SAMPLE = 20_000
PLACE_BITS = 20
STEMS = (4, 5, 6)


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each character after the two before it, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            data, offsets = buffers(batch["text"])
            for first, last in chunks(offsets):
                s = _SYMBOL[data[offsets[first] : offsets[last]]]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counts = np.full(SYMBOLS**3, 0.1)
    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "triple bigint, n bigint")
    for row in counted.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def decode(word: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised word; letters without another reading stay."""
    states = {(0, 0): (0.0, "")}
    before = ""
    gaps = len(word) > 2 and not word[1].isalnum() and word[1] not in STANDS_FOR
    for c in word.lower():
        steps: dict[tuple[int, int], tuple[float, str]] = {}
        readings = [(c, 0.0)] if c.isalpha() else [(x, SUBSTITUTE) for x in STANDS_FOR.get(c, "")]
        silent = REPEAT if c == before else GAP if gaps and not c.isalnum() else None
        if not readings and silent is None:
            readings = [(c, 0.0)]
        for (a, b), (score, text) in states.items():
            if silent is not None and (score + silent, text) > steps.get((a, b), (-math.inf, "")):
                steps[a, b] = (score + silent, text)
            for x, cost in readings:
                s = ord(x) - 96 if "a" <= x <= "z" else 27 if x.isalpha() else 0
                new = (score + cost + float(model[a, b, s]), text + x)
                if new > steps.get((b, s), (-math.inf, "")):
                    steps[b, s] = new
        states, before = steps, c
    return max((score + float(model[a, b, 0]), text) for (a, b), (score, text) in states.items())[1]


def _suspects(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges, up to white space, that may hold a disguised word: a quick look before the pattern's slow one."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last in chunks(offsets):
        raw = data[offsets[first] : offsets[last]]
        letter, other, low = _CLASS[raw] == 1, _CLASS[raw] == 2, raw | 32
        digit = other & (raw < 58) & (raw > 47)
        same = low[1:] == low[:-1]
        apart = letter[:-2] & ~letter[1:-1] & letter[2:]
        rules = (
            (2, other[:-1] & letter[1:] | letter[:-1] & digit[1:]),
            (3, letter[2:] & same[1:] & same[:-1]),
            (7, apart[:-4] & apart[2:-2] & apart[4:] & (raw[1:-5] == raw[3:-3])),
        )
        hits = [(np.flatnonzero(found), length) for length, found in rules]
        at = np.concatenate([h for h, _ in hits])
        until = np.concatenate([h + length for h, length in hits])
        bounds = offsets[first : last + 1] - offsets[first]
        text = np.searchsorted(bounds, at, side="right")
        whole = until <= bounds[text]
        at, until, text = at[whole], until[whole], text[whole]
        blank = np.concatenate([[-1], np.flatnonzero(raw <= 32), [len(raw)]])
        starts.append(np.maximum(blank[np.searchsorted(blank, at) - 1] + 1, bounds[text - 1]) + offsets[first])
        ends.append(np.minimum(blank[np.searchsorted(blank, until)], bounds[text]) + offsets[first])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(order) else end
    new = np.append(True, start[1:] >= end[:-1])[: len(start)]
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)[: new.sum()]]


def restore(texts: pa.Array, model: np.ndarray, known: dict[bytes, bytes]) -> pa.Array:
    """The texts with disguised words in plain letters, NULL as ""; ``known`` keeps readings between calls."""
    data, offsets = buffers(texts)
    start, end = _suspects(data, offsets)
    raw, pieces, at = data.tobytes(), [], 0
    grown = np.zeros(len(start) + 1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(start.tolist(), end.tolist(), strict=True)):
        old = raw[a:b]
        new = known.get(old)
        if new is None:
            if len(known) > 200_000:
                known.clear()
            new = DISGUISED.sub(lambda m: decode(m[0], model), old.decode()).encode()
            known[old] = new
        pieces += (raw[at:a], new)
        grown[i + 1] = len(new) - len(old)
        at = b
    pieces.append(raw[at:])
    moved = offsets + np.cumsum(grown)[np.searchsorted(end, offsets, side="right")]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(moved), pa.py_buffer(b"".join(pieces)))


def _features(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of every word and of its stems."""
    text = np.searchsorted(part.text_start, np.arange(len(part.codes)), side="right") - 1
    places, owners = [part.codes >> U64(64 - PLACE_BITS)], [text]
    for length in STEMS:
        longer = part.end - part.start > length
        stem = part.prefixes.codes(part.start[longer], part.start[longer] + length) * U64(2 * length + 1)
        places.append(stem >> U64(64 - PLACE_BITS))
        owners.append(text[longer])
    return np.concatenate(owners), np.concatenate(places).astype(np.int64)


def _plain_words(texts: pa.Array, channel: SimpleNamespace, known: dict[bytes, bytes]) -> Iterator[Words]:
    return words(pc.utf8_lower(restore(texts, channel.model, known)))


def _places(texts: pa.Array, channel: dict, known: dict[bytes, bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Number and distinct places of each text with words."""
    for part in _plain_words(texts, SimpleNamespace(**channel), known):
        owner, place = _features(part)
        pairs = np.unique(owner << PLACE_BITS | place)
        cuts = np.flatnonzero(np.diff(pairs >> PLACE_BITS)) + 1
        for own in np.split(pairs, cuts) if len(pairs) else []:
            yield part.first + int(own[0] >> PLACE_BITS), own & ((1 << PLACE_BITS) - 1)


def learn(labelled: DataFrame, model: np.ndarray, *, text: str = "text", label: str = "toxic", prior: float = 2.0) -> np.ndarray:
    """Chance of toxicity given each word or stem, from a bounded sample of texts labelled 0 or 1.

    Telling words are picked one by one: each time the word that marks most of
    the toxic texts not yet explained, and few clean ones.  Words that merely
    stand beside a telling one, as in near copies of a toxic text, then have
    nothing left to explain and stay below one half.  Equal texts count once.
    """
    channel = labelled.sparkSession.sparkContext.broadcast({"model": model})
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).alias("label"))
    rows = materialize(rows.dropDuplicates(["text", "label"]))

    def toxic_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in portions(batches):
            places = [p for _, p in _places(batch["text"], channel.value, known)]
            yield pa.record_batch([pa.array(places, pa.list_(pa.int32()))], names=["places"])

    found = rows.where("label = 1").select("text").mapInArrow(toxic_places, "places array<int>").toArrow()["places"]
    lists = [np.array(places.values) for places in found]
    place = np.concatenate([np.zeros(0, np.int32), *lists])
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    toxic = np.bincount(place, minlength=1 << PLACE_BITS)
    several = labelled.sparkSession.sparkContext.broadcast(toxic > 1)

    def clean_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        total = np.zeros(1 << PLACE_BITS, dtype=np.int64)
        for batch in portions(batches):
            for _, places in _places(batch["text"], channel.value, known):
                total[places] += 1
        seen = np.flatnonzero(total * several.value)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    counted = rows.where("label = 0").select("text").mapInArrow(clean_counts, "place bigint, n bigint")
    table = counted.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    clean = np.zeros(1 << PLACE_BITS, dtype=np.int64)
    clean[np.array(table["place"], dtype=np.int64)] = np.array(table["n"])

    share = (len(lists) + 0.5) / (rows.count() + 1)
    chances = (toxic + prior * share) / (toxic + clean + prior)
    result = 0.45 * chances
    left = toxic.copy()
    order = np.argsort(place, kind="stable")
    first = np.searchsorted(place[order], np.arange((1 << PLACE_BITS) + 1))
    begins = np.searchsorted(owner, np.arange(len(lists) + 1))
    open_ = np.ones(len(lists), dtype=bool)
    while True:
        best = int(np.argmax(np.where(chances > 0.5, left * chances**8, 0)))
        if left[best] < 2 or chances[best] <= 0.5:
            return result.astype(np.float32)
        result[best] = chances[best]
        for text_no in owner[order[first[best] : first[best + 1]]]:
            if open_[text_no]:
                open_[text_no] = False
                np.subtract.at(left, place[begins[text_no] : begins[text_no + 1]], 1)


def score(docs: DataFrame, model: np.ndarray, chances: np.ndarray, *, text: str = "text", into: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that a text is toxic: that of its most telling word.

    Texts that are NULL or hold no word get 0.  A column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model, "chances": chances})
    kept = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, known = SimpleNamespace(**shared.value), {}
        for batch in portions(batches, text):
            scores = np.zeros(len(batch))
            for part in _plain_words(batch[text], learned, known):
                owner, place = _features(part)
                np.maximum.at(scores, part.first + owner, learned.chances[place].astype(np.float64))
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(scores)], names=[*kept, into])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept).mapInArrow(run, f"{fields}, `{into}` double")


def labelled_sample(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", label: str = "toxic", most: int = SAMPLE) -> DataFrame:
    """Up to ``most`` labelled documents, those first by a hash of their id."""
    chosen = labels.where(F.col(label).isNotNull()).orderBy(F.xxhash64(doc_id), doc_id).limit(most)
    # At most ``most`` rows of two numbers.
    return docs.select(doc_id, "text").join(F.broadcast(chosen.select(doc_id, label)), doc_id)
