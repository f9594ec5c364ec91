"""Centroid clustering and spelling variants against plain restatements."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from gearhouse.llm import spelling
from gearhouse.llm.clusters import Bisectors, clusters

VECTORS = "vec_id bigint, embedding array<double>, cluster int"


def plain_clusters(rows: list[tuple], k: int, rounds: int, dims: int) -> dict[int, tuple]:
    points = {
        i: [math.floor(64 * x) for x in v]
        for i, v, _ in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    }
    start = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in start]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[p for p in points.values() if nearest(p)[1] == n] for n in range(len(centroids))]
        centroids = [
            [sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)
        ]
    found = {i: nearest(p) for i, p in points.items()}
    total = sum(d for d, _ in found.values())
    return {
        i: (n, d, sum(e for e, m in found.values() if m == n), total, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in found.items()
    }


def test_clusters_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    points = [p.tolist() for p in rng.normal(size=(150, 4)).round(1)]
    odd = [None, [], [1.0] * 3, [None, 0.0, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [0.0] * 4, [0.0] * 4]
    rows = [(i, v, 7) for i, v in enumerate(points + odd)]
    got = clusters(spark.createDataFrame(rows, VECTORS).repartition(5), k=6, dims=4)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain_clusters(rows, 6, 3, 4)


def test_clusters_of_few_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 0), (3, [-0.5, 0.0], 0)]
    df = spark.createDataFrame(rows, VECTORS)
    got = {r.vec_id: r.distance for r in clusters(df, dims=2).collect()}
    assert got == {1: 0, 2: 0, 3: 0}
    assert clusters(df, dims=64).count() == 0
    # A repeated row and one without an id count like all others.
    more = df.union(spark.createDataFrame([(1, [0.5, 0.5], 0), (None, [9.0, 9.0], 0)], VECTORS))
    assert clusters(more, k=2, dims=2).count() == 5


def test_a_tie_goes_to_the_smaller_number():
    planes = Bisectors(np.array([[4, 0], [0, 0], [4, 0], [2, 2]]))
    assert planes.nearest(np.array([[2, 0], [4, 0], [2, 1], [-1, 0]])).tolist() == [0, 0, 3, 1]


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    ) - {word}


def plain_variants(n: dict[str, int], shortest: int) -> dict[str, tuple]:
    words = {w: m for w, m in n.items() if len(w) >= shortest and m >= 2}
    letters = "".join(sorted(set("".join(words))))
    near = {w: sorted((x for x in edits(w, letters) if x in words), key=lambda x: (-words[x], x)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 10 * words[w] else None for w in words}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


@pytest.mark.parametrize("rows_at_a_time", [8, 1 << 17])
def test_variants_match_all_single_edits(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(spelling, "LIST", rows_at_a_time)
    rng = np.random.default_rng(7)
    words = {"".join(rng.choice(list("abé"), size)) for size in (3, 4, 5, 6, 7, 8) for _ in range(60)}
    words |= {"a" * size for size in range(3, 12)} | {"x" * 300, "x" * 301, "x" * 299 + "y"}
    n = {w: int(rng.choice([1, 2, 3, 30, 40, 500, 6000])) for w in sorted(words)}
    df = spark.createDataFrame(list(n.items()), "word string, n bigint")
    got = {r.word: tuple(r)[1:] for r in spelling.variants(df, shortest=4).collect()}
    assert got == plain_variants(n, 4)
    assert spelling.variants(df.limit(0)).count() == 0


def test_word_counts_with_slips(spark):
    texts = ["The the THE École ÉCOLE naïve x1y", None, "", "12 ;; 34", "word " * 3000 + "Zebra"]
    texts += [f"several words here number {i} letter" for i in range(200)]
    docs = [(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, "nobody", 1)]
    want: Counter[str] = Counter()
    for doc_id, text, _ in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for run in "".join(c if c.isalpha() else " " for c in lower).split():
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            want[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    df = spark.createDataFrame(docs, "doc_id bigint, text string, n bigint").repartition(3)
    got = {r.word: r.n for r in spelling.word_counts(df).collect()}
    assert got == dict(want)
    assert {r.word: r.n for r in spelling.word_counts(df.where("doc_id = 0"), slip=0).collect()}["the"] == 3
