"""Near-duplicate embeddings, token files and components against plain restatements."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gearhouse.llm.components import components
from gearhouse.llm.runs import runs
from gearhouse.llm.token_counts import document_lengths
from gearhouse.llm.vector_dedup import group_size, near_vectors


@pytest.mark.parametrize("group", [2, 20, 2048])
def test_near_vectors_match_all_pairs(spark, group):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(120, 8))
    points = np.concatenate([points, points[:40] + rng.normal(size=(40, 8)) * 0.2, points[:3]])
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), group=group).collect()}
    assert [got[i].n_links for i in range(len(points))] == links.tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert got[160].component_id == got[0].component_id


@pytest.mark.parametrize("group", [10, 2048])
def test_chains_of_near_vectors_stay_whole(spark, group):
    arc = np.radians([0, 15, 30, 45])
    points = np.random.default_rng(3).normal(size=(90, 3))
    for ids, vectors in (([1, 5, 6, 2], np.stack([np.cos(arc), np.sin(arc)], axis=1)), (list(range(90)), points)):
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        near = unit @ unit.T >= 0.95
        least = np.array(ids)
        for _ in ids:
            least = np.where(near, least, max(ids)).min(axis=1)
        rows = list(zip(ids, vectors.tolist(), strict=True))
        got = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), group=group).collect()
        assert {r.vec_id: (r.component_id, r.kept) for r in got} == {i: (c, i == c) for i, c in zip(ids, least.tolist(), strict=True)}


def test_vectors_visit_few_groups_and_pass_by_in_parts():
    assert all(total / group_size(total, 64) < 33 for total in (10_000, 600_000, 2_000_000))
    assert group_size(10**9, 64) * 64 * 8 <= 1 << 25
    batches = [pa.record_batch({"k": k, "i": i}) for k, i in (([1, 1, 2], [0, 1, 2]), ([2, 2, 2, 2], [3, 4, 5, 6]), ([2, 3], [7, 8]))]
    assert [t["i"].to_pylist() for t in runs(iter(batches), ["k"])] == [[0, 1], [2, 3, 4, 5, 6, 7], [8]]
    assert [t["i"].to_pylist() for t in runs(iter(batches), ["k"], 2)] == [[0, 1], [2, 3], [4, 5], [6, 7], [8]]


def test_near_vectors_of_every_length(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [1.0], None]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}
    assert [r.kept for r in near_vectors(df.where("vec_id > 4")).collect()] == [True, True]


def test_near_vectors_of_any_magnitude(spark):
    vectors = [[1e-170, 0.0], [1e-170, 0.0], [1e-320, 0.0], [1e200, 1e199], [0.0, 1e-200], [0.0, -0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()}
    assert got == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 4: (0, 4), 5: (0, 5)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("block_bytes", [2, 14, 1 << 20])
def test_token_files(spark, scratch, block_bytes):
    files = {"a": [1, 2, 7, 7, 3, 3, 3, 3, 7, 4], "b": [7], "c": [], "d": [5, 5]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/{name}.bin")
    rows = document_lengths(spark, f"file://{scratch}", 7, block_bytes=block_bytes).orderBy("file", "document").collect()
    assert [(r.file[-5], r.document, r.first_token, r.n_tokens) for r in rows] == [
        ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 4), ("a", 3, 9, 1), ("b", 0, 0, 0), ("d", 0, 0, 2)
    ]
