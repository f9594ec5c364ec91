"""Documents that share most of their word n-grams, joined through an LSH forest.

Every document gets a MinHash signature, cut into trees.  Sorting the
documents by a tree's values puts them into the leaves of a prefix trie, and
documents below one node share that prefix.  The join starts at the longest
prefixes and shortens them until the links found so far say that the target
recall is reached, then stops.  Documents that meet in a node are compared
exactly on their whole n-gram sets.

Equal n-gram sets are joined first and count as one.  A node with many
documents is cut into groups, and each pair of groups is a unit of work of its
own, so a large family of near copies spreads over many tasks.  A pair that
meets in several trees is compared in the first of them only, and leaves its
unit as counts and a few links that keep its members connected, never as rows
of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.components import components
from gearhouse.llm.id_filter import id_filter, passing, slot
from gearhouse.llm.runs import runs
from gearhouse.llm.words import U64, mix, portions, words
from gearhouse.sources.store import materialize


@dataclass(frozen=True)
class Forest:
    """Settings of the join: n-gram length, least Jaccard similarity, trees and their depth, target recall."""

    n: int = 5
    threshold: float = 0.8
    trees: int = 20
    depth: int = 5
    recall: float = 0.999
    group: int = 512

    def found(self, similarity: float, depth: int) -> float:
        """Chance that two documents share a prefix of ``depth`` values in some tree."""
        return 1 - (1 - similarity**depth) ** self.trees


def ngram_codes(codes: np.ndarray, text_start: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's word n-grams and where each text's begin; a shorter text is one n-gram of all its words."""
    length = np.diff(text_start)
    count = np.where(length > 0, np.maximum(length - n + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(text_start[:-1] - first[:-1], count)
    end = np.repeat(text_start[1:], count)
    grams = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        inside = at + k < end
        word = codes[np.where(inside, at + k, 0)] if len(codes) else grams
        grams = grams * U64(0x9E3779B97F4A7C1B) + np.where(inside, word, U64(k + 1))
    return mix(grams), first


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram codes of each text."""
    for part in words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))):
        grams, first = ngram_codes(part.codes, part.text_start, n)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(grams[a:b])


def signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """``(doc, same, tree_values)`` of every document with a word; ``same`` is equal for equal n-gram sets."""
    size = forest.trees * forest.depth

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(5)
        factors = random.integers(0, 2**63, size, dtype=np.uint64) * U64(2) + U64(1)
        masks = random.integers(0, 2**63, size, dtype=np.uint64)
        for batch in portions(batches):
            docs_, same, values = [], [], []
            texts = pc.utf8_lower(pc.fill_null(batch["text"].cast(pa.large_string()), ""))
            for part in words(texts):
                grams, first = ngram_codes(part.codes, part.text_start, forest.n)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                lowest = np.empty((len(full), size), dtype=np.uint32)
                for i in range(size):
                    lowest[:, i] = np.minimum.reduceat((grams ^ masks[i]) * factors[i], first[full]) >> U64(32)
                values.append(lowest)
                docs_.append(part.first + full)
                for i in full:
                    own = np.unique(grams[first[i] : first[i + 1]])
                    same.append(f"{np.bitwise_xor.reduce(mix(own)):x}.{own.sum():x}.{len(own):x}")
            if docs_:
                flat = np.concatenate(values).view(np.int32)
                yield pa.record_batch(
                    [
                        batch["doc"].take(pa.array(np.concatenate(docs_))),
                        pa.array(same, pa.string()),
                        pa.ListArray.from_arrays(np.arange(0, flat.size + 1, size, dtype=np.int32), flat.ravel()),
                    ],
                    names=["doc", "same", "tree_values"],
                )

    return docs.mapInArrow(sign, "doc bigint, same string, tree_values array<int>")


def _node_keys(values: np.ndarray, forest: Forest, depth: int) -> np.ndarray:
    """A code per document and tree of the prefix of ``depth`` values."""
    keys = np.zeros(values.shape[:2], dtype=np.uint64)
    for k in range(depth):
        keys = mix(keys * U64(0x9E3779B97F4A7C1B) + values[:, :, k].astype(np.uint64) + U64(1))
    return keys


def _units(signed: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """``(tree, node, part, side, doc)``: the documents to compare in each unit of work.

    Left out are nodes with one document, and nodes whose documents already
    share a node of one earlier tree, as all their pairs are compared there.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch["tree_values"].flatten()).view(np.uint32).reshape(-1, forest.trees, forest.depth)
            keys = _node_keys(values, forest, depth).view(np.int64)
            flat = pa.array(keys.ravel())
            offsets = np.arange(0, flat.__len__() + 1, forest.trees, dtype=np.int32)
            yield pa.record_batch([batch["doc"], pa.ListArray.from_arrays(offsets, flat)], names=["doc", "keys"])

    keyed = signed.select("doc", "tree_values").mapInArrow(place, "doc bigint, keys array<bigint>")
    rows = materialize(keyed)
    nodes = rows.select("doc", F.posexplode("keys").alias("tree", "node"))
    many = nodes.groupBy("tree", "node").count().where("count > 1")
    met = materialize(nodes.join(many, ["tree", "node"]).join(rows, "doc"))
    # Ranges of the earlier trees' keys: an empty range means one common node.
    earlier = [F.min(F.when(F.col("tree") > t, F.col("keys")[t])) for t in range(forest.trees - 1)]
    latest = [F.max(F.when(F.col("tree") > t, F.col("keys")[t])) for t in range(forest.trees - 1)]
    new = ~F.exists(F.arrays_zip(F.array(*earlier).alias("low"), F.array(*latest).alias("high")), lambda x: x["low"] == x["high"])
    fresh = met.groupBy("tree", "node").agg(new.alias("new"), F.max("count").alias("size")).where("new is null or new")
    groups = fresh.withColumn("groups", F.ceil(F.col("size") / forest.group).cast("int")).drop("size", "new")
    mine = F.pmod(F.xxhash64("doc"), F.col("groups")).cast("int")
    placed = met.drop("keys", "count").join(groups, ["tree", "node"]).withColumn("mine", mine)
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    pairs = placed.withColumn("other", other)
    return pairs.select(
        "tree",
        "node",
        (F.least("mine", "other") * F.col("groups") + F.greatest("mine", "other")).alias("part"),
        F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side"),
        "doc",
    )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, over a slice of the n-grams at a time."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    everywhere = often == len(sets)
    common = np.full((len(sets), len(sets)), float(everywhere.sum()), dtype=np.float32)
    useful = (often > 1) & ~everywhere
    number = np.cumsum(useful) - 1
    keep = useful[gram]
    owner, gram = owner[keep], number[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for low in range(0, int(useful.sum()), 4096):
        a, b = np.searchsorted(gram, [low, low + 4096])
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[a:b], gram[a:b] - low] = 1
        common += present @ present.T
    return common


def _compare(tree: int, side: np.ndarray, values: np.ndarray, sets: list[np.ndarray], forest: Forest, depth: int) -> np.ndarray:
    """Similarity of the pairs this unit answers for, 0 for all others."""
    keys = _node_keys(values, forest, depth)
    mine = np.ones((len(sets), len(sets)), dtype=bool)
    np.fill_diagonal(mine, False)
    if side.any():
        mine &= side[:, None] != side
    for t in range(tree):
        mine &= keys[:, t, None] != keys[:, t]
    if depth < forest.depth:  # pairs with a longer common prefix were compared before
        longer = _node_keys(values, forest, depth + 1)
        for t in range(forest.trees):
            mine &= longer[:, t, None] != longer[:, t]
    if not mine.any():
        return np.zeros(mine.shape)
    common = _common(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    return np.where(mine, common / np.maximum(sizes[:, None] + sizes - common, 1), 0)


def _verify(docs: DataFrame, signed: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """``(doc, links, expected, least)`` per unit and linked document.

    ``links`` counts linked documents with their copies, ``expected`` how many
    the target would need to have been there, ``least`` is the smallest
    document of the unit that a chain of links reaches.
    """
    units = materialize(_units(signed, forest, depth))
    needed = docs.sparkSession.sparkContext.broadcast(id_filter(units, "doc"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(passing(b, needed.value) for b in batches):
            grams = pa.array([s.tobytes() for s in _sets(batch["text"], forest.n)], pa.binary())
            yield pa.record_batch([batch["doc"], grams], names=["doc", "grams"])

    sets = docs.withColumn("slot", slot("doc")).mapInArrow(shingle, "doc bigint, grams binary").dropDuplicates(["doc"])
    known = sets.join(signed.select("doc", "copies", "tree_values"), "doc")
    keys = ["tree", "node", "part"]
    rows = units.join(known, "doc").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, keys):
            values = np.array(unit["tree_values"].combine_chunks().flatten()).view(np.uint32)
            alike = _compare(
                unit["tree"][0].as_py(),
                np.array(unit["side"]),
                values.reshape(-1, forest.trees, forest.depth),
                [np.frombuffer(g.as_buffer(), dtype=np.uint64) for g in unit["grams"]],
                forest,
                depth,
            )
            linked = alike >= forest.threshold - 1e-6
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            alike, linked = alike[np.ix_(some, some)], linked[np.ix_(some, some)]
            copies, doc = np.array(unit["copies"])[some], np.array(unit["doc"])[some]
            chance = np.where(linked, forest.found(np.maximum(alike, forest.threshold), depth), 1)
            least = doc.copy()
            while True:
                near = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
                if (near == least).all():
                    break
                least = near
            yield pa.record_batch(
                [pa.array(doc), pa.array(linked @ copies), pa.array((linked / chance) @ copies), pa.array(least)],
                names=["doc", "links", "expected", "least"],
            )

    return rows.mapInArrow(compare, "doc bigint, links bigint, expected double, least bigint")


def near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", forest: Forest = Forest()) -> DataFrame:
    """One row per document: ``doc_id, group_id, n_links, kept``.

    ``n_links`` counts the other documents with a Jaccard similarity of word
    n-grams of at least the threshold, exact copies included; ``group_id`` is
    the smallest id that a chain of links reaches, and ``kept`` marks it.
    Words are compared without case and punctuation.  Texts that are NULL or
    hold no word link with nothing.  ``doc_id`` must be an integer; of rows that
    repeat an id one counts, and rows without an id are left out.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).cast("string").alias("text"))
    docs = docs.where("doc is not null")
    signed = materialize(signatures(docs, forest))
    # One document stands for each distinct n-gram set.
    ids = materialize(signed.select("doc", "same").dropDuplicates(["doc"]))
    copies = ids.groupBy("same").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    copies = materialize(copies)
    unique = signed.join(copies, (signed["same"] == copies["same"]) & (signed["doc"] == copies["first"]))
    unique = materialize(unique.select("doc", "copies", "tree_values").dropDuplicates(["doc"]))

    found, links, expected = None, 0, 0.0
    for depth in range(forest.depth, 0, -1):
        more = materialize(_verify(docs, unique, forest, depth))
        found = more if found is None else found.union(more)
        row = more.agg(F.sum("links").alias("links"), F.sum("expected").alias("expected")).first()
        links, expected = links + (row["links"] or 0), expected + (row["expected"] or 0.0)
        sure = forest.found(forest.threshold, depth) >= forest.recall
        if sure or links and links >= forest.recall * expected:
            break

    groups = components(found.select(F.col("doc").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("doc").agg(F.sum("links").alias("links"))
    firsts = (
        copies.join(counts, copies["first"] == counts["doc"], "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            F.col("same").alias("set"),
            F.coalesce("component", "first").alias("group_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    members = ids.join(firsts, F.col("same") == F.col("set")).select("doc", "group_id", "n_links")
    rest = docs.select("doc").distinct().join(members, "doc", "left")
    group = F.coalesce("group_id", "doc")
    return rest.select(
        F.col("doc").alias("doc_id"),
        group.alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (group == F.col("doc")).alias("kept"),
    )
