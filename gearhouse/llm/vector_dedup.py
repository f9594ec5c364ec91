"""All pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

On the unit sphere a cosine threshold is a distance.  The vectors are dealt to
the nearest of some centres; a vector also visits every other centre's cell
whose covering radius, or whose border, is near enough to hold a partner.
Neighbours in a cell share a cover tree: nested levels with halving radii.
Two nodes further apart than their covering radii and the threshold hold no
pair and are dropped together; only what survives all levels is compared
vector by vector.  A vector's nodes travel with it, so each tree is built once.

Cells are cut into groups of bounded size, so a dense region spreads over many
tasks.  Groups grow with the number of vectors as far as memory allows, so that
a vector visits a bounded number of them.  Links leave a task as counts and as
a spanning forest of the vectors they connect, not as rows of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.components import components
from gearhouse.llm.runs import runs
from gearhouse.sources.store import materialize

# Vectors of one tree, and the most centres sent to the tasks.
GROUP = 2048
MAX_CENTRES = 4096
# Groups that the vectors are cut into once there are enough of them, and the most bytes of one group's vectors.
GROUPS = 32
GROUP_BYTES = 1 << 25
# Rows handed to Spark at once.
BATCH = 8192
RADII = (1.0, 0.5, 0.25)
SLACK = 1e-9
FOUND = "id bigint, links bigint, joined bigint"


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number of a point within ``radius`` that stands for it; the chosen stand for themselves."""
    single = points.astype(np.float32)
    near = single @ single.T >= 1 - radius**2 / 2
    np.fill_diagonal(near, True)
    chosen = np.arange(len(points))
    open_ = near.sum(axis=1) > 1  # the others have no neighbour
    for i in np.flatnonzero(open_):
        if open_[i]:
            own = near[i] & open_
            chosen[own] = i
            open_ &= ~own
    return chosen


def cover_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(centres, covering radii, node of each point) of every level, widest first."""
    levels = []
    node = np.zeros(len(points), dtype=np.int64)
    for radius in RADII:
        order = np.argsort(node, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(node[order]) != 0))
        size = np.diff(np.append(first, len(order)))
        centre = np.arange(len(points))
        for low, n in zip(first[size > 1], size[size > 1], strict=True):
            members = order[low : low + n]
            centre[members] = members[_net(points[members], radius)]
        centres, node = np.unique(centre, return_inverse=True)
        reach = np.zeros(len(centres))
        away = np.flatnonzero(centre != np.arange(len(points)))
        np.maximum.at(reach, node[away], _distance(np.einsum("ij,ij->i", points[away], points[centre[away]])))
        levels.append((centres, reach, node))
    return levels


def node_codes(points: np.ndarray) -> np.ndarray:
    """For each point its own number, then that of its node's centre on every level of a new tree."""
    return np.stack([np.arange(len(points)), *(centres[node] for centres, _, node in cover_tree(points))], axis=1)


def tree_of(points: np.ndarray, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of :func:`cover_tree` for some points of one or more trees, from their :func:`node_codes`.

    A node whose centre is not among the points is centred on another of its points.
    """
    levels = []
    for level in range(1, codes.shape[1]):
        order = np.argsort(codes[:, level] != codes[:, 0], kind="stable")  # centres first
        _, first, inverse = np.unique(codes[order, level], return_index=True, return_inverse=True)
        centres, node = order[first], np.empty_like(order)
        node[order] = inverse
        reach = np.zeros(len(centres))
        away = np.flatnonzero(centres[node] != np.arange(len(points)))
        np.maximum.at(reach, node[away], _distance(np.einsum("ij,ij->i", points[away], points[centres[node[away]]])))
        levels.append((centres, reach, node))
    return levels


def _near_nodes(points_a: np.ndarray, tree_a: list, points_b: np.ndarray, tree_b: list, limit: float) -> np.ndarray:
    """Pairs of nodes of the last level that may hold a pair of vectors within ``limit``."""
    (a, reach_a, _), (b, reach_b, _) = tree_a[0], tree_b[0]
    # Single precision rules out most pairs at once: cosine + (reach_a + reach)**2 / 2 is 1 or more, as one product.
    reach = reach_b + limit
    left = np.column_stack([points_a[a], reach_a**2 / 2, reach_a, np.ones(len(a))]).astype(np.float32)
    right = np.column_stack([points_b[b], np.ones(len(b)), reach, reach**2 / 2]).astype(np.float32)
    rough = np.flatnonzero(left @ right.T >= 1 - 1e-4)
    pairs = np.stack(np.divmod(rough, len(b)), axis=1)
    pairs = pairs[_close(points_a, tree_a[0], pairs[:, 0], points_b, tree_b[0], pairs[:, 1], limit)]
    for level in range(1, len(tree_a)):
        # Children of the surviving pairs.
        children = []
        for tree, side in ((tree_a, 0), (tree_b, 1)):
            above = tree[level - 1][2][tree[level][0]]
            order = np.argsort(above, kind="stable")
            first = np.searchsorted(above[order], np.arange(len(tree[level - 1][0]) + 1))
            children.append((order, first, np.diff(first)[pairs[:, side]]))
        (order_a, first_a, n_a), (order_b, first_b, n_b) = children
        times = n_a * n_b
        pair = np.repeat(np.arange(len(pairs)), times)
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        child_a = order_a[first_a[pairs[pair, 0]] + at // n_b[pair]]
        child_b = order_b[first_b[pairs[pair, 1]] + at % n_b[pair]]
        kept = _close(points_a, tree_a[level], child_a, points_b, tree_b[level], child_b, limit)
        pairs = np.stack([child_a[kept], child_b[kept]], axis=1)
    return pairs


def _close(points_a: np.ndarray, level_a: tuple, x: np.ndarray, points_b: np.ndarray, level_b: tuple, y: np.ndarray, limit: float) -> np.ndarray:
    """Which pairs of nodes lie within their covering radii and ``limit``; some pairs at a time."""
    kept = np.zeros(len(x), dtype=bool)
    for low in range(0, len(x), 1 << 16):
        i, j = x[low : low + (1 << 16)], y[low : low + (1 << 16)]
        apart = _distance(np.einsum("ij,ij->i", points_a[level_a[0][i]], points_b[level_b[0][j]]))
        kept[low : low + (1 << 16)] = apart <= level_a[1][i] + level_b[1][j] + limit + SLACK
    return kept


def _members(node: np.ndarray, count: int) -> list[np.ndarray]:
    order = np.argsort(node, kind="stable")
    return np.split(order, np.searchsorted(node[order], np.arange(1, count)))


class _Links:
    """Counts of a group's vectors while pairs come in."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self.ids, self.copies = ids, copies
        self.count = np.zeros(len(ids), dtype=np.int64)


def _root(above: dict[int, int], i: int) -> int:
    while i in above:
        up = above[i]
        above[i] = above.get(up, up)
        i = up
    return i


def _join(above: dict[int, int], ids_a: np.ndarray, ids_b: np.ndarray, linked: np.ndarray) -> None:
    """Make one tree of all trees that links connect; ``above`` leads from an id to a smaller one of its tree."""
    apart = linked
    while apart.any():
        # One link of every vector that has any to another tree, so each pass at least halves these trees.
        rows, columns = np.flatnonzero(apart.any(axis=1)), np.flatnonzero(apart.any(axis=0))
        a = np.concatenate([rows, apart[:, columns].argmax(axis=0)])
        b = np.concatenate([apart[rows].argmax(axis=1), columns])
        for i, j in zip(ids_a[a].tolist(), ids_b[b].tolist(), strict=True):
            low, high = sorted((_root(above, i), _root(above, j)))
            if low != high:
                above[high] = low
        roots_a, roots_b = (np.array([_root(above, i) for i in ids.tolist()]) for ids in (ids_a, ids_b))
        apart = linked & (roots_a[:, None] != roots_b)


def _link(
    a: _Links, points_a: np.ndarray, tree_a: list, b: _Links, points_b: np.ndarray, tree_b: list, threshold: float
) -> dict[int, int]:
    """Count all pairs between two trees, or within one if both are the same; returns a forest that spans them."""
    above: dict[int, int] = {}
    members_a = _members(tree_a[-1][2], len(tree_a[-1][0]))
    members_b = _members(tree_b[-1][2], len(tree_b[-1][0]))
    for x, y in _near_nodes(points_a, tree_a, points_b, tree_b, float(_distance(np.float64(threshold)))):
        own, other = members_a[x], members_b[y]
        linked = points_a[own] @ points_b[other].T >= threshold
        if a is b:
            linked &= own[:, None] != other
        if not linked.any():
            continue
        a.count[own] += linked @ b.copies[other]
        if a is not b:
            b.count[other] += a.copies[own] @ linked
        _join(above, a.ids[own], b.ids[other], linked)
    return above


def group_size(total: int, dims: int, tree: int = GROUP) -> int:
    """Vectors of one group: a fixed part of all, but no fewer than a tree holds and no more than fit in a task."""
    return max(tree, min(total // GROUPS, GROUP_BYTES // (8 * dims)))


def _search(usable: DataFrame, dims: int, total: int, threshold: float, tree: int) -> DataFrame:
    """Links of ``total`` different vectors of length ``dims``: counts by id, and ids joined to smaller ones."""
    limit = float(_distance(np.float64(threshold)))
    group = group_size(total, dims, tree)
    wanted = min(MAX_CENTRES, -(-total // group))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(wanted).select("v").collect()
    centres = np.array([row["v"] for row in chosen], dtype=np.float64)
    centres /= np.abs(centres).max(axis=1)[:, None]  # squares of very small or large components would not fit
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    shared = usable.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(batch["v"].flatten()).reshape(-1, dims)
            scale = np.abs(points).max(axis=1)[:, None]
            points = points / scale
            points = points / np.linalg.norm(points, axis=1)[:, None]
            near = points @ shared.value.T
            cell = near.argmax(axis=1)
            yield pa.record_batch(
                [batch["id"], batch["copies"], pa.array([p.tobytes() for p in points], pa.binary()), pa.array(cell), pa.array(_distance(near.max(axis=1)))],
                names=["id", "copies", "point", "cell", "away"],
            )

    dealt = materialize(usable.select("id", "copies", "v").mapInArrow(assign, "id bigint, copies bigint, point binary, cell bigint, away double"))
    reach, groups = np.full(len(centres), -np.inf), np.zeros(len(centres), dtype=np.int64)
    for row in dealt.groupBy("cell").agg(F.max("away").alias("reach"), F.count("*").alias("n")).collect():
        reach[row["cell"]], groups[row["cell"]] = row["reach"], -(-row["n"] // group)
    first = np.concatenate([[0], np.cumsum(groups)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(runs(batches, ["home"], tree)):
            points = np.frombuffer(b"".join(part["point"].to_pylist()), dtype=np.float64).reshape(-1, dims)
            home, cell = part["home"][0].as_py(), part["cell"][0].as_py()
            # A group lies in one partition, so its number and that of the part tell the trees apart.
            codes = node_codes(points) + (((home << 20) + number) * tree)
            part = part.append_column("nodes", pa.array([c.tobytes() for c in codes], pa.binary())).combine_chunks()
            apart = _distance(points @ shared.value.T)
            # Distance to the plane halfway between the own centre and another one.
            between = _distance(shared.value[cell] @ shared.value.T)
            border = (apart**2 - apart[:, cell, None] ** 2) / np.maximum(2 * between, SLACK)
            visits = (apart <= reach + limit + SLACK) & (border <= limit + SLACK)
            visits[:, cell] = True
            who, where = np.nonzero(visits)
            times = groups[where]
            who = np.repeat(who, times)
            host = np.repeat(first[where] - np.cumsum(times) + times, times) + np.arange(times.sum())
            # Of two groups one is host to the other; which one alternates, to share the work.
            hosted = (host == home) | ((host > home) == ((host + home) % 2 == 0))
            who, host = who[hosted], host[hosted]
            for low in range(0, len(who), BATCH):
                index, to = pa.array(who[low : low + BATCH]), host[low : low + BATCH]
                moved = part.select(["home", "id", "copies", "point", "nodes"]).take(index).combine_chunks().to_batches()[0]
                yield pa.record_batch(
                    [pa.array(to), pa.array((to != home).astype(np.int32)), *moved.columns],
                    names=["host", "visitor", *moved.schema.names],
                )

    def of_cell(numbers: np.ndarray) -> Column:
        return F.element_at(F.lit(numbers), F.col("cell").cast("int") + 1)

    home = of_cell(first) + F.pmod(F.xxhash64("id"), of_cell(groups))
    routed = (
        dealt.select(home.alias("home"), "cell", "id", "copies", "point")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(route, "host bigint, visitor int, home bigint, id bigint, copies bigint, point binary, nodes binary")
    )

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(part: pa.Table) -> tuple[_Links, np.ndarray, list]:
            points = np.frombuffer(b"".join(part["point"].to_pylist()), dtype=np.float64).reshape(-1, dims)
            codes = np.frombuffer(b"".join(part["nodes"].to_pylist()), dtype=np.int64).reshape(len(points), -1)
            return _Links(np.array(part["id"]), np.array(part["copies"])), points, tree_of(points, codes)

        def told(links: _Links) -> pa.RecordBatch:
            some = links.count > 0
            return batch_of(links.ids[some], links.count[some], links.ids[some])

        def connected(above: dict[int, int]) -> pa.RecordBatch:
            return batch_of(list(above), [0] * len(above), list(above.values()))

        def batch_of(*columns: np.ndarray | list[int]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id", "links", "joined"])

        # Residents come first; visitors then pass by in parts of bounded size.
        host, residents = None, []
        for part in runs(batches, ["host", "visitor"], tree):
            if part["host"][0].as_py() != host:
                yield from (told(links) for links, _, _ in residents)
                host, residents = part["host"][0].as_py(), []
            visitor, own = part["visitor"][0].as_py(), read(part)
            for other in residents if visitor else [*residents, own]:
                yield connected(_link(*other, *own, threshold))
            if visitor:
                yield told(own[0])
            else:
                residents.append(own)
        yield from (told(links) for links, _, _ in residents)

    placed = routed.repartition("host").sortWithinPartitions("host", "visitor", "home")
    return materialize(placed.mapInArrow(traverse, FOUND))


def near_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95, group: int = GROUP
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine, in double precision, is at least
    ``threshold``; only vectors of one length have a cosine.  Those that are
    NULL, empty, zero, or hold NULL or non-finite components link with nothing.
    ``vec_id`` must be an integer; rows that repeat an id and a vector count
    as copies, and rows without an id are left out.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    rows = rows.where("id is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(finite & F.exists("v", lambda x: x != 0))
    # Equal vectors are one, with a number of copies.
    same = materialize(sound.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = same.groupBy(F.size("v").alias("n")).count().where("count > 1").collect()
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for size in sizes:
        found = found.union(_search(same.where(F.size("v") == size["n"]), size["n"], size["count"], threshold, group))
    joined = components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "linked")
    firsts = (
        same.join(counts, F.col("id") == F.col("linked"), "left")
        .join(joined, F.col("id") == F.col("node"), "left")
        .select(
            F.col("v").alias("vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    known = sound.join(firsts, F.col("v") == F.col("vector")).select(F.col("id").alias("known"), "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "id")
    return (
        rows.select("id")
        .distinct()
        .join(known, F.col("id") == F.col("known"), "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )
