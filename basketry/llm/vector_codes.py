"""Short codes for vectors: each part of a vector becomes the index of its nearest
codebook entry, and the codebooks are fitted by k-means rounds over metric trees.

Vectors are scaled to integers, so sums, distances and ties are exact and no result
depends on how rows are dealt out. Every task arranges its rows, part by part, in a
tree of balls after the anchors hierarchy. Anchors are placed in the middle of the
points and take over what lies nearer to them; they are then merged upwards into
larger balls and split downwards into smaller ones. A ball keeps the count and sum of
its points. The trees are written once and serve all rounds.

In a round, each ball inherits the entries that may be nearest to any of its points
and drops those that another entry beats everywhere in it. A ball with one entry left
is owned as a whole and adds its sum without a look at its points.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.joins import attach_per_key
from basketry.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components end here on both sides, so that squared distances fit 64 bits.
LARGEST = 1 << 25
#: Points of a ball that is not split further, and rows that share a tree.
LEAF_POINTS, TREE_ROWS = 24, 20_000


@dataclass
class Balls:
    """The balls of one tree, parents before their children: centres and radii, the
    range of ``order`` with their points, count and sum, and the children, -1 in leaves."""

    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    count: np.ndarray
    total: np.ndarray
    children: np.ndarray


def place_anchors(points: np.ndarray, most: int) -> np.ndarray:
    """Which of up to ``most`` anchors each point belongs to: always a nearest one.

    A new anchor is the point farthest from its own one. It takes over points that are
    nearer to it; anchors at more than twice their radius from it cannot lose any.
    """
    anchors, owner = [0], np.zeros(len(points), dtype=np.int64)
    far = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) < most and far.max() > 0:
        new = int(far.argmax())
        radius = np.zeros(len(anchors))
        np.maximum.at(radius, owner, far)
        gap = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
        rivals = np.flatnonzero((gap <= 2 * radius * (1 + 1e-9))[owner])
        own = np.sqrt(((points[rivals] - points[new]) ** 2).sum(axis=1))
        won = rivals[own < far[rivals]]
        far[won], owner[won] = own[own < far[rivals]], len(anchors)
        anchors.append(new)
    return owner


def merge_anchors(centre: np.ndarray, radius: np.ndarray, count: np.ndarray) -> list:
    """A nested pair of anchor numbers: the two balls with the smallest common ball merge first."""
    nodes: list = list(range(len(centre)))
    centre, radius, count = centre.copy(), radius.copy(), count.astype(np.float64)
    size = (np.sqrt(((centre[:, None] - centre[None]) ** 2).sum(axis=2)) + radius[:, None] + radius[None]) / 2
    np.fill_diagonal(size, np.inf)
    alive = len(nodes)
    while alive > 1:
        a, b = divmod(int(size.argmin()), len(centre))
        gap = np.sqrt(((centre[a] - centre[b]) ** 2).sum())
        share = count[b] / (count[a] + count[b])
        radius[a] = max(radius[a] + share * gap, radius[b] + (1 - share) * gap)
        centre[a] += share * (centre[b] - centre[a])
        count[a] += count[b]
        nodes[a], nodes[b] = (nodes[a], nodes[b]), None
        size[b], size[:, b] = np.inf, np.inf
        others = np.isfinite(size[a])
        size[a, others] = (np.sqrt(((centre[others] - centre[a]) ** 2).sum(axis=1)) + radius[others] + radius[a]) / 2
        size[:, a] = size[a]
        alive -= 1
    return next(node for node in nodes if node is not None)


def build_balls(points: np.ndarray) -> Balls:
    """The tree over integer ``points``."""
    real = points.astype(np.float64)
    order: list[np.ndarray] = []
    found: list[tuple] = []
    children: list[list[int]] = []

    def add(members: np.ndarray) -> int:
        centre = real[members].mean(axis=0)
        radius = np.sqrt(((real[members] - centre) ** 2).sum(axis=1).max())
        found.append((centre, radius, len(members), points[members].sum(axis=0)))
        children.append([-1, -1])
        return len(found) - 1

    # Work is a stack, as nesting can be deep: members and, above the anchors, how those are merged.
    stack: list[tuple] = [(np.arange(len(points)), None, None, None)]
    starts, placed = [], 0
    while stack:
        members, merged, groups, parent = stack.pop()
        ball = add(members)
        starts.append(placed)
        if parent is not None:
            children[parent[0]][parent[1]] = ball
        if merged is None or not isinstance(merged, tuple):
            owner = None
            if len(members) > LEAF_POINTS and found[ball][1] > 0:
                owner = place_anchors(real[members], max(2, int(len(members) ** 0.5)))
            if owner is None or owner.max() == 0:
                order.append(members)
                placed += len(members)
                continue
            groups = [members[owner == i] for i in range(owner.max() + 1)]
            centres = np.array([real[group].mean(axis=0) for group in groups])
            radii = np.array([np.sqrt(((real[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres, strict=True)])
            merged = merge_anchors(centres, radii, np.array([len(group) for group in groups]))
        for side in (1, 0):
            inside = np.concatenate([groups[i] for i in _leaves(merged[side])])
            stack.append((inside, merged[side], groups, (ball, side)))
    centre, radius, count, total = zip(*found, strict=True)
    return Balls(np.concatenate(order), np.array(centre), np.array(radius), np.array(starts), np.array(count), np.array(total), np.array(children))


def _leaves(merged) -> list[int]:
    """The anchor numbers in a nested pair."""
    stack, found = [merged], []
    while stack:
        node = stack.pop()
        stack.extend(node) if isinstance(node, tuple) else found.append(node)
    return found


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to integer entries."""
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


def owners(tree: Balls, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | int]]:
    """For balls that together hold each point once: the ball, its points, and their nearest
    entries; a single number where the ball is owned as a whole. Ties go to the lower index."""
    real, length = entries.astype(np.float64), (entries.astype(np.float64) ** 2).sum(axis=1)
    stack = [(0, np.arange(len(entries)))]
    while stack:
        ball, able = stack.pop()
        centre, radius = tree.centre[ball], tree.radius[ball]
        far = length[able] - 2 * real[able] @ centre
        best = int(far.argmin())
        # The most by which the best entry can lose to another one inside the ball.
        apart = np.sqrt(((real[able] - real[able[best]]) ** 2).sum(axis=1))
        slack = 1e-9 * (np.abs(far).max() + length[able].max() + radius * apart.max()) + 1e-6
        able = able[far - far[best] - 2 * radius * apart <= slack]
        inside = slice(tree.start[ball], tree.start[ball] + tree.count[ball])
        if len(able) == 1:
            yield ball, tree.order[inside], int(able[0])
        elif tree.children[ball][0] < 0:
            members = tree.order[inside]
            # Equal points, of which a leaf may hold any number, are compared once.
            shown = members[:1] if radius == 0 else members
            nearest = able[squares(points[shown], entries[able]).argmin(axis=1)]
            yield ball, members, int(nearest[0]) if radius == 0 else nearest
        else:
            stack += [(child, able) for child in tree.children[ball]]


def entry_sums(tree: Balls, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sums."""
    count, total = np.zeros(len(entries), dtype=np.int64), np.zeros(entries.shape, dtype=np.int64)
    for ball, members, nearest in owners(tree, points, entries):
        if isinstance(nearest, int):
            count[nearest] += tree.count[ball]
            total[nearest] += tree.total[ball]
        else:
            np.add.at(count, nearest, 1)
            np.add.at(total, nearest, points[members])
    return count, total


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, keep: list[str]) -> DataFrame:
    """``vec_id``, the scaled ``parts`` in a row, and the columns to ``keep``, of all usable vectors."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(vector) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), scaled.alias("scaled"), *(F.col(c) for c in keep))


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns to ``keep``, ``codes`` and ``error`` of each usable vector,
    and the codebooks as an array by part, entry and position.

    ``codes`` holds the index of the nearest entry per part, and ``error`` the squared
    distances to them, summed. Components count as ``floor(1024 * x)``, at most 2**25 in
    size. The codebooks start from the vectors with the smallest ids and take ``rounds``
    rounds. Null and empty vectors, those with null or non-finite components, and those of
    another length than the first one take no part. Where the parts do not divide a vector
    evenly, zeros fill the last ones. Null ids come last; repeated rows each count.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector_col, list(keep))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "scaled").select("scaled").limit(entries).collect()
    size = len(first[0].scaled) if first else parts
    width = -(-size // parts)

    def split(scaled: np.ndarray) -> np.ndarray:
        """Vectors in a row as an array by part, vector and position."""
        padded = np.zeros((len(scaled) // size, parts * width), dtype=np.int64)
        padded[:, :size] = scaled.reshape(-1, size)
        return np.ascontiguousarray(padded.reshape(-1, parts, width).transpose(1, 0, 2))

    books = split(np.array([r.scaled for r in first if len(r.scaled) == size], dtype=np.int64).ravel())
    rows = rows.where(F.size("scaled") == size)
    kept = rows.drop("scaled").schema

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, TREE_ROWS) for whole in batches for at in range(0, whole.num_rows, TREE_ROWS)):
            points = split(batch["scaled"].flatten().to_numpy())
            others = pa.Table.from_batches([batch]).drop_columns(["scaled"])
            trees = pickle.dumps((points, [build_balls(part) for part in points], others), protocol=5)
            yield pa.record_batch([pa.array([trees], pa.binary())], names=["trees"])

    trees = materialize(rows.mapInArrow(plant, "trees binary"), "vector-trees")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for planted in (row.as_py() for batch in batches for row in batch["trees"]):
            points, balls, _ = pickle.loads(planted)
            for part in range(parts):
                count, total = entry_sums(balls[part], points[part], books[part])
                used = np.flatnonzero(count)
                columns = [np.full(len(used), part), used, count[used], *total[used].T]
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=names)

    sums = [f"s{i}" for i in range(width)]
    names = ["part", "entry", "n", *sums]
    for _ in range(rounds if first else 0):
        found = trees.mapInArrow(add_up, ", ".join(f"{name} long" for name in names)).groupBy("part", "entry")
        new = books.copy()
        # One row per codebook entry at most.
        for part, entry, n, *total in found.agg(*(F.sum(c).alias(c) for c in names[2:])).collect():
            new[part, entry] = np.array(total) // n
        books = new

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for planted in (row.as_py() for batch in batches for row in batch["trees"]):
            points, balls, others = pickle.loads(planted)
            codes, error = np.zeros((points.shape[1], parts), dtype=np.int32), np.zeros(points.shape[1], dtype=np.int64)
            for part in range(parts):
                for _, members, nearest in owners(balls[part], points[part], books[part]):
                    codes[members, part] = nearest
                error += ((points[part] - books[part][codes[:, part]]) ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts, dtype=np.int32)), pa.array(codes.ravel()))
            yield from others.append_column("codes", lists).append_column("error", pa.array(error)).to_batches()

    coded = trees.mapInArrow(assign, kept.add("codes", T.ArrayType(T.IntegerType())).add("error", T.LongType()))
    return coded, books


def with_group_error(coded: DataFrame, group_col: str, name: str) -> DataFrame:
    """``coded`` with the ``error`` summed over all rows of equal ``group_col``; nulls are one group.

    Groups that hold many rows are joined without moving these.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    keyed = coded.withColumn("group key", key)
    groups = keyed.groupBy("group key").agg(F.sum("error").alias(name), F.count("*").alias("group rows"))
    return attach_per_key(keyed, groups, "group key", "group rows", keyed.count()).drop("group key")
