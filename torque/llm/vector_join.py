"""Exact near-duplicate search over embeddings with cover trees.

A cover tree orders points in nested levels: each level's centres lie within a
radius of their parent, and the radius halves from level to level. Two trees
are compared by descending both at once. A pair of nodes is dropped when their
centres are further apart than both covering radii and the threshold together;
it is accepted whole when even its farthest members are within the threshold.
Only what lies between is looked at more closely, so the pairs are exact, and
tight groups are counted without listing their pairs.

Distances are angles, which obey the triangle inequality. Equal vectors count
as one with several copies. The vectors of a label are cut into blocks, and
each task compares the trees of two blocks. Where embeddings have no clusters
at all, no exact method can prune, and the work grows with the square of a
label's distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.components import connected_components
from torque.llm.similarity_join import by_task, pair_blocks
from torque.llm.workspace import stored

COSINE = 0.93
BLOCK = 2048
_SLACK = 1e-6  # bounds must hold by more than rounding to decide without a comparison


class Node:
    """A centre, its members (rows of the block) and how far the farthest is."""

    __slots__ = ("centre", "members", "radius", "children")

    def __init__(self, centre: int, members: np.ndarray, radius: float):
        self.centre, self.members, self.radius = centre, members, radius
        self.children: list[Node] = []


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def cover_tree(points: np.ndarray, stop: float) -> Node:
    """The tree over unit vectors; nodes with a radius of at most ``stop`` are leaves."""
    away = angles(points, points[:1])[:, 0]
    root = Node(0, np.arange(len(points)), float(away.max()))
    todo = [(root, away, math.pi / 2)]
    while todo:
        node, away, reach = todo.pop()
        if node.radius <= stop or len(node.members) == 1:
            continue
        left, centre, distance = node.members, node.centre, away
        while len(left):
            near = distance <= reach
            child = Node(centre, left[near], float(distance[near].max()))
            node.children.append(child)
            todo.append((child, distance[near], reach / 2))
            left = left[~near]
            if len(left):
                centre = int(left[0])
                distance = angles(points[left], points[centre][None])[:, 0]
    return root


class Links:
    """Link counts and a spanning set of links between two blocks (or within one)."""

    def __init__(self, a: np.ndarray, b: np.ndarray, copies: tuple[np.ndarray, np.ndarray], cosine: float, same: bool):
        self.points, self.copies, self.cosine, self.same = (a, b), copies, cosine, same
        self.limit = math.acos(cosine)
        self.counts = [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
        self.pairs: list[np.ndarray] = []
        roots = cover_tree(a, self.limit / 4), None
        todo = [(roots[0], roots[0] if same else cover_tree(b, self.limit / 4))]
        while todo:
            todo += self._compare(*todo.pop())

    def _compare(self, x: Node, y: Node) -> list[tuple[Node, Node]]:
        """Settle what the bounds of the nodes' children settle; return the rest."""
        xs, ys = x.children or [x], y.children or [y]
        if not x.children and not y.children:
            self._list(x, y)
            return []
        apart = angles(self.points[0][[n.centre for n in xs]], self.points[1][[n.centre for n in ys]])
        reach = np.add.outer([n.radius for n in xs], [n.radius for n in ys])
        open_pairs = apart - reach <= self.limit + _SLACK
        whole = apart + reach <= self.limit - _SLACK
        if self.same and x is y:
            open_pairs &= np.tri(len(xs), dtype=bool).T
            np.fill_diagonal(whole, False)
        for i, j in np.argwhere(open_pairs & whole):
            self._accept(xs[i].members, ys[j].members)
        return [(xs[i], ys[j]) for i, j in np.argwhere(open_pairs & ~whole)]

    def _accept(self, rows: np.ndarray, others: np.ndarray) -> None:
        self.counts[0][rows] += self.copies[1][others].sum()
        self.counts[1][others] += self.copies[0][rows].sum()
        self.pairs.append(np.stack([rows, np.full(len(rows), others[0])], 1))
        self.pairs.append(np.stack([np.full(len(others), rows[0]), others], 1))

    def _list(self, x: Node, y: Node) -> None:
        """Compare the members of two leaves one by one, in slices."""
        for start in range(0, len(x.members), 512):
            rows = x.members[start : start + 512]
            linked = self.points[0][rows] @ self.points[1][y.members].T >= self.cosine
            if x is y:  # within a leaf each pair counts once in either direction
                linked[np.arange(len(rows)), np.arange(start, start + len(rows))] = False
                self.counts[0][rows] += linked @ self.copies[1][y.members]
            else:
                self.counts[0][rows] += linked @ self.copies[1][y.members]
                self.counts[1][y.members] += self.copies[0][rows] @ linked
            at = np.argwhere(linked)
            self.pairs.append(np.stack([rows[at[:, 0]], y.members[at[:, 1]]], 1))


def _groups(pairs: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches by the pairs."""
    group = np.arange(n)
    while len(pairs):
        low = np.minimum(group[pairs[:, 0]], group[pairs[:, 1]])
        after = group.copy()
        np.minimum.at(after, pairs[:, 0], low)
        np.minimum.at(after, pairs[:, 1], low)
        after = after[after]
        if (after == group).all():
            break
        group = after
    return group


def _compare_blocks(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in by_task(batches):
            task = task.sort_by([("side", "ascending"), ("vec_id", "ascending")]).combine_chunks()
            ids, side, copies = (np.asarray(task[c]) for c in ("vec_id", "side", "copies"))
            points = np.asarray(task["embedding"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
            points = points / np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            cut = int(np.searchsorted(side, side[0], "right"))
            if not task["cross"][0].as_py():
                links = Links(points, points, (copies, copies), cosine, same=True)
                counts, pairs = links.counts[0] + links.counts[1], links.pairs
            elif cut == len(ids):
                continue
            else:
                links = Links(points[:cut], points[cut:], (copies[:cut], copies[cut:]), cosine, same=False)
                counts, pairs = np.concatenate(links.counts), [p + [0, cut] for p in links.pairs]
            group = _groups(np.concatenate(pairs) if pairs else np.zeros((0, 2), int), len(ids))
            order = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(order, group, ids)
            rows = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(counts[rows]), pa.array(order[group[rows]])], ["vec_id", "links", "root"]
            )

    return run


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, label, embedding``).

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine``. Null labels, and vectors that are null,
    empty, all zero or hold null, NaN or infinite components, link with
    nothing; so do vectors of different lengths. Other columns are ignored.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = value.isNotNull() & finite & F.exists(value, lambda x: x != 0)
    usable = vectors.select("vec_id", "label", value.cast("array<double>").alias("embedding")).where(
        "vec_id is not null and label is not null"
    ).where(sound)
    usable = stored(usable.withColumn("path", F.xxhash64("label", F.size("embedding"))), "vectors")
    distinct = usable.groupBy("path", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    members = usable.join(distinct, ["path", "embedding"]).select("vec_id", "first", "copies")
    firsts = distinct.withColumnRenamed("first", "vec_id")
    sized = firsts.select("path", "vec_id").join(firsts.groupBy("path").agg(F.count("*").alias("size")), "path")
    tasks = pair_blocks(sized, block, "vec_id").join(firsts.drop("path"), "vec_id")
    links = stored(
        tasks.drop("path").repartition("task").sortWithinPartitions("task").mapInArrow(
            _compare_blocks(cosine), "vec_id long, links long, root long"
        ),
        "vector-links",
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = linked.join(groups, linked.vec_id == groups.node, "left").select(
        F.col("vec_id").alias("first"), "links", "component"
    )
    known = members.join(found, "first", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    result = vectors.select("vec_id").join(known.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
