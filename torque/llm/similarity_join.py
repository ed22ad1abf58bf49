"""Word n-gram Jaccard self-join by chosen paths.

Every text is a set of word shingles. In each run a set picks a few of its
shingles with hash functions that all sets share, so similar sets pick the same
ones. Sets with a common pick form a bucket. Buckets that are too large split
again: their sets extend the path by a further pick. At the wanted similarity a
pair stays together with a known probability per run, and as many runs are made
as the wanted recall needs. Buckets are then compared by brute force.

A pair that shares several buckets is compared in one of them only, the one
with the lowest path. The picks also serve as a sketch that rules out most
dissimilar pairs before any text is read; the rest are compared exactly, shingle
by shingle.

Texts with equal sets count as one set with several copies, so copies are never
expanded into pairs. Large buckets are cut into blocks, and each task compares
two blocks.

Counting every link of a large group takes a comparison of all its blocks with
each other. Where only the classes are wanted, ``duplicate_classes`` compares
each block with itself first. That connects most sets of a group of near copies,
and from then on only sets that are still apart have to meet. Sets with too many
shingles of their own to be similar to anything are left out of that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.components import connected_components
from torque.llm.wordhash import mix, shingle_sets, text_slices
from torque.llm.workspace import result_only, stored

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
BUCKET = 32
BLOCK = 256
_SKETCH_SHARE = 0.5  # at the bound, 0.8 of a set's picks agree; half is over 5 deviations below


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the bound has met with probability ``recall``.

    A set of ``n`` shingles picks each with probability ``1 / (similarity * n)``,
    so a pair at the bound shares at least one pick on average at every level.
    The chance to still share a path after ``depth`` levels is that of a
    branching process with Poisson offspring of mean one.
    """
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


class Picks:
    """Chooses the shingles that a set contributes to each run and level."""

    def __init__(self, similarity: float, runs: int, depth: int):
        self.rate = 1 / similarity
        self.runs = runs
        draws = np.random.default_rng(3).integers(1, 1 << 63, runs * depth, dtype=np.uint64)
        self.multipliers = (draws * np.uint64(2) + np.uint64(1))[:, None]

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(level * runs + run, path step) of every pick."""
        bound = np.uint64(min(self.rate / max(len(shingles), 1), 1.0) * (2**64 - 2**12))
        which, steps = [], []
        for start in range(0, len(shingles), 4096):
            part = shingles[start : start + 4096]
            level_run, at = np.nonzero(part * self.multipliers <= bound)
            which.append(level_run)
            steps.append(mix(part[at] + level_run.astype(np.uint64)))
        return np.concatenate(which), np.concatenate(steps)


_PICKED = "doc_id long, set_key binary, n int, which array<int>, steps array<long>"


def _pick(picks: Picks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, keys, sizes, which, steps = [], [], [], [], []
                for doc_id, shingles in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"], WIDTH)):
                    if len(shingles) and doc_id is not None:
                        ids.append(doc_id)
                        keys.append(shingles.sum().tobytes() + mix(shingles).sum().tobytes())
                        sizes.append(len(shingles))
                        w, s = picks(shingles)
                        which.append(w.astype(np.int32))
                        steps.append(s.view(np.int64))
                ends = pa.array(np.cumsum([0, *map(len, which)]), pa.int32())
                flat = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((which, np.int32), (steps, np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()),
                        *[pa.ListArray.from_arrays(ends, x) for x in flat],
                    ],
                    ["doc_id", "set_key", "n", "which", "steps"],
                )

    return run


@result_only
def _buckets(sets: DataFrame, runs: int, depth: int, bucket: int) -> DataFrame:
    """``path, doc_id, size``: the sets of every bucket of two or more."""
    picked = F.explode(F.arrays_zip("which", "steps"))

    def level(k: int) -> DataFrame:
        of_level = sets.select("doc_id", picked.alias("p")).where(F.floor(F.col("p.which") / runs) == k)
        return of_level.select("doc_id", (F.col("p.which") % runs).alias("run"), F.col("p.steps").alias("step"))

    nodes, found = level(0).withColumnRenamed("step", "path"), None
    for k in range(1, depth + 1):
        nodes = stored(nodes, "paths")
        sizes = nodes.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        sized = nodes.join(sizes, "path")
        done = (sized if k == depth else sized.where(F.col("size") <= bucket)).select("path", "doc_id", "size")
        found = done if found is None else found.unionByName(done)
        if k < depth:
            nodes = sized.where(F.col("size") > bucket).join(level(k), ["doc_id", "run"]).select(
                "doc_id", "run", F.xxhash64("path", "step").alias("path")
            )
    return found


def pair_blocks(buckets: DataFrame, block: int, key: str = "doc_id") -> DataFrame:
    """``task, side, cross``: every pair of a bucket's sets meets in exactly one task."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    side = F.pmod(F.xxhash64(key), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = buckets.withColumn("blocks", blocks).withColumn("side", side).withColumn("other", other)
    return dealt.select(
        "path", key, "side", (F.col("side") != F.col("other")).alias("cross"),
        F.xxhash64("path", F.least("side", "other"), F.greatest("side", "other")).alias("task"),
    )


def by_task(batches: Iterator[pa.RecordBatch], key: str = "task") -> Iterator[pa.Table]:
    """The rows of each key in turn; the input is sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        keys = np.asarray(table[key])
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1]) if len(keys) else None
    if rest is not None and len(rest):
        yield rest


def overlaps(lists: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the lists share; values are distinct within a list."""
    shared = np.zeros((len(lists), len(lists)), np.float32)
    values = np.concatenate(lists)
    if not len(values):
        return shared
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    same = values[1:] == values[:-1]
    often = np.append(same, False) | np.append(False, same)
    owner, column = owner[often], np.cumsum(np.append(True, ~same))[often]
    if len(owner):
        column = np.cumsum(np.append(0, np.diff(column) > 0))
        for start in range(0, int(column[-1]) + 1, 8192):
            a, b = np.searchsorted(column, [start, start + 8192])
            matrix = np.zeros((len(lists), min(8192, int(column[-1]) + 1 - start)), np.float32)
            matrix[owner[a:b], column[a:b] - start] = 1
            shared += matrix @ matrix.T
    return shared


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(x.values) for x in column.combine_chunks()] if len(column) else []


def _open_pairs(similarity: float):
    """Rows of a task that may have similar partners there, and the partners with higher ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in by_task(batches):
            if len(task) < 2:
                continue
            ids, n, side = (np.asarray(task[c]) for c in ("doc_id", "n", "side"))
            path = task["path"][0].as_py()
            pairs = np.minimum(n[:, None], n) >= similarity * np.maximum(n[:, None], n)
            pairs &= ids[:, None] < ids
            if task["cross"][0].as_py():
                pairs &= side[:, None] != side
            if not pairs.any():
                continue
            sketches = [np.unique(x) for x in _lists(task["steps"])]
            picks = np.array([len(x) for x in sketches])
            pairs &= overlaps(sketches) >= _SKETCH_SHARE * np.maximum(picks[:, None], picks)
            if pairs.any():
                lower = [np.unique(x[x < path]) for x in _lists(task["paths"])]
                pairs &= overlaps(lower) == 0
            rows = np.flatnonzero(pairs.any(0) | pairs.any(1))
            if len(rows):
                partners = [ids[pairs[i]] for i in rows]
                ends = pa.array(np.cumsum([0, *map(len, partners)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(rows), task["task"][0].as_py())), pa.array(ids[rows]),
                        pa.ListArray.from_arrays(ends, np.concatenate(partners)),
                    ],
                    ["task", "doc_id", "partners"],
                )

    return run


def _verify(similarity: float):
    """Exact comparison: each set's linked copies in the task, and its local group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in by_task(batches):
            task = task.sort_by("doc_id").combine_chunks()
            ids, copies = np.asarray(task["doc_id"]), np.asarray(task["copies"])
            sets = shingle_sets(task["text"].combine_chunks(), WIDTH)
            sizes = np.array([len(x) for x in sets], float)
            shared = overlaps(sets)
            linked = np.zeros(shared.shape, bool)
            for i, partners in enumerate(_lists(task["partners"])):
                linked[i, np.searchsorted(ids, partners)] = True
            linked &= shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
            linked |= linked.T
            group, before = np.arange(len(ids)), None
            while before is None or (group != before).any():
                before = group
                group = np.minimum(group, np.where(linked, group, len(ids)).min(1))
            rows = np.flatnonzero(linked.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array((linked @ copies)[rows]), pa.array(ids[group[rows]])],
                ["doc_id", "links", "root"],
            )

    return run


class _Candidates(NamedTuple):
    """What the comparison of texts starts from; ids are those of the first text with a set."""

    texts: DataFrame  # doc_id, text
    members: DataFrame  # doc_id, first, copies: every text that has a set
    firsts: DataFrame  # doc_id, copies
    buckets: DataFrame  # path, doc_id, size
    sketches: DataFrame  # doc_id, n, steps, paths


def _candidates(documents: DataFrame, similarity: float, recall: float, depth: int, bucket: int) -> _Candidates:
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = runs_needed(similarity, recall, depth)
    picked = stored(texts.mapInArrow(_pick(Picks(similarity, runs, depth)), _PICKED), "picks")
    classes = picked.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    members = stored(picked.select("doc_id", "set_key").join(classes, "set_key").drop("set_key"), "copies")
    firsts = members.where("doc_id = first").select("doc_id", "copies").dropDuplicates(["doc_id"])
    sets = stored(picked.drop("set_key").dropDuplicates(["doc_id"]).join(firsts, "doc_id"), "sets")
    buckets = _buckets(sets, runs, depth, bucket)
    paths = buckets.groupBy("doc_id").agg(F.collect_list("path").alias("paths"))
    return _Candidates(texts, members, firsts, buckets, sets.join(paths, "doc_id").select("doc_id", "n", "steps", "paths"))


def _links(found: _Candidates, tasks: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, links, root``: the similar sets of each task of ``path, doc_id, side, cross, task``."""
    opened = tasks.join(found.sketches, "doc_id").repartition("task").sortWithinPartitions("task").mapInArrow(
        _open_pairs(similarity), "task long, doc_id long, partners array<long>"
    )
    opened = stored(opened, "open-pairs")
    wanted = stored(opened.select("doc_id").distinct(), "open-sets")  # often so few that no other text has to move
    opened = opened.join(found.firsts, "doc_id").join(found.texts.join(wanted, "doc_id", "left_semi"), "doc_id")
    return stored(
        opened.repartition("task").sortWithinPartitions("task").mapInArrow(
            _verify(similarity), "doc_id long, links long, root long"
        ),
        "links",
    )


@result_only
def similar_documents(
    documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
    depth: int = DEPTH, bucket: int = BUCKET, block: int = BLOCK,
) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``documents`` (``doc_id, text``).

    Ids are unique; number the rows first where they may not be.
    ``n_links`` counts the other documents whose shingle sets have at least the
    given Jaccard similarity; ``class_id`` is the smallest id reachable by such
    links. Texts of under five words have one shingle; null and blank texts have
    none, link with nothing and form classes of their own. Documents without an
    id have neither links nor a class. Other columns are ignored.
    """
    found = _candidates(documents, similarity, recall, depth, bucket)
    links = _links(found, pair_blocks(found.buckets, block), similarity)
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    linked = counted.join(groups, counted.doc_id == groups.node).select(F.col("doc_id").alias("first"), "links", "component")
    known = found.members.join(linked, "first", "left").select(
        "doc_id",
        F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    rest = found.texts.select("doc_id").join(found.members, "doc_id", "left_anti")
    return known.unionByName(rest.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def own_blocks(buckets: DataFrame, block: int) -> DataFrame:
    """``path, doc_id, side, cross, task``: each bucket's sets dealt into blocks, one row per set.

    Every bucket is dealt differently, so sets that share several buckets meet
    others in each of them.
    """
    own = F.pmod(F.xxhash64("path", "doc_id"), F.ceil(F.col("size") / block))
    return buckets.select("path", "doc_id", F.lit(0).alias("side"), F.lit(False).alias("cross"), F.xxhash64("path", own).alias("task"))


def blocks_apart(buckets: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """``path, doc_id, side, cross, task``: the sets of large buckets that are not yet connected.

    ``groups`` (``node, component``) holds the connections known so far. In each
    bucket of several blocks, all sets outside its largest component meet that
    component and each other. A bucket in one component needs nothing more.
    """
    large = buckets.where(F.col("size") > block).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = large.select("path", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    parts = large.groupBy("path", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("path").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
    placed = large.join(main, "path").where("size > main.n").select(
        "path", "doc_id", (F.col("component") == F.col("main.component")).alias("inside"),
        F.col("main.n").alias("n_inside"), (F.col("size") - F.col("main.n")).alias("n_outside"),
    )
    placed = stored(placed, "sets-apart")

    def blocks(inside: bool) -> tuple:
        sizes = F.col("n_inside"), F.col("n_outside")
        own, other = (F.ceil(n / block) for n in (sizes if inside else sizes[::-1]))
        return F.pmod(F.xxhash64("doc_id"), own).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), other - 1)).alias("other")

    inner = placed.where("inside").select("path", "doc_id", F.lit(1).alias("side"), *blocks(True))
    outer = placed.where("not inside").select("path", "doc_id", F.lit(0).alias("side"), *blocks(False))
    across = inner.select("path", "doc_id", "side", F.col("own").alias("i"), F.col("other").alias("o")).unionByName(
        outer.select("path", "doc_id", "side", F.col("other").alias("i"), F.col("own").alias("o"))
    ).select("path", "doc_id", "side", F.lit(True).alias("cross"), F.xxhash64("path", "i", "o", F.lit("across")).alias("task"))
    outside = placed.where("not inside and n_outside > 1").select("path", "doc_id", F.col("n_outside").alias("size"))
    return across.unionByName(pair_blocks(outside, block).select(across.columns))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = shingle_sets(part["text"], WIDTH)
            ids = np.repeat(np.asarray(part["doc_id"]), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "shingle"])


def without_partner(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` of the texts that can be similar to no other of ``texts`` (``doc_id, text``).

    Similar sets share at least ``similarity`` of each one's shingles, so a text
    with fewer shingles that occur elsewhere has no partner. Ids are unique.
    """
    shingles = texts.mapInArrow(_shingle_rows, "doc_id long, shingle long")
    seen = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    own = seen.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    sizes = shingles.groupBy("doc_id").agg(F.count("*").alias("n"))
    return own.join(sizes, "doc_id").where(F.col("n") - F.col("own") < similarity * F.col("n") - 1e-3).select("doc_id")


@result_only
def duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
    depth: int = DEPTH, bucket: int = BUCKET, block: int = BLOCK,
) -> DataFrame:
    """``doc_id, class_id`` for every row of ``documents``: the classes of ``similar_documents``.

    Links are not counted, so sets that are connected already need no comparison
    and a large group of near copies costs rows in proportion to its size. Ids,
    blank texts and other columns are treated as there.
    """
    found = _candidates(documents, similarity, recall, depth, bucket)
    near = _links(found, own_blocks(found.buckets, block), similarity).select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    groups = connected_components(near)
    large = found.buckets.where(F.col("size") > block)
    if not large.isEmpty():
        groups = stored(groups, "groups")
        texts = found.texts.join(large.select("doc_id").distinct(), "doc_id", "left_semi")
        large = large.join(stored(without_partner(texts, similarity), "without-partner"), "doc_id", "left_anti")
        apart = _links(found, blocks_apart(large, groups, block), similarity)
        far = apart.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
        groups = connected_components(far.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    known = found.members.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id")
    )
    rest = found.texts.select("doc_id").join(found.members, "doc_id", "left_anti")
    return known.unionByName(rest.select("doc_id", F.col("doc_id").alias("class_id")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's near-duplicate class, its links, and whether it stays (one per class).

    Rows are compared, not ids: repeated rows are copies of each other, and an id
    with two texts has a row for each. A class is named by its smallest id; the
    name is null if none of its rows has an id.
    """
    rows = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")
    )
    rows = stored(rows, "numbered-documents")
    found = similar_documents(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    found = stored(found.join(rows.select("row", "doc_id"), "row"), "row-classes")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    heads = found.groupBy(F.col("class_id").alias("class")).agg(F.min(order).alias("head"), F.count("*").alias("n"))
    shared = heads.where("n > 1")
    return found.join(shared, found.class_id == shared["class"], "left").select(
        "doc_id",
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        "n_links",
        F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
