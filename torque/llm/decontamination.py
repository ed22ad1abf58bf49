"""Benchmark decontamination by size-partitioned MinHash containment search.

The question is how much of a short benchmark item a long document contains:
the share of the item's word shingles that occur in the document. MinHash
estimates Jaccard similarity, which is tiny between a short and a long set, so
both sides are partitioned by size. An item of up to ``u`` shingles is searched
in windows of ``2u`` shingles that start every ``u``, with ``u`` doubling from
class to class. Within a class the containment bound turns into a Jaccard bound
that does not depend on document length, and so into a fixed number of hashes
for the wanted recall. Windows of a larger class are unions of smaller ones, so
each hash is computed once per shingle.

An item and a document that agree in the minimum of any hash in any window are
compared exactly, over the shingles of the whole document.

Items of up to 8 shingles fill too little of their window for that. A document
that contains enough of such an item has at least one of any few of its
shingles, so its rarest ones are looked up directly. Items of under five words
are looked up as runs of words. Both ways miss nothing.

Documents are scanned in place, without a shuffle. The benchmark is the query
set: it is searched in blocks of bounded size, one scan of the documents each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.wordhash import text_slices, word_shingles

WIDTH = 5
CONTAINMENT = 0.8
RECALL = 0.999
BLOCK_ITEMS = 50_000
_SMALLEST = 16
_LOOKED_UP = _SMALLEST // 2  # items of more shingles fill over half of the smallest class


def hashes_needed(containment: float = CONTAINMENT, recall: float = RECALL) -> int:
    """Hashes for the wanted recall at the lowest Jaccard similarity of a size class.

    An item of more than ``u/2`` shingles of which a share ``c`` lies in a
    window of ``2u`` has a similarity of at least ``c / (4 + 1 - c)``.
    """
    lowest = containment / (5 - containment)
    return math.ceil(math.log(1 - recall) / math.log(1 - lowest))


def _hits(values: np.ndarray, items: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``wanted`` and the items that have the value there; ``values`` is sorted."""
    left = np.searchsorted(values, wanted, "left")
    hit = np.flatnonzero(values[np.minimum(left, len(values) - 1)] == wanted)
    many = np.searchsorted(values, wanted[hit], "right") - left[hit]
    at = np.repeat(left[hit] - np.cumsum(many) + many, many) + np.arange(many.sum())
    return np.repeat(hit, many), items[at]


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Signatures and shingles of one block of items, ready to be searched."""

    def __init__(self, ids: list[int], texts: list[str | None], containment: float, recall: float):
        self.containment = containment
        self.multipliers = _multipliers(hashes_needed(containment, recall))
        shingles = word_shingles(pa.array(texts, pa.string()), WIDTH)
        sets = [np.unique(shingles.hashes[a:b]) for a, b in zip(shingles.first, shingles.first[1:])]
        kept = [i for i, s in enumerate(sets) if len(s)]
        self.ids = np.array([ids[i] for i in kept], np.int64)
        self.sets = [sets[i] for i in kept]
        sizes = np.array([len(s) for s in self.sets], np.int64)
        words = np.array([len((texts[i] or "").encode().split(None, WIDTH)) for i in kept], np.int64)
        #: For each number of words under five: the items' hashes, sorted, and whose they are.
        self.runs = {int(w): self._lookup(np.flatnonzero(words == w)) for w in np.unique(words[words < WIDTH])}
        #: The same for the rarest shingles of small items.
        self.rarest = self._lookup(np.flatnonzero((words >= WIDTH) & (sizes <= _LOOKED_UP)))
        classes = np.maximum(np.ceil(np.log2(np.maximum(sizes, 1) / _SMALLEST)), 0).astype(int)
        #: For each size class and hash: the items' minima, sorted, and whose they are.
        self.minima: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for k in np.unique(classes):
            of_class = np.flatnonzero((classes == k) & (sizes > _LOOKED_UP))
            if not len(of_class):
                continue
            table = np.array([[(self.sets[i] * m).min() for m in self.multipliers] for i in of_class])
            orders = np.argsort(table, axis=0)
            self.minima[int(k)] = [(table[o, h], of_class[o]) for h, o in enumerate(orders.T)]

    def _lookup(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """So many of each item's shingles, rare ones first, that no document with enough of it lacks them all."""
        if not len(items):
            return np.zeros(0, np.uint64), items
        values, often = np.unique(np.concatenate([self.sets[i] for i in items]), return_counts=True)
        chosen = []
        for i in items:
            shingles = self.sets[i]
            spare = len(shingles) - max(math.ceil(self.containment * len(shingles) - 1e-9), 1)
            chosen.append(shingles[np.argsort(often[np.searchsorted(values, shingles)], kind="stable")[: spare + 1]])
        found, owner = np.concatenate(chosen), np.repeat(items, [len(c) for c in chosen])
        order = np.argsort(found)
        return found[order], owner[order]

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Pairs (document, item) of a batch that agree in a minimum or a rare shingle: rows of two numbers."""
        counts = np.diff(first)
        blocks = -(-counts // _SMALLEST)
        filled = np.flatnonzero(blocks)
        found = [np.zeros((0, 2), np.int64)]
        if len(filled) and len(self.rarest[0]):
            at, items = _hits(*self.rarest, hashes)
            found.append(np.stack([np.searchsorted(first, at, "right") - 1, items], axis=1))
        if not len(filled) or not self.minima:
            return np.unique(np.concatenate(found), axis=0)
        begins = np.repeat(first[:-1], blocks) + _SMALLEST * (
            np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        )
        for h, multiplier in enumerate(self.multipliers):
            lows, owner = np.minimum.reduceat(hashes * multiplier, begins), np.repeat(np.arange(len(counts)), blocks)
            for k in range(max(self.minima) + 1):
                if k:  # two neighbours become one block of the next class
                    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                    paired = np.append(owner[1:] == owner[:-1], False)
                    joined = np.where(paired, np.minimum(lows, np.append(lows[1:], 0)), lows)
                    lows, owner = joined[place % 2 == 0], owner[place % 2 == 0]
                if k in self.minima:
                    same = np.append(owner[1:] == owner[:-1], False)
                    windows = np.where(same, np.minimum(lows, np.append(lows[1:], 0)), lows)
                    at, items = _hits(*self.minima[k][h], windows)
                    found.append(np.stack([owner[at], items], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item id, containment) for every text and item at or above the bound."""
        hashes, first = word_shingles(texts, WIDTH)
        results, last, present = [], -1, None
        for text, item in self.candidates(hashes, first).tolist():
            if text != last:
                last, present = text, np.unique(hashes[first[text] : first[text + 1]])
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(present, wanted), len(present) - 1)
            share = float(np.mean(present[at] == wanted))
            if share >= self.containment:
                results.append((text, int(self.ids[item]), share))
        for width, lookup in self.runs.items():
            hashes, first = word_shingles(texts, width)
            at, items = _hits(*lookup, hashes)
            pairs = np.unique(np.stack([np.searchsorted(first, at, "right") - 1, items], axis=1), axis=0)
            results += [(text, int(self.ids[item]), 1.0) for text, item in pairs.tolist()]
        return results


def find_contained(
    documents: DataFrame,
    items: DataFrame,
    containment: float = CONTAINMENT,
    recall: float = RECALL,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """``doc_id, item_id, containment`` for every benchmark item found in a document.

    ``documents`` has ``doc_id, text``; ``items`` has ``item_id, text``. Null and
    blank texts contain nothing and are contained in nothing. An item of under
    five words is contained where its words stand in a row. Repeated ids are
    searched row by row. Other columns are ignored. ``block_items`` bounds the
    items held in memory at once.
    """
    spark = documents.sparkSession
    items = items.select("item_id", "text")
    blocks = max(1, -(-items.count() // block_items))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, item_id long, containment double"
    found = []
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).select("item_id", "text").toArrow()
        index = ItemIndex(rows["item_id"].to_pylist(), rows["text"].to_pylist(), containment, recall)
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    rows = shared.value.search(part["text"])
                    at = [r[0] for r in rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["doc_id"].cast(pa.int64()).take(pa.array(at, pa.int64())),
                            pa.array([r[1] for r in rows], pa.int64()),
                            pa.array([r[2] for r in rows], pa.float64()),
                        ],
                        ["doc_id", "item_id", "containment"],
                    )

        found.append(texts.mapInArrow(search, schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents: ``doc_id, item_id, containment``."""
    return find_contained(
        spark.read.parquet(f"{source_dir}/documents.parquet"),
        spark.read.parquet(f"{source_dir}/benchmark.parquet"),
    )
