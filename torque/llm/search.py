"""Ranked lexical search over a block-compressed inverted index.

Documents are indexed in shards. A shard holds, for each of its terms, the documents
and frequencies in compressed blocks; beside each block stand its last document, its
highest frequency and its shortest document, which bound every score inside it without
opening it.

A query ranks a shard's lists by the highest score each can give. Lists whose bounds
together reach the score of the best documents so far are essential: only they can
bring in new candidates, so they are read whole. The others are looked up for the
candidates left, and a candidate whose block bound can't lift it into the result is
rejected before that block is decompressed. A task carries its best documents from
shard to shard, and the tasks' results are merged at the end.

Scores are whole numbers, so the result doesn't depend on shards or their order. Terms
are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torque.llm.wordhash import RangeHasher, find_words, text_buffer, text_slices
from torque.llm.workspace import stored

TOP = 20
BLOCK = 64
SHARD_WORDS = 4_000_000
SHARD_DOCUMENTS = 1 << 16
QUERY_TERMS = 1_000_000
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``terms, first``: text i has the terms ``terms[first[i]:first[i + 1]]``; only A-Z are lower-cased."""
    buffer = text_buffer(texts)
    words = find_words(buffer, _BETWEEN)
    return RangeHasher(_LOWER[buffer.data])(words.starts, words.ends).view(np.int64), words.first


def write_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers in 7-bit groups, low ones first, and where each number ends."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >= np.uint64(1 << bits)
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        part = (values[has] >> np.uint64(7 * k)) & np.uint64(127)
        out[ends[has] - sizes[has] + k] = part | np.where(sizes[has] > k + 1, 128, 0).astype(np.uint64)
    return out, ends


def read_numbers(data: np.ndarray) -> np.ndarray:
    """What ``write_numbers`` wrote."""
    last = np.flatnonzero(data < 128)
    first = np.append(0, last[:-1] + 1)
    shifts = 7 * (np.arange(len(data)) - np.repeat(first, last - first + 1))
    return np.add.reduceat((data & 127).astype(np.int64) << shifts, first) if len(last) else np.zeros(0, np.int64)


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive byte strings as an Arrow column, without a loop over them."""
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


_INDEX = "shard long, term long, documents long, words long, bounds binary, postings binary"
_NAMES = ["shard", "term", "documents", "words", "bounds", "postings"]
_BOUNDS = 4  # last document, highest frequency, shortest document, end of the block's bytes


def _shard(shard: int, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    """A row for the shard's documents, then one for each term."""
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([shard]), pa.array([None], pa.int64()), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
            pa.array([ids.tobytes()]), pa.array([lengths.tobytes()]),
        ],
        _NAMES,
    )
    if not len(terms):
        return
    different, place = np.unique(terms, return_inverse=True)
    postings, frequency = np.unique(place * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    place, document = postings // len(ids), postings % len(ids)
    held = np.bincount(place)
    rank = np.arange(len(place)) - np.repeat(np.cumsum(held) - held, held)
    start = np.flatnonzero(rank % block == 0)
    step = np.diff(document, prepend=0)
    step[start] = document[start]
    data, ends = write_numbers(np.column_stack([step, frequency]).ravel())
    end = np.append(start[1:], len(place))
    list_end = np.cumsum(held)
    bytes_before = np.append(0, ends[2 * list_end - 1])
    bounds = np.column_stack(
        [
            document[end - 1], np.maximum.reduceat(frequency, start), np.minimum.reduceat(lengths[document], start),
            ends[2 * end - 1] - bytes_before[place[start]],
        ]
    ).astype(np.int32)
    blocks = np.cumsum(-(-held // block))
    rows = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(held), shard)), pa.array(different), pa.array(held), pa.nulls(len(held), pa.int64()),
            _binaries(bounds.view(np.uint8).ravel(), blocks * bounds.itemsize * _BOUNDS), _binaries(data, bytes_before[1:]),
        ],
        _NAMES,
    )
    for at in range(0, len(held), 10_000):
        yield rows.slice(at, 10_000)


def _index(block: int, shard_words: int, shard_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, lengths, terms, words, rows = [], [], [], 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for at in range(0, len(part), shard_documents):
                    piece = part.slice(at, shard_documents)
                    found, first = term_hashes(piece["text"])
                    if rows and (words + len(found) > shard_words or rows + len(piece) > shard_documents):
                        yield from _shard(shard, *map(np.concatenate, (ids, lengths, terms)), block)
                        shard, ids, lengths, terms, words, rows = shard + 1, [], [], [], 0, 0
                    ids.append(np.asarray(piece["doc_id"], np.int64))
                    lengths.append(np.diff(first))
                    terms.append(found)
                    words, rows = words + len(found), rows + len(piece)
        if rows:
            yield from _shard(shard, *map(np.concatenate, (ids, lengths, terms)), block)

    return run


def build_index(
    documents: DataFrame, block: int = BLOCK, shard_words: int = SHARD_WORDS, shard_documents: int = SHARD_DOCUMENTS
) -> DataFrame:
    """The inverted index of ``documents`` (``doc_id, text``), written to the shared folder.

    Each shard has one row without a term, with its documents' ids and lengths, and one
    row per term. Documents without an id can't be named in a result and are left out.
    """
    rows = documents.selectExpr("cast(doc_id AS long) AS doc_id", "text").where("doc_id is not null")
    return stored(rows.mapInArrow(_index(block, shard_words, shard_documents), _INDEX), "text-index")


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    documents: int
    words: int

    def length_factor(self, length: np.ndarray) -> np.ndarray:
        return 75 + 25 * length * self.documents // self.words

    def weight(self, held_by: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held_by + 1)))


def frequency_score(frequency: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * factor)


class PostingList:
    """One term's blocks in a shard; ``bound`` limits the score of each of them."""

    def __init__(self, bounds: bytes, postings: bytes, corpus: Corpus):
        self.last, highest, shortest, self.ends = np.frombuffer(bounds, np.int32).reshape(-1, _BOUNDS).T.astype(np.int64)
        self.data = np.frombuffer(postings, np.uint8)
        self.bound = frequency_score(highest, corpus.length_factor(shortest))
        self.best = int(self.bound.max())
        self.opened: dict[int, tuple] = {}

    def block(self, k: int, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of block ``k`` and their scores; opened once per shard."""
        if k not in self.opened:
            numbers = read_numbers(self.data[self.ends[k - 1] if k else 0 : self.ends[k]])
            documents = np.cumsum(numbers[::2])
            self.opened[k] = documents, frequency_score(numbers[1::2], factors[documents])
        return self.opened[k]


class Best:
    """The highest-scoring documents of one query so far; equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """A document with a lower score can't enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


def search_shard(
    query: list[tuple[int, int]], lists: dict[int, PostingList], ids: np.ndarray, factors: np.ndarray, best: Best
) -> None:
    """Adds the shard's best documents for ``query``, pairs of a term and its weight, to ``best``."""
    found = sorted(((w * lists[t].best, w, t) for t, w in query if t in lists and w), reverse=True)
    rest = np.append(np.cumsum([bound for bound, _, _ in found][::-1])[::-1], 0).tolist()
    total = np.zeros(len(ids), np.int64)
    needed, essential = best.needed, 0
    while essential < len(found) and rest[essential] >= needed:
        _, weight, term = found[essential]
        for k in range(len(lists[term].ends)):
            documents, scores = lists[term].block(k, factors)
            total[documents] += weight * scores
        essential += 1
        if essential & (essential - 1) == 0 and len(ids) > best.top:  # a new floor after 1, 2, 4, ... lists
            needed = max(needed, int(np.partition(total, -best.top)[-best.top]))
    candidates = np.flatnonzero(total + rest[essential] >= needed)
    candidates = candidates[total[candidates] > 0]
    for at in range(essential, len(found)):
        _, weight, term = found[at]
        posting = lists[term]
        where = np.searchsorted(posting.last, candidates)
        reach = np.append(posting.bound, 0)[where]
        hopeful = total[candidates] + weight * reach + rest[at + 1] >= needed
        candidates, where = candidates[hopeful], where[hopeful]
        for k in np.unique(where[where < len(posting.last)]).tolist():
            documents, scores = posting.block(k, factors)
            wanted = candidates[where == k]
            place = np.minimum(np.searchsorted(documents, wanted), len(documents) - 1)
            total[wanted] += np.where(documents[place] == wanted, weight * scores[place], 0)
    candidates = candidates[total[candidates] >= needed]
    best.add(total[candidates], ids[candidates])


_FOUND = "item_id long, doc_id long, score long"


def _search(queries: list[tuple[int, list[tuple[int, int]]]], corpus: Corpus, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        ids, factors, lists = None, None, {}

        def finish() -> None:
            if lists:
                for (_, query), kept in zip(queries, best):
                    search_shard(query, lists, ids, factors, kept)

        for batch in batches:
            for term, bounds, postings in zip(*(batch[c].to_pylist() for c in ("term", "bounds", "postings"))):
                if term is None:
                    finish()
                    lists = {}
                    ids, factors = np.frombuffer(bounds, np.int64), corpus.length_factor(np.frombuffer(postings, np.int64))
                else:
                    lists[term] = PostingList(bounds, postings, corpus)
        finish()
        for (item, _), kept in zip(queries, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kept.ids), item, np.int64)), pa.array(kept.ids), pa.array(kept.scores)],
                ["item_id", "doc_id", "score"],
            )

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            terms, first = term_hashes(part["text"])
            owner = np.repeat(np.asarray(part["item_id"], np.int64), np.diff(first))
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(terms)], ["item_id", "term"])


def search(index: DataFrame, queries: DataFrame, top: int = TOP, query_terms: int = QUERY_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for each row of ``queries`` (``item_id, text``).

    Only scores above 0 count; equal scores rank by ascending id. Texts that share an
    ``item_id`` are one query, with the terms of both. Null or empty queries, queries
    without an id and queries whose terms no document holds return no row.

    All queries are searched against all shards, in blocks of about ``query_terms``
    terms, so that what the tasks are sent doesn't grow with the number of queries.
    """
    spark = index.sparkSession
    totals = index.where("term is null").agg(F.sum("documents"), F.sum("words")).first()
    corpus = Corpus(int(totals[0] or 0), max(1, int(totals[1] or 0)))
    terms = queries.selectExpr("cast(item_id AS long) AS item_id", "text").where("item_id is not null").mapInArrow(
        _query_terms, "item_id long, term long"
    )
    wanted = stored(terms.groupBy("item_id", "term").agg(F.count("*").alias("times")), "query-terms")
    held = index.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("held_by"))
    weighted = stored(wanted.join(held, "term"), "weighted-terms")
    blocks = math.ceil(weighted.count() / query_terms)
    found = None
    for block in range(blocks):
        of_block = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        grouped: dict[int, list] = {}
        for row in of_block.collect():
            grouped.setdefault(row.item_id, []).append((row.term, row.times * corpus.weight(row.held_by)))
        lists = index.join(of_block.select("term").distinct(), "term", "left_semi").unionByName(index.where("term is null"))
        in_shards = lists.select("shard", "term", "bounds", "postings").repartition("shard")
        best = in_shards.sortWithinPartitions("shard", F.asc_nulls_first("term")).mapInArrow(
            _search(list(grouped.items()), corpus, top), _FOUND
        )
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], _FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
