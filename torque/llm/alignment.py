"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

Both tokenizers cut a text into byte ranges. Where a token of each side ends at the
same byte, a group ends; tokens of both sides in one group are linked. A pair of ids
counts once for each document that holds it linked.

Documents are read in slices. A slice counts its pairs by document, sorts them with
the first side in front and deals them by the first id into zstd-compressed runs, one
per radix partition. Runs of a partition are merged by a heap over their next blocks,
which gives every pair's corpus-wide count and, as all pairs of a first id arrive
together, that id's highest count. The counts then go back to the runs and from there
to the documents of their slice. What is shuffled grows with the pairs of a slice, not
with the documents that hold them, so a very common pair is one record per slice.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from torque.llm.pieces import MODEL, token_bytes, tokenizer_file
from torque.llm.wordhash import text_slices
from torque.llm.workspace import stored

BYTE_LEVEL = "byte_bpe_50k.json"
PARTITIONS = 128
SLICE_BYTES = 2_000_000
FAN_IN = 256
_BLOCK = 8192
LONG_SPACE = re.compile(r"\s{2000}")
# How byte-level vocabularies cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SIDE_BITS = 20  # ids of either side are below 2**20
WIDE_GROUP = 1 << 20


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: ids of a text, and the bytes of every id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


def byte_side(vocabulary: bytes) -> Side:
    """A byte-level tokenizer whose ids are in the order of their merges, given a space before each text.

    ``tiktoken`` encodes with the same vocabulary several times faster, but can't split
    very long white space, which is left to the vocabulary's own library.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    special = tokenizer.get_added_tokens_decoder().keys()
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    tokens = [p.encode() if i in special else bytes(map(alphabet.__getitem__, p)) for i, p in enumerate(pieces)]
    ranks = {t: i for i, t in enumerate(tokens) if i not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return tokenizer.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_ordinary(" " + text)

    return Side(encode, tokens)


def piece_side(model: bytes) -> Side:
    """A piece tokenizer, which adds the space itself."""
    library = SentencePieceProcessor(model_proto=model)
    return Side(library.encode, token_bytes(library))


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length as a zstd frame."""
    return zstandard.compress(b"".join(np.ascontiguousarray(c, np.int64).tobytes() for c in columns), 1)


def unpack(frame: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frame), np.int64).reshape(columns, -1)


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])) if len(sorted_values) else np.zeros(0, int)


def _products(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, groups: int, widest: int):
    """``group, a, b, times`` for all links of a token of each side in one group."""
    n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    first_b = np.cumsum(n_b) - n_b
    wide = n_a * n_b > widest
    narrow = np.flatnonzero(~wide[group_a])
    reach = n_b[group_a[narrow]]
    at = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
    left = np.repeat(narrow, reach)
    yield group_a[left], a[left], b[first_b[group_a[left]] + at], np.ones(len(left), np.int64)
    for g in np.flatnonzero(wide):  # a long stretch without a common end: link its different ids
        ids_a, times_a = np.unique(a[group_a == g], return_counts=True)
        ids_b, times_b = np.unique(b[group_b == g], return_counts=True)
        for start in range(0, len(ids_a), step := max(1, widest // len(ids_b))):
            part, times = ids_a[start : start + step], times_a[start : start + step]
            yield (
                np.full(len(part) * len(ids_b), g), np.repeat(part, len(ids_b)), np.tile(ids_b, len(part)),
                (times[:, None] * times_b).ravel(),
            )


@cache
def _written_ids() -> dict[int, str]:
    """Ids with the mark after them, as far as this process has met them."""
    return {}


class Aligned:
    """The token groups and links of a slice of texts."""

    def __init__(self, texts: list[str | None], left: Side, right: Side, widest: int = WIDE_GROUP):
        encoded: tuple[list, list] = [], []
        for text in texts:
            ids = [side.encode(text) if text else [] for side in (left, right)]
            whole = (" " + text).encode() if text else b""
            same = all(b"".join(map(side.tokens.__getitem__, i)) == whole for side, i in zip((left, right), ids))
            for kept, i in zip(encoded, ids):
                kept.append(np.array(i if same else [], np.int32))
        self.n_a, self.n_b = [np.array([len(x) for x in side], np.int64) for side in encoded]
        a, b = [np.concatenate([*side, np.zeros(0, np.int32)]).astype(np.int64) for side in encoded]
        ends_a, ends_b = np.cumsum(left.lengths[a]), np.cumsum(right.lengths[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        owner = np.zeros(len(common), np.int64)
        owner[group_a] = np.repeat(np.arange(len(texts)), self.n_a)
        self.n_groups = np.bincount(owner, minlength=len(texts))
        self.digests = self._digest_groups(a, b, group_a, group_b)
        per_group = np.bincount(group_a, minlength=len(common)) * np.bincount(group_b, minlength=len(common))
        self.n_links = np.zeros(len(texts), np.int64)
        np.add.at(self.n_links, owner, per_group)
        self.owner, self.links = owner, _products(a, b, group_a, group_b, len(common), widest)

    def _digest_groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """Digests of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        turn = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(turn, kind="stable")
        turn, ids = turn[order], np.concatenate([a, b])[order]
        last = np.append(turn[1:] != turn[:-1], True)[: len(turn)]
        numbers = _written_ids()
        codes = ids + (np.where(last, 1 + turn % 2, 0) << _SIDE_BITS)
        for code in set(np.unique(codes).tolist()) - numbers.keys():
            numbers[code] = f"{code % (1 << _SIDE_BITS)}{',|;'[code >> _SIDE_BITS]}"
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        written = ("".join(map(numbers.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip([0, *ends], ends))
        return [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in written]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``document, pair, times`` for the different pairs of each document, sorted by both."""
        found = []
        for group, a, b, times in self.links:
            document, pair = self.owner[group], a << _SIDE_BITS | b
            order = np.lexsort((pair, document))
            document, pair = document[order], pair[order]
            first = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (pair[1:] != pair[:-1]))[: len(pair)])
            found.append((document[first], pair[first], np.add.reduceat(times[order], first) if len(first) else times))
        document, pair, times = map(np.concatenate, zip(*found))
        if len(found) == 1:
            return document, pair, times
        order = np.lexsort((pair, document))
        document, pair = document[order], pair[order]
        first = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (pair[1:] != pair[:-1])))
        return document[first], pair[first], np.add.reduceat(times[order], first)


_SLICES = (
    "slice long, part int, frame binary, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)


def _slice_rows(slice_id: int, ids: pa.Array, aligned: Aligned) -> pa.RecordBatch:
    """The slice's runs, then its documents with their pairs as places in the slice's sorted pairs."""
    document, pair, times = aligned.pairs()
    different, place, held_by = np.unique(pair, return_inverse=True, return_counts=True)
    parts = (different >> _SIDE_BITS) % PARTITIONS
    runs = [(p, pack(different[parts == p], held_by[parts == p])) for p in np.unique(parts)]
    edges = np.searchsorted(document, np.arange(len(ids) + 1))
    frames = [pack(place[a:b], times[a:b]) for a, b in zip(edges, edges[1:])]
    ahead, rest = len(runs), pa.nulls(len(runs), pa.int64())
    numbers = [pa.concat_arrays([rest, pa.array(c, pa.int64())]) for c in (
        ids, aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links
    )]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(ahead + len(ids), slice_id)),
            pa.array([int(p) for p, _ in runs] + [None] * len(ids), pa.int32()),
            pa.array([frame for _, frame in runs] + frames, pa.binary()),
            *numbers, pa.array([None] * ahead + aligned.digests, pa.string()),
        ],
        ["slice", "part", "frame", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"],
    )


@cache
def _sides(vocabulary: bytes, model: bytes) -> tuple[Side, Side]:
    """Both tokenizers, built once in a worker process."""
    return byte_side(vocabulary), piece_side(model)


def _align(vocabulary: bytes, model: bytes, slice_bytes: int, widest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = _sides(vocabulary, model)
        slice_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", slice_bytes):
                yield _slice_rows(slice_id, part["doc_id"], Aligned(part["text"].to_pylist(), left, right, widest))
                slice_id += 1

    return run


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs with counts from several such runs, counts of equal pairs added up.

    A heap holds the last pair of each run's next block. Up to the lowest of them, all
    runs are known and can be added up at once.
    """
    taken = [0] * len(runs)
    heap = [(run[0][min(_BLOCK, len(run[0])) - 1], i) for i, run in enumerate(runs) if len(run[0])]
    heapq.heapify(heap)
    pairs, counts = [], []
    while heap:
        known = heap[0][0]
        ready = []
        for _, i in heap:
            end = int(np.searchsorted(runs[i][0], known, "right"))
            ready.append((runs[i][0][taken[i] : end], runs[i][1][taken[i] : end]))
            taken[i] = end
        while heap and heap[0][0] <= known:
            _, i = heapq.heappop(heap)
            if taken[i] < len(runs[i][0]):
                heapq.heappush(heap, (runs[i][0][min(taken[i] + _BLOCK, len(runs[i][0])) - 1], i))
        together = np.concatenate([r[0] for r in ready])
        order = np.argsort(together, kind="stable")
        first = _starts(together[order])
        pairs.append(together[order][first])
        counts.append(np.add.reduceat(np.concatenate([r[1] for r in ready])[order], first))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (pairs, counts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's pairs with their count and whether it is the highest of the first id."""

    def counted(part: int, runs: list) -> pa.RecordBatch:
        pairs, counts = merge_runs(runs)
        first = _starts(pairs >> _SIDE_BITS)
        highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([pack(pairs, counts, counts == highest)], pa.binary())], ["part", "frame"]
        )

    part, runs = None, []
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if row["part"] != part and runs:
            yield counted(part, runs)
            runs = []
        part = row["part"]
        runs.append(unpack(row["frame"], 2))
        if len(runs) == FAN_IN:
            runs = [merge_runs(runs)]
    if runs:
        yield counted(part, runs)


def _send_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, the corpus-wide counts of its pairs; the partition's counts come first."""
    table = None
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if row["slice"] is None:
            table = unpack(row["frame"], 3)
            continue
        pairs = unpack(row["frame"], 2)[0]
        at = np.searchsorted(table[0], pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["slice"]]), pa.array([pack(pairs, table[1][at], table[2][at])], pa.binary())], ["slice", "frame"]
        )


_TOTALS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's sums over its links; the counts of its slice come first."""
    frames, counts, best = [], None, None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["n_a"] is None:
                frames = [] if counts is not None else frames
                counts = None
                frames.append(unpack(row["frame"], 3))
                continue
            if counts is None and frames:
                pairs, counts, best = np.concatenate(frames, axis=1)
                order = np.argsort(pairs)
                counts, best = counts[order], best[order]
            place, times = unpack(row.pop("frame"), 2)
            row["n_best"] = int(times @ best[place]) if len(place) else 0
            row["count_sum"] = int(times @ counts[place]) if len(place) else 0
            rows.append(row)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _TOTALS_SCHEMA)


_TOTALS_SCHEMA = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _TOTALS.split(", "))]
)


def align_texts(
    documents: DataFrame, vocabulary: bytes, model: bytes, slice_bytes: int = SLICE_BYTES, wide_group: int = WIDE_GROUP
) -> DataFrame:
    """Token groups and links of every row of ``documents`` (``doc_id, text``), with corpus-wide counts.

    ``n_best`` counts a document's links whose pair has the highest count of its first
    id, ties included; ``count_sum`` adds up the counts of all its links. Null and empty
    texts, and texts that one of the tokenizers changes, have no tokens, zeros and an
    empty digest. ``doc_id`` may be null or repeated: each row is a document. Other
    columns are ignored.
    """
    texts = documents.selectExpr("cast(doc_id AS long) AS doc_id", "text")
    slices = stored(texts.mapInArrow(_align(vocabulary, model, slice_bytes, wide_group), _SLICES), "aligned-slices")
    runs = slices.where("part is not null").select("part", "slice", "frame")
    counted = stored(
        runs.repartition("part").sortWithinPartitions("part").select("part", "frame").mapInArrow(
            _count, "part int, frame binary"
        ),
        "pair-counts",
    )
    first = counted.select("part", F.lit(None).cast("long").alias("slice"), "frame")
    returned = first.unionByName(runs).repartition("part").sortWithinPartitions("part", F.asc_nulls_first("slice"))
    counts = returned.mapInArrow(_send_back, "slice long, frame binary")
    held = slices.where("part is null").drop("part")
    together = held.unionByName(counts, allowMissingColumns=True)
    return (
        together.repartition("slice").sortWithinPartitions("slice", F.asc_nulls_first("n_a")).drop("slice")
        .mapInArrow(_add_up, _TOTALS)
    )


def align_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's links between the byte-level and the piece vocabulary."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return align_texts(documents, tokenizer_file(BYTE_LEVEL, tokenizers), tokenizer_file(MODEL, tokenizers))
