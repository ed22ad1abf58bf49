"""Exact removal of long byte strings that occur more than once in a corpus.

A byte goes when a string of ``MATCH`` bytes that covers it also starts
anywhere else, in the same document or another. Strings are never compared with
all others. Each string is named after the first sampled position inside it;
positions are sampled by a hash of the bytes that follow, so equal strings
have equal names wherever they stand. Neighbouring strings with the same sampled
position share most of their bytes, and this common core is their key:

1. One scan counts the keys. A bitmap of fixed size marks those seen twice.
2. A second scan settles what repeats within a few documents on the spot, and
   sends the text around marked keys to the key's task, which compares all
   strings there. False marks cost work, never a wrong result.
   Keys seen very often, such as those at the edges of a licence that many
   documents hold, would overload that task. Their strings are counted one by
   one instead, so each goes its own way.
3. The repeated spans of each document are merged and cut out.

Strings without a sampled position are their own key, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.wordhash import RangeHasher, TextBuffer, text_buffer, text_slices
from torque.llm.workspace import stored

MATCH = 400
_GRAM = 32  # bytes that decide whether a position is sampled
_SAMPLE_BITS = 6  # one position in 64
_SPAN_BITS = 7  # up to 128 neighbouring strings share a key
_MAP_BITS = 27
_HEAVY = 5000  # a key seen more often has its strings counted one by one
_SLICE_BYTES = 1_000_000  # repeats within a slice are settled on the spot
_WORK_BYTES = 250_000  # looked at together; a string takes about 100 bytes of memory meanwhile


class Groups(NamedTuple):
    """Runs of neighbouring strings: those starting at ``first..last`` of text ``owner``."""

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray


def string_groups(buffer: TextBuffer) -> Groups:
    """The groups of all strings, found a few texts at a time to bound memory."""
    data, offsets = buffer
    edges = [0, *(np.flatnonzero(np.diff(offsets[:-1] // _WORK_BYTES)) + 1).tolist(), len(offsets) - 1]
    found = []
    for a, b in zip(edges, edges[1:]):
        start = offsets[a]
        key, first, last, owner = _groups_of(TextBuffer(data[start : offsets[b]], offsets[a : b + 1] - start))
        found.append((key, first + start, last + start, owner + a))
    return Groups(*map(np.concatenate, zip(*found)))


def _groups_of(buffer: TextBuffer) -> Groups:
    data, offsets = buffer
    counts = np.maximum(np.diff(offsets) - MATCH + 1, 0)
    if not counts.sum():
        none = np.zeros(0, np.int64)
        return Groups(none.astype(np.uint64), none, none, none)
    hasher = RangeHasher(data)
    sampled = hasher(slice(len(data) - _GRAM + 1), slice(_GRAM, None)) >> np.uint64(64 - _SAMPLE_BITS) == 0
    places = np.append(np.flatnonzero(sampled), len(data) + MATCH)
    starts = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    passed = np.concatenate([[0], np.cumsum(sampled)])
    place = places[passed[starts]]
    ahead = place - starts
    alone = ahead > MATCH - _GRAM
    part = ahead >> _SPAN_BITS
    new = np.ones(len(starts), bool)
    new[1:] = alone[1:] | alone[:-1] | (place[1:] != place[:-1]) | (part[1:] != part[:-1])
    head = np.flatnonzero(new)
    first, last = starts[head], starts[np.append(head[1:], len(starts)) - 1]
    alone, part = alone[head], part[head]
    core = np.where(alone, first, place[head] - (part << _SPAN_BITS))
    length = np.where(alone, MATCH, MATCH - (1 << _SPAN_BITS) + 1)
    key = hasher(core, core + length) + np.where(alone, 0, part + 1).astype(np.uint64)
    return Groups(key, first, last, np.searchsorted(offsets, first, "right") - 1)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE_BYTES):
            keys, counts = np.unique(string_groups(text_buffer(part["text"])).key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


class KeyMaps(NamedTuple):
    """Keys by their lowest bits: a bitmap of those to compare in one task, and a sorted list of the few heavy ones."""

    light: np.ndarray
    heavy: np.ndarray


def repeated_keys(texts: DataFrame, heavy: int = _HEAVY) -> KeyMaps:
    """The keys that occur more than once; those above ``heavy`` times are listed apart."""
    keys = texts.select("text").mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    place = F.col("key").bitwiseAND(F.lit((1 << _MAP_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    bits = keys.where("n > 1").select(
        F.shiftright(place, 6).cast("int").alias("word"), bit.alias("bit"),
        F.when(F.col("n") > heavy, bit).otherwise(F.lit(0)).alias("heavy"),
    )
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits"), F.bit_or("heavy").alias("heavy")).toArrow()
    at, bits, often = (np.asarray(words[c]) for c in ("word", "bits", "heavy"))
    light = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    light[at] = bits & ~often
    at, often = at[often != 0], often[often != 0]
    word, bit = np.nonzero(often[:, None] >> np.arange(64) & 1)
    return KeyMaps(light.view(np.uint64), np.sort(at[word].astype(np.uint64) * np.uint64(64) + bit.astype(np.uint64)))


def _lowest_bits(groups: Groups) -> np.ndarray:
    return groups.key & np.uint64((1 << _MAP_BITS) - 1)


def _light(groups: Groups, maps: KeyMaps) -> Groups:
    word = maps.light[_lowest_bits(groups) >> np.uint64(6)] >> (groups.key & np.uint64(63))
    return Groups(*(x[word & np.uint64(1) == 1] for x in groups))


def _heavy(groups: Groups, maps: KeyMaps) -> Groups:
    heavy = np.isin(_lowest_bits(groups), maps.heavy)
    return Groups(*(x[heavy] for x in groups))


def _strings(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group and the start of every string; group i has ``counts[i]`` from ``first[i]`` on."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, first[group] + np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _runs(starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring strings of one owner."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(new)
    return head, np.append(head[1:], len(starts))[: len(head)] - 1


def _around_repeats(shared):
    """Text around marked keys, once per slice, and the spans that repeat within the slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                buffer = text_buffer(part["text"])
                key, first, last, owner = _light(string_groups(buffer), shared.value)
                if not len(key):
                    continue
                end = last + MATCH
                around = RangeHasher(buffer.data)(first, end)
                _, sent, which, often = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                known = np.flatnonzero(often[which] > 1)
                new = np.ones(len(known), bool)
                new[1:] = (owner[known[1:]] != owner[known[:-1]]) | (first[known[1:]] > end[known[:-1]])
                head = np.flatnonzero(new)
                begins, ends = known[head], known[np.append(head[1:], len(known))[: len(head)] - 1]
                data, none = buffer.data.tobytes(), [None] * len(begins)
                rows = part["row"].take(pa.array(np.concatenate([owner[sent], owner[begins]])))
                place = np.asarray(rows)[len(sent) :]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([key[sent].view(np.int64), place])), rows,
                        pa.array(np.concatenate([first[sent], first[begins]]) - buffer.offsets[np.concatenate([owner[sent], owner[begins]])]),
                        pa.array(np.concatenate([end[sent] - first[sent], end[ends] - first[begins]])),
                        pa.array([data[a:b] for a, b in zip(first[sent].tolist(), end[sent].tolist())] + none, pa.binary()),
                    ],
                    ["key", "row", "at", "size", "around"],
                )

    return run


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted input in pieces that never split a key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch["key"])
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut or (rest and len(keys) and rest[-1]["key"][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        if len(keys):
            rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _portions(table: pa.Table) -> Iterator[pa.Table]:
    """The table cut between keys where its texts reach ``_WORK_BYTES``, to bound memory."""
    keys, ends = np.asarray(table["key"]), np.cumsum(np.asarray(table["size"]))
    heads = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    edges = [0, *heads[np.diff(ends[heads - 1] // _WORK_BYTES, prepend=0) > 0].tolist(), len(table)]
    for a, b in zip(edges, edges[1:]):
        yield table.slice(a, b - a)


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chain.from_iterable(map(_portions, _whole_keys(batches))):
        known = table.filter(pc.is_null(table["around"])).combine_chunks()
        begin = np.asarray(known["at"])
        yield from pa.table(
            {"row": known["row"], "begin": begin, "end": begin + np.asarray(known["size"])}
        ).to_batches()
        table = table.filter(pc.is_valid(table["around"]))
        if not len(table):
            continue
        texts = table["around"].combine_chunks().cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        offsets = ends - ends[0]
        counts = np.diff(offsets) - MATCH + 1
        row, starts = _strings(offsets[:-1], counts)
        _, which, often = np.unique(RangeHasher(data)(starts, starts + MATCH), return_inverse=True, return_counts=True)
        again = np.flatnonzero(often[which] > 1)
        row, starts = row[again], starts[again]
        head, tail = _runs(starts, row)
        at = np.asarray(table["at"])[row[head]] - offsets[row[head]]
        yield pa.RecordBatch.from_arrays(
            [
                table["row"].combine_chunks().take(pa.array(row[head])),
                pa.array(at + starts[head]), pa.array(at + starts[tail] + MATCH),
            ],
            ["row", "begin", "end"],
        )


def _heavy_strings(shared):
    """Strings under heavy keys that a slice holds once, one of each that it holds more often, and the spans of the latter.

    ``string`` is null for a span, which is settled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                buffer = text_buffer(part["text"])
                _, first, last, owner = _heavy(string_groups(buffer), shared.value)
                if not len(first):
                    continue
                group, starts = _strings(first, last - first + 1)
                owner = owner[group]
                strings, sent, which, often = np.unique(
                    RangeHasher(buffer.data)(starts, starts + MATCH),
                    return_index=True, return_inverse=True, return_counts=True,
                )
                again = np.flatnonzero(often[which] > 1)
                head, tail = (again[x] for x in _runs(starts[again], owner[again]))
                at = np.concatenate([sent, head])
                begin = starts[at] - buffer.offsets[owner[at]]
                length = np.concatenate([np.full(len(sent), MATCH), starts[tail] - starts[head] + MATCH])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.append(strings.view(np.int64), np.zeros(len(head), np.int64)), mask=np.arange(len(at)) >= len(sent)),
                        pa.array(np.append(often, np.zeros(len(head), np.int64))),
                        part["row"].take(pa.array(owner[at])), pa.array(begin), pa.array(begin + length),
                    ],
                    ["string", "n", "row", "begin", "end"],
                )

    return run


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted single strings as spans."""
    for batch in batches:
        row, begin = np.asarray(batch["row"]), np.asarray(batch["begin"])
        head, tail = _runs(begin, row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[head]), pa.array(begin[head]), pa.array(begin[tail] + MATCH)], ["row", "begin", "end"]
        )


def _heavy_spans(texts: DataFrame, shared) -> DataFrame:
    """Repeated spans under heavy keys. A string is sent once per slice, however many documents hold it."""
    spans = "row long, begin long, end long"
    found = stored(texts.select("text", "row").mapInArrow(_heavy_strings(shared), f"string long, n long, {spans}"), "heavy-strings")
    strings = found.where("string is not null")
    repeated = strings.groupBy("string").agg(F.sum("n").alias("all")).where("all > 1").select("string")
    single = strings.where("n = 1").join(repeated, "string").select("row", "begin").distinct()
    joined = single.repartition("row").sortWithinPartitions("row", "begin").mapInArrow(_join_neighbours, spans)
    return found.where("string is null").select("row", "begin", "end").unionByName(joined)


def around_light_keys(texts: DataFrame, shared) -> DataFrame:
    """What the tasks of the light keys compare: ``key, row, at, size, around``."""
    return texts.select("text", "row").mapInArrow(
        _around_repeats(shared), "key long, row long, at long, size long, around binary"
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE_BYTES):
            kept, spans = [], []
            for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                data, merged = (text or "").encode(), []
                for begin, end in sorted((s["begin"], s["end"]) for s in found or []):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([begin, end])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"begin": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"], pa.array([len((t or "").encode()) for t in part["text"].to_pylist()], pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_bytes", "kept", "removed"],
            )


def cut_repeats(documents: DataFrame, heavy: int = _HEAVY) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``documents`` (``doc_id, text``).

    ``kept`` holds the remaining bytes, which may end inside a character;
    ``removed`` lists the maximal removed spans. Null texts count as empty, and
    texts under ``MATCH`` bytes stay whole. Repeated rows are repeats of each
    other. Other columns are ignored. No task compares more than ``heavy``
    surroundings of one key.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    maps = repeated_keys(texts, heavy)
    shared = documents.sparkSession.sparkContext.broadcast(maps)
    spans = around_light_keys(texts, shared).repartition("key").sortWithinPartitions("key").mapInArrow(
        _repeated_spans, "row long, begin long, end long"
    )
    if len(maps.heavy):
        spans = spans.unionByName(_heavy_spans(texts, shared))
    spans = stored(spans, "repeated-spans").groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, removed array<struct<begin:long,end:long>>"
    )


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return cut_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
