"""SentencePiece encoding and decoding with a merge-type vocabulary.

A text starts as single characters. An agenda holds all adjacent pairs that form
a piece, best score first and leftmost among equals; the top pair is merged and
its new neighbours join the agenda, until no pair is left. Characters outside
the vocabulary become byte pieces.

No merge crosses from a character to a neighbour that it never stands beside in
any piece, so texts are cut there, and each different segment is merged once
while it stays in the cache. The segments that are new in an Arrow batch are also
encoded by the ``sentencepiece`` library. Where the two differ, the library's ids
count, and a text with such a segment says so.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from torque.llm.wordhash import text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_EDGE = "\n"  # stands alone in every vocabulary, so what follows it is encoded as inside a text
_SHORT = 40
_NEVER = float("inf")
_CACHE_BYTES = 100_000_000
_ENTRY_BYTES = 300


def _byte_by_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("torque-byte-by-byte", _byte_by_byte)


def token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id stands for; control ids stand for none."""
    found = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i):
            found.append(b"")
        else:
            found.append((" ⁇ " if model.is_unknown(i) else piece.replace(SPACE, " ")).encode())
    return found


def segment_pattern(pieces: list[str]) -> re.Pattern:
    """Matches the parts of a text that are merged independently of each other."""
    groups: list[set[str]] = []
    for piece in pieces:
        chars = set(piece.lstrip(SPACE))
        if SPACE in chars:
            return re.compile("(?s).+")
        if len(piece) > 1 and chars:
            touching = [g for g in groups if g & chars]
            groups = [g for g in groups if not g & chars] + [chars.union(*touching)]
    groups.sort(key=len, reverse=True)
    kinds = [set().union(*groups[:1]), set().union(*groups[1:])]  # a few large classes match faster
    runs = [f"{SPACE}*[{''.join(map(re.escape, sorted(g)))}]+" for g in kinds if g]
    return re.compile("(?s)" + "|".join([*runs, f"{SPACE}+", "."]))


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a serialised model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = range(self.library.vocab_size())
        pieces = {
            self.library.id_to_piece(i): i for i in size
            if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))
        }
        self.ids = pieces
        self.order = {piece: -self.library.get_score(i) for piece, i in pieces.items()}
        self.bytes_of = token_bytes(self.library)
        self.byte_ids = {b: i for i, b in enumerate(self.bytes_of) if self.library.is_byte(i)}
        self.pattern = segment_pattern(list(pieces))
        self.end = self.library.eos_id()
        self.edge = len(self.library.encode(_EDGE))
        self.cache: dict[str, tuple[int, ...]] = {}
        self.differing: set[str] = set()
        self.cached = 0

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment, by the agenda of adjacent pairs."""
        found = []
        for symbol in (self._merge_short if len(segment) <= _SHORT else self._merge_long)(list(segment)):
            known = self.ids.get(symbol)
            found += [self._byte(b) for b in symbol.encode()] if known is None else [known]
        return found

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """A few pairs are searched faster than kept in a heap."""
        order = self.order.get
        agenda = [order(a + b, _NEVER) for a, b in pairwise(symbols)]
        while agenda and (top := min(agenda)) != _NEVER:
            at = agenda.index(top)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del agenda[at]
            if at:
                agenda[at - 1] = order(symbols[at - 1] + symbols[at], _NEVER)
            if at < len(agenda):
                agenda[at] = order(symbols[at] + symbols[at + 1], _NEVER)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        last = len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        order, push, pop = self.order, heapq.heappush, heapq.heappop
        agenda = [(order[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(symbols)) if a + b in order]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = pop(agenda)
            right = after[left]
            if right == last or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two was merged with another neighbour since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < last:
                before[right] = left
                if (wider := pair + symbols[right]) in order:
                    push(agenda, (order[wider], left, wider))
            if (left := before[left]) >= 0 and (wider := symbols[left] + pair) in order:
                push(agenda, (order[wider], left, wider))
        return [symbol for symbol in symbols if symbol]

    def _byte(self, value: int) -> int:
        return self.byte_ids.get(bytes([value]), self.library.unk_id())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The ids of each text, without an end id, and whether the library merges all its segments alike."""
        segments = [self.pattern.findall(text) for text in self.library.normalize(texts)]
        if self.cached > _CACHE_BYTES:
            self.cache, self.differing, self.cached = {}, set(), 0
        cache = self.cache
        new = list(set(chain.from_iterable(segments)) - cache.keys())
        expected = self.library.encode([_EDGE + segment for segment in new], num_threads=1)
        for segment, ids in zip(new, expected):
            if self.merge(segment) != ids[self.edge :]:
                self.differing.add(segment)
            cache[segment] = tuple(ids[self.edge :])
            self.cached += _ENTRY_BYTES + 12 * len(segment)
        found = [list(chain.from_iterable(map(cache.__getitem__, s))) for s in segments]
        return found, [not self.differing or self.differing.isdisjoint(s) for s in segments]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; each byte that belongs to no character becomes U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "torque-byte-by-byte")
        opens_with_space = ids and self.library.id_to_piece(ids[0]).startswith(SPACE)
        return text[1:] if opens_with_space else text


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


_ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean"


@cache
def _codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker process, so that its cache stays warm."""
    return PieceCodec(model)


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        names = [str(i) for i in range(len(codec.bytes_of))]
        for batch in batches:
            for part in text_slices(batch, "text"):
                encoded, agrees = codec.encode([t or "" for t in part["text"].to_pylist()])
                for ids in encoded:
                    ids.append(codec.end)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], pa.array(map(len, encoded), pa.int64()),
                        pa.array([_sha256(" ".join(map(names.__getitem__, ids))) for ids in encoded], pa.string()),
                        pa.array(map(_sha256, codec.library.decode(encoded, num_threads=1)), pa.string()),
                        pa.array(agrees),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees"],
                )

    return run


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every row.

    ``documents`` has ``doc_id, text``; ids end with the model's end id. A null text
    counts as empty and has only the end id. ``doc_id`` may be null or repeated:
    each row is encoded by itself. ``agrees`` is false where this module's codec
    and the library differ. Other columns are ignored.
    """
    return documents.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(_encode(model), _ENCODED)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default of the folder that ``TOKENIZER_DIR`` names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encode_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded with the piece vocabulary and decoded again."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return encode_texts(documents, tokenizer_file(MODEL, tokenizers))
