"""Piece codec and token alignment against the tokenizer libraries and plain counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from torque.llm import alignment, pieces

DOCUMENT = "doc_id long, text string, n_a long, slice long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with odd characters, white space and token-like strings."""
    rng = random.Random(4)
    letters = list(" ▁abcde.,_(){}\n\t\x00é漢字\U0001f600́</s>0x41thein")
    mixed = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(120)]
    plain = [" ".join(rng.choices(["the", "alignment", "of", "tokens", "isn't", "naïve"], k=30)) for _ in range(60)]
    odd = [None, "", " ", "  a", "<|endoftext|> <s>", "=" * 3000, "漢" * 2000, plain[0], plain[0], "the " * 5000,
           "a" + "\n" * 2500 + "b", " " * 1999 + "a"]
    return [*mixed, *plain, *odd]


@pytest.fixture(scope="module")
def documents(spark, texts):
    ids = [None if i == 3 else min(i, 150) for i in range(len(texts))]
    return spark.createDataFrame([(i, t, 5, 6) for i, t in zip(ids, texts)], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def codec() -> pieces.PieceCodec:
    return pieces.PieceCodec(pieces.tokenizer_file(pieces.MODEL))


def test_codec_equals_the_library(codec, texts):
    plain = [t or "" for t in texts]
    ids, agrees = codec.encode(plain)
    assert ids == codec.library.encode(plain) and all(agrees)
    assert [codec.decode(i) for i in ids] == codec.library.decode(ids)


def test_decoding_any_ids_equals_the_library(codec):
    rng = np.random.default_rng(2)
    ids = rng.integers(0, codec.library.vocab_size(), (300, 12)).tolist() + rng.integers(3, 300, (300, 12)).tolist()
    assert [codec.decode(i) for i in ids] == codec.library.decode(ids)


def test_pieces_with_inner_spaces_keep_a_text_whole():
    assert pieces.segment_pattern(["▁a", "a▁b"]).findall("▁a▁b") == ["▁a▁b"]
    assert pieces.segment_pattern(["▁a", "ab", "12"]).findall("▁ab1▁▁c") == ["▁ab", "1", "▁▁", "c"]


def test_encoded_rows(spark, documents, texts, codec):
    got = pieces.encode_texts(documents, pieces.tokenizer_file(pieces.MODEL)).collect()
    assert len(got) == len(texts) and all(r.agrees for r in got)
    want = Counter()
    for text in texts:
        ids = codec.library.encode(text or "", add_eos=True)
        written = " ".join(map(str, ids))
        want[len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (written, codec.library.decode(ids)))] += 1
    assert Counter((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == want
    assert pieces.encode_texts(documents.limit(0), pieces.tokenizer_file(pieces.MODEL)).count() == 0


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The same figures, one token at a time."""
    sides = [alignment.byte_side(alignment.tokenizer_file(alignment.BYTE_LEVEL)),
             alignment.piece_side(alignment.tokenizer_file(pieces.MODEL))]
    found = []
    for text in texts:
        encoded = [side.encode(text or "") for side in sides]
        if not text or any(b"".join(s.tokens[i] for i in ids) != (" " + text).encode() for s, ids in zip(sides, encoded)):
            found.append(([], [], [], Counter()))
            continue
        ends = [np.cumsum([len(s.tokens[i]) for i in ids]).tolist() for s, ids in zip(sides, encoded)]
        groups, links, start = [], Counter(), 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            a, b = [[i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip(encoded, ends)]
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links.update((x, y) for x in a for y in b)
            start = end
        found.append((*encoded, groups, links))
    counts = Counter(pair for *_, links in found for pair in links)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [
        (
            len(a), len(b), len(groups), links.total(),
            sum(t for p, t in links.items() if counts[p] == highest[p[0]]), sum(t * counts[p] for p, t in links.items()),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for a, b, groups, links in found
    ]


@pytest.mark.parametrize("slice_bytes, wide", [(4_000_000, 1 << 20), (3000, 50)])
def test_alignment_equals_plain_counting(documents, texts, slice_bytes, wide):
    got = alignment.align_texts(
        documents, alignment.tokenizer_file(alignment.BYTE_LEVEL), alignment.tokenizer_file(pieces.MODEL),
        slice_bytes=slice_bytes, wide_group=wide,
    ).collect()
    assert Counter(tuple(r[1:]) for r in got) == Counter(plain_alignment(texts))
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in documents.collect())


def test_runs_merge_block_by_block():
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 60_000, n), return_counts=True) for n in (40_000, 30_000, 3, 0)]
    pairs, counts = alignment.merge_runs(runs)
    want = np.bincount(np.concatenate([r[0] for r in runs]), np.concatenate([r[1] for r in runs])).astype(int)
    assert pairs.tolist() == np.flatnonzero(want).tolist() and counts.tolist() == want[want > 0].tolist()


def test_alignment_of_nothing(documents):
    files = alignment.tokenizer_file(alignment.BYTE_LEVEL), alignment.tokenizer_file(pieces.MODEL)
    assert alignment.align_texts(documents.limit(0), *files).count() == 0
    assert [r.n_links for r in alignment.align_texts(documents.where("text = ''"), *files).collect()] == [0]
