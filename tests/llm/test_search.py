"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from torque.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def every_score(documents, items, top: int = 20) -> set[tuple]:
    """``item, rank, document, score`` by the scoring rule, without an index."""
    counted = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    n = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    found = set()
    for item, wanted in items.items():
        scored = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in wanted}
            score = sum(k * weights[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in wanted.items())
            scored += [(-score, i)] if score > 0 else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """Made-up texts: common and rare words, accents, repeats, copies with equal scores, odd ones."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "Ação", "ação", "A1b2"]
    texts = [" ".join(words[min(int(rng.paretovariate(0.4)), 404)] for _ in range(rng.randint(1, 120))) for _ in range(700)]
    texts += [texts[5]] * 40 + [None, "", "  ", "-- !", "W1,w1;W1", "w2 " * 3000]
    return [*enumerate(texts), (None, texts[5]), (-7, texts[6])]


def test_search_equals_scoring_every_document(spark, documents):
    items = [(1, "w1 W2 w300 w300 ação"), (2, documents[5][1]), (3, documents[6][1]), (4, "w1"), (5, None), (6, "none such"),
             (7, "É"), (8, "w1 w2 w3 w4"), (8, "w17"), (None, "w1")]
    items += [(10 + i, documents[i * 7][1]) for i in range(30)]
    asked: dict[int, Counter] = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, Counter()).update(terms(text))
    rows = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS term", "2 AS shard")
    queries = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3L AS score")
    want = every_score(documents, asked)
    for block, shard_words, shard_documents, query_terms in [(4, 2000, 50, 100), (64, 4_000_000, 1 << 16, 10**6)]:
        index = search.build_index(rows.repartition(3), block, shard_words, shard_documents)
        got = search.search(index, queries, query_terms=query_terms).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_hopeless_blocks_stay_closed():
    """One rare term fills the result, so the common term's blocks without it aren't opened."""
    common = ["often"] * 2000
    texts = [*common[:1000], *["often rare rare rare"] * 20, *common[1000:]]
    found, first = search.term_hashes(pa.array(texts))
    rows = [r for b in search._shard(0, np.arange(len(texts)), np.diff(first), found, 64) for r in b.to_pylist()]
    corpus = search.Corpus(rows[0]["documents"], rows[0]["words"])
    lists = {r["term"]: search.PostingList(r["bounds"], r["postings"], corpus) for r in rows[1:]}
    factors = corpus.length_factor(np.frombuffer(rows[0]["postings"], np.int64))
    query = [(r["term"], corpus.weight(r["documents"]) + 1) for r in rows[1:]]
    best = search.Best(20)
    search.search_shard(query, lists, np.arange(len(texts)), factors, best)
    assert best.ids.tolist() == list(range(1000, 1020))
    often = max(lists.values(), key=lambda x: len(x.ends))
    assert len(often.ends) > 30 and len(often.opened) <= 2


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 300, 16383, 16384, 2**31, 5])
    data, ends = search.write_numbers(values)
    assert search.read_numbers(data).tolist() == values.tolist() and ends[-1] == len(data)


def test_search_of_nothing(spark, documents):
    rows = spark.createDataFrame(documents[:20], "doc_id long, text string")
    queries = rows.selectExpr("doc_id AS item_id", "text")
    assert search.search(search.build_index(rows.limit(0)), queries).count() == 0
    assert search.search(search.build_index(rows), queries.limit(0)).count() == 0
