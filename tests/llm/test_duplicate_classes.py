"""Near-duplicate classes without counting links, on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from torque.llm import similarity_join


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def shingles(text: str | None) -> set:
    found = (text or "").split()
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, min(len(found), 1)))}


def classes(texts: list[str | None]) -> list[int]:
    """The smallest position reachable by links, from all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and root[i] != root[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """One large group whose members differ by up to six words, chains that leave it, and odd rows."""
    rng = random.Random(4)
    base = words(rng, 200)
    made = []
    for _ in range(250):
        near = list(base)
        for at in rng.sample(range(200), rng.randint(0, 6)):
            near[at] = "changed" + str(rng.randint(0, 10**6))
        made.append(near)
    for _ in range(5):
        chain = list(base)
        for _ in range(8):
            at = rng.randint(0, 180)
            chain = chain[:at] + words(rng, 9) + chain[at + 9 :]
            made.append(chain)
    rng.shuffle(made)
    return [*(" ".join(w) for w in made), " ".join(made[0]), None, "", " \t", "one two", "one two"]


@pytest.mark.parametrize("block", [256, 16, 4])
def test_classes_equal_all_pairs(spark, texts, block):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("path", F.lit("x"))
    found = similarity_join.duplicate_classes(rows.repartition(5), block=block).collect()
    assert len(found) == len(texts)
    assert dict(map(tuple, found)) == dict(enumerate(classes(texts)))


def test_texts_without_partner_have_no_links(spark, texts):
    """Texts with many changed words are ruled out; none that has a link is."""
    alone = [" ".join(words(random.Random(100 + i), 40) + texts[0].split()[:100]) for i in range(5)]
    distinct = sorted({t for t in texts if t and t.strip()}) + alone
    sets = [shingles(t) for t in distinct]
    linked = {i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)}
    rows = spark.createDataFrame(list(enumerate(distinct)), "doc_id long, text string")
    found = {r.doc_id for r in similarity_join.without_partner(rows).collect()}
    assert not found & linked and found >= set(range(len(distinct) - 5, len(distinct)))


def test_empty_table_has_no_classes(spark):
    assert similarity_join.duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_grow_with_a_group_not_with_its_square(spark):
    """A bucket in one component needs no second comparison; a few sets apart cost few rows."""
    for n in (2_000, 20_000):
        buckets = spark.range(n).select(F.lit(1).cast("long").alias("path"), F.col("id").alias("doc_id"), F.lit(n).cast("long").alias("size"))
        assert similarity_join.own_blocks(buckets, 100).count() == n
        one = spark.range(n).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
        assert similarity_join.blocks_apart(buckets, one, 100).count() == 0
        tasks = similarity_join.blocks_apart(buckets, one.where("node >= 10"), 100)
        assert tasks.count() <= n + 10 * n / 100 + 10
        assert tasks.groupBy("task").count().agg(F.max("count")).first()[0] < 200


def test_sets_apart_meet_all_others(spark):
    """Every pair of sets of different components shares a task, on different sides where sides count."""
    buckets = spark.range(60).select(F.lit(1).cast("long").alias("path"), F.col("id").alias("doc_id"), F.lit(60).cast("long").alias("size"))
    part = {i: 0 if i < 40 else 40 if i < 52 else i for i in range(60)}
    groups = spark.createDataFrame([(i, c) for i, c in part.items() if i < 52], "node long, component long")
    tasks = {}
    for r in similarity_join.blocks_apart(buckets, groups, 8).collect():
        tasks.setdefault(r.task, []).append(r)
    met = {
        frozenset((a.doc_id, b.doc_id)) for rows in tasks.values() for a in rows for b in rows
        if a.side != b.side or not a.cross
    }
    assert all(frozenset((i, j)) in met for i in part for j in part if part[i] != part[j])
