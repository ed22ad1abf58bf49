"""Text operators against brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from torque.llm import (
    decontamination, mixing, quality, repeats, secrets, sharding, similarity_join, toxicity, vector_join, warc,
)
from torque.llm.components import connected_components
from torque.llm.wordhash import word_shingles
from torque.llm.workspace import new_folder

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, odd and empty ones."""
    base = words(1, 300)
    near = [[w if i % 90 != k else "changed" for i, w in enumerate(base)] for k in range(1, 40)]
    alone = [words(s, 150) for s in range(100, 140)]
    passage = words(2, 90)
    sharing = [words(s, 60) + passage + words(s + 1, 60) for s in range(200, 230, 2)]
    made = [" ".join(w) for w in [base, base, base, *near, *alone, *sharing]]
    return [*made, None, "", " \n\t", "one two", "one two", "é" * 500, "ab " * 700, "a" * 900, " ".join(words(5, 6000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", ["s1", "s2", None][i % 3], len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def shingles(text: str | None) -> set:
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def test_word_shingles_count_like_plain_python(texts):
    hashes, first = word_shingles(pa.array(texts))
    assert [len(set(hashes[a:b])) for a, b in zip(first, first[1:])] == [len(shingles(t)) for t in texts]


def test_similar_documents_equal_all_pairs(documents, texts):
    sets = [shingles(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in similarity_join.similar_documents(documents, bucket=4, block=8).collect()}
    assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in linked]
    assert all(got[i].class_id == got[j].class_id for i, x in enumerate(linked) for j in x)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 101), (100, 102), (7, 7), (101, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(21)}, 100: 100, 101: 100, 102: 100}


def test_contained_items_equal_brute_force(spark, documents, texts):
    items = [" ".join(texts[60].split()[10:45]), " ".join(texts[-1].split()[3000:3200]), " ".join(words(9, 30)), "one two", None, ""]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {
        (d, i) for d, t in enumerate(texts) for i, q in enumerate(items)
        if shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))
    }
    for block in (50_000, 2):
        got = decontamination.find_contained(documents, table, block_items=block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("heavy", [5000, 20, 1])
def test_repeats_equal_brute_force(documents, texts, heavy):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] = seen.get(d[i : i + 400], 0) + 1
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want[k] = np.frombuffer(d, np.uint8)[~gone].tobytes()
    got = {r.doc_id: r for r in repeats.cut_repeats(documents, heavy).collect()}
    assert {k: bytes(r.kept) for k, r in got.items()} == want
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.begin for s in r.removed) for r in got.values())


def test_no_task_compares_all_surroundings_of_a_common_passage(spark):
    passage = " ".join(words(2, 200))
    rows = [(i, " ".join(words(2 * i + 10, 30)) + passage + " ".join(words(2 * i + 11, 30))) for i in range(400)]
    texts = spark.createDataFrame(rows, "row long, text string").repartition(8)
    shared = spark.sparkContext.broadcast(repeats.repeated_keys(texts, heavy=50))
    sent = repeats.around_light_keys(texts, shared).where("around is not null").groupBy("key").count()
    assert (sent.agg(F.max("count")).first()[0] or 0) <= 50
    cut = repeats.cut_repeats(texts.withColumnRenamed("row", "doc_id"), heavy=50)
    assert cut.where(F.octet_length("kept") > F.lit(2 * 30 * 8)).count() == 0 and cut.count() == 400


def test_shards_are_even_and_growth_moves_slots_to_the_new_shard(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("text"), (F.col("id") % 50 + 1).alias("size"))
    path = new_folder(spark, "map")
    first = sharding.shard_records(rows, "id", "text", "size", 8, path).select("id", "shard", "slot", "size").toPandas()
    sizes = first.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in first.groupby("shard"))
    grown = sharding.shard_records(rows, "id", "text", "size", 9, path).select("id", "shard", "map_version").toPandas()
    moved = first.merge(grown, on="id").query("shard_x != shard_y")
    assert set(grown.map_version) == {2}
    assert (moved.shard_y == 8).mean() > 0.9 and len(moved) < 0.15 * len(first)


def test_mix_meets_targets_with_caps(spark):
    sizes = {"a": 1000, "b": 100, "c": 4000, None: 900}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, total, capped = {"a": 5, "b": 2, "c": 1, None: 5}, 6000.0, {}
    while True:  # share by weight, cap, and share the excess again
        rest = total - sum(capped.values())
        free = {s: w for s, w in weights.items() if s not in capped}
        targets = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: 3.0 * sizes[s] for s in free if targets[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert got == pytest.approx(targets | capped)
    rows = [(i, s, 10, None if i % 7 else 1) for i, s in enumerate(x for x, n in sizes.items() for _ in range(n // 10))]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long, quality int")
    mixed = mixing.mix_sizes(documents.drop("quality"), documents.select("doc_id", "quality"))
    taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert all(abs(taken[s] - got[s]) <= 10 for s in sizes)
    assert mixed.where("taken > 3 * size").count() == 0 and mixed.count() == len(rows)


def test_toxicity_finds_held_out_documents(spark):
    """Made-up insults stand for toxic words."""
    insults = ["zorgface", "blarghead", "snotwit"]
    rows = [(i, " ".join(words(i, 40) + ([insults[i % 3]] * 2 if i % 5 == 0 else []))) for i in range(1500)]
    documents = spark.createDataFrame(rows + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scored = toxicity.score(documents, toxicity.train_on_labels(documents, labels))
    held = scored.where(toxicity.is_held_out("doc_id")).where("doc_id < 9000").toPandas()
    assert ((held.toxicity >= 0.5) == (held.doc_id % 5 == 0)).mean() > 0.95
    assert scored.where("toxicity between 0 and 1").count() == len(rows) + 2
    assert toxicity.score(documents, toxicity.train_on_labels(documents, labels.limit(0))).where("toxicity >= 0.5").count() == 0


def test_quality_sample_prefers_good_text(spark):
    rows = [(i, " ".join(["|", "$$$"] * 30 if i % 4 == 0 else words(i % 50, 60))) for i in range(800)]
    documents = spark.createDataFrame(rows + [(5000, None)], "doc_id long, text string")
    labels = documents.where("doc_id % 3 = 0").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = quality.resample(documents, labels, share=0.5).where("kept").toPandas()
    assert len(kept) == round(0.5 * 801) and (kept.doc_id % 4 == 0).mean() < 0.01


def test_kth_largest_with_ties(spark):
    values = [float(x % 700) for x in range(5000)] + [3.0] * 2000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(df, "v", k) for k in (1, 10, 4999, 6990)] == [sorted(values)[-k] for k in (1, 10, 4999, 6990)]


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres[rng.integers(0, 30, 300)] + rng.normal(size=(300, 16)) * 0.25, centres[:5], centres[:5]])
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, vectors))]
    odd = [(900, 1, None), (901, 1, []), (902, 1, [0.0] * 16), (903, 1, [float("nan")] * 16), (904, None, rows[0][2]), (905, 1, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in group:
        group = np.minimum(group, np.where(linked, group, 999).min(1))
    want = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(vectors))} | {r[0]: (0, r[0]) for r in odd}
    for block in (2048, 40):
        assert {r.vec_id: (r.n_links, r.component_id) for r in vector_join.similar_vectors(df, block=block).collect()} == want


def test_archives_round_trip(spark):
    pages = [(1, "http://a/é x\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "v", "x" * 100_000)]
    folder = f"file://{new_folder(spark, 'warc').removeprefix('file:')}"
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2025-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {k: r.fields["WARC-Type"] for k, r in got.items()} == {1: "response", 2: "revisit", 3: "response", 4: "revisit", 5: "response"}
    assert all(bytes(got[k].payload) == (html or "").encode() for k, _, html in pages if k not in (2, 4))
    digest = got[5].fields["WARC-Payload-Digest"]
    assert digest == "sha1:" + __import__("base64").b32encode(hashlib.sha1(b"x" * 100_000).digest()).decode()
    assert warc.read_records(index.where("page_id = 5"), folder).count() == 1


def test_secret_forest_keeps_keys_and_drops_numbers(spark):
    """Made-up keys and card numbers."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
        card = "".join(rng.choices("0123456789", k=16))
        rows.append((i, "s", " ".join(words(i, 8) + [key if i % 2 else card] + words(i + 1, 8))))
    df = spark.createDataFrame(rows + [(700, "s", None), (701, None, "")], "doc_id long, source string, text string")
    found = secrets.label_by_format(secrets.with_features(secrets.find_candidates(df), secrets.common_words(df)))
    scored = secrets.classify(found, found.where("doc_id < 400")).where("doc_id >= 400").toPandas()
    assert len(scored) == 200 and (scored.is_secret == (scored.doc_id % 2 == 1)).all()
    assert secrets.classify(found, found.where("label = 1")).where("not is_secret").count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, documents, texts):
    folder = new_folder(spark, "tables")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i == 50)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, " ".join(texts[-1].split()[50:90]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder).toPandas()
    assert set(result.columns) >= {*corpus_pipeline.COLUMNS, "shard", "slot"}
    assert len(texts) - 1 not in set(result.doc_id) and not {1, 2} & set(result.doc_id)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0
