"""Repeated and missing ids, uneven weights and many archives."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from torque.llm import mixing, similarity_join, warc
from torque.llm.workspace import new_folder


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))


def test_each_row_has_its_own_links(spark):
    rows = [(1, text(1)), (1, text(1)), (2, text(1) + " more"), (3, text(2)), (3, text(3)), (4, text(3) + " more"),
            (None, text(4)), (5, text(4)), (None, text(5)), (6, None), (7, "")]
    folder = new_folder(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x")).write.parquet(f"{folder}/documents.parquet")
    found = similarity_join.near_duplicate_documents(spark, folder).collect()
    got = sorted(((r.doc_id, r.class_id, r.n_links, r.kept) for r in found), key=str)
    assert got == sorted([
        (1, 1, 2, True), (1, 1, 2, False), (2, 1, 2, False), (3, 3, 0, True), (3, 3, 1, True), (4, 3, 1, False),
        (None, 5, 1, False), (5, 5, 1, True), (None, None, 0, True), (6, 6, 0, True), (7, 7, 0, True),
    ], key=str)


def test_mix_of_documents_without_ids_repeats(spark):
    """Half of the only source's words fit twice: reruns choose the same ones, whatever the order of the rows."""
    rows = [(None if i % 2 else i // 4, "ab"[i % 10 == 0], f"{i} " * (i % 7 + 1)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")

    def mix(rows):
        documents = spark.createDataFrame(rows, "doc_id long, source string, text string").select(
            "*", mixing.word_count("text").alias("size"), mixing.draw_number().alias("draw")
        )
        return sorted((r.text, r.copies) for r in mixing.mix_sizes(documents, labels, "draw").collect())

    first = mix(rows)
    assert first == mix(rows[::-1]) and len({copies for _, copies in first}) > 1


def test_weighted_sample_equals_a_plain_sort(spark):
    """Most documents have a small weight, and the budget ends among them."""
    documents = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 9 + 1).alias("size"),
        F.when(F.col("id") % 10 == 0, 1.0).otherwise(0.01).alias("weight"),
    )
    total = documents.agg(F.sum("size")).first()[0]
    targets = spark.createDataFrame([("s", total, total * 0.6)], "source string, source_size long, target double")
    mixed = mixing.mix_to_targets(documents, targets, "doc_id", "size", F.col("weight")).toPandas()
    uniform = (F.xxhash64("doc_id", F.lit(0)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    plain = documents.withColumn("key", -F.log(uniform) / F.col("weight")).toPandas().sort_values("key")
    wanted = plain[plain["size"].cumsum() - plain["size"] / 2 <= total * 0.6]
    assert set(mixed[mixed.copies == 1].doc_id) == set(wanted.doc_id)


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    folder = f"file://{new_folder(spark, 'warc').removeprefix('file:')}"
    index = warc.write_archives(pages.repartition(8), folder, "2025-01-01T00:00:00Z", archive_bytes=4096)
    tasks = warc.read_records(index, folder).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 400
