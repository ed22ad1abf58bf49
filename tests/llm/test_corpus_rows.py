"""Rows with null and repeated ids on their way through the corpus pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from torque.llm.workspace import new_folder


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))


@pytest.fixture(scope="module")
def folder(spark):
    """One source, so the mix takes each document once."""
    path = new_folder(spark, "tables")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(0, text(999))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, folder, rows, stages=corpus_pipeline.STAGES):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in stages:
        docs = stage(spark, docs, folder)
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_documents_without_an_id_reach_the_corpus(spark, folder):
    rows = [(i, text(i)) for i in range(10)] + [(None, text(50)), (None, text(51))]
    assert run(spark, folder, rows) == sorted(rows, key=str)


def test_one_of_each_repeated_row_stays(spark, folder):
    rows = [(i, text(i)) for i in range(10)] + [(11, None), (12, "")]
    again = [*rows[:5], *rows[-2:], rows[0], (None, text(3)), (7, text(7) + " more")]
    stage = ("near duplicates", corpus_pipeline.drop_near_duplicates)
    assert run(spark, folder, rows + again, [stage]) == sorted(rows, key=str)


def test_leaks_go_with_and_without_an_id(spark, folder):
    leak = f"{text(60)} {text(999)} {text(61)}"
    rows = [(1, text(1)), (2, leak), (None, text(2)), (None, leak), (None, None)]
    stage = ("benchmark items", corpus_pipeline.drop_benchmark_leaks)
    assert run(spark, folder, rows, [stage]) == sorted([rows[0], rows[2], rows[4]], key=str)
