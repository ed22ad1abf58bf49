"""Working tables and shuffle files on the shared disk."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from torque.llm import similarity_join
from torque.llm.workspace import result_only, stored
from torque.sources.lake import work_root


def folders(spark) -> set[str]:
    root = work_root(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_classes_leave_only_their_result(spark):
    texts = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("some shared words here and "), F.col("id") % 7).alias("text"))
    for step in (similarity_join.duplicate_classes, similarity_join.similar_documents):
        before = folders(spark)
        found = step(texts)
        assert len(folders(spark) - before) == 1
        assert found.select("class_id").distinct().count() == 7


def test_folders_of_a_failed_step_go_and_those_of_others_stay(spark):
    kept = stored(spark.range(3), "kept")

    @result_only
    def fails():
        stored(kept, "made")
        raise ValueError("no result")

    before = folders(spark)
    with pytest.raises(ValueError, match="no result"):
        fails()
    assert folders(spark) == before and kept.count() == 3
