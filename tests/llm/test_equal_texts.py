"""Copies of a text share a shard, unless they outweigh it."""

from __future__ import annotations

import os

import pytest

from torque.llm import sharding
from torque.llm.workspace import new_folder


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_equal_texts_share_a_shard(spark, folder):
    found = sharding.shard_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).toPandas()
    assert (found.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean() + found["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_a_text_with_a_third_of_all_bytes_is_spread(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1L, id) AS text", "10L AS size")
    found = sharding.shard_records(rows, "id", "text", "size", 8, new_folder(spark, "slot-map")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.1 * sizes.min() and (found[found.text == -1].groupby("shard").size() > 50).all()
