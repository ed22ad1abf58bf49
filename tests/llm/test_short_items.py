"""Short benchmark items inside long documents."""

from __future__ import annotations

import random

from torque.llm import decontamination


def test_items_of_one_to_fourteen_words_are_found_in_a_long_text(spark):
    rng = random.Random(4)
    text = [f"w{rng.randrange(10**9)}" for _ in range(6000)]
    items = [(100 * n + k, " ".join(text[(at := 37 * (20 * n + k)) % 5900 :][:n])) for n in range(1, 15) for k in range(20)]
    items += [(9000, "not there"), (9001, " ".join([*text[50:56], "not", "there", "at", "all"]))]
    documents = spark.createDataFrame([(1, " ".join(text)), (2, "other words"), (3, None)], "doc_id long, text string")
    found = decontamination.find_contained(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, i) for i, _ in items if i < 9000]
