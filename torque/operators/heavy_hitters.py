"""Frequent items in one bounded-memory pass (Misra-Gries summaries).

Each task keeps at most ``k`` counters while it reads its rows, in Arrow
batches: a batch's counts are added to the counters and, when more than
``k`` remain, the (k+1)-th largest count is subtracted from all of them and
non-positive counters are dropped. Summaries of all tasks are then summed
per item (a partial aggregation) and pruned the same way once more.

Every estimate is at most the true count and at least the true count minus
n / (k + 1), where n is the number of items read. With k = ceil(1 / eps),
that error is below eps * n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torque.sources.lake import work_root


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(k: int, column: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            seen = batch[column].value_counts()
            total += int(seen.sum())
            counts = _prune(counts.add(seen, fill_value=0).astype("int64"), k)
        items = pd.DataFrame({"item": counts.index.astype(str), "count": counts.values})
        # The task's row total travels as the row with a NULL item.
        total_row = pd.DataFrame({"item": [None], "count": [total]})
        yield pd.concat([items, total_row], ignore_index=True)

    return summarise


def frequent_items(df: DataFrame, column: str, eps: float) -> tuple[DataFrame, int]:
    """Items of ``column`` (non-NULL) with lower-bound counts (``item``,
    ``count``), and n, the number of non-NULL values read.

    Every item whose true count exceeds eps * n is present. The input is
    read once: the merged summary (at most k rows per task) is checkpointed
    to the shared checkpoint folder, and the two scalars are taken from it.
    """
    k = math.ceil(1.0 / eps)
    work_root(df.sparkSession)
    items = df.select(F.col(column).cast("string").alias(column)).filter(F.col(column).isNotNull())
    partial = items.mapInPandas(_summaries(k, column), "item string, count long")
    merged = partial.groupBy("item").agg(F.sum("count").alias("count")).checkpoint(eager=True)
    n = merged.filter(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    summary = merged.filter(F.col("item").isNotNull())
    cutoff = summary.orderBy(F.col("count").desc()).limit(k + 1)
    stats = cutoff.agg(F.count(F.lit(1)).alias("m"), F.min("count").alias("c")).first()
    cut = int(stats["c"]) if stats["m"] > k else 0
    result = summary.select("item", (F.col("count") - F.lit(cut)).alias("count")).filter(
        F.col("count") > 0
    )
    return result, int(n)
