"""Quality selection by importance resampling over hashed n-grams.

Two generative models count hashed words and word pairs: one over texts known
to be good, one over all texts. The log ratio of their likelihoods says how
much more a text looks like the good ones than like the whole. Adding Gumbel
noise and keeping the largest sums draws texts without replacement with
probabilities in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.wordhash import RangeHasher, mix, text_buffer, text_slices
from torque.llm.workspace import stored

BITS = 16
#: Labelled good texts that the first model counts at most, on average; the second counts all texts.
MAX_GOOD = 100_000
_KINDS = np.ones(256, np.int8)  # 0: white space, 1: letters and digits, 2: other ASCII signs
_KINDS[:128] = 2
_KINDS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 0


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, sign runs and pairs of neighbours of each text, and whose they are."""
    data, offsets = text_buffer(texts)
    kinds = _KINDS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    words = kinds[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[words], ends[words]
    hashes = RangeHasher(data)(starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    together = owner[1:] == owner[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[together]
    buckets = np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[:-1][together]])


def count_ngrams(documents: DataFrame) -> np.ndarray:
    """Bucket counts of good and of all texts, as two rows.

    ``documents`` has ``text, good``. Tasks send one total per bucket, so the
    result has a fixed size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                buckets, owner = ngrams(part["text"])
                good = np.asarray(part["good"].fill_null(False))
                counts[0] += np.bincount(buckets[good[owner]], minlength=1 << BITS)
                counts[1] += np.bincount(buckets, minlength=1 << BITS)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "good", "every"]
        )

    sums = documents.select("text", "good").mapInArrow(run, "bucket long, good long, every long")
    table = sums.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("every").alias("every")).toArrow()
    counts = np.zeros((2, 1 << BITS))
    counts[:, np.asarray(table["bucket"])] = [np.asarray(table["good"]), np.asarray(table["every"])]
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of each bucket's smoothed share among good texts over its share in all."""
    shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1])


def weigh(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, log_weight``: null and blank texts weigh 0, like a text that fits both models."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                buckets, owner = ngrams(part["text"])
                weights = np.bincount(owner, shared.value[buckets], part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(weights, pa.float64())], ["doc_id", "log_weight"]
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by narrowing histograms of 1,000 bins.

    Null if there are fewer values. The values in the last bin are few or equal.
    """
    value = F.col(column)
    low, high, n = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if k < 1 or n < k:
        return float("inf") if k < 1 else float("-inf")
    while n > 1000 and high > low:
        width = (high - low) / 1000
        place = F.least(F.floor((value - low) / F.lit(width)), F.lit(999))
        bins = values.where(value.between(low, high)).groupBy(place.alias("at"))
        rows = bins.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r["at"]):
            if row["n"] >= k:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high, n = row["low"], row["high"], row["n"]
    if low == high:
        return low
    return values.where(value.between(low, high)).orderBy(value.desc()).select(value).limit(k).collect()[-1][0]


def gumbel(key: str, seed: int) -> Column:
    """Gumbel noise from a hash of the key, the same in every run."""
    uniform = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def resample(
    documents: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0,
    max_good: int = MAX_GOOD,
) -> DataFrame:
    """``doc_id, log_weight, sample_key, kept`` for every row of ``documents``.

    ``labels`` has ``doc_id, quality`` (1: good). ``share`` of the documents is
    kept, by default the share of good ones among the labels (all without
    labels). Ties at the border are all kept.
    """
    rated = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    if share is None:
        share = rated.agg(F.avg(F.col("good").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    good = rated.where("good")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = good.where(draw < max_good / max(good.count(), 1))
    # The sample's size is bounded, so texts are counted where they are read.
    counts = count_ngrams(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left"))
    weights = weigh(documents, log_ratios(counts))
    keyed = stored(weights.withColumn("sample_key", F.col("log_weight") + gumbel("doc_id", seed)), "weights")
    border = kth_largest(keyed, "sample_key", round(share * keyed.count()))
    return keyed.withColumn("kept", F.col("sample_key") >= F.lit(border))


def select_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's importance weight and whether the quality sample keeps it."""
    return resample(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet")
    )
