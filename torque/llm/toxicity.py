"""Toxicity scores by non-negative positive-unlabelled learning.

Only some toxic documents are confirmed; everything else is unlabelled and may
be toxic too. A linear model over hashed words and word beginnings is trained
on both with the non-negative risk estimator

    R = p * E_pos[l(z)] + max(0, E_unl[l(-z)] - p * E_pos[l(-z)])

where ``p`` is the share of toxic documents (the class prior) and ``l`` the
logistic loss. When the second part turns negative, the model overfits the
confirmed examples, and the step goes the other way.

Several classifiers are trained, each by its own Spark task on its own sample
of bounded size, and their mean weights score every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.wordhash import RangeHasher, find_words, text_buffer, text_slices

BITS = 18
CLASSIFIERS = 4
#: Documents that one classifier learns from at most, on average.
MAX_POSITIVE = 2500
MAX_UNLABELLED = 7500
_SPARSITY = 0.0125  # over the square root of the number of confirmed examples
_RATE = 0.3
_BEGINNINGS = (4, 5, 6)
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*b"abcdefghijklmnopqrstuvwxyz0123456789'", *range(128, 256)]] = False


def _slice_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffer = text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    words = find_words(buffer, _NO_LETTER)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    hasher = RangeHasher(buffer.data)
    keys = []
    for kind, length in enumerate((None, *_BEGINNINGS)):
        starts, ends, of = words.starts, words.ends, owner
        if length:
            long_enough = ends - starts > length
            starts, of = starts[long_enough], of[long_enough]
            ends = starts + length
        ids = (hasher(starts, ends) ^ np.uint64(kind << 60)) >> np.uint64(64 - BITS)
        keys.append((of << np.uint64(BITS)) | ids)
    keys = np.unique(np.concatenate(keys))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), first


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: ``ids[first[i]:first[i + 1]]``.

    Features are lower-case words and their first 4, 5 and 6 bytes, so inflected
    and altered forms of a word share some. Null and empty texts have none.
    """
    slices = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
    found = [_slice_features(part["text"]) for part in slices]
    counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(first) for _, first in found)])
    ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)])
    return ids, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def logits(ids: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of feature weights per text plus the bias, which is the last weight."""
    sums = np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]] + weights[-1]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(texts: pa.Array, positive: np.ndarray, prior: float, steps: int = 400, seed: int = 0) -> np.ndarray:
    """Weights of one classifier, learnt on mini-batches by dual averaging.

    A feature keeps a weight of zero until its mean gradient exceeds what
    chance gives, so the many rare words of long texts add no noise.
    Without positive or unlabelled texts, the bias alone holds the prior.
    """
    weights = np.zeros((1 << BITS) + 1)
    prior = float(np.clip(prior, 1e-4, 0.9))
    weights[-1] = np.log(prior / (1 - prior))
    rows = [np.flatnonzero(positive), np.flatnonzero(~positive)]
    if not len(rows[0]) or not len(rows[1]):
        return weights
    ids, first = features(texts)
    sparsity = _SPARSITY / np.sqrt(len(rows[0]))
    total, squares, bias = np.zeros(len(weights)), np.full(len(weights), 1e-8), weights[-1]
    rng = np.random.default_rng(seed)
    for step in range(1, steps + 1):
        picked = [rng.choice(r, min(len(r), n), replace=False) for r, n in zip(rows, (150, 450))]
        docs = np.concatenate(picked)
        counts = first[docs + 1] - first[docs]
        batch_first = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(first[docs] - batch_first[:-1], counts) + np.arange(batch_first[-1])
        z = logits(ids[at], batch_first, weights)
        n_pos = len(picked[0])
        toxic = _sigmoid(z)
        loss_clean = np.logaddexp(0, z)
        rest = loss_clean[n_pos:].mean() - prior * loss_clean[:n_pos].mean()
        slope = np.empty(len(docs))
        slope[:n_pos], slope[n_pos:] = -prior * toxic[:n_pos] / n_pos, toxic[n_pos:] / (len(docs) - n_pos)
        if rest < 0:
            slope = -slope
        else:
            slope[:n_pos] -= prior * (1 - toxic[:n_pos]) / n_pos
        gradient = np.bincount(ids[at], np.repeat(slope, counts), len(weights))
        gradient[-1] = slope.sum()
        total += gradient
        squares += gradient**2
        beyond = np.maximum(np.abs(total) - sparsity * step, 0)
        weights = -np.sign(total) * beyond / np.sqrt(squares) * _RATE
        weights[-1] = bias - _RATE * total[-1] / np.sqrt(squares[-1])
    return weights


def train_classifiers(
    documents: DataFrame, confirmed: DataFrame, prior: float, classifiers: int = CLASSIFIERS,
    max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED,
) -> np.ndarray:
    """Mean weights of the classifiers, each trained by a task of its own.

    ``documents`` has ``doc_id, text``; ``confirmed`` holds the ``doc_id`` of
    confirmed toxic ones. Samples are drawn by a hash of the id, from ids alone;
    then only the texts drawn are moved. Documents without an id are left out.
    """
    toxic = confirmed.select("doc_id").distinct().withColumn("positive", F.lit(True))
    marked = documents.select("doc_id").join(toxic, "doc_id", "left").select(
        "doc_id", F.col("positive").isNotNull().alias("positive")
    )
    sizes = dict(marked.groupBy("positive").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("positive"), classifiers * max_positive / max(sizes.get(True, 1), 1)).otherwise(
        classifiers * max_unlabelled / max(sizes.get(False, 1), 1)
    )
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(classifiers)).alias("part")
    # The sample sizes bound the ids drawn, however many documents there are.
    drawn = marked.where(draw < share).select("doc_id", "positive", part).distinct()
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights = train(table["text"].combine_chunks(), np.asarray(table["positive"]), prior, seed=table["part"][0].as_py())
        return pa.table({"weights": [weights.astype(np.float32).tobytes()]})

    fitted = sample.groupBy("part").applyInArrow(fit, "weights binary").collect()
    if not fitted:
        return train(pa.array([], pa.string()), np.zeros(0, bool), prior)
    return np.mean([np.frombuffer(row.weights, np.float32) for row in fitted], axis=0)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` plus ``toxicity`` from 0 to 1; texts without words get the bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = _sigmoid(logits(*features(part["text"]), shared.value))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*columns, "toxicity"])

    return documents.mapInArrow(run, documents.withColumn("toxicity", F.lit(0.0)).schema)


def is_held_out(key: str) -> Column:
    """Whether a document is kept from training: a fifth of them, by the checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def train_on_labels(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from the labels of documents that are not held out.

    ``labels`` has ``doc_id, toxic`` (1: toxic). The class prior is the toxic
    share of those labels. Null ids and null labels are ignored.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~is_held_out("doc_id"))
    counts = known.agg(F.count("*").alias("n"), F.sum(F.col("toxic").cast("double")).alias("toxic")).first()
    prior = (counts.toxic or 0.0) / max(counts.n, 1)
    learning = documents.select("doc_id", "text").where(~is_held_out("doc_id"))
    return train_classifiers(learning, known.where("toxic = 1"), prior)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    weights = train_on_labels(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(documents, weights).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
