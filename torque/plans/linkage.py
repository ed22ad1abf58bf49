"""Recognising a customer who registers again without a taxpayer number.

Two records are compared when their names, phone numbers or e-mail addresses are at most
one typing error apart. They are found by an ordinary join: strings one edit apart share
a key when each contributes itself and all its versions with one character left out.

How much each agreement or difference says is learned by expectation-maximisation from
the compared pairs themselves, without being told any right pair. A record is linked to
its likeliest partner, unless several fit or none fits well enough.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("nome", "telefone", "email", "cidade", "estado")
KEY_FIELDS = FIELDS[:3]
MISSING, DIFFERENT, NEAR, EQUAL = range(4)
# A value that more register records than this share identifies nobody; its owners are found by their other values.
COMMON = 100
LINKED = 0.5


def comparable(records: DataFrame, key: str) -> DataFrame:
    """``id`` and the five values without case, outer spaces and, in phone numbers, all but digits."""
    tidy = {c: F.lower(F.trim(F.col(c))) for c in FIELDS} | {"telefone": F.regexp_replace("telefone", "[^0-9]", "")}
    return records.select(F.col(key).alias("id"), *[F.nullif(value, F.lit("")).alias(c) for c, value in tidy.items()])


def _keys(field: str) -> Column:
    """Hashes of a value and of its versions with one character left out."""
    value = F.col(field)
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(value)),
        lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.length(value))),
    )
    hashes = F.transform(F.concat(F.array(value), shorter), lambda v: F.xxhash64(F.lit(field), v))
    return F.when(value.isNotNull(), F.array_distinct(hashes)).otherwise(F.array().cast("array<bigint>"))


def _keyed(records: DataFrame) -> DataFrame:
    return records.select("id", F.explode(F.concat(*[_keys(f) for f in KEY_FIELDS])).alias("key"))


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    near = F.levenshtein(a, b, 1) >= 0
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT).alias(field)


def compared_pairs(records: DataFrame, register: DataFrame) -> DataFrame:
    """``a, b`` and how far each value agrees, for all pairs that share a key."""
    keys = _keyed(register)
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > COMMON)
    keys = keys.join(common, "key", "left_anti").withColumnRenamed("id", "b")
    pairs = _keyed(records).withColumnRenamed("id", "a").join(keys, "key").select("a", "b").distinct()
    both = pairs.join(records.alias("a"), F.col("a") == F.col("a.id")).join(register.alias("b"), F.col("b") == F.col("b.id"))
    return both.select(pairs["a"].alias("a"), pairs["b"].alias("b"), *[_level(f) for f in FIELDS])


class Evidence(NamedTuple):
    """``share`` of the compared pairs that are one person, and log-likelihood ratios per value and level."""

    share: float
    weights: np.ndarray

    def log_odds(self) -> Column:
        """The log odds that a compared pair is one person."""
        total = F.lit(float(np.log(self.share / (1 - self.share))))
        for field, row in zip(FIELDS, self.weights):
            total = total + F.element_at(F.array(*[F.lit(float(w)) for w in row]), F.col(field) + 1)
        return total


def learn_evidence(pairs: DataFrame, rounds: int = 200) -> Evidence:
    """Match weights by expectation-maximisation over the different patterns of agreement.

    There are at most 4 ** 5 patterns, whatever the number of pairs. Missing values say
    nothing. Values count as independent of each other within each of the two classes.
    """
    rows = pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).collect()
    levels = np.array([[r[f] for f in FIELDS] for r in rows], int).reshape(-1, len(FIELDS))
    counts = np.array([r.n for r in rows], float)
    share = 0.5
    same, other = (np.tile(p, (len(FIELDS), 1)) for p in ([1, 0.05, 0.35, 0.6], [1, 0.9, 0.05, 0.05]))
    fields = np.arange(len(FIELDS))
    for _ in range(rounds):
        likely = share * same[fields, levels].prod(1)
        chance = likely / (likely + (1 - share) * other[fields, levels].prod(1))
        share = float(np.clip((counts @ chance + 0.5) / (counts.sum() + 1), 1e-6, 1 - 1e-6))
        for table, held in ((same, counts * chance), (other, counts * (1 - chance))):
            for f in fields:
                seen = np.bincount(levels[:, f], held, 4)[1:] + 0.5
                table[f, 1:] = seen / seen.sum()
    return Evidence(share, np.log(same / other))


def link_records(records: DataFrame, pairs: DataFrame, evidence: Evidence, least: float = LINKED) -> DataFrame:
    """``id, cliente_id, probabilidade``: each record's partner in the register, NULL if none is likely enough.

    A record has at most one partner, so similar candidates take away from each other's chance.
    """
    scored = pairs.select("a", "b", F.exp(F.least(evidence.log_odds(), F.lit(50.0))).alias("odds"))
    best = scored.groupBy("a").agg(F.max(F.struct("odds", "b")).alias("best"), F.sum("odds").alias("all"))
    chance = F.col("best.odds") / (1 + F.col("all"))
    linked = best.select(F.col("a").alias("id"), F.col("best.b").alias("cliente_id"), chance.alias("probabilidade"))
    return records.select("id").join(linked.where(F.col("probabilidade") >= least), "id", "left")


def likely_repeats(register: DataFrame, evidence: Evidence, least: float = LINKED) -> DataFrame:
    """``cliente_id, repetido_id, probabilidade``: pairs of registered customers who are likely one person."""
    odds = F.exp(F.least(evidence.log_odds(), F.lit(50.0)))
    pairs = compared_pairs(register, register).where("a < b").select("a", "b", (odds / (1 + odds)).alias("probabilidade"))
    return pairs.where(F.col("probabilidade") >= least).toDF("cliente_id", "repetido_id", "probabilidade")
