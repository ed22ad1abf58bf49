"""Mixing sources to target weights by Efraimidis–Spirakis sampling.

Each source has a token budget. Whole epochs over the source come first; what
is left of the budget is a weighted sample without replacement: a document
with weight ``w`` gets the key ``Exp(1) / w``, documents are taken in key
order, and the sample ends where the running token count meets the budget.

Keys come from a hash of the document's id and text and a seed, so reruns agree,
also where ids are missing or repeated. The running count is split: each
source's keys fall into ranges, whose totals are added up first, and documents
are ordered only within the one range where the budget ends. Ranges have equal
widths in the logarithm of the key. A weight only shifts that logarithm, so
whatever the weights, no range holds more than 1 in 1,390 documents on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torque.llm.workspace import stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
QUALITY_WEIGHTS = {0: 0.25, 1: 1.0}
UNRATED_WEIGHT = 0.5
_RANGES = 512  # per unit of the natural logarithm, whose density is 1/e at most


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw_number() -> Column:
    """What a document's random key is made from; only equal rows share it."""
    return F.xxhash64("doc_id", "text")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``source, source_size, target`` for one row per source (``source, source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``max_epochs`` times its source;
    the excess goes to the other sources by weight. In the order of cap per
    weight, the sources before some point are at their cap and all others
    share the rest, so running sums give the result without repetition.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight")
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1))
    from_here = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - F.coalesce(before, F.lit(0.0))) / from_here
    levels = weighted.withColumn("level", level).withColumn(
        "open_level", F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    )
    first_open = F.first("open_level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    shared = F.coalesce(first_open * F.col("weight"), F.col("cap"))
    return levels.select("source", "source_size", F.least("cap", shared).alias("target"))


def mix_to_targets(
    documents: DataFrame, targets: DataFrame, key: str, size: str, weight: Column, seed: int = 0
) -> DataFrame:
    """``documents`` plus ``source_size``, ``target``, ``copies`` and ``taken``.

    ``documents`` has ``source`` and the columns named; ``targets`` comes from
    :func:`source_targets`. The last document of a sample is taken if more than
    half of it fits the budget. A null or non-positive weight counts as the
    smallest positive one, so its document comes last.
    """
    uniform = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    safe_weight = F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-9))
    order_key = -F.log(uniform) / safe_weight
    documents = documents.select(
        "*", F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_null"),
        order_key.alias("_key"),
    ).withColumn("_range", F.floor(F.lit(_RANGES) * F.log("_key")).cast("int"))
    targets = targets.select(
        F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_null"),
        "source_size", "target",
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("_epochs"),
    ).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    source = ["_name", "_null"]
    ranges = documents.groupBy(*source, "_range").agg(F.sum(size).alias("_sum"))
    ranges = (
        ranges.withColumn("_end", F.sum("_sum").over(Window.partitionBy(*source).orderBy("_range")))
        .join(targets, source)
        .select(
            *source, "_range", "source_size", "target", "_epochs",
            (F.col("_rest") - (F.col("_end") - F.col("_sum"))).alias("_left"),
            (F.col("_end") <= F.col("_rest")).alias("_whole"),
        )
    )
    placed = documents.join(ranges, [*source, "_range"])
    split = (F.col("_left") > 0) & ~F.col("_whole")
    in_range = Window.partitionBy(*source, "_range").orderBy("_key", key)
    ends = placed.where(split).withColumn("_fits", F.sum(size).over(in_range) - F.col(size) / 2 <= F.col("_left"))
    others = placed.where(~split).withColumn("_fits", F.col("_whole"))
    return (
        ends.unionByName(others)
        .withColumn("copies", (F.col("_epochs") + F.col("_fits").cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col(size))
        .drop("_name", "_null", "_key", "_range", "_epochs", "_left", "_whole", "_fits")
    )


def quality_weights(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` plus ``sample_weight`` from the quality label, if any."""
    known = F.create_map(*[F.lit(x) for pair in QUALITY_WEIGHTS.items() for x in pair])
    rated = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    return (
        documents.join(rated, "doc_id", "left")
        .withColumn("sample_weight", F.coalesce(known[F.col("_quality")], F.lit(UNRATED_WEIGHT)))
        .drop("_quality")
    )


def mix_sizes(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """How often the mix takes each of ``documents`` (``doc_id, source, size``).

    Where ids may be null or repeated, ``key`` names a column made by :func:`draw_number`.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_to_targets(
        quality_weights(documents, labels), source_targets(sizes), key, "size", F.col("sample_weight")
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix of all documents by source weights takes from each."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "source", word_count("text").alias("size"), draw_number().alias("draw")
    )
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    mixed = mix_sizes(stored(documents, "document-words"), labels, "draw")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
