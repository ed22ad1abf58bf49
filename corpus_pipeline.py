"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate class stays, documents
that contain benchmark items go, sources are mixed to their target weights, and
the mix is dealt out into shards. Each stage gets what the one before kept, is
written as Parquet and read back, so a lost executor costs at most its own part
of one stage.

Every stage takes ``(spark, docs, sf_dir)``. ``docs`` has the columns of
``documents``; further columns are dropped. Null and empty texts are neither
toxic nor similar to anything, so the first three stages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.llm.decontamination import find_contained
from torque.llm.mixing import draw_number, mix_sizes, word_count
from torque.llm.sharding import shard_records, text_size
from torque.llm.similarity_join import duplicate_classes
from torque.llm.toxicity import score, train_on_labels
from torque.llm.workspace import new_folder, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.5 or more; the model learns from ``labels``."""
    docs = docs.select(COLUMNS)
    weights = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, weights).where("toxicity < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate class.

    Rows are compared, not ids, so repeated rows are copies too. Blank texts are
    similar to nothing; of these only repeated rows with an id go.
    """
    blank = (word_count("text") == 0).alias("blank")
    docs = stored(docs.select(*COLUMNS, blank, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    classes = duplicate_classes(docs.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    repeats = F.when(F.col("blank") & F.col("doc_id").isNotNull(), F.struct("doc_id", "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    rows = stored(docs.select("row", repeats.alias("repeats"), order.alias("order")).join(classes, "row"), "classes")
    group = F.when(F.col("repeats").isNull(), F.col("class_id")).alias("class")
    kept = rows.groupBy("repeats", group).agg(F.min("order").alias("first")).select("first.row")
    copies = stored(rows.select("row").join(kept, "row", "left_anti"), "copies")
    return docs.join(copies, "row", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``, those without an id too.

    Texts are named by their hash, as equal ones contain the same items.
    """
    docs = docs.select(COLUMNS)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contained(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items)
    leaks = stored(found.select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64("text") == F.col("leak"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of the words.

    Rows of a source with equal ids and texts are taken equally often.
    """
    docs = docs.select(*COLUMNS, draw_number().alias("draw"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    sizes = stored(docs.select("doc_id", "source", "draw", word_count("text").alias("size")), "document-words")
    copies = mix_sizes(sizes, labels, "draw").groupBy("draw", F.col("source").alias("of")).agg(F.max("copies").alias("copies"))
    same = (docs["draw"] == copies["draw"]) & docs["source"].eqNullSafe(copies["of"])
    repeated = docs.join(copies.where("copies > 0"), same)
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and the document's place in it; shards have near equal bytes."""
    sized = docs.select(
        *COLUMNS, text_size("text").alias("size"), F.xxhash64("text").alias("text_hash")
    )
    return shard_records(sized, "doc_id", "text_hash", "size", SHARDS, new_folder(spark, "slot-map")).select(
        *COLUMNS, "shard", "slot", "virtual_slot", "map_version"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
