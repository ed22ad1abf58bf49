"""Sharding by fixed virtual slots with a versioned slot-to-shard map.

Records hash into a fixed number of virtual slots, the bytes of each slot are
added up, and a small map assigns slots to shards so that shard sizes come out
near equal. The map is a table with versions: growing or rebalancing edits the
map, so only the records of re-assigned slots move.

Equal texts hash to the same slot and so share a shard, unless their copies weigh
more than half of a shard's fair share; the records of such a text are dealt out
over all slots by their key, so no group of copies can overload a shard. Records
are numbered in portions of a slot, so none can overload a task either. Null and
empty texts weigh one byte, like the separator after a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torque.llm.workspace import new_folder, stored
from torque.sources.lake import read_table, write_table

SLOTS = 4096
PORTIONS = 32
_HEAVY = 2  # copies of a text above 1/2 of a shard's fair share are dealt out by key


def _slot(value: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(slots)).cast("int")


def assign_slots(
    records: DataFrame, key: str, content: str, size: str, shards: int, slots: int = SLOTS
) -> DataFrame:
    """``records`` plus ``virtual_slot``; copies agree in ``content``.

    At most ``2 * shards`` texts can be heavy, whatever the input.
    """
    texts = records.groupBy(F.col(content).alias("_text")).agg(F.sum(size).alias("_bytes"))
    total = records.agg(F.sum(size).alias("_all_bytes"))
    heavy = (
        texts.join(F.broadcast(total))
        .where(F.col("_bytes") * F.lit(_HEAVY * shards) > F.col("_all_bytes"))
        .select("_text", F.lit(True).alias("_heavy"))
    )
    by_key = F.when(F.col("_heavy"), _slot(F.struct(F.lit("key"), F.col(key)), slots))
    return (
        records.join(F.broadcast(heavy), F.col(content).eqNullSafe(F.col("_text")), "left")
        .withColumn("virtual_slot", F.coalesce(by_key, _slot(F.col(content), slots)))
        .withColumn("_portion", F.pmod(F.xxhash64(F.lit("portion"), key), F.lit(PORTIONS)))
        .drop("_text", "_heavy")
    )


def slot_sizes(assigned: DataFrame, size: str) -> DataFrame:
    """Rows and bytes of each portion of the used slots."""
    return assigned.groupBy("virtual_slot", "_portion").agg(
        F.count("*").alias("slot_rows"), F.sum(size).alias("slot_bytes")
    )


def edited_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the map: ``virtual_slot, shard, version``.

    Slots are taken from heavy to light. Each stays in its shard of the
    ``current`` map while that shard has room in its fair share of the bytes;
    otherwise, or if it is new, it goes to the shard with the fewest bytes so
    far. With one more shard, slots hence move into that shard alone, but for
    the last few that even out the sizes. The input is one row per slot, so it
    fits in the one row that this fold runs over.
    """
    if current is None:
        owned = sizes.select("*", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        owned = sizes.join(F.broadcast(current), "virtual_slot", "left")
    listed = owned.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("slot_bytes")).alias("order"), "virtual_slot", "shard"))
        ).alias("slots"),
        (F.sum("slot_bytes") / F.lit(shards)).alias("fair"),
        (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"),
    )
    pick = f"""if(s.shard < {shards} and state.loads[s.shard] - s.order <= fair, s.shard,
                 cast(array_position(state.loads, array_min(state.loads)) - 1 as int))"""
    return listed.selectExpr(
        "version",
        f"""inline(aggregate(
              slots,
              named_struct('loads', array_repeat(0L, {shards}),
                           'picks', cast(array() as array<struct<virtual_slot: int, shard: int>>)),
              (state, s) -> named_struct(
                'loads', transform(state.loads, (x, i) -> x - if(i = {pick}, s.order, 0L)),
                'picks', concat(state.picks, array(
                   named_struct('virtual_slot', s.virtual_slot, 'shard', {pick})))),
              state -> state.picks))""",
    ).select("virtual_slot", "shard", "version")


def shard_records(
    records: DataFrame, key: str, content: str, size: str, shards: int, map_path: str, slots: int = SLOTS
) -> DataFrame:
    """``records`` plus ``virtual_slot``, ``shard``, ``map_version`` and ``slot``.

    ``slot`` is the record's place in its shard, from 0 without gaps, by
    virtual slot, a hash of the key, and the key. ``map_path`` names the map table: its newest version
    is edited to the sizes found here and written as the next version.
    """
    spark: SparkSession = records.sparkSession
    assigned = assign_slots(records, key, content, size, shards, slots)
    sizes = stored(slot_sizes(assigned, size), "slot-sizes")
    try:
        current = read_table(spark, map_path)
    except FileNotFoundError:
        current = None
    whole = sizes.groupBy("virtual_slot").agg(F.sum("slot_bytes").alias("slot_bytes"))
    write_table(edited_map(whole, shards, current), map_path)
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot", "_portion")
    placed = sizes.join(F.broadcast(read_table(spark, map_path)), "virtual_slot").select(
        "virtual_slot",
        "_portion",
        "shard",
        F.col("version").alias("map_version"),
        (F.sum("slot_rows").over(in_shard) - F.col("slot_rows")).alias("_before"),
    )
    in_portion = Window.partitionBy("virtual_slot", "_portion").orderBy(key)
    return (
        assigned.withColumn("_place", F.row_number().over(in_portion) - 1)
        .join(F.broadcast(placed), ["virtual_slot", "_portion"])
        .withColumn("slot", F.col("_before") + F.col("_place"))
        .drop("_portion", "_place", "_before")
    )


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text plus one; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard, its place there, and its size and checksum."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    documents = stored(documents, "document-sizes")
    sharded = shard_records(
        documents, "doc_id", "text_hash", "size", shards, new_folder(spark, "slot-map")
    )
    return sharded.select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "map_version",
    )
