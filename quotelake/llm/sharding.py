"""Assign records to shards through a fixed set of virtual slots.

A record's slot depends on its id and text alone.  A versioned table maps
slots to shards; rebalancing edits that table and moves few slots, so most
records stay where they are.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.staging import staged

SLOTS = 8192
RECORD_BYTES = 8  # stored beside each record's text


def virtual_slot(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: slots dealt to shards in turn."""
    return spark.range(slots).select(F.lit(1).alias("version"), F.col("id").cast("int").alias("vslot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map(version, vslot, shard)``, near-equal in bytes.

    ``loads(vslot, bytes)`` has the bytes of each used slot.  A shard keeps its
    largest slots up to the mean shard size and gives the rest away, largest
    first, each to the shard with the fewest bytes by then.  With more
    ``shards`` than before, the new ones fill up in the same way.  Only the
    slot table (``SLOTS`` rows) is gathered.
    """
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "vslot")
    sized = slot_map.join(F.broadcast(loads), "vslot", "left").fillna(0, ["bytes"])
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    sized = sized.withColumn("stays", F.sum("bytes").over(by_size) <= mean)
    slot = F.struct(F.col("bytes").alias("bytes"), F.col("vslot").alias("vslot"))
    kept = [F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == k), F.col("bytes"))), F.lit(0)) for k in range(shards)]
    moving = sized.agg(F.array(*kept).alias("filled"), F.sort_array(F.collect_list(F.when(~F.col("stays"), slot)), asc=False).alias("queue"))
    placed = moving.select(F.expr("""
        aggregate(queue, struct(filled AS filled, cast(array() AS array<int>) AS chosen),
            (state, slot) -> named_struct(
                'filled', transform(state.filled, (load, k) ->
                    load + if(k = array_position(state.filled, array_min(state.filled)) - 1, slot.bytes, 0L)),
                'chosen', array_append(state.chosen, cast(array_position(state.filled, array_min(state.filled)) - 1 AS int))),
            state -> transform(queue, (slot, i) -> struct(slot.vslot, state.chosen[i]))) AS placed""")).select(F.inline("placed").alias("vslot", "moved"))
    edited = slot_map.join(F.broadcast(placed), "vslot", "left")
    return edited.select((F.col("version") + 1).alias("version"), "vslot", F.coalesce("moved", "shard").alias("shard"))


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes (null: none) plus ``RECORD_BYTES``, and
    ``slot`` numbers a shard's records from 0 without gaps.  Shards come out
    near-equal in bytes.  Null ids and texts are hashed like any value; a null
    text has no checksum.  An empty table gives an empty result.
    """
    records = staged(
        documents.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), F.col("text")).alias("vslot"),
        ),
        "shard-records",
    )
    loads = staged(records.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")), "slot-loads")
    slot_map = staged(rebalance(first_map(documents.sparkSession, shards), loads.select("vslot", "bytes"), shards), "slot-map")
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(F.broadcast(loads), "vslot").select("vslot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(offsets), "vslot").select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"))
