"""Sharding by fixed virtual slots, in Spark expressions only.

Records are hashed into a fixed number of slots, and a small table says which
shard holds each slot.  Rebalancing edits that table and leaves the slots as
they are.  The table keeps every edit with its version, so any earlier layout
can be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import saved
from offerlens.session import new_work_dir

SLOTS = 4096
EDITS = "version int, slot int, shard int"


def slot_of(id_col: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its id, or of its text where it has none."""
    return F.pmod(F.xxhash64(F.coalesce(id_col.cast("string"), text)), F.lit(slots)).cast("int")


def rebalanced(loads: DataFrame, shards: int) -> DataFrame:
    """A shard for each slot, so that all shards hold about the same: ``slot``, ``shard``.

    ``loads`` has a row for each slot: ``slot``, ``bytes`` and ``shard``, its
    present shard or null.  From the largest slot on, a slot stays where it is
    while that shard has room for it below the mean, and else goes to the shard that
    holds least.  One task sees all slots, whose number is fixed, never records.
    """
    room = F.ceil(F.sum("bytes") / F.lit(shards))
    one = loads.agg(room.alias("room"), F.array_sort(F.collect_list(F.struct(
        (-F.col("bytes")).alias("minus"), "slot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard")))).alias("slots"))
    begin = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("held"),
                     F.array().cast("array<struct<slot:int,shard:int>>").alias("placed"))

    def place(done: Column, s: Column) -> Column:
        held, least = done["held"], F.array_position(done["held"], F.array_min(done["held"])).cast("int") - 1
        stays = F.coalesce(F.get(held, s["shard"]) - s["minus"] <= F.col("room"), F.lit(False))
        # A transform over one element names the chosen shard, so that it is worked out once.
        return F.get(F.transform(F.array(F.when(stays, s["shard"]).otherwise(least)), lambda to: F.struct(
            F.transform(held, lambda h, i: F.when(i == to, h - s["minus"]).otherwise(h)).alias("held"),
            F.array_append(done["placed"], F.struct(s["slot"].alias("slot"), to.alias("shard"))).alias("placed"))), F.lit(0))

    return one.select(F.inline(F.aggregate("slots", begin, place, lambda done: done["placed"])))


class ShardMap:
    """The saved slot-to-shard table under ``root``: one row for each edit of a slot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def edits(self) -> DataFrame:
        return self.spark.read.schema(EDITS).parquet(self.root)

    def create(self, shards: int, slots: int = SLOTS) -> None:
        """Version 1 deals the slots out in turn."""
        turn = self.spark.range(slots).select(
            F.lit(1).alias("version"), F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))
        turn.coalesce(1).write.parquet(self.root)

    def layout(self, version: int | None = None) -> DataFrame:
        """``slot`` and ``shard`` as of ``version``, by default the latest."""
        known = self.edits() if version is None else self.edits().where(F.col("version") <= version)
        return known.groupBy("slot").agg(F.max_by("shard", "version").alias("shard"))

    def rebalance(self, sizes: DataFrame, shards: int) -> None:
        """Adds a version that evens out the shards; only slots that move get a row.

        ``sizes`` holds ``slot`` and ``bytes``; slots without a row are empty.
        """
        now = self.layout()
        loads = now.join(sizes, "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), "shard")
        moved = rebalanced(loads, shards).join(now.withColumnRenamed("shard", "from"), "slot").where("shard != from")
        version = self.edits().agg(F.max("version")).first()[0] + 1
        # One file appears as a whole, so readers see all of a version or nothing.
        saved(moved.select(F.lit(version).alias("version"), "slot", "shard"), "shard-moves") \
            .coalesce(1).write.mode("append").parquet(self.root)


def placed(records: DataFrame, layout: DataFrame) -> DataFrame:
    """``records`` (with ``slot`` and ``doc_id``) with their ``shard`` and ``place`` in it, counted from 0.

    Records are numbered within their slot, and slots follow each other in
    their shard, so no task sees a whole shard.  The tables that are broadcast
    have one row for each slot.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    starts = layout.join(F.broadcast(counts), "slot").select(
        "slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy("slot").orderBy("doc_id")
    return records.withColumn("_nth", F.row_number().over(own) - 1).join(F.broadcast(starts), "slot") \
        .withColumn("place", F.col("_start") + F.col("_nth")).drop("_start", "_nth")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document and its place there, with shards of near equal size.

    A document's size is its text's bytes plus 16.  A null text has none and a
    checksum of 0; repeated rows are placed one by one.
    """
    text = F.col("text")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    records = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        slot_of(F.col("doc_id"), text).alias("slot")), "sized-records")
    slots = ShardMap(spark, new_work_dir(spark, "shard-map"))
    slots.create(shards)
    slots.rebalance(records.groupBy("slot").agg(F.sum("size").alias("bytes")), shards)
    return placed(records, slots.layout()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
