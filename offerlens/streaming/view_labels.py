"""Offer-view labels kept current as the event log streams in.

A streaming aggregation keeps, per (person, offer), the set of distinct
receipt hours and view hours seen so far in Spark's state store.  Hours are
whole, so a key's state is bounded by the hours of the log however many rows
it receives.  In update mode each micro-batch emits the keys it touched with
their full hour sets; their receipts are labeled with array functions (the
earliest view at or after each receipt hour) and upserted into the label
table.  Views may arrive before or after their receipt, in any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import labeling
from offerlens.sources import schemas
from offerlens.streaming.changelog import ChangelogTable

KEYS = ["person", "offer_id", "received_time"]
LABEL_SCHEMA = "person string, offer_id string, received_time bigint, duration_view bigint, label int"


def hour_sets(events: DataFrame) -> DataFrame:
    """Per (person, offer): distinct receipt hours, matchable view hours and
    whether a receipt without an hour was seen."""
    receipt = F.when(F.col("is_receipt") & F.col("time").isNotNull(), F.col("time"))
    view = F.when(F.col("is_view") & F.col("time").isNotNull() & F.col("offer_id").isNotNull(),
                  F.col("time"))
    return (events.groupBy("person", "offer_id")
            .agg(F.collect_set(receipt).alias("receipts"), F.collect_set(view).alias("views"),
                 F.max(F.col("is_receipt") & F.col("time").isNull()).alias("null_receipt")))


def labels_of(sets: DataFrame) -> DataFrame:
    """Label rows for every receipt of the given keys."""
    first_view = F.array_min(F.filter(F.col("views"), lambda v: v >= F.col("r")))
    timed = (sets.select("person", "offer_id", "views", F.explode("receipts").alias("r"))
             .select("person", "offer_id", F.col("r").alias("received_time"),
                     (first_view - F.col("r")).alias("duration_view")))
    untimed = (sets.where("null_receipt")
               .select("person", "offer_id", F.lit(None).cast("bigint").alias("received_time"),
                       F.lit(None).cast("bigint").alias("duration_view")))
    return (timed.unionByName(untimed)
            .withColumn("label", F.col("duration_view").isNotNull().cast("int")))


def start(source: DataFrame, out_dir: str, available_now: bool = True):
    """Start the label stream over a streaming event log ``source``."""
    spark = source.sparkSession
    table = ChangelogTable(spark, f"{out_dir}/labels", KEYS, LABEL_SCHEMA)
    sets = hour_sets(labeling.receipts_and_views(source))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (sets.writeStream.outputMode("update")
            .foreachBatch(lambda df, i: table.write_batch(labels_of(df), i))
            .option("checkpointLocation", f"{out_dir}/_checkpoints/labels")
            .trigger(**trigger).start())


def read_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    return (spark.readStream.schema(schemas.TRANSCRIPT)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def run(spark: SparkSession, landing_dir: str, out_dir: str) -> None:
    start(read_log_stream(spark, landing_dir), out_dir).awaitTermination()


def labels_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangelogTable(spark, f"{out_dir}/labels", KEYS, LABEL_SCHEMA).current().select(
        *KEYS, "duration_view", "label")
