"""Per-offer daily receipt and view counts from the streaming event log.

A row is on time when it reaches the log at most ``allowed_lateness_hours``
after the end of its event day; on-time receipts and views are counted, the
rest are counted as late rows.  The rule looks at each row's own event and
ingestion times, so the counts do not depend on how the stream is cut into
batches.  Late rows are still counted (never dropped), so the aggregation
keeps its state per (offer, day), which the fixed catalog and the log's days
bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.sources import schemas
from offerlens.streaming.changelog import ChangelogTable

KEYS = ["offer_id", "day"]
COUNT_SCHEMA = "offer_id string, day int, received bigint, viewed bigint, late_rows bigint"
ALLOWED_LATENESS_HOURS = 72


def on_time_rows(log: DataFrame, lateness_hours: int = ALLOWED_LATENESS_HOURS) -> DataFrame:
    """Receipts and views with offer, event day and whether they arrived on time."""
    rows = (log.where(F.col("event").isin(C.RECEIVED, C.VIEWED))
            .select(C.offer_of("value").alias("offer_id"), "event", "time", "ingested_at")
            .where(F.col("time").isNotNull() & F.col("offer_id").isNotNull())
            .withColumn("day", C.event_day("time")))
    deadline = F.expr(f"timestampadd(HOUR, 24 * (day + 1) + {int(lateness_hours)}, "
                      f"TIMESTAMP_NTZ'{C.LOG_START}')")
    return rows.withColumn("on_time", F.col("ingested_at") <= deadline)


def daily_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("offer_id", "day")
            .agg(F.count_if(F.col("on_time") & (F.col("event") == C.RECEIVED)).alias("received"),
                 F.count_if(F.col("on_time") & (F.col("event") == C.VIEWED)).alias("viewed"),
                 F.count_if(~F.col("on_time")).alias("late_rows")))


def start(source: DataFrame, out_dir: str, available_now: bool = True,
          lateness_hours: int = ALLOWED_LATENESS_HOURS):
    spark = source.sparkSession
    table = ChangelogTable(spark, f"{out_dir}/daily_counts", KEYS, COUNT_SCHEMA)
    counts = daily_counts(on_time_rows(source, lateness_hours))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, i: table.write_batch(df, i))
            .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_counts")
            .trigger(**trigger).start())


def read_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    return (spark.readStream.schema(schemas.TRANSCRIPT)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def run(spark: SparkSession, landing_dir: str, out_dir: str) -> None:
    start(read_log_stream(spark, landing_dir), out_dir).awaitTermination()


def counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangelogTable(spark, f"{out_dir}/daily_counts", KEYS, COUNT_SCHEMA).current()

