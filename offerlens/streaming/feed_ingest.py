"""Continuous ingestion of the raw JSON feed.

Two streaming queries read the same feed source:

* valid lines are appended batch by batch under a digest of their exact text,
  and of each line the copy with the lowest ``feed_id`` stands when the table is
  read or its snapshot is taken, so the stream itself keeps no state;
* invalid lines go to the quarantine with their reason.

Both write through idempotent per-batch folders and keep their progress in a
checkpoint, so a stopped stream resumes where it was and a replayed batch
neither loses nor doubles rows.  The result does not depend on how the
feed is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.operators import cleaning
from offerlens.sources import feed, schemas
from offerlens.streaming.changelog import ChangelogTable

EVENT_SCHEMA = ("line_key string, feed_id bigint, received_at timestamp_ntz, person string, "
                "event string, time bigint, offer_id string, amount double")
QUARANTINE_SCHEMA = "feed_id bigint, received_at timestamp_ntz, line string, reason string"


def clean_feed_events(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as clean events keyed by a digest of the line text."""
    events = feed.valid_events(parsed.withColumn("line_key", F.sha2(F.col("line"), 256)),
                               extra=("line_key",))
    return events.select(
        "line_key", "feed_id", "received_at", "person", "event", "time",
        C.offer_of("value").alias("offer_id"),
        C.null_above(C.decimal_number(C.map_value("value", C.AMOUNT_KEY)),
                     cleaning.MAX_AMOUNT).alias("amount"))


def _events(spark: SparkSession, out_dir: str) -> ChangelogTable:
    return ChangelogTable(spark, f"{out_dir}/events", ["line_key"], EVENT_SCHEMA, lowest="feed_id")


def start(source: DataFrame, out_dir: str, available_now: bool = True):
    """Start both queries on the streaming feed ``source``; returns them."""
    spark = source.sparkSession
    parsed = feed.parsed_lines(source)
    events = _events(spark, out_dir)
    bad = ChangelogTable(spark, f"{out_dir}/quarantine", ["feed_id"], QUARANTINE_SCHEMA)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q_events = (clean_feed_events(parsed).writeStream.foreachBatch(lambda df, i: events.write_batch(df, i))
                .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
                .trigger(**trigger).start())
    q_bad = (feed.quarantine(parsed).writeStream.foreachBatch(lambda df, i: bad.write_batch(df, i))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
             .trigger(**trigger).start())
    return [q_events, q_bad]


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The feed landing folder (Parquet files of feed rows) as a stream."""
    return (spark.readStream.schema(schemas.EVENT_FEED)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def run(spark: SparkSession, landing_dir: str, out_dir: str) -> None:
    """Process everything that has landed, then stop (resumes on the next call)."""
    for q in start(read_feed_stream(spark, landing_dir), out_dir):
        q.awaitTermination()


def events_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ingested events, one per distinct valid line."""
    return _events(spark, out_dir).current().select("feed_id", "received_at", "person", "event", "time", "offer_id", "amount")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangelogTable(spark, f"{out_dir}/quarantine", ["feed_id"], QUARANTINE_SCHEMA).current()
