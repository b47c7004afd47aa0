"""Streams equal their batch counterparts, whatever the batches and restarts."""

import datetime as dt

from helpers import START
from offerlens.operators import labeling
from offerlens.sources import schemas
from offerlens.streaming import daily_counts, view_labels

# person, event, time, offer, hours late
LOG = [
    ("p1", "offer received", 0, "A", 0), ("p1", "offer viewed", 30, "A", 200),
    ("p1", "offer received", 40, "A", 1), ("p1", "offer viewed", 50, "A", 0),
    ("p2", "offer viewed", 5, "B", 0), ("p2", "offer received", 24, "B", 0),
    ("p2", "offer received", 24, "B", 0), ("p3", "offer received", None, "A", 0),
    ("p3", "offer received", 10, None, 0), ("p3", "offer viewed", 11, None, 0),
    ("p4", "offer received", 100, "C", 0), ("p4", "offer viewed", 101, "C", 500),
]


def _log(spark):
    rows = []
    for i, (person, event, time, offer, late) in enumerate(LOG):
        value = {"offer id": offer} if offer else {}
        ingested = START + dt.timedelta(hours=(time or 0) + late, seconds=i)
        rows.append((person, event, time, value, ingested))
    return spark.createDataFrame(rows, schemas.TRANSCRIPT)


def _land_in_two(df, order_col, landing):
    ordered = df.orderBy(order_col).collect()
    half = len(ordered) // 2
    spark = df.sparkSession
    spark.createDataFrame(ordered[:half], df.schema).coalesce(1).write.mode("append").parquet(landing)
    return lambda: spark.createDataFrame(ordered[half:], df.schema).coalesce(1).write.mode("append").parquet(landing)


def test_labels_stream_equals_batch(spark, scratch):
    log = _log(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = _land_in_two(log, "ingested_at", landing)
    view_labels.run(spark, landing, out)
    rest()
    view_labels.run(spark, landing, out)
    got = sorted(view_labels.labels_table(spark, out).collect(), key=str)
    want = sorted(labeling.label_examples(log).collect(), key=str)
    assert got == want


def test_daily_counts_stream_counts_late_rows(spark, scratch):
    log = _log(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = _land_in_two(log, "ingested_at", landing)
    daily_counts.run(spark, landing, out)
    rest()
    daily_counts.run(spark, landing, out)
    got = sorted(daily_counts.counts_table(spark, out).collect(), key=str)
    want = sorted(daily_counts.daily_counts(daily_counts.on_time_rows(log)).collect(), key=str)
    assert got == want
    late = {(r.offer_id, r.day): r.late_rows for r in got}
    assert late[("A", 1)] == 1 and late[("C", 4)] == 1
