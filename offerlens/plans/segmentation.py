"""Customer segments for planning campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.ml import segments
from offerlens.plans.feature_build import FeatureBuild
from offerlens.plans.jobs import session_store
from offerlens.sources.store import TableStore


def customer_segments(customer_features: DataFrame, store: TableStore, k: int = 8, seed: int = 0, starts: int = 12) -> DataFrame:
    """``id``, ``segment`` and ``distance`` for every row of ``customer_features``.

    There are ``k`` segments, or one for each distinct set of measures if those
    are fewer; without customers there are none.  Saved as ``customer_segments``,
    with sizes and mean measures in ``segment_profile``.
    """
    rows = store.save(segments.standardized(segments.measures(customer_features)), "segment_measures")
    columns = [f"z_{m}" for m in segments.MEASURES]
    points = store.save(rows.groupBy(*columns).count().withColumnRenamed("count", "weight"), "segment_points")
    if points.count() <= k:
        found = points.withColumn("cluster", F.row_number().over(Window.orderBy(*columns)))
    else:
        found = segments.grouped(points, k, seed, starts)
    placed = store.save(segments.members(rows, store.save(found, "segment_clusters")), "placed_customers")
    store.save(segments.segment_profile(placed), "segment_profile")
    return store.save(placed.select("id", "segment", "distance"), "customer_segments")


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of every customer, by age, membership and response history."""
    store = session_store(spark)
    return customer_segments(FeatureBuild(spark, data_dir, store).customer_features, store)
