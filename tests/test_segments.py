"""Customer segments."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from offerlens.ml import segments
from offerlens.ml.segments import MEASURES
from offerlens.plans.feature_build import FeatureBuild
from offerlens.plans.segmentation import customer_segments
from offerlens.sources.store import TableStore

SCHEMA = ("id string, gender string, age double, became_member_on date, max_duration_view_profile double, "
          "min_duration_view_profile double, view_rate_profile double, avg_trx_cnt double, max_amount double")


def customer(name, age, amount=None):
    return (name, None, age, dt.date(2017, 1, 1), None, None, None, None, amount)


def test_equal_customers_share_a_segment_and_few_points_get_one_each(spark, scratch):
    rows = [customer("a", 20.0), customer("b", 20.0), customer("c", 60.0), customer("d", None), customer("e", 20.0), customer("f", 60.0)]
    store = TableStore(spark, scratch)
    found = {r.id: (r.segment, r.distance) for r in customer_segments(spark.createDataFrame(rows, SCHEMA), store).collect()}
    assert found == {"a": (1, 0), "b": (1, 0), "e": (1, 0), "c": (2, 0), "f": (2, 0), "d": (3, 0)}
    profile = {r.segment: (r.customers, r.age) for r in store.load("segment_profile").collect()}
    assert profile == {1: (3, 20.0), 2: (2, 60.0), 3: (1, 36.0)}


@pytest.mark.parametrize("rows", [[], [customer("a", None)], [customer("a", 3.0), customer("b", 3.0)]])
def test_no_customers_or_one_point(spark, scratch, rows):
    found = customer_segments(spark.createDataFrame(rows, SCHEMA), TableStore(spark, scratch)).collect()
    assert sorted(map(tuple, found)) == [(r[0], 1, 0.0) for r in rows]


@pytest.mark.parametrize("start_points", [segments.START_POINTS, 500])
def test_segments_are_close_to_the_best_and_repeatable(spark, scratch, sf001, monkeypatch, start_points):
    monkeypatch.setattr(segments, "START_POINTS", start_points)
    features = FeatureBuild(spark, sf001, TableStore(spark, f"{scratch}/build")).customer_features
    store = TableStore(spark, f"{scratch}/segments")
    found = {r.id: (r.segment, r.distance) for r in customer_segments(features, store).collect()}
    again = customer_segments(features.repartition(7, F.col("age")), TableStore(spark, f"{scratch}/again"))
    assert {r.id: r.segment for r in again.collect()} == {i: s for i, (s, _) in found.items()}

    raw = features.withColumn("member_since", F.unix_date("became_member_on")).select("id", *MEASURES).toPandas().set_index("id")
    x = raw.astype(float).fillna(raw.astype(float).mean())
    x = (x - x.mean()) / x.std(ddof=0)
    segment = np.array([found[i][0] for i in x.index])
    sizes = np.bincount(segment)[1:]
    assert len(sizes) == 8 and sizes.min() > 0 and list(sizes) == sorted(sizes, reverse=True)
    centres = np.array([x[segment == s].mean() for s in range(1, 9)])
    distances = np.sqrt(((x.to_numpy()[:, None] - centres) ** 2).sum(axis=2))
    own = distances[np.arange(len(x)), segment - 1]
    assert np.allclose(own, [found[i][1] for i in x.index], atol=1e-6)
    assert (distances.min(axis=1) < own - 1e-9).mean() <= 0.01

    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(spark.createDataFrame(x)).coalesce(1).cache()
    lowest = min(KMeans(k=8, seed=s, initMode="random").fit(vectors).summary.trainingCost for s in range(100, 120))
    assert (own ** 2).sum() <= 1.03 * lowest
