"""Seeded splits and folds: exact shares, balance, and independence of layout."""

import math

from pyspark.sql import functions as F

from offerlens.operators import sampling


def _rows(spark, n=1003):
    data = [(f"p{i % 97}", f"o{i % 7}", i, 1 if i % 3 else 0) for i in range(n)]
    return spark.createDataFrame(data, "person string, offer_id string, received_time long, label int")


def test_stratified_split_is_exact_per_class(spark):
    df = _rows(spark)
    out = sampling.stratified_split(df, buckets=16)
    got = {(r.label, r.split): r.n for r in out.groupBy("label", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for label in (0, 1):
        n = got[(label, "train")] + got[(label, "validation")]
        assert got[(label, "validation")] == math.ceil(0.3 * n - 1e-9)


def test_kfold_sizes_differ_by_at_most_one(spark):
    out = sampling.kfold_assign(_rows(spark), k=5, buckets=8)
    sizes = {}
    for r in out.groupBy("label", "fold").count().collect():
        sizes.setdefault(r.label, []).append(r["count"])
    for label, counts in sizes.items():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_assignments_ignore_partitioning(spark):
    df = _rows(spark)
    key = ["person", "offer_id", "received_time"]
    for fn in (lambda d: sampling.random_split(d), lambda d: sampling.stratified_split(d, buckets=16),
               lambda d: sampling.kfold_assign(d, buckets=16)):
        a = fn(df).orderBy(*key).collect()
        b = fn(df.repartition(11, "offer_id")).orderBy(*key).collect()
        assert a == b


def test_random_split_share(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("person"), F.lit("o").alias("offer_id"),
                                   F.col("id").alias("received_time"))
    share = sampling.random_split(df).agg(F.avg((F.col("split") == "validation").cast("double"))).first()[0]
    assert abs(share - 0.3) < 0.01
