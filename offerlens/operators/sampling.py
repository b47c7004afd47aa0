"""Seeded, partitioning-independent splits and folds.

Every assignment is a function of the seed and the row's key only, so the
same rows land in the same place on any cluster layout and on reruns.

Exact per-class shares need each row's rank within its class.  A window over
the class alone would put half the table in one task, so rows are first
spread over hash buckets: bucket sizes per class (a table of at most
classes x buckets rows) give each bucket's offset, and rows are ranked only
within their (class, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import columns as C

EXAMPLE_KEY = ("person", "offer_id", "received_time")
VALIDATION_SHARE = 0.3
DEFAULT_BUCKETS = 4096


def random_split(df: DataFrame, keys=EXAMPLE_KEY, seed: int = 0,
                 validation_share: float = VALIDATION_SHARE) -> DataFrame:
    """Adds ``split``: 'validation' for about ``validation_share`` of rows, else 'train'."""
    u = C.unit_hash(seed, *keys)
    return df.withColumn("split", F.when(u < validation_share, "validation").otherwise("train"))


def class_ranks(df: DataFrame, label_col: str = "label", keys=EXAMPLE_KEY, seed: int = 0,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``_rank`` (1-based position within the row's class, in hash order)
    and ``_class_rows`` (rows of the class)."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = hashed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label_col)
    offsets = sizes.select(label_col, "_b",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(whole).alias("_class_rows"))
    within = Window.partitionBy(label_col, "_b").orderBy("_h", *keys)
    ranked = hashed.join(F.broadcast(offsets), [label_col, "_b"])
    return (ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(within))
            .drop("_h", "_b", "_offset"))


def stratified_split(df: DataFrame, label_col: str = "label", keys=EXAMPLE_KEY, seed: int = 0,
                     validation_share: float = VALIDATION_SHARE,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``split``: exactly ceil(share x n) rows of each class validate."""
    ranked = class_ranks(df, label_col, keys, seed, buckets)
    cut = F.ceil(F.lit(validation_share) * F.col("_class_rows") - F.lit(1e-9))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= cut, "validation").otherwise("train"))
            .drop("_rank", "_class_rows"))


def kfold_assign(df: DataFrame, k: int = 5, label_col: str = "label", keys=EXAMPLE_KEY,
                 seed: int = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = class_ranks(df, label_col, keys, seed, buckets)
    return (ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int"))
            .drop("_rank", "_class_rows"))
