"""Customer segments by k-means over standardized measures.

Customers with equal measures are one weighted point, so they share a segment.
Single runs of k-means can end in a poor grouping.  Several are made from
random starts, and the one with the lowest sum of squared distances counts.
With many points these runs only look for good first centres, on some of the
points; k-means then goes on from there over all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.partitioning import by_key, fits_at_once, held
from offerlens.ml.blocks import held_blocks, total

MEASURES = ("age", "member_since", "max_duration_view_profile", "min_duration_view_profile", "view_rate_profile",
            "avg_trx_cnt", "max_amount")
#: Decimals of a standardized measure: sums that Spark adds up in another order must not make another point.
DECIMALS = 9
#: Points that the runs from random starts look at; all points, if there are no more.
START_POINTS = 50_000
#: k-means over all points ends when a pass moves no centre further than this, in standard deviations.
STILL = 1e-3


def measures(customer_features: DataFrame) -> DataFrame:
    """``id`` and the measures; ``member_since`` is a day number."""
    days = F.unix_date("became_member_on").cast("double")
    return customer_features.withColumn("member_since", days).select("id", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def standardized(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``z_<measure>`` each: mean 0 and standard deviation 1, or 0 where all are equal or null.

    Nulls take the measure's mean, in the measure itself too.
    """
    learned = rows.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.min, F.max, F.count)],
                       F.count(F.lit(1)).alias("rows"), *[F.var_pop(m).alias(f"var_{m}") for m in MEASURES]).first()
    out = {}
    for m in MEASURES:
        mean = F.lit(learned[f"avg_{m}"]).cast("double")
        out[m] = F.coalesce(F.col(m), mean)
        if learned[f"min_{m}"] == learned[f"max_{m}"]:
            out[f"z_{m}"] = F.lit(0.0)
        else:  # nulls add nothing to the variance, but count
            deviation = (learned[f"var_{m}"] * learned[f"count_{m}"] / learned["rows"]) ** 0.5
            out[f"z_{m}"] = F.round((out[m] - mean) / F.lit(deviation), DECIMALS)
    return rows.withColumns(out)


def grouped(points: DataFrame, k: int, seed: int, starts: int) -> DataFrame:
    """``points`` (z columns and ``weight``) with their ``cluster``: k-means from the best of ``starts`` random starts."""
    columns = [f"z_{m}" for m in MEASURES]
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(points)
    n = points.count()
    every = -(-n // START_POINTS)
    some = vectors.where(F.pmod(F.xxhash64(*columns), F.lit(every)) == 0) if every > 1 else vectors

    def fit(start: int):
        return KMeans(k=k, seed=seed * starts + start, initMode="random", maxIter=200, tol=1e-5, weightCol="weight",
                      predictionCol="cluster").fit(laid_out)

    with held(by_key(some, columns)) as laid_out, ThreadPoolExecutor(max_workers=fits_at_once(min(n, START_POINTS), 4)) as pool:
        models = list(pool.map(fit, range(starts)))
    # A run that lost a cluster on the way has fewer segments than asked for.
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    if every == 1:
        return best.transform(vectors).select(*columns, "weight", "cluster")
    centres = settled(points.select(F.array(*columns), F.col("weight").cast("double")), np.array(best.clusterCenters()))
    return points.select(*columns, "weight", nearest(columns, centres).alias("cluster"))


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * x @ centres.T


def settled(points: DataFrame, centres: np.ndarray, most: int = 200) -> np.ndarray:
    """Where ``centres`` end when k-means goes on from them over all ``points`` (an array and a weight)."""
    def sums(at: np.ndarray) -> Callable:
        def part(block: tuple) -> np.ndarray:
            x, weight = block
            own = np.zeros((len(x), len(at)))
            own[np.arange(len(x)), _squares(x, at).argmin(axis=1)] = weight
            return own.T @ np.column_stack([x, np.ones(len(x))])
        return part

    with held_blocks(points, lambda *block: block) as blocks:
        for _ in range(most):
            found = total(blocks, sums(centres))
            # A centre that no point is nearest to stays where it is.
            moved = np.where(found[:, -1:] > 0, found[:, :-1] / np.maximum(found[:, -1:], 1), centres)
            step, centres = np.abs(moved - centres).max(), np.round(moved, DECIMALS)
            if step < STILL:
                break
    return centres


def nearest(columns: list[str], centres: np.ndarray) -> Column:
    """The number of the centre nearest to a row."""
    squares = [sum((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre, strict=True))
               for centre in centres]
    return F.array_min(F.array(*[F.struct(s.alias("square"), F.lit(i).alias("at")) for i, s in enumerate(squares)]))["at"]


def segments(points: DataFrame) -> DataFrame:
    """Per ``cluster`` its ``segment``, numbered from 1 by falling number of customers, and its ``centre``."""
    centre = F.array(*[F.sum(F.col(f"z_{m}") * F.col("weight")) / F.sum("weight") for m in MEASURES])
    sizes = points.groupBy("cluster").agg(F.sum("weight").alias("customers"), centre.alias("centre"))
    # One row per segment, so a single task numbers them.
    return sizes.select("cluster", "centre", F.row_number().over(Window.orderBy(F.desc("customers"), "centre")).alias("segment"))


def members(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Standardized ``rows`` with their ``segment`` and ``distance`` to its centre, the mean of its members."""
    columns = [f"z_{m}" for m in MEASURES]
    placed = points.join(segments(points), "cluster")
    squares = F.zip_with(F.array(*columns), "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return rows.join(placed.select(*columns, "segment", distance.alias("distance")), columns)


def segment_profile(placed: DataFrame) -> DataFrame:
    """Per segment, its number of customers and their mean measures in their own units."""
    return placed.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(m).alias(m) for m in MEASURES])
