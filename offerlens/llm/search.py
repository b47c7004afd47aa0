"""Exact search for the vectors with the highest inner products, by a uniform threshold in three phases.

The dimensions are dealt into lists of partial scores.  First every task gives
the best of each list, whose whole scores set a safe cutoff for each query.  A
vector that reaches the cutoff reaches a uniform part of it in some list, so
only such entries are collected next, and resolved exactly.  Queries are
broadcast in bounded groups and vectors read where they lie; a task sends a few
rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.scores import matrix, met, partial_scores
from offerlens.llm.storage import saved


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = 4, group: int = 16384) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs hold ``vec_id`` and ``vector``, a list of whole numbers without
    nulls.  A query's own id is never among its results.  Fewer than ``k``
    candidates give fewer rows, and none at all no row.  A broadcast holds about
    ``group`` queries.
    """
    def parts(asked: pa.Table, block: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        others = asked["vec_id"].to_numpy()[:, None] != block["vec_id"].to_numpy()
        return partial_scores(matrix(asked["vector"]), matrix(block["vector"]), lists), others

    def best_of_lists(asked: pa.Table, block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        partial, others = parts(asked, block)
        listed = np.zeros(others.shape, bool)
        for scores in partial:
            own_last = -np.where(others, scores, np.iinfo(np.int64).min + 1)
            np.put_along_axis(listed, np.argpartition(own_last, min(k, len(block)) - 1, axis=1)[:, :k], True, axis=1)
        yield listed & others, sum(partial)

    def above_cutoff(asked: pa.Table, block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        partial, others = parts(asked, block)
        cutoff = asked["cutoff"].to_numpy().astype(float)[:, None]  # NaN: too few to set one
        least = np.where(np.isnan(cutoff), -np.inf, cutoff)
        scores = sum(partial)
        yield np.logical_or.reduce([p >= least / lists for p in partial]) & others & (scores >= least), scores

    def ranked(pairs: DataFrame) -> DataFrame:
        order = Window.partitionBy("asked_id").orderBy(F.col("score").desc(), "vec_id")
        return pairs.withColumn("rank", F.row_number().over(order))

    asked, rows = queries.select("vec_id", "vector"), vectors.select("vec_id", "vector")
    cutoffs = ranked(met(rows, asked, best_of_lists, k, group)).where(F.col("rank") == k) \
        .select(F.col("asked_id").alias("vec_id"), F.col("score").alias("cutoff"))
    found = ranked(met(rows, asked.join(cutoffs, "vec_id", "left"), above_cutoff, k, group)).where(F.col("rank") <= k)
    return found.select(F.col("asked_id").alias("query_id"), "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.  Of rows with one id the smallest vector counts.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("vector")) \
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = saved(whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")), "whole-vectors")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
