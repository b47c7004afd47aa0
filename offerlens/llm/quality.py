"""Quality of documents: boosted trees over document statistics, as a classifier and as rules.

The trees are fitted on a bounded sample of labelled documents and then score
every whole text.  Neither language, source nor id is an input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.statistics import COUNTS, FEATURES, MONOTONE, statistics
from offerlens.llm.trees import Trees, fit
from offerlens.llm.words import free_name, map_texts

#: Labelled documents that a fit uses at most, taken by a hash of their ids.
SAMPLE = 20_000
#: A document counts as good from this score on.
GOOD = 0.7
#: The rules drop a document only if it's this unlikely to be good.
DROP = 0.5


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels no fit may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, monotone: tuple[int, ...] | None = None, sample: int = SAMPLE) -> Trees:
    """Trees for ``labels.quality``, from at most ``sample`` labelled documents outside the held-out quarter.

    Null labels and labels without a document are left out; a document that
    several rows label differently counts with its lowest label.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most `sample` short rows are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = map_texts(rows, {"quality": F.col("quality")}, F.col("text"), "features array<double>",
                         lambda texts: {"features": [statistics(t)[1] for t in texts]}).limit(2 * sample).toPandas()
    x = np.array(measured["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, measured["quality"]))  # the same model whatever order the rows came in
    return fit(x[order], measured["quality"].to_numpy(float)[order], monotone)


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS`` and ``score`` for every row.

    A null text counts as empty; an empty text has all statistics 0 and the
    score that follows from them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def measure(texts: list[bytes]) -> dict:
        both = [statistics(t) for t in texts]
        counts = np.array([b[0] for b in both], np.int64).reshape(-1, len(COUNTS))
        x = np.array([b[1] for b in both], float).reshape(-1, len(FEATURES))
        return {**dict(zip(COUNTS, counts.T.copy(), strict=True)), "score": shared.value.probability(x)}

    return map_texts(docs, {"doc_id": F.col("doc_id")}, F.col("text"),
                     ", ".join(f"{c} bigint" for c in COUNTS) + ", score double", measure)


def accepted(docs: DataFrame, trees: Trees, least: float = DROP) -> DataFrame:
    """The documents whose score is at least ``least``, with the columns they came with."""
    shared, name = docs.sparkSession.sparkContext.broadcast(trees), free_name("score", docs.columns)

    def measure(texts: list[bytes]) -> dict:
        x = np.array([statistics(t)[1] for t in texts], float).reshape(-1, len(FEATURES))
        return {name: shared.value.probability(x)}

    scored = map_texts(docs, {c: F.col(c) for c in docs.columns}, F.col("text"), f"{name} double", measure)
    return scored.where(F.col(name) >= least).select(docs.columns)


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    trees = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts for every document and whether to keep it.

    Very short and very repetitive texts fail outright.  The rest is judged by
    trees in which more symbols, capitals, exclamation marks or repetition can
    never raise the score.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    trees = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), MONOTONE)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return score(docs, trees).select("doc_id", *COUNTS, failed.alias("base_failed"),
                                     (~failed & (F.col("score") >= DROP)).alias("kept"), "score")
