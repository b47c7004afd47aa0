"""Mixing sources to target weights, in Spark expressions only.

Word counts are summed per source, targets are set by weight under a cap on
repetition, and each document is emitted floor(rate) times plus once more with
a probability equal to the rate's fraction.  The draw hashes the seed and the
document's id, so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions.columns import unit_hash
from offerlens.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    marked = F.regexp_replace(text, WORD, "x")
    return F.coalesce(F.length(marked) - F.length(F.replace(marked, F.lit("x"), F.lit(""))), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``rate``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  A source stops at ``most_repeats`` times its
    own words; what it leaves goes to the others by weight.  The windows see
    one row per source, never documents.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("cap", F.col("source_size") * F.lit(most_repeats))
    # Sources reach their caps in the order of cap / weight.  The level that follows when all before a
    # source are capped rises until the first source that isn't, then falls: the highest one fits.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.withColumn("level", (
        F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after))
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))


def with_copies(docs: DataFrame, size: Column | None = None, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 17, **targets) -> DataFrame:
    """The documents with ``mix``: size, source_size, target and copies to emit.

    ``size`` is a document's weight in the mix, by default the words of its
    ``text`` (0 for a null text).  A null source is a source of its own;
    repeated rows draw alike.  All columns of the input stay, but for one named
    ``mix``.  The broadcast table has one short row per source.
    """
    size = word_count(F.col("text")) if size is None else size
    sized = docs.select(F.col(source_col).alias("source"), size.alias("size"))
    plan = source_targets(sized, **targets).select(F.struct("source", "source_size", "target", "rate").alias("_plan"))
    joined = docs.drop("mix").join(F.broadcast(plan), F.col("_plan.source").eqNullSafe(docs[source_col]), "left")
    rate = F.col("_plan.rate")
    extra = unit_hash(seed, id_col) < rate - F.floor(rate)
    return joined.withColumn("mix", F.struct(
        size.alias("size"), F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"), (F.floor(rate) + extra.cast("long")).alias("copies"))).drop("_plan")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it."""
    planned = with_copies(docs, **options)
    return planned.where("mix.copies > 0").withColumn(
        "mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).drop("mix")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target.

    The counts are saved once, as both the targets and the result need them.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "word-counts")
    return with_copies(counted, F.col("words")).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                    (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
