"""Categorical encoding: level fitting, one-hot flags and modal levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of a categorical column, sorted by code point.

    A one-hot encoding makes one column per level, so a column it is applied
    to has few levels by construction; only that list reaches the driver.
    """
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted(r[0] for r in rows)


def one_hot(df: DataFrame, col: str, levels, drop_first: bool = True,
            keep_source: bool = True) -> DataFrame:
    """``{col}_{level}`` 0/1 columns; a null value gives 0 in every column."""
    chosen = list(levels)[1:] if drop_first else list(levels)
    flags = {f"{col}_{lv}": F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0))
             for lv in chosen}
    out = df.withColumns(flags)
    return out if keep_source else out.drop(col)


def level_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, level, occurrences) for each non-null value of ``cols``."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in cols])).alias("p")).select("p.*")
    return (pairs.where(F.col("level").isNotNull())
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("occurrences")))


def most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column the level with most rows; ties go to the lowest level."""
    counts = level_counts(df, cols)
    best = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc(), F.col("level"))
    return (counts.withColumn("_rank", F.row_number().over(best))
            .where("_rank = 1").drop("_rank"))


ONE_HOT_OFFER_TYPE_SQL = """
SELECT id,
       CAST(COALESCE(offer_type = 'discount', false) AS INTEGER) AS offer_type_discount,
       CAST(COALESCE(offer_type = 'informational', false) AS INTEGER) AS offer_type_informational
FROM portfolio
"""

MOST_FREQUENT_LEVEL_SQL = """
WITH c AS (
  SELECT 'portfolio' AS table_name, 'offer_type' AS column_name, offer_type AS level, COUNT(*) AS n
  FROM portfolio WHERE offer_type IS NOT NULL GROUP BY 3
  UNION ALL
  SELECT 'profiles', 'gender', g, COUNT(*) FROM (
    SELECT CASE WHEN gender = 'O' THEN NULL ELSE gender END AS g FROM profiles) WHERE g IS NOT NULL GROUP BY 3),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, level) AS k FROM c)
SELECT table_name, column_name, level, CAST(n AS BIGINT) AS occurrences FROM r WHERE k = 1
"""
