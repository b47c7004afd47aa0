"""How far the features of later rows have moved from those of training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.history import RECEIPT_TIME_FEATURES_SQL

LEVELS = ("offer_type", "gender")
NUMBERS = ("reward", "duration", "web", "social", "age", "became_member_on", "past_receipts", "past_view_rate",
           "past_min_delay", "past_max_delay", "past_max_amount", "offer_past_receipts", "offer_past_view_rate",
           "offer_past_max_delay")


def feature_drift(rows: DataFrame, levels=LEVELS, numbers=NUMBERS, training_col: str = "training_label") -> DataFrame:
    """Per feature the null shares of both sides and the distance between their values, from 0 to 1.

    Levels differ by half the sum of all differences in share, numbers and
    dates by the greatest difference between the shares at or below any value.
    Rows are first counted by value, so a window sees each distinct value once.
    """
    none = F.lit(None)

    def member(name: str, text: bool):
        value = F.col(name)
        if rows.schema[name].dataType.typeName() == "date":
            value = F.unix_date(value)
        return F.struct(F.lit(name).alias("feature"), (value if text else none).cast("string").alias("level"),
                        (none if text else value).cast("double").alias("number"))

    members = F.explode(F.array(*[member(n, True) for n in levels], *[member(n, False) for n in numbers]))
    counts = (rows.select(F.col(training_col).alias("side"), members.alias("m")).select("side", "m.*")
              .groupBy("feature", "level", "number")
              .agg(F.count_if(F.col("side") == 1).alias("train"), F.count_if(F.col("side") == 0).alias("later"))
              .withColumn("known", F.col("level").isNotNull() | F.col("number").isNotNull()))
    feature = Window.partitionBy("feature")
    up_to = feature.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def share(side: str, window):
        """The side's non-null values in ``window``, as a share of all of them."""
        seen = F.when(F.col("known"), F.col(side)).otherwise(0)
        part = seen if window is None else F.sum(seen).over(window)
        return F.try_divide(part, F.sum(seen).over(feature))

    own, below = share("train", None) - share("later", None), share("train", up_to) - share("later", up_to)
    is_level = F.col("feature").isin(*levels)
    found = counts.withColumns({"own": F.abs(own), "below": F.abs(below)}).groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(~F.col("known"), F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_null_share")
        for side in ("train", "later")], F.when(is_level, F.sum("own") / 2).otherwise(F.max("below")).alias("distance"))
    names = rows.sparkSession.createDataFrame([(n,) for n in (*levels, *numbers)], "feature string")
    return names.join(found, "feature", "left").select("feature", "train_null_share", "later_null_share", "distance")


def _distance_sql(name: str) -> str:
    at = "v = x" if name in LEVELS else "v <= x"
    gap = f"abs((SELECT avg(CAST({at} AS INTEGER)) FROM t) - (SELECT avg(CAST({at} AS INTEGER)) FROM l))"
    return f"""
SELECT '{name}' AS feature, (SELECT avg(CAST({name} IS NULL AS INTEGER)) FROM rows_ WHERE training_label = 1) AS train_null_share,
  (SELECT avg(CAST({name} IS NULL AS INTEGER)) FROM rows_ WHERE training_label = 0) AS later_null_share,
  (WITH t AS (SELECT {name} AS v FROM rows_ WHERE training_label = 1 AND {name} IS NOT NULL),
        l AS (SELECT {name} AS v FROM rows_ WHERE training_label = 0 AND {name} IS NOT NULL),
        xs AS (SELECT DISTINCT {name} AS x FROM rows_ WHERE {name} IS NOT NULL)
   SELECT {'sum' if name in LEVELS else 'max'}({gap}) {'/ 2' if name in LEVELS else ''} FROM xs) AS distance"""


FEATURE_DRIFT_SQL = f"WITH rows_ AS MATERIALIZED ({RECEIPT_TIME_FEATURES_SQL})" + " UNION ALL ".join(map(_distance_sql, LEVELS + NUMBERS))
