"""Normalized entropy and 0/1 predictions.

Normalized entropy (NE) is the mean log loss of the predicted probabilities
divided by the entropy of the base rate of the rows scored: 1 is the score of
always predicting the base rate, lower is better.  It is one aggregation,
groupable by model and split.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15
THRESHOLD = 0.5


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p.cast("double"), F.lit(EPS)), F.lit(1.0 - EPS))


def log_loss_term(label: Column, prob: Column) -> Column:
    q = clipped(prob)
    y = label.cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def entropy_of(p: Column) -> Column:
    """Entropy of a base rate; null when it is 0 or 1 (one class only)."""
    return F.when((p > 0) & (p < 1),
                  -(p * F.log(p) + (F.lit(1.0) - p) * F.log(F.lit(1.0) - p)))


def normalized_entropy(df: DataFrame, label_col: str = "label", prob_col: str = "probability",
                       group_cols: list[str] | None = None) -> DataFrame:
    """rows, base_rate, log_loss, entropy and ne per group of ``group_cols``."""
    groups = group_cols or []
    agg = (df.groupBy(*groups) if groups else df).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(label_col).cast("double")).alias("base_rate"),
        F.avg(log_loss_term(F.col(label_col), F.col(prob_col))).alias("log_loss"))
    return (agg.withColumn("entropy", entropy_of(F.col("base_rate")))
            .withColumn("ne", F.try_divide(F.col("log_loss"), F.col("entropy"))))


def predict(prob: Column, threshold: float = THRESHOLD) -> Column:
    """1 only when the probability is strictly above ``threshold``."""
    return (prob > F.lit(threshold)).cast("int")


def positive_probability(df: DataFrame, col: str = "probability", out: str = "p1") -> DataFrame:
    """The class-1 entry of an MLlib probability vector as a double column."""
    return df.withColumn(out, vector_to_array(F.col(col))[1])


def ordered_for_ranks(scored: DataFrame, keys: tuple[str, ...], prob_col: str = "p1") -> DataFrame:
    """Rows dealt into ranges of (model, probability, keys), with each range's number in ``part``.

    Save the result before ranking: a range's borders are drawn from a sample.
    """
    return scored.repartitionByRange("model", prob_col, *keys).withColumn("part", F.spark_partition_id())


def calibration(ordered: DataFrame, keys: tuple[str, ...], prob_col: str = "p1") -> DataFrame:
    """Per model and tenth of its rows by probability: mean prediction, observed rate and share of the NE.

    The first tenths hold one row more where the rows don't divide evenly.
    Ranks are counted inside each range and moved by the ranges before it, so
    no task sorts all rows of a model.  ``ne_part`` adds up to the model's NE,
    and is null when all labels are equal.
    """
    label = F.col("label").cast("double")
    ranges = Window.partitionBy("model").orderBy("part")
    parts = (ordered.groupBy("model", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("positive"))
             .select("model", "part", (F.sum("n").over(ranges) - F.col("n")).alias("before"),
                     F.sum("n").over(Window.partitionBy("model")).alias("total"),
                     F.sum("positive").over(Window.partitionBy("model")).alias("positive")))
    inside = F.row_number().over(Window.partitionBy("model", "part").orderBy(prob_col, *keys))
    place = F.col("before") + F.col("inside") - 1
    size, longer = F.floor(F.col("total") / 10), F.col("total") % 10
    in_longer = longer * (size + 1)
    decile = F.when(place < in_longer, F.floor(place / (size + 1)) + 1).otherwise(
        F.floor((place - in_longer) / F.greatest(size, F.lit(1))) + longer + 1)
    return (ordered.withColumn("inside", inside).join(parts, ["model", "part"])
            .groupBy("model", decile.cast("int").alias("decile"), "total", "positive")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(prob_col).alias("mean_prediction"),
                 F.avg(label).alias("view_rate"), F.sum(log_loss_term(F.col("label"), F.col(prob_col))).alias("loss"))
            .select("model", "decile", "rows", "mean_prediction", "view_rate",
                    F.try_divide(F.col("loss") / F.col("total"), entropy_of(F.col("positive") / F.col("total")))
                    .alias("ne_part")))


def offer_rate_baseline(split: DataFrame) -> DataFrame:
    """A baseline predictor: each example's probability is the training view
    rate of its offer (null offers pooled), or the overall training rate for
    an offer without training rows.  Adds ``probability``."""
    training = split.where(F.col("training_label") == 1)
    overall = training.agg(F.avg(F.col("label").cast("double"))).first()[0]
    rates = training.groupBy(F.col("offer_id").alias("_offer")).agg(
        F.avg(F.col("label").cast("double")).alias("_rate"))
    joined = split.join(rates, split["offer_id"].eqNullSafe(rates["_offer"]), "left")
    return (joined.withColumn("probability", F.coalesce(F.col("_rate"), F.lit(overall).cast("double")))
            .drop("_offer", "_rate"))


def _baseline_sql(select: str) -> str:
    from offerlens.operators.splitting import TEMPORAL_SPLIT_SQL
    return f"""
WITH split AS ({TEMPORAL_SPLIT_SQL}),
tr AS (SELECT * FROM split WHERE training_label = 1),
rates AS (SELECT offer_id, AVG(label) AS rate FROM tr GROUP BY offer_id),
scored AS (
  SELECT s.*, CAST(COALESCE(r.rate, (SELECT AVG(label) FROM tr)) AS DOUBLE) AS q,
         greatest(least(CAST(COALESCE(r.rate, (SELECT AVG(label) FROM tr)) AS DOUBLE), 1 - 1e-15), 1e-15) AS qc
  FROM split s LEFT JOIN rates r ON s.offer_id IS NOT DISTINCT FROM r.offer_id){select}
"""


BASELINE_PREDICTIONS_SQL = _baseline_sql("""
SELECT person, offer_id, received_time, q AS probability, CAST(q > 0.5 AS INTEGER) AS prediction FROM scored
""")

BASELINE_NE_SQL = _baseline_sql("""
, agg AS (
  SELECT CASE WHEN training_label = 1 THEN 'train' ELSE 'test' END AS split, COUNT(*) AS rows,
         AVG(label) AS base_rate, AVG(-(label * ln(qc) + (1 - label) * ln(1 - qc))) AS log_loss
  FROM scored GROUP BY 1)
SELECT split, rows, base_rate, log_loss,
       CASE WHEN base_rate > 0 AND base_rate < 1
            THEN -(base_rate * ln(base_rate) + (1 - base_rate) * ln(1 - base_rate)) END AS entropy,
       log_loss / CASE WHEN base_rate > 0 AND base_rate < 1
            THEN -(base_rate * ln(base_rate) + (1 - base_rate) * ln(1 - base_rate)) END AS ne
FROM agg
""")
