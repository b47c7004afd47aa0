"""Per-person time split of the examples.

Each person's cutoff is the exact 0.75 quantile of their receipt hours with
linear interpolation.  Spark's exact ``percentile`` keeps a count per distinct
value, and receipt hours are whole, so the state of one person stays small
even for a shared account that receives offers at every hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUTOFF_QUANTILE = 0.75


def receipt_cutoffs(examples: DataFrame, quantile: float = CUTOFF_QUANTILE) -> DataFrame:
    """One row per person with an example: the interpolated quantile of receipt hours."""
    return (examples.groupBy("person")
            .agg(F.percentile(F.col("received_time").cast("double"), F.lit(quantile)).alias("cutoff")))


def temporal_split(examples: DataFrame, quantile: float = CUTOFF_QUANTILE) -> DataFrame:
    """Examples with their person's cutoff and ``training_label``.

    ``training_label`` is 1 when the receipt hour is at or below the cutoff;
    a null hour or cutoff gives 0.  The cutoff is a whole-partition window, so
    the examples are shuffled by person once instead of aggregating and
    joining back.
    """
    per_person = Window.partitionBy("person")
    cutoff = F.percentile(F.col("received_time").cast("double"), F.lit(quantile)).over(per_person)
    with_cutoff = examples.withColumn("cutoff", cutoff)
    return with_cutoff.withColumn(
        "training_label",
        F.coalesce((F.col("received_time") <= F.col("cutoff")).cast("int"), F.lit(0)))


def cutoffs_of(split: DataFrame) -> DataFrame:
    """The cutoff table of a split, one row per person (no new shuffle when
    ``split`` is still partitioned by person)."""
    return split.groupBy("person").agg(F.first("cutoff").alias("cutoff"))


def approx_receipt_cutoffs(examples: DataFrame, quantile: float = CUTOFF_QUANTILE,
                           accuracy: int = 10000) -> DataFrame:
    """Per person, a receipt hour at about the ``quantile`` rank (no interpolation).

    ``percentile_approx`` keeps a bounded sketch per person, so very active
    accounts cost no more memory than others; the rank error is at most
    ``1 / accuracy`` of the person's examples.
    """
    return (examples.where(F.col("received_time").isNotNull())
            .groupBy("person")
            .agg(F.percentile_approx("received_time", quantile, accuracy).cast("double").alias("cutoff")))


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("training_label") == 1)


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("training_label") == 0)


CUTOFFS_SQL_TEMPLATE = """
WITH examples AS ({examples})
SELECT person, quantile_cont(received_time, 0.75) AS cutoff
FROM examples GROUP BY person
"""

SPLIT_SQL_TEMPLATE = """
WITH examples AS ({examples}),
cutoffs AS (SELECT person, quantile_cont(received_time, 0.75) AS cutoff FROM examples GROUP BY person)
SELECT e.person, e.offer_id, e.received_time, e.duration_view, e.label, c.cutoff,
       CAST(COALESCE(CASE WHEN e.received_time <= c.cutoff THEN 1 ELSE 0 END, 0) AS INTEGER) AS training_label
FROM examples e LEFT JOIN cutoffs c ON e.person = c.person
"""


def _with_examples(template: str) -> str:
    from offerlens.operators.labeling import EXAMPLES_SQL
    return template.format(examples=EXAMPLES_SQL)


RECEIPT_CUTOFFS_SQL = _with_examples(CUTOFFS_SQL_TEMPLATE)
TEMPORAL_SPLIT_SQL = _with_examples(SPLIT_SQL_TEMPLATE)
