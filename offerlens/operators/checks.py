"""Data-quality checks of the feature build.

Every check returns rows ``(check, observed, expected, passed)`` instead of
stopping the job; ``enforce`` raises when a check failed and strict mode is on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import columns as C

CHECK_SCHEMA_LONG = "check string, observed bigint, expected bigint, passed boolean"
CHECK_SCHEMA_DOUBLE = "check string, observed double, expected double, passed boolean"
MIN_TRAIN_SHARE = 0.7


class DataQualityError(RuntimeError):
    """Raised in strict mode when a data-quality check fails."""


def _one(spark: SparkSession, schema: str, *row) -> DataFrame:
    return spark.createDataFrame([row], schema)


def check_label_count(examples: DataFrame, transcript: DataFrame) -> DataFrame:
    """One example per 'offer received' row; repeated receipts make it fail."""
    observed = examples.count()
    expected = transcript.where(F.col("event") == C.RECEIVED).count()
    return _one(examples.sparkSession, CHECK_SCHEMA_LONG, "label_count", observed, expected,
                observed == expected)


def check_train_share(split: DataFrame, minimum: float = MIN_TRAIN_SHARE) -> DataFrame:
    """More than ``minimum`` of the examples fall on the training side."""
    share = split.agg(F.avg(F.col("training_label").cast("double"))).first()[0]
    passed = share is not None and share > minimum
    return _one(split.sparkSession, CHECK_SCHEMA_DOUBLE, "train_share", share, minimum, passed)


def check_entity_coverage(split: DataFrame) -> DataFrame:
    """The training side has at least as many distinct people as the test side."""
    row = (split.where(F.col("person").isNotNull())
           .groupBy("person")
           .agg(F.max("training_label").alias("in_train"),
                F.max(1 - F.col("training_label")).alias("in_test"))
           .agg(F.coalesce(F.sum("in_train"), F.lit(0)).alias("train"),
                F.coalesce(F.sum("in_test"), F.lit(0)).alias("test"))
           .first())
    return _one(split.sparkSession, CHECK_SCHEMA_LONG, "entity_coverage", int(row["train"]),
                int(row["test"]), row["train"] >= row["test"])


def check_feature_coverage(portfolio: DataFrame, training: DataFrame) -> DataFrame:
    """Every catalog offer is the offer of at least one training example."""
    ids = portfolio.select("id").distinct()
    used = training.select(F.col("offer_id").alias("id")).distinct()
    expected = ids.count()
    observed = ids.join(used, "id", "left_semi").count()
    return _one(portfolio.sparkSession, CHECK_SCHEMA_LONG, "feature_coverage", observed,
                expected, observed == expected)


def _join_row(name: str, left: DataFrame, key: str, right: DataFrame, right_key: str):
    """Rows of ``left`` before and after an inner join with one row for each
    right key, the orphans it drops, and the keys that ``right`` repeats."""
    right_ids = right.groupBy(F.col(right_key).alias(key)).agg(F.count(F.lit(1)).alias("_n"))
    row = (left.select(key).join(right_ids, key, "left")
           .agg(F.count(F.lit(1)).alias("before"),
                F.count("_n").alias("after"),
                F.count_if(F.col("_n").isNull()).alias("orphans"))
           .first())
    duplicates = right_ids.where("_n > 1").count()
    before, after, orphans = int(row["before"]), int(row["after"]), int(row["orphans"])
    passed = before == after and orphans == 0
    return (name, before, after, orphans, duplicates, passed)


def check_join_cardinality(split: DataFrame, portfolio: DataFrame, profiles: DataFrame) -> DataFrame:
    """The offer join and then the customer join neither lose nor add rows.

    Orphans are left rows whose key is null or matches no id; duplicate keys
    are ids that occur on more than one row of the right table; they are
    reported and don't fail the check, as the joins meet one row for each id.
    """
    offers_row = _join_row("offers", split, "offer_id", portfolio, "id")
    after_offers = split.join(portfolio.select(F.col("id").alias("offer_id")), "offer_id", "left_semi")
    customers_row = _join_row("customers", after_offers, "person", profiles, "id")
    schema = ("join_name string, rows_before bigint, rows_after bigint, orphans bigint, "
              "duplicate_keys bigint, passed boolean")
    return split.sparkSession.createDataFrame([offers_row, customers_row], schema)


def data_quality_report(label_count: DataFrame, train_share: DataFrame, entity_coverage: DataFrame,
                        feature_coverage: DataFrame, join_cardinality: DataFrame) -> DataFrame:
    """The six checks as one table with double observed and expected values."""
    def as_double(df: DataFrame) -> DataFrame:
        return df.select("check", F.col("observed").cast("double"),
                         F.col("expected").cast("double"), "passed")

    joins = join_cardinality.select(
        F.when(F.col("join_name") == "offers", "offer_join").otherwise("customer_join").alias("check"),
        F.col("rows_after").cast("double").alias("observed"),
        F.col("rows_before").cast("double").alias("expected"), "passed")
    out = as_double(label_count)
    for part in (train_share, entity_coverage, feature_coverage):
        out = out.unionByName(as_double(part))
    return out.unionByName(joins)


def enforce(report: DataFrame, strict: bool) -> DataFrame:
    """In strict mode raise on any failed check; always return the report."""
    if strict:
        failed = [r["check"] for r in report.where(~F.col("passed")).collect()]
        if failed:
            raise DataQualityError(f"data-quality checks failed: {', '.join(failed)}")
    return report


def orphan_events(transcript: DataFrame, portfolio: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per reason and event type, log rows naming an unknown person or offer."""
    people = profiles.select(F.col("id").alias("person")).distinct()
    offers = portfolio.select(F.col("id").alias("offer")).distinct()
    ev = transcript.select("person", "event", C.offer_of("value", fallback=True).alias("offer"))

    def unknown(key: str, known: DataFrame) -> DataFrame:
        # Counted first, so that an account with much of the log meets the join as a few rows.
        counts = ev.groupBy(key, "event").agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(known, key, "left_anti").where(F.col(key).isNotNull() | F.lit(key == "person")) \
            .groupBy(F.lit(f"unknown {key}").alias("reason"), "event").agg(F.sum("rows").alias("rows"))

    return unknown("person", people).unionByName(unknown("offer", offers))


ORPHAN_EVENTS_SQL = """
WITH ev AS (SELECT person, event, COALESCE(value['offer id'], value['offer_id']) AS offer FROM transcript)
SELECT 'unknown person' AS reason, event, COUNT(*) AS rows FROM ev
WHERE person NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL) GROUP BY event
UNION ALL
SELECT 'unknown offer', event, COUNT(*) FROM ev
WHERE offer IS NOT NULL AND offer NOT IN (SELECT id FROM portfolio WHERE id IS NOT NULL) GROUP BY event
"""


def _checks_sql(select: str) -> str:
    from offerlens.operators.labeling import EXAMPLES_SQL
    from offerlens.operators.splitting import TEMPORAL_SPLIT_SQL
    return f"""
WITH examples AS ({EXAMPLES_SQL}),
split AS ({TEMPORAL_SPLIT_SQL}),
label_count AS (
  SELECT 'label_count' AS "check", (SELECT COUNT(*) FROM examples) AS observed,
         (SELECT COUNT(*) FROM transcript WHERE event = 'offer received') AS expected),
train_share AS (SELECT 'train_share' AS "check", AVG(training_label) AS observed, 0.7 AS expected FROM split),
entity_coverage AS (
  SELECT 'entity_coverage' AS "check",
         COUNT(DISTINCT person) FILTER (WHERE training_label = 1) AS observed,
         COUNT(DISTINCT person) FILTER (WHERE training_label = 0) AS expected FROM split),
feature_coverage AS (
  SELECT 'feature_coverage' AS "check",
         (SELECT COUNT(DISTINCT id) FROM portfolio
          WHERE id IN (SELECT offer_id FROM split WHERE training_label = 1)) AS observed,
         (SELECT COUNT(DISTINCT id) FROM portfolio) AS expected),
offer_ids AS (SELECT id, COUNT(*) AS n FROM portfolio GROUP BY id),
person_ids AS (SELECT id, COUNT(*) AS n FROM profiles GROUP BY id),
after_offers AS (SELECT s.* FROM split s JOIN offer_ids o ON s.offer_id = o.id),
joins AS (
  SELECT 'offers' AS join_name, (SELECT COUNT(*) FROM split) AS rows_before,
         (SELECT COUNT(*) FROM after_offers) AS rows_after,
         (SELECT COUNT(*) FROM split s LEFT JOIN offer_ids o ON s.offer_id = o.id WHERE o.id IS NULL) AS orphans,
         (SELECT COUNT(*) FROM offer_ids WHERE n > 1) AS duplicate_keys
  UNION ALL
  SELECT 'customers', (SELECT COUNT(*) FROM after_offers),
         (SELECT COUNT(*) FROM after_offers a JOIN person_ids p ON a.person = p.id),
         (SELECT COUNT(*) FROM after_offers a LEFT JOIN person_ids p ON a.person = p.id WHERE p.id IS NULL),
         (SELECT COUNT(*) FROM person_ids WHERE n > 1))
{select}
"""


LABEL_COUNT_SQL = _checks_sql('SELECT *, observed = expected AS passed FROM label_count')
TRAIN_SHARE_SQL = _checks_sql('SELECT *, observed > expected AS passed FROM train_share')
ENTITY_COVERAGE_SQL = _checks_sql('SELECT *, observed >= expected AS passed FROM entity_coverage')
FEATURE_COVERAGE_SQL = _checks_sql('SELECT *, observed = expected AS passed FROM feature_coverage')
JOIN_CARDINALITY_SQL = _checks_sql("""
SELECT *, rows_before = rows_after AND orphans = 0 AS passed FROM joins
""")
DATA_QUALITY_REPORT_SQL = _checks_sql("""
SELECT "check", CAST(observed AS DOUBLE) AS observed, CAST(expected AS DOUBLE) AS expected, observed = expected AS passed FROM label_count
UNION ALL SELECT "check", observed, expected, observed > expected FROM train_share
UNION ALL SELECT "check", observed, expected, observed >= expected FROM entity_coverage
UNION ALL SELECT "check", observed, expected, observed = expected FROM feature_coverage
UNION ALL SELECT CASE join_name WHEN 'offers' THEN 'offer_join' ELSE 'customer_join' END,
       rows_after, rows_before, rows_before = rows_after AND orphans = 0 FROM joins
""")
