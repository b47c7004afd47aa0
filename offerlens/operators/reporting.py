"""Business rollups of the labeled examples and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.operators import labeling


def offer_view_summary(training: DataFrame) -> DataFrame:
    """Per offer over training examples: count, view rate and first-view delays in hours."""
    return (training.where(F.col("offer_id").isNotNull())
            .groupBy("offer_id")
            .agg(F.count(F.lit(1)).alias("examples"),
                 F.avg("label").alias("view_rate"),
                 F.avg("duration_view").alias("avg_duration_view"),
                 F.min("duration_view").alias("min_duration_view"),
                 F.max("duration_view").alias("max_duration_view")))


def _rate(examples_col: str = "examples", views_col: str = "views"):
    return F.try_divide(F.col(views_col).cast("double"), F.col(examples_col)).alias("view_rate")


def channel_view_rate(examples: DataFrame, portfolio: DataFrame,
                      channels=("web", "email", "mobile", "social")) -> DataFrame:
    """Examples, views and view rate per channel the offer was sent on.

    Per-offer counts are taken first (one row per offer), then spread over
    the offer's distinct channels, so the large side never meets the list.
    """
    per_offer = (examples.where(F.col("offer_id").isNotNull())
                 .groupBy("offer_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("v")))
    offer_channels = (portfolio
                      .select(F.col("id").alias("offer_id"),
                              F.explode(F.array_distinct("channels")).alias("channel"))
                      .where(F.col("channel").isin(*channels)))
    return (per_offer.join(offer_channels, "offer_id")
            .groupBy("channel")
            .agg(F.sum("n").alias("examples"), F.sum("v").alias("views"))
            .select("channel", "examples", "views", _rate()))


def demographic_view_rate(examples: DataFrame, customers: DataFrame) -> DataFrame:
    """View rate by cleaned gender and ten-year age band."""
    people = customers.distinct().select(
        F.col("id").alias("person"), "gender",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
    return (examples.join(people, "person")
            .groupBy("gender", "age_band")
            .agg(F.count(F.lit(1)).alias("examples"), F.sum("label").alias("views"))
            .select("gender", "age_band", "examples", "views", _rate()))


def member_cohort_view_rate(examples: DataFrame, customers: DataFrame) -> DataFrame:
    """View rate and customer count by the year customers became members."""
    people = customers.distinct().select(
        F.col("id").alias("person"), F.year("became_member_on").alias("member_year"))
    return (examples.join(people, "person")
            .groupBy("member_year")
            .agg(F.count_distinct("person").alias("customers"),
                 F.count(F.lit(1)).alias("examples"),
                 F.avg("label").alias("view_rate")))


def offer_daily_funnel(transcript: DataFrame) -> DataFrame:
    """Per offer and log day: receipts, views and completions (repeats included)."""
    ev = (transcript.where(F.col("event").isin(C.RECEIVED, C.VIEWED, C.COMPLETED))
          .select(C.offer_of("value", fallback=True).alias("offer_id"),
                  C.event_day("time").alias("day"), "event")
          .where(F.col("offer_id").isNotNull() & F.col("day").isNotNull()))
    return (ev.groupBy("offer_id", "day")
            .agg(F.count_if(F.col("event") == C.RECEIVED).alias("received"),
                 F.count_if(F.col("event") == C.VIEWED).alias("viewed"),
                 F.count_if(F.col("event") == C.COMPLETED).alias("completed")))


def customer_spend_summary(clean_events: DataFrame) -> DataFrame:
    """Per customer over purchases: count, priced count, total and mean spend."""
    return (clean_events.where(F.col("event") == C.TRANSACTION)
            .groupBy("person")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count("amount").alias("priced"),
                 F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("avg_amount")))


def view_delay_histogram(examples: DataFrame) -> DataFrame:
    """Viewed examples per whole day of first-view delay."""
    return (examples.where(F.col("label") == 1)
            .groupBy(F.floor(F.col("duration_view") / 24).cast("bigint").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("examples")))


_E = labeling.EXAMPLES_SQL

OFFER_VIEW_SUMMARY_SQL = f"""
WITH examples AS ({_E}),
cutoffs AS (SELECT person, quantile_cont(received_time, 0.75) AS cutoff FROM examples GROUP BY person),
training AS (SELECT e.* FROM examples e JOIN cutoffs c ON e.person = c.person WHERE e.received_time <= c.cutoff)
SELECT offer_id, COUNT(*) AS examples, AVG(label) AS view_rate, AVG(duration_view) AS avg_duration_view,
       MIN(duration_view) AS min_duration_view, MAX(duration_view) AS max_duration_view
FROM training WHERE offer_id IS NOT NULL GROUP BY offer_id
"""

CHANNEL_VIEW_RATE_SQL = f"""
WITH examples AS ({_E}),
ch AS (SELECT DISTINCT id, unnest(channels) AS channel FROM portfolio)
SELECT ch.channel, COUNT(*) AS examples, SUM(e.label) AS views, SUM(e.label) / COUNT(*) AS view_rate
FROM examples e JOIN ch ON e.offer_id = ch.id
WHERE ch.channel IN ('web', 'email', 'mobile', 'social')
GROUP BY ch.channel
"""

_CLEAN_PEOPLE = """
SELECT DISTINCT id, CASE WHEN gender = 'O' THEN NULL ELSE gender END AS gender,
       CASE WHEN age <= 100 THEN age END AS age,
       CASE WHEN length(CAST(became_member_on AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') AS DATE) END AS became_member_on
FROM profiles
"""

DEMOGRAPHIC_VIEW_RATE_SQL = f"""
WITH examples AS ({_E}), people AS ({_CLEAN_PEOPLE})
SELECT p.gender, CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band, COUNT(*) AS examples,
       SUM(e.label) AS views, SUM(e.label) / COUNT(*) AS view_rate
FROM examples e JOIN people p ON e.person = p.id
GROUP BY 1, 2
"""

MEMBER_COHORT_VIEW_RATE_SQL = f"""
WITH examples AS ({_E}), people AS ({_CLEAN_PEOPLE})
SELECT CAST(year(p.became_member_on) AS INTEGER) AS member_year, COUNT(DISTINCT e.person) AS customers,
       COUNT(*) AS examples, AVG(e.label) AS view_rate
FROM examples e JOIN people p ON e.person = p.id
GROUP BY 1
"""

OFFER_DAILY_FUNNEL_SQL = """
WITH ev AS (
  SELECT COALESCE(value['offer id'], value['offer_id']) AS offer_id,
         CAST(floor("time" / 24) AS INTEGER) AS day, event
  FROM transcript WHERE event IN ('offer received', 'offer viewed', 'offer completed'))
SELECT offer_id, day,
       COUNT(*) FILTER (WHERE event = 'offer received') AS received,
       COUNT(*) FILTER (WHERE event = 'offer viewed') AS viewed,
       COUNT(*) FILTER (WHERE event = 'offer completed') AS completed
FROM ev WHERE offer_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
WITH ev AS (
  SELECT person, event,
         CASE WHEN TRY_CAST(value['amount'] AS DECIMAL(38, 10)) <= 50
              THEN CAST(TRY_CAST(value['amount'] AS DECIMAL(38, 10)) AS DOUBLE) END AS amount
  FROM transcript)
SELECT person, COUNT(*) AS transactions, COUNT(amount) AS priced,
       SUM(amount) AS total_amount, AVG(amount) AS avg_amount
FROM ev WHERE event = 'transaction' GROUP BY person
"""

VIEW_DELAY_HISTOGRAM_SQL = f"""
WITH examples AS ({_E})
SELECT CAST(floor(duration_view / 24) AS BIGINT) AS delay_days, COUNT(*) AS examples
FROM examples WHERE label = 1 GROUP BY 1
"""
