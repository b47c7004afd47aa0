"""Offer and customer history features and the model-ready feature table.

Statistics learned from data (fill values, the earliest membership date,
levels) are fitted as one small row on the driver and applied as literals, as
MLlib's ``Imputer`` does, so applying them is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.operators import encoding

# Columns of the combined table that are filled with their mean, in output order.
NUMERIC_FEATURES = (
    "duration_view", "reward", "duration", "web", "social", "max_duration_view_portfolio",
    "age", "max_duration_view_profile", "min_duration_view_profile", "view_rate_profile",
    "avg_trx_cnt", "max_amount",
)
TEXT_FEATURES = ("offer_type", "gender")
DATE_FEATURES = ("became_member_on",)

# One-hot levels of the feature table; the first of each is the dropped base level.
OFFER_TYPE_LEVELS = ("bogo", "discount", "informational")
GENDER_LEVELS = ("F", "M")


def offer_history(training: DataFrame) -> DataFrame:
    """Per offer over training examples: count, view rate and delay statistics."""
    return (training.where(F.col("offer_id").isNotNull())
            .groupBy("offer_id")
            .agg(F.count(F.lit(1)).alias("examples"),
                 F.avg("label").alias("view_rate"),
                 F.avg("duration_view").alias("avg_duration_view"),
                 F.min("duration_view").alias("min_duration_view"),
                 F.max("duration_view").alias("max_duration_view")))


def offer_features(clean_offers: DataFrame, training: DataFrame) -> DataFrame:
    """Each catalog offer with the longest first-view delay of its training examples.

    ``difficulty`` and ``mobile`` are dropped.  The history is one row per
    offer, so AQE turns the join into a broadcast from its measured size.
    """
    hist = (training.groupBy(F.col("offer_id").alias("id"))
            .agg(F.max("duration_view").alias("max_duration_view_portfolio")))
    return (clean_offers.select("id", "offer_type", "reward", "duration", "web", "social")
            .join(hist, "id", "left"))


def point_in_time_amounts(clean_events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per person, min, max and mean amount over events up to their cutoff hour.

    Events are first reduced to one row per (person, hour) with map-side
    partial aggregation; a person then contributes at most one row per hour
    to the join, however much of the log they own.
    """
    hourly = (clean_events.where(F.col("time").isNotNull())
              .groupBy("person", "time")
              .agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"),
                   F.sum("amount").alias("total"), F.count("amount").alias("priced")))
    known = cutoffs.where(F.col("cutoff").isNotNull()).select("person", "cutoff")
    return (hourly.join(known, "person")
            .where(F.col("time") <= F.col("cutoff"))
            .groupBy("person")
            .agg(F.min("lo").alias("min_amount"), F.max("hi").alias("max_amount"),
                 F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_amount")))


def largest_amounts(clean_events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``max_amount`` per person up to their cutoff hour, for people who have one; only events with an amount are moved."""
    priced = clean_events.where(F.col("amount").isNotNull())
    return point_in_time_amounts(priced, cutoffs).select("person", "max_amount")


def customer_history(training: DataFrame) -> DataFrame:
    """Per person over training examples: delay extremes, view rate and receipt rate.

    The receipt rate is 100 x examples / (last - first receipt hour), and 1
    when all receipts fall in one hour.
    """
    span = F.max("received_time") - F.min("received_time")
    rate = F.coalesce(F.try_divide(F.lit(100.0) * F.count(F.lit(1)), span), F.lit(1.0))
    return (training.groupBy("person")
            .agg(F.max("duration_view").alias("dmax"), F.min("duration_view").alias("dmin"),
                 F.avg("label").alias("view_rate"), rate.alias("receipt_rate")))


def customer_features(clean_customers: DataFrame, training: DataFrame,
                      amounts: DataFrame) -> DataFrame:
    """Each distinct customer with log-scaled history features.

    Customers without training history keep their row with null features.
    """
    hist = customer_history(training)
    customers = clean_customers.distinct()
    joined = (customers
              .join(hist, customers.id == hist.person, "left").drop("person")
              .join(amounts.select(F.col("person").alias("_p"), "max_amount"),
                    F.col("id") == F.col("_p"), "left").drop("_p"))
    return joined.select(
        "id", "gender", "age", "became_member_on",
        C.log1p("dmax").alias("max_duration_view_profile"),
        C.log1p("dmin").alias("min_duration_view_profile"),
        C.log1p("view_rate").alias("view_rate_profile"),
        C.log1p("receipt_rate").alias("avg_trx_cnt"),
        C.log1p("max_amount").alias("max_amount"),
    )


def join_examples(split: DataFrame, offers: DataFrame, customers: DataFrame) -> DataFrame:
    """Examples inner-joined to offer features, then to customer features.

    ``duration_view`` is log-scaled first.
    """
    examples = split.select("person", "offer_id", "received_time", "label", "training_label",
                            C.log1p("duration_view").alias("duration_view"))
    with_offer = examples.join(offers.withColumnRenamed("id", "offer_id"), "offer_id")
    return with_offer.join(customers.withColumnRenamed("id", "person"), "person")


def fit_fill_values(df: DataFrame, numeric=NUMERIC_FEATURES, dates=DATE_FEATURES,
                    text=TEXT_FEATURES) -> dict:
    """Means of numeric columns, the mean date (rounded down) and modal levels."""
    aggs = [F.avg(F.col(c).cast("double")).alias(c) for c in numeric]
    aggs += [F.floor(F.avg(F.unix_date(F.col(c)))).alias(c) for c in dates]
    aggs += [F.mode(F.col(c), deterministic=True).alias(c) for c in text]  # of equally frequent levels the lowest
    row = df.agg(*aggs).first().asDict()
    for c in dates:
        if row[c] is not None:
            row[c] = int(row[c])
    return row


def apply_fill_values(df: DataFrame, values: dict, numeric=NUMERIC_FEATURES,
                      dates=DATE_FEATURES, text=TEXT_FEATURES) -> DataFrame:
    """Fill nulls with fitted values; numeric columns come out as doubles."""
    out = {}
    for c in numeric:
        out[c] = F.coalesce(F.col(c).cast("double"), F.lit(values[c]).cast("double"))
    for c in dates:
        fill = F.date_from_unix_date(F.lit(values[c])) if values[c] is not None else F.lit(None)
        out[c] = F.coalesce(F.col(c), fill.cast("date"))
    for c in text:
        out[c] = F.coalesce(F.col(c), F.lit(values[c]).cast("string"))
    return df.withColumns(out)


COMBINED_COLUMNS = (
    "person", "offer_id", "received_time", "label", "training_label", "duration_view",
    "offer_type", "reward", "duration", "web", "social", "max_duration_view_portfolio",
    "gender", "age", "became_member_on", "max_duration_view_profile",
    "min_duration_view_profile", "view_rate_profile", "avg_trx_cnt", "max_amount",
)


def combined_table(joined: DataFrame, fill_values: dict | None = None) -> tuple[DataFrame, dict]:
    """Joined examples with missing features filled; returns the table and fill values.

    Fill values are fitted over all joined rows unless given, so a model can
    also fit them on training rows and apply them to test rows.  ``joined`` is
    read twice, so it should be a saved table.
    """
    values = fill_values if fill_values is not None else fit_fill_values(joined)
    return apply_fill_values(joined, values).select(*COMBINED_COLUMNS), values


FEATURE_COLUMNS = (
    "person", "offer_id", "received_time", "label", "training_label", "duration_view",
    "reward", "duration", "web", "social", "max_duration_view_portfolio", "age",
    "became_member_on", "max_duration_view_profile", "view_rate_profile", "max_amount",
    "min_duration_view_profile", "avg_trx_cnt", "offer_type_discount",
    "offer_type_informational", "gender_M",
)


def feature_table(combined: DataFrame, earliest_member: int | None = None,
                  offer_type_levels=OFFER_TYPE_LEVELS, gender_levels=GENDER_LEVELS) -> DataFrame:
    """Membership in days since the earliest date, and one-hot offer type and gender."""
    if earliest_member is None:
        earliest_member = combined.agg(F.min(F.unix_date("became_member_on"))).first()[0]
    days = (F.unix_date("became_member_on") - F.lit(earliest_member)).cast("int")
    encoded = combined.withColumn("became_member_on", days)
    encoded = encoding.one_hot(encoded, "offer_type", offer_type_levels)
    encoded = encoding.one_hot(encoded, "gender", gender_levels)
    return encoded.select(*FEATURE_COLUMNS)


MODEL_FEATURES = tuple(sorted(c for c in FEATURE_COLUMNS[6:]))
"""The fifteen model inputs, sorted by name; ``duration_view`` is left out
because it is null exactly when the label is 0 and so gives the label away."""
MODEL_FEATURES_WITH_DELAY = tuple(sorted(FEATURE_COLUMNS[5:]))


def _feature_sql(select: str) -> str:
    from offerlens.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_EVENTS_SQL, CLEAN_OFFERS_SQL
    from offerlens.operators.splitting import TEMPORAL_SPLIT_SQL
    return f"""
WITH split AS ({TEMPORAL_SPLIT_SQL}),
tr AS (SELECT * FROM split WHERE training_label = 1),
cut AS (SELECT DISTINCT person, cutoff FROM split WHERE cutoff IS NOT NULL),
ev AS ({CLEAN_EVENTS_SQL}),
amounts AS (
  SELECT ev.person, MIN(amount) AS min_amount, MAX(amount) AS max_amount, AVG(amount) AS avg_amount
  FROM ev JOIN cut ON ev.person = cut.person WHERE ev."time" <= cut.cutoff GROUP BY ev.person),
offers AS ({CLEAN_OFFERS_SQL}),
offer_feats AS (
  SELECT o.id, o.offer_type, o.reward, o.duration, o.web, o.social, h.m AS max_duration_view_portfolio
  FROM offers o LEFT JOIN (SELECT offer_id, MAX(duration_view) AS m FROM tr GROUP BY offer_id) h
    ON o.id = h.offer_id),
hist AS (
  SELECT person, MAX(duration_view) AS dmax, MIN(duration_view) AS dmin, AVG(label) AS v,
         CASE WHEN MAX(received_time) = MIN(received_time) THEN 1.0
              ELSE 100.0 * COUNT(*) / (MAX(received_time) - MIN(received_time)) END AS r
  FROM tr GROUP BY person),
customers AS (SELECT DISTINCT * FROM ({CLEAN_CUSTOMERS_SQL})),
customer_feats AS (
  SELECT c.id, c.gender, c.age, c.became_member_on,
         ln(1 + hist.dmax) AS max_duration_view_profile, ln(1 + hist.dmin) AS min_duration_view_profile,
         ln(1 + hist.v) AS view_rate_profile, ln(1 + hist.r) AS avg_trx_cnt, ln(1 + a.max_amount) AS max_amount
  FROM customers c LEFT JOIN hist ON c.id = hist.person LEFT JOIN amounts a ON c.id = a.person),
joined AS (
  SELECT s.person, s.offer_id, s.received_time, s.label, s.training_label,
         ln(1 + s.duration_view) AS duration_view, o.offer_type, CAST(o.reward AS DOUBLE) AS reward,
         o.duration, CAST(o.web AS DOUBLE) AS web, CAST(o.social AS DOUBLE) AS social,
         CAST(o.max_duration_view_portfolio AS DOUBLE) AS max_duration_view_portfolio,
         c.gender, c.age, c.became_member_on, c.max_duration_view_profile, c.min_duration_view_profile,
         c.view_rate_profile, c.avg_trx_cnt, c.max_amount
  FROM split s JOIN offer_feats o ON s.offer_id = o.id JOIN customer_feats c ON s.person = c.id),
modes AS (
  SELECT (SELECT offer_type FROM joined WHERE offer_type IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS ot,
         (SELECT gender FROM joined WHERE gender IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS g),
combined AS (
  SELECT person, offer_id, received_time, label, training_label,
         COALESCE(duration_view, AVG(duration_view) OVER ()) AS duration_view,
         COALESCE(offer_type, (SELECT ot FROM modes)) AS offer_type,
         COALESCE(reward, AVG(reward) OVER ()) AS reward,
         COALESCE(duration, AVG(duration) OVER ()) AS duration,
         COALESCE(web, AVG(web) OVER ()) AS web,
         COALESCE(social, AVG(social) OVER ()) AS social,
         COALESCE(max_duration_view_portfolio, AVG(max_duration_view_portfolio) OVER ()) AS max_duration_view_portfolio,
         COALESCE(gender, (SELECT g FROM modes)) AS gender,
         COALESCE(age, AVG(age) OVER ()) AS age,
         COALESCE(became_member_on, DATE '1970-01-01' + CAST(floor(AVG(became_member_on - DATE '1970-01-01') OVER ()) AS INTEGER)) AS became_member_on,
         COALESCE(max_duration_view_profile, AVG(max_duration_view_profile) OVER ()) AS max_duration_view_profile,
         COALESCE(min_duration_view_profile, AVG(min_duration_view_profile) OVER ()) AS min_duration_view_profile,
         COALESCE(view_rate_profile, AVG(view_rate_profile) OVER ()) AS view_rate_profile,
         COALESCE(avg_trx_cnt, AVG(avg_trx_cnt) OVER ()) AS avg_trx_cnt,
         COALESCE(max_amount, AVG(max_amount) OVER ()) AS max_amount
  FROM joined)
{select}
"""


POINT_IN_TIME_AMOUNTS_SQL = _feature_sql("SELECT * FROM amounts")
OFFER_FEATURES_SQL = _feature_sql("SELECT * FROM offer_feats")
CUSTOMER_FEATURES_SQL = _feature_sql("SELECT * FROM customer_feats")
COMBINED_TABLE_SQL = _feature_sql("SELECT * FROM combined")
FEATURE_TABLE_SQL = _feature_sql("""
SELECT person, offer_id, received_time, label, training_label, duration_view, reward, duration, web, social,
       max_duration_view_portfolio, age,
       CAST(became_member_on - MIN(became_member_on) OVER () AS INTEGER) AS became_member_on,
       max_duration_view_profile, view_rate_profile, max_amount, min_duration_view_profile, avg_trx_cnt,
       CAST(COALESCE(offer_type = 'discount', false) AS INTEGER) AS offer_type_discount,
       CAST(COALESCE(offer_type = 'informational', false) AS INTEGER) AS offer_type_informational,
       CAST(COALESCE(gender = 'M', false) AS INTEGER) AS gender_M
FROM combined
""")
