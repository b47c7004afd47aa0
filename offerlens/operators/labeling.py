"""Labeling of received offers with their first later view.

The view search is a forward as-of join: for each receipt, the earliest view
of the same person and offer at or after the receipt hour.  Catalyst will not
turn the range join into anything better than pairs, so it is written as a
window instead.

Scale: receipts and views are first reduced to one row per (person, offer,
hour) with map-side partial aggregation.  Hours are whole, so even a shared
account that holds a large share of the log has at most one row per hour and
offer afterwards, and the window partitions stay small whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import columns as C


def receipts_and_views(transcript: DataFrame) -> DataFrame:
    """Receipt and view rows with their offer: person, offer_id, time, is_receipt, is_view."""
    return (transcript
            .where(F.col("event").isin(C.RECEIVED, C.VIEWED))
            .select("person", C.offer_of("value").alias("offer_id"), "time",
                    (F.col("event") == C.RECEIVED).alias("is_receipt"),
                    (F.col("event") == C.VIEWED).alias("is_view")))


def offer_hours(transcript: DataFrame) -> DataFrame:
    """One row per (person, offer_id, time) with whether a receipt and a view fall on it."""
    return (receipts_and_views(transcript)
            .groupBy("person", "offer_id", "time")
            .agg(F.max("is_receipt").alias("has_receipt"), F.max("is_view").alias("has_view")))


def label_examples(transcript: DataFrame) -> DataFrame:
    """One example per distinct receipt (person, offer_id, received_time).

    ``label`` is 1 when a view of the same person and offer exists at or after
    the receipt hour; ``duration_view`` is the earliest such view hour minus
    the receipt hour, null without one.  Null offers or hours never match.
    """
    # After pre-aggregation a person has at most one row per offer and hour,
    # so partitioning by person alone is safe, and it also serves the
    # per-person cutoff window of the time split without another shuffle.
    hours = offer_hours(transcript).repartition("person")
    # Descending order makes "at or after" a growing frame; a range frame
    # includes a view in the same hour as the receipt.
    later = (Window.partitionBy("person", "offer_id").orderBy(F.col("time").desc())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    matchable_view = F.when(F.col("has_view") & F.col("offer_id").isNotNull()
                            & F.col("time").isNotNull(), F.col("time"))
    # A null hour sorts after every real hour, so its frame would see all
    # views; it never matches one.
    first_view = F.when(F.col("time").isNotNull(), F.min(matchable_view).over(later))
    labeled = hours.select("person", "offer_id", "time", "has_receipt",
                           first_view.alias("first_view"))
    return (labeled.where("has_receipt")
            .select("person", "offer_id",
                    F.col("time").alias("received_time"),
                    (F.col("first_view") - F.col("time")).alias("duration_view"),
                    F.col("first_view").isNotNull().cast("int").alias("label")))


def receipt_view_pairs(transcript: DataFrame) -> DataFrame:
    """Each distinct receipt with every later or same-hour view of its offer.

    Unmatched receipts keep one row with a null ``viewed_time`` and label 0.
    Both sides are deduplicated to distinct hours first, which bounds the
    pairs of one (person, offer) by the number of distinct hours squared.
    """
    ev = receipts_and_views(transcript)
    receipts = (ev.where("is_receipt")
                .select("person", "offer_id", F.col("time").alias("received_time")).distinct())
    views = (ev.where("is_view AND offer_id IS NOT NULL AND time IS NOT NULL")
             .select(F.col("person").alias("v_person"), F.col("offer_id").alias("v_offer"),
                     F.col("time").alias("viewed_time")).distinct())
    cond = ((receipts.person == views.v_person) & (receipts.offer_id == views.v_offer)
            & (receipts.received_time <= views.viewed_time))
    return (receipts.join(views, cond, "left")
            .select("person", "offer_id", "received_time", "viewed_time",
                    F.col("viewed_time").isNotNull().cast("int").alias("label")))


def duplicate_receipts(transcript: DataFrame) -> DataFrame:
    """Receipt triples (person, offer_id, received_time) that occur twice or more."""
    return (receipts_and_views(transcript).where("is_receipt")
            .groupBy("person", "offer_id", F.col("time").alias("received_time"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where("copies >= 2"))


# Join form of the labeling, written independently of the window above.
EXAMPLES_SQL = """
WITH r AS (
  SELECT DISTINCT person, value['offer id'] AS offer_id, "time" AS received_time
  FROM transcript WHERE event = 'offer received'),
v AS (
  SELECT DISTINCT person, value['offer id'] AS offer_id, "time" AS viewed_time
  FROM transcript WHERE event = 'offer viewed')
SELECT r.person, r.offer_id, r.received_time,
       MIN(v.viewed_time) - r.received_time AS duration_view,
       CAST(CASE WHEN MIN(v.viewed_time) IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM r LEFT JOIN v
  ON r.person = v.person AND r.offer_id = v.offer_id AND r.received_time <= v.viewed_time
GROUP BY r.person, r.offer_id, r.received_time
"""

RECEIPT_VIEW_PAIRS_SQL = """
WITH r AS (
  SELECT DISTINCT person, value['offer id'] AS offer_id, "time" AS received_time
  FROM transcript WHERE event = 'offer received'),
v AS (
  SELECT DISTINCT person, value['offer id'] AS offer_id, "time" AS viewed_time
  FROM transcript WHERE event = 'offer viewed')
SELECT DISTINCT r.person, r.offer_id, r.received_time, v.viewed_time,
       CAST(CASE WHEN v.viewed_time IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM r LEFT JOIN v
  ON r.person = v.person AND r.offer_id = v.offer_id AND r.received_time <= v.viewed_time
"""

DUPLICATE_RECEIPTS_SQL = """
SELECT person, value['offer id'] AS offer_id, "time" AS received_time, COUNT(*) AS copies
FROM transcript WHERE event = 'offer received'
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""
