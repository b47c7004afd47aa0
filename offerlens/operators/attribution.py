"""What an offer brings about: views over time, credited purchases and spend beyond that of similar customers.

As in the other response reports, rows are first reduced to one per hour or
amount, and windows over these replace joins by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.operators.cleaning import CLEAN_CUSTOMERS_SQL, MAX_AMOUNT
from offerlens.operators.labeling import EXAMPLES_SQL
from offerlens.operators.responses import open_until, spend_while_open


def view_delay_survival(examples: DataFrame, last_hour: int | None) -> DataFrame:
    """Per offer and day after receipt, the share of receipts not viewed by then (Kaplan-Meier).

    A receipt without a view is followed until ``last_hour``, the end of the
    log, and counts only for the hours before it.  The windows see one row for
    each offer and hour.
    """
    followed = F.when(F.col("label") == 1, F.col("duration_view")).otherwise(F.lit(last_hour) - F.col("received_time"))
    by_hour = (examples.where(F.col("offer_id").isNotNull() & F.col("received_time").isNotNull())
               .groupBy("offer_id", followed.cast("bigint").alias("hour"))
               .agg(F.count(F.lit(1)).alias("ended"), F.sum("label").alias("views")))
    # Each day has a row for its first hour, whether or not a receipt ends there.
    days = by_hour.groupBy("offer_id").agg(F.max("hour").alias("last")).select(
        "offer_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"), F.lit(24).cast("bigint"))).alias("hour"),
        F.lit(0).alias("ended"), F.lit(0).alias("views"))
    rest = Window.partitionBy("offer_id").orderBy(F.col("hour").desc())
    so_far = Window.partitionBy("offer_id").orderBy("day")
    return (by_hour.unionByName(days).groupBy("offer_id", "hour").agg(F.sum("ended").alias("ended"), F.sum("views").alias("views"))
            .withColumn("at_risk", F.sum("ended").over(rest))
            .groupBy("offer_id", F.floor(F.col("hour") / 24).cast("int").alias("day"))
            .agg(F.max("at_risk").alias("at_risk"), F.sum("views").alias("views"),
                 F.product(1 - F.col("views") / F.col("at_risk")).alias("stayed"))
            .select("offer_id", "day", "at_risk", "views", F.product("stayed").over(so_far).alias("unviewed_share")))


def purchases(transcript: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Distinct purchases with an hour and a plausible amount: person, time, amount, ingested_at."""
    amount = C.null_above(C.decimal_number(C.map_value("value", C.AMOUNT_KEY)), max_amount)
    return (transcript.where(F.col("event") == C.TRANSACTION).select("person", "time", amount.alias("amount"), "ingested_at")
            .where(F.col("time").isNotNull() & F.col("amount").isNotNull()).distinct())


def last_open_views(transcript: DataFrame, examples: DataFrame, portfolio: DataFrame, hours: DataFrame) -> DataFrame:
    """For each (person, time) of ``hours`` the latest view whose offer is still open: offer_id, received_time, viewed_time.

    A view belongs to the latest receipt of its offer.  Of one offer only the
    last view can count, as its receipt closes last; so an hour meets each offer
    its person viewed once, at most the catalog's length.
    """
    catalog = portfolio.select(F.col("id").alias("offer_id"), F.col("duration").cast("double").alias("duration"))
    none = F.lit(None).cast("bigint")
    received = examples.where(F.col("received_time").isNotNull()).join(catalog, "offer_id").select(
        "person", "offer_id", F.col("received_time").alias("time"), F.col("received_time"), none.alias("viewed_time"))
    viewed = transcript.where((F.col("event") == C.VIEWED) & F.col("time").isNotNull()).select(
        "person", C.offer_of("value").alias("offer_id"), "time", none.alias("received_time"), F.col("time").alias("viewed_time")) \
        .distinct().join(catalog.select("offer_id"), "offer_id", "left_semi")
    until_now = Window.partitionBy("person", "offer_id").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    owned = (received.unionByName(viewed).withColumn("received_time", F.max("received_time").over(until_now))
             .where(F.col("viewed_time").isNotNull() & F.col("received_time").isNotNull())
             .select("person", "offer_id", "time", F.struct("viewed_time", "received_time").alias("view")))
    asked = hours.join(owned.select("person", "offer_id").distinct(), "person").select(
        "person", "offer_id", "time", F.lit(None).cast(owned.schema["view"].dataType).alias("view"), F.lit(True).alias("asked"))
    return (owned.withColumn("asked", F.lit(False)).unionByName(asked)
            .withColumn("view", F.max("view").over(until_now)).where("asked")
            .select("person", "time", "offer_id", "view.*").join(catalog, "offer_id")
            .where(F.col("time") <= open_until())
            .groupBy("person", "time").agg(F.min(F.struct(
                (-F.col("viewed_time")).alias("viewed"), (-F.col("received_time")).alias("received"), "offer_id")).alias("best"))
            .select("person", "time", "best.offer_id", (-F.col("best.received")).alias("received_time"),
                    (-F.col("best.viewed")).alias("viewed_time")))


def purchase_attribution(transcript: DataFrame, examples: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Every purchase with the open offer its customer viewed last, or nulls without one."""
    bought = purchases(transcript)
    credited = last_open_views(transcript, examples, portfolio, bought.select("person", "time").distinct())
    return bought.join(credited, ["person", "time"], "left").select(
        "person", "time", "amount", "ingested_at", "offer_id", "received_time", "viewed_time")


def view_spend_effect(examples: DataFrame, clean_events: DataFrame, portfolio: DataFrame, customers: DataFrame) -> DataFrame:
    """Per offer, what viewers spent while it was open beyond similar customers who didn't view it.

    Similar means the same hour of receipt, gender and ten-year age band, and the
    nearest spend before the receipt.  Receipts are first summed by that spend in
    whole cents, so the windows see one row for each amount.
    """
    catalog = portfolio.select(F.col("id").alias("offer_id"), F.col("duration").cast("double").alias("duration"))
    people = customers.distinct().select(
        F.col("id").alias("person"), "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
    receipts = examples.where(F.col("received_time").isNotNull()).join(catalog, "offer_id").select(
        "person", "offer_id", "received_time", "duration",
        F.coalesce(F.col("duration_view") <= 24 * F.col("duration"), F.lit(False)).alias("viewed"))
    group = ["offer_id", "received_time", "gender", "age_band"]
    by_past = (spend_while_open(receipts, clean_events).join(people, "person")
               .groupBy(*group, F.round(F.col("past_spend") * 100).cast("bigint").alias("cents"))
               .agg(F.count_if("viewed").alias("viewers"), F.sum(F.when(F.col("viewed"), F.col("spend"))).alias("viewer_spend"),
                    F.count_if(~F.col("viewed")).alias("others"), F.sum(F.when(~F.col("viewed"), F.col("spend"))).alias("other_spend")))
    in_order = Window.partitionBy(*group).orderBy("cents")
    other = F.when(F.col("others") > 0, F.struct("cents", "others", "other_spend"))
    below = F.last(other, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Read downwards, as a frame that ends with the group is gone through anew for every row.
    from_top = Window.partitionBy(*group).orderBy(F.desc("cents"))
    above = F.last(other, ignorenulls=True).over(from_top.rowsBetween(Window.unboundedPreceding, -1))
    down, up = F.col("cents") - F.col("below.cents"), F.col("above.cents") - F.col("cents")
    takes_below = F.col("below").isNotNull() & F.coalesce(down <= up, F.lit(True))
    takes_above = F.col("above").isNotNull() & F.coalesce(up <= down, F.lit(True))

    def taken(field: str):
        return (F.when(takes_below, F.col(f"below.{field}")).otherwise(0)
                + F.when(takes_above, F.col(f"above.{field}")).otherwise(0))

    comparable = F.col("gender").isNotNull() & F.col("age_band").isNotNull()
    found = (by_past.withColumns({"below": below, "above": above}).where(F.col("viewers") > 0)
             .withColumn("similar", F.when(comparable, F.try_divide(taken("other_spend"), taken("others")))))
    has = F.col("similar").isNotNull()
    matched = F.coalesce(F.sum(F.when(has, F.col("viewers"))), F.lit(0))
    return (found.groupBy("offer_id").agg(
        matched.alias("matched"), (F.sum("viewers") - matched).alias("unmatched"),
        F.try_divide(F.sum(F.when(has, F.col("viewer_spend"))), matched).alias("viewer_spend"),
        F.try_divide(F.sum(F.col("similar") * F.col("viewers")), matched).alias("similar_spend"))
        .withColumn("effect", F.col("viewer_spend") - F.col("similar_spend")))


VIEW_DELAY_SURVIVAL_SQL = f"""
WITH examples AS ({EXAMPLES_SQL}),
f AS (
  SELECT offer_id, label, CASE WHEN label = 1 THEN duration_view
         ELSE (SELECT MAX("time") FROM transcript) - received_time END AS u
  FROM examples WHERE offer_id IS NOT NULL AND received_time IS NOT NULL),
hours AS (SELECT DISTINCT offer_id, u FROM f WHERE label = 1),
stayed AS (
  SELECT h.offer_id, h.u, 1 - COUNT(*) FILTER (WHERE f.label = 1 AND f.u = h.u) / COUNT(*) AS share
  FROM hours h JOIN f ON f.offer_id = h.offer_id AND f.u >= h.u GROUP BY 1, 2),
days AS (SELECT offer_id, CAST(unnest(range(0, MAX(u) // 24 + 1)) AS INTEGER) AS day FROM f GROUP BY offer_id),
counted AS (
  SELECT d.offer_id, d.day, COUNT(*) FILTER (WHERE f.u >= 24 * d.day) AS at_risk,
         COUNT(*) FILTER (WHERE f.label = 1 AND f.u BETWEEN 24 * d.day AND 24 * d.day + 23) AS views
  FROM days d JOIN f ON f.offer_id = d.offer_id GROUP BY 1, 2)
SELECT c.offer_id, c.day, c.at_risk, c.views, COALESCE(product(s.share), 1) AS unviewed_share
FROM counted c LEFT JOIN stayed s ON s.offer_id = c.offer_id AND s.u <= 24 * c.day + 23
GROUP BY 1, 2, 3, 4
"""

PURCHASE_ATTRIBUTION_SQL = f"""
WITH examples AS ({EXAMPLES_SQL}),
bought AS (
  SELECT DISTINCT person, "time", CAST(TRY_CAST(value['amount'] AS DECIMAL(38, 10)) AS DOUBLE) AS amount, ingested_at
  FROM transcript WHERE event = 'transaction' AND "time" IS NOT NULL AND TRY_CAST(value['amount'] AS DECIMAL(38, 10)) <= 50),
viewed AS (
  SELECT v.person, v.offer_id, v."time" AS viewed_time, MAX(e.received_time) AS received_time
  FROM (SELECT DISTINCT person, value['offer id'] AS offer_id, "time" FROM transcript WHERE event = 'offer viewed') v
  JOIN examples e ON e.person = v.person AND e.offer_id = v.offer_id AND e.received_time <= v."time"
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT b.*, v.offer_id, v.received_time, v.viewed_time, row_number() OVER (
           PARTITION BY b.person, b."time", b.amount, b.ingested_at
           ORDER BY v.viewed_time DESC, v.received_time DESC, v.offer_id) AS n
  FROM bought b JOIN viewed v ON v.person = b.person AND v.viewed_time <= b."time"
  JOIN portfolio p ON p.id = v.offer_id AND b."time" <= v.received_time + 24 * p.duration)
SELECT b.*, r.offer_id, r.received_time, r.viewed_time
FROM bought b LEFT JOIN ranked r ON r.n = 1 AND r.person = b.person AND r."time" = b."time"
  AND r.amount = b.amount AND r.ingested_at IS NOT DISTINCT FROM b.ingested_at
"""

VIEW_SPEND_EFFECT_SQL = f"""
WITH examples AS ({EXAMPLES_SQL}),
people AS (
  SELECT DISTINCT id, gender, floor(age / 10) AS age_band FROM (SELECT id, gender, age, income, became_member_on FROM ({CLEAN_CUSTOMERS_SQL}))),
spent AS (
  SELECT person, "time", SUM(TRY_CAST(value['amount'] AS DECIMAL(28, 10))) AS amount
  FROM transcript WHERE TRY_CAST(value['amount'] AS DECIMAL(38, 10)) <= 50 GROUP BY 1, 2),
receipts AS (
  SELECT e.person, e.offer_id, e.received_time, c.gender, c.age_band,
         COALESCE(e.duration_view <= 24 * MAX(p.duration), FALSE) AS viewed,
         COALESCE(SUM(s.amount) FILTER (WHERE s."time" BETWEEN e.received_time AND e.received_time + 24 * p.duration), 0) AS spend,
         CAST(round(COALESCE(SUM(s.amount) FILTER (WHERE s."time" < e.received_time), 0) * 100) AS BIGINT) AS cents
  FROM examples e JOIN portfolio p ON p.id = e.offer_id JOIN people c ON c.id = e.person
  LEFT JOIN spent s ON s.person = e.person
  WHERE e.received_time IS NOT NULL GROUP BY 1, 2, 3, 4, 5, e.duration_view),
pairs AS (
  SELECT a.person, a.offer_id, a.received_time, b.spend,
         rank() OVER (PARTITION BY a.person, a.offer_id, a.received_time ORDER BY abs(a.cents - b.cents)) AS n
  FROM receipts a JOIN receipts b USING (offer_id, received_time, gender, age_band) WHERE a.viewed AND NOT b.viewed),
similar_ones AS (SELECT person, offer_id, received_time, AVG(spend) AS spend FROM pairs WHERE n = 1 GROUP BY 1, 2, 3)
SELECT a.offer_id, COUNT(m.spend) AS matched, COUNT(*) - COUNT(m.spend) AS unmatched,
       AVG(a.spend) FILTER (WHERE m.spend IS NOT NULL) AS viewer_spend, AVG(m.spend) AS similar_spend,
       AVG(a.spend) FILTER (WHERE m.spend IS NOT NULL) - AVG(m.spend) AS effect
FROM receipts a LEFT JOIN similar_ones m USING (person, offer_id, received_time)
WHERE a.viewed GROUP BY a.offer_id
"""
