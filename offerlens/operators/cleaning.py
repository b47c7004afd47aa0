"""Cleaning of the three source tables into flat, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import columns as C

# Channels that get a 0/1 column in the clean offer table; every offer is
# sent by email, so email carries no information and gets none.
CHANNEL_FLAGS = ("web", "mobile", "social")
ALL_CHANNELS = ("web", "email", "mobile", "social")

# Ages above this are a form default, not a real age.
MAX_AGE = 100.0
# Purchases above this amount are treated as outliers.
MAX_AMOUNT = 50.0
# Gender code that stands for "not given".
UNKNOWN_GENDER = "O"


def clean_offers(portfolio: DataFrame, channels: tuple[str, ...] = CHANNEL_FLAGS) -> DataFrame:
    """One row per offer with a 0/1 flag per channel; ``channels`` dropped.

    A repeated member counts once, an empty list gives 0 everywhere and a
    null list gives null flags.
    """
    flags = [C.member_flag("channels", ch).alias(ch) for ch in channels]
    return portfolio.select("id", "offer_type", "reward", "difficulty", "duration", *flags)


def clean_customers(profiles: DataFrame, max_age: float = MAX_AGE,
                    unknown_gender: str = UNKNOWN_GENDER) -> DataFrame:
    """Parse membership dates and null the unknown gender code and impossible ages."""
    return profiles.select(
        "id",
        C.null_if_equal("gender", unknown_gender).alias("gender"),
        C.null_above("age", max_age).alias("age"),
        "income",
        C.parse_yyyymmdd("became_member_on").alias("became_member_on"),
    )


def clean_events(transcript: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Lift the offer id and amount out of ``value`` and null outlier amounts."""
    return transcript.select(
        "person", "event", "time",
        C.offer_of("value").alias("offer_id"),
        C.null_above(C.decimal_number(C.map_value("value", C.AMOUNT_KEY)), max_amount).alias("amount"),
    )


CLEAN_OFFERS_SQL = """
SELECT id, offer_type, reward, difficulty, duration,
       CAST(CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, 'web') THEN 1 ELSE 0 END AS INTEGER) AS web,
       CAST(CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, 'mobile') THEN 1 ELSE 0 END AS INTEGER) AS mobile,
       CAST(CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, 'social') THEN 1 ELSE 0 END AS INTEGER) AS social
FROM portfolio
"""

CLEAN_CUSTOMERS_SQL = """
SELECT id,
       CASE WHEN gender = 'O' THEN NULL ELSE gender END AS gender,
       CASE WHEN age <= 100 THEN age END AS age,
       income,
       CASE WHEN length(CAST(became_member_on AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') AS DATE) END AS became_member_on
FROM profiles
"""

CLEAN_EVENTS_SQL = """
SELECT person, event, "time", value['offer id'] AS offer_id,
       CASE WHEN TRY_CAST(value['amount'] AS DECIMAL(38, 10)) <= 50
            THEN CAST(TRY_CAST(value['amount'] AS DECIMAL(38, 10)) AS DOUBLE) END AS amount
FROM transcript
"""

PREVIEW_CUSTOMERS_SQL = f"""
SELECT * FROM ({CLEAN_CUSTOMERS_SQL}) ORDER BY id LIMIT 5
"""
