"""Declared schemas of the raw and cleaned tables.

Inputs are always read against these; nothing is inferred, because reading a
whole-number double such as ``7.0`` with an inferred long type silently gives
null.
"""

from pyspark.sql import types as T

PORTFOLIO = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("reward", T.LongType()),
    T.StructField("difficulty", T.LongType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
])

PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("became_member_on", T.LongType()),
])

TRANSCRIPT = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("value", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

EVENT_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# One JSON line of the feed.  ``time`` is read as text so that both a JSON
# number and a quoted number can be validated; ``_corrupt`` catches lines that
# are not one complete object.
FEED_LINE = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.MapType(T.StringType(), T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])

CLEAN_OFFERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("reward", T.LongType()),
    T.StructField("difficulty", T.LongType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("web", T.IntegerType()),
    T.StructField("mobile", T.IntegerType()),
    T.StructField("social", T.IntegerType()),
])

CLEAN_CUSTOMERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("became_member_on", T.DateType()),
])

CLEAN_EVENTS = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

SOURCE_SCHEMAS = {
    "portfolio": PORTFOLIO,
    "profiles": PROFILES,
    "transcript": TRANSCRIPT,
    "event_feed": EVENT_FEED,
}
