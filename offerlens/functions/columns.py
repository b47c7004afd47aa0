"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names of the log.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"

# Keys of the event ``value`` map: receipts and views name the offer under a
# key with a space, completions under one with an underscore.
OFFER_KEY = "offer id"
COMPLETED_OFFER_KEY = "offer_id"
AMOUNT_KEY = "amount"

# The log starts at this wall-clock hour; event ``time`` counts hours from it.
LOG_START = "2026-03-02 00:00:00"


def map_value(col: str | Column, key: str) -> Column:
    """The value under ``key``, null when the key is absent or the map null."""
    return F.try_element_at(F.col(col) if isinstance(col, str) else col, F.lit(key))


def offer_of(col: str = "value", fallback: bool = False) -> Column:
    """The offer named by an event: ``offer id``, or else ``offer_id``."""
    primary = map_value(col, OFFER_KEY)
    return F.coalesce(primary, map_value(col, COMPLETED_OFFER_KEY)) if fallback else primary


def decimal_number(col: str | Column) -> Column:
    """Text read as a decimal number, as a double; null when it is not one.

    Going through a decimal rejects ``NaN`` and ``Infinity`` text, which a
    direct cast to double would accept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("decimal(38,10)").cast("double")


def null_above(col: str | Column, bound: float) -> Column:
    """The value, or null where it is above ``bound`` (the bound is kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c <= F.lit(bound), c)


def null_if_equal(col: str, value: str) -> Column:
    """The value, or null where it equals ``value`` exactly."""
    return F.when(F.col(col).isNull() | (F.col(col) != F.lit(value)), F.col(col))


def parse_yyyymmdd(col: str) -> Column:
    """A ``yyyyMMdd`` number as a date; null unless it is a real 8-digit date."""
    text = F.col(col).cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def member_flag(array_col: str, member: str) -> Column:
    """1 when the list holds ``member``, 0 when it does not, null for a null list."""
    return F.array_contains(F.filter(array_col, lambda m: m.isNotNull()), F.lit(member)).cast("int")


def log1p(col: str | Column) -> Column:
    """ln(1 + x), null for null input."""
    c = F.col(col) if isinstance(col, str) else col
    return F.log1p(c.cast("double"))


def unit_hash(seed: int, *cols: str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key columns.

    Stable across partitioning, reruns and cluster layouts.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def event_day(col: str = "time") -> Column:
    """Whole day of the log an event hour falls on."""
    return F.floor(F.col(col) / F.lit(24)).cast("int")
