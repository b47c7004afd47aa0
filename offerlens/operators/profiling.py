"""Profiles of the source and clean tables: nulls, levels, histograms, correlations.

Each profile is one or two aggregation passes whose per-column results are
turned into long form; only per-column statistics ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions import columns as C
from offerlens.operators import encoding

HISTOGRAM_BINS = 10
AMOUNT_THRESHOLD = 50.0
CORRELATION_THRESHOLD = 0.8
# Offer columns in the order they are kept when two are strongly correlated.
OFFER_COLUMN_PRIORITY = ("reward", "duration", "difficulty", "web", "social", "mobile")
OFFER_NUMERIC = ("reward", "difficulty", "duration", "web", "mobile", "social")
CUSTOMER_NUMERIC = ("age", "income")


def _long(df: DataFrame, table: str, per_column: dict[str, list], names: list[str]) -> DataFrame:
    """One aggregation pass over ``df`` turned into one row per column."""
    aggs = []
    for col, exprs in per_column.items():
        aggs.append(F.struct(F.lit(col).alias("column_name"),
                             *[e.alias(n) for e, n in zip(exprs, names)]))
    row = df.agg(F.array(*aggs).alias("cols"))
    return (row.select(F.explode("cols").alias("c"))
            .select(F.lit(table).alias("table_name"), "c.*"))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows and missing values (NaN counts for doubles)."""
    out = None
    for name, df in tables.items():
        per = {}
        for field in df.schema.fields:
            missing = F.col(field.name).isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(F.col(field.name))
            per[field.name] = [F.count(F.lit(1)), F.count_if(missing)]
        part = _long(df, name, per, ["rows", "nulls"])
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per scalar column: filled values, nulls and exact distinct values.

    Each column is counted by its values alone, so a task holds the values of
    one column at a time and no row is multiplied by the columns.
    """
    out = None
    for name, df in tables.items():
        for field in df.schema.fields:
            if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
                continue
            levels = df.groupBy(F.col(field.name).alias("level")).agg(F.count(F.lit(1)).alias("n"))
            filled = F.col("level").isNotNull()
            part = levels.agg(F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("non_null"),
                              F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("nulls"),
                              F.count("level").alias("distinct_values"))
            part = part.select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")
            out = part if out is None else out.unionByName(part)
    return out


def value_counts(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table, column, level): rows with that non-null value."""
    out = None
    for table, df, col in columns:
        part = encoding.level_counts(df, [col]).withColumn("table_name", F.lit(table))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "level", "occurrences")


def numeric_histogram(columns: list[tuple[str, DataFrame, str]], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per column, empty bins included.

    Bin ``b`` spans ``lo + (b-1)w`` to ``lo + b w``; a value on an inner edge
    goes to the upper bin and the maximum to the last bin.  A constant column
    is widened by 0.5 on each side.  A first pass finds each column's range,
    a second counts rows per bin in one aggregation.
    """
    out = None
    for table, df, col in columns:
        lo, hi = df.agg(F.min(F.col(col).cast("double")), F.max(F.col(col).cast("double"))).first()
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        x = F.col(col).cast("double")
        guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                                   F.lit(1)), F.lit(bins))
        lower = F.lit(lo) + (guess - 1).cast("double") * F.lit(width)
        upper = F.lit(lo) + guess.cast("double") * F.lit(width)
        # Division can land a value one bin off an edge; settle it against
        # the same edges that are reported.
        b = (F.when(x < lower, guess - 1)
             .when((x >= upper) & (guess < bins), guess + 1)
             .otherwise(guess))
        counts = (df.where(x.isNotNull()).groupBy(b.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        spark = df.sparkSession
        edges = spark.createDataFrame(
            [(table, col, i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)],
            "table_name string, column_name string, bin int, lower double, upper double")
        part = (edges.join(counts, "bin", "left")
                .select("table_name", "column_name", "bin", "lower", "upper",
                        F.coalesce("rows", F.lit(0)).alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def amount_threshold_counts(transcript: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Raw purchase amounts below and at or above ``threshold``."""
    amount = C.decimal_number(C.map_value("value", C.AMOUNT_KEY))
    return transcript.select(amount.alias("a")).agg(
        F.count_if(F.col("a") < threshold).alias("below_50"),
        F.count_if(F.col("a") >= threshold).alias("at_or_above_50"))


def correlation_matrix(table: str, df: DataFrame, cols) -> DataFrame:
    """Pearson r per ordered pair of ``cols`` (diagonal included), over rows
    where both values are present; null with under two rows or a constant side."""
    pairs = [(a, b) for a in cols for b in cols]
    exprs = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        exprs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              F.when(F.regr_count(y, x) >= 2, r).alias("r")))
    return (df.agg(F.array(*exprs).alias("p")).select(F.explode("p").alias("p"))
            .select(F.lit(table).alias("table_name"), "p.*"))


def prune_correlated(corr: DataFrame, priority=OFFER_COLUMN_PRIORITY,
                     threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Keep one column of each strongly correlated group, in priority order.

    The matrix has one row per column pair, so it is small by construction.
    """
    r = {(row["column_a"], row["column_b"]): row["r"] for row in corr.collect()}
    kept: list[str] = []
    rows = []
    for col in priority:
        partner = next((k for k in kept
                        if r.get((col, k)) is not None and abs(r[(col, k)]) >= threshold), None)
        if partner is None:
            kept.append(col)
        rows.append((col, partner is None, partner))
    return corr.sparkSession.createDataFrame(rows, "column_name string, kept boolean, partner string")


def prune_constant(offer_flags: DataFrame, offer_history: DataFrame) -> DataFrame:
    """Offer columns with at most one distinct non-null value over catalog offers.

    ``offer_flags`` holds the channel flags per catalog offer;
    ``offer_history`` the per-offer training statistics, joined by id.
    """
    hist = offer_history.select(
        F.col("offer_id").alias("id"),
        F.col("min_duration_view").alias("min_duration_view_portfolio"),
        F.col("avg_duration_view").alias("avg_duration_view_portfolio"),
        F.col("max_duration_view").alias("max_duration_view_portfolio"),
        F.col("view_rate").alias("view_rate_portfolio"))
    table = offer_flags.join(hist, "id", "left")
    cols = [c for c in table.columns if c != "id"]
    exprs = [F.struct(F.lit(c).alias("column_name"), F.count_distinct(c).alias("distinct_values"))
             for c in cols]
    return (table.agg(F.array(*exprs).alias("p")).select(F.explode("p").alias("p"))
            .select("p.*").withColumn("constant", F.col("distinct_values") <= 1))


def approx_quantiles(values: DataFrame, col: str, quantiles=None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` in one pass with a bounded sketch."""
    qs = quantiles or [round(0.1 * i, 1) for i in range(1, 10)]
    got = values.agg(F.percentile_approx(col, qs, accuracy).alias("a"))
    return (got.select(F.posexplode("a").alias("i", "amount"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
                    "amount"))


def approx_reach_by_offer(transcript: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct receivers and viewers per offer (HyperLogLog++)."""
    ev = (transcript.where(F.col("event").isin(C.RECEIVED, C.VIEWED))
          .select(C.offer_of("value").alias("offer_id"), "person", "event")
          .where(F.col("offer_id").isNotNull()))
    return (ev.groupBy("offer_id")
            .agg(F.approx_count_distinct(F.when(F.col("event") == C.RECEIVED, F.col("person")), rsd)
                 .cast("double").alias("receivers"),
                 F.approx_count_distinct(F.when(F.col("event") == C.VIEWED, F.col("person")), rsd)
                 .cast("double").alias("viewers")))


AMOUNT_THRESHOLD_COUNTS_SQL = """
WITH a AS (SELECT TRY_CAST(value['amount'] AS DECIMAL(38, 10)) AS a FROM transcript)
SELECT COUNT(*) FILTER (WHERE a < 50) AS below_50, COUNT(*) FILTER (WHERE a >= 50) AS at_or_above_50 FROM a
"""

VALUE_COUNTS_SQL = """
SELECT 'portfolio' AS table_name, 'offer_type' AS column_name, offer_type AS level, COUNT(*) AS occurrences
FROM portfolio WHERE offer_type IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'profiles', 'gender', gender, COUNT(*) FROM profiles
WHERE gender IS NOT NULL AND gender <> 'O' GROUP BY 3
UNION ALL
SELECT 'transcript', 'event', event, COUNT(*) FROM transcript WHERE event IS NOT NULL GROUP BY 3
"""

_HIST_TEMPLATE = """
SELECT '{table}' AS table_name, '{col}' AS column_name, b.bin, s.lo + (b.bin - 1) * s.w AS lower,
       s.lo + b.bin * s.w AS upper,
       (SELECT COUNT(*) FROM v WHERE v.x >= s.lo + (b.bin - 1) * s.w
          AND (v.x < s.lo + b.bin * s.w OR (b.bin = 10 AND v.x <= s.lo + b.bin * s.w))) AS rows
FROM (SELECT lo, (hi - lo) / 10 AS w FROM (
        SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
        FROM v WHERE x IS NOT NULL) WHERE lo IS NOT NULL) s,
     (SELECT range AS bin FROM range(1, 11)) b
"""


def _hist_sql(table: str, col: str, source: str) -> str:
    return f"(WITH v AS ({source}) {_HIST_TEMPLATE.format(table=table, col=col)})"


NUMERIC_HISTOGRAM_SQL = " UNION ALL ".join([
    _hist_sql("profiles", "age", "SELECT CASE WHEN age <= 100 THEN age END AS x FROM profiles"),
    _hist_sql("profiles", "income", "SELECT income AS x FROM profiles"),
    _hist_sql("transcript", "amount",
              "SELECT CASE WHEN TRY_CAST(value['amount'] AS DECIMAL(38, 10)) <= 50 THEN "
              "CAST(TRY_CAST(value['amount'] AS DECIMAL(38, 10)) AS DOUBLE) END AS x FROM transcript"),
])


def _corr_sql(table: str, source: str, cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            r = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                 f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")
            parts.append(f"SELECT '{table}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, {r} AS r "
                         f"FROM ({source})")
    return " UNION ALL ".join(parts)


_CLEAN_OFFERS_NUMERIC = """
SELECT CAST(reward AS DOUBLE) AS reward, CAST(difficulty AS DOUBLE) AS difficulty, duration,
       CAST(CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, 'web') THEN 1 ELSE 0 END AS DOUBLE) AS web,
       CAST(CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, 'mobile') THEN 1 ELSE 0 END AS DOUBLE) AS mobile,
       CAST(CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, 'social') THEN 1 ELSE 0 END AS DOUBLE) AS social
FROM portfolio
"""

CORRELATION_MATRIX_SQL = (
    _corr_sql("portfolio", _CLEAN_OFFERS_NUMERIC, OFFER_NUMERIC) + " UNION ALL " +
    _corr_sql("profiles", "SELECT CASE WHEN age <= 100 THEN age END AS age, income FROM profiles",
              CUSTOMER_NUMERIC))


def _profile_sql(names, per_column) -> str:
    from pyspark.sql import types as T_

    from offerlens.sources import schemas
    parts = []
    for table in names:
        for field in schemas.SOURCE_SCHEMAS[table].fields:
            sql = per_column(table, field, isinstance(field.dataType, (T_.DoubleType, T_.FloatType)),
                             isinstance(field.dataType, (T_.ArrayType, T_.MapType, T_.StructType)))
            if sql:
                parts.append(sql)
    return "\nUNION ALL\n".join(parts)


def _null_count(table, field, is_double, nested):
    c = f'"{field.name}"'
    missing = f"{c} IS NULL OR isnan({c})" if is_double else f"{c} IS NULL"
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE {missing}) AS nulls FROM {table}")


def _column_profile(table, field, is_double, nested):
    if nested:
        return None
    c = f'"{field.name}"'
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT({c}) AS non_null, "
            f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM {table}")


NULL_COUNTS_SQL = _profile_sql(("portfolio", "profiles", "transcript"), _null_count)
COLUMN_PROFILE_SQL = _profile_sql(("portfolio", "profiles", "transcript", "event_feed"), _column_profile)


def _prune_constant_sql() -> str:
    from offerlens.operators.splitting import TEMPORAL_SPLIT_SQL
    flags = ", ".join(
        f"CASE WHEN channels IS NULL THEN NULL WHEN list_contains(channels, '{ch}') THEN 1 ELSE 0 END AS {ch}"
        for ch in ("web", "email", "mobile", "social"))
    cols = ("web", "email", "mobile", "social", "min_duration_view_portfolio",
            "avg_duration_view_portfolio", "max_duration_view_portfolio", "view_rate_portfolio")
    counts = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_values FROM t" for c in cols)
    return f"""
WITH split AS ({TEMPORAL_SPLIT_SQL}),
h AS (SELECT offer_id, MIN(duration_view) AS min_duration_view_portfolio,
             AVG(duration_view) AS avg_duration_view_portfolio,
             MAX(duration_view) AS max_duration_view_portfolio, AVG(label) AS view_rate_portfolio
      FROM split WHERE training_label = 1 GROUP BY offer_id),
t AS (SELECT p.*, h.* FROM (SELECT id, {flags} FROM portfolio) p LEFT JOIN h ON p.id = h.offer_id),
c AS ({counts})
SELECT column_name, distinct_values, distinct_values <= 1 AS constant FROM c
"""


PRUNE_CONSTANT_SQL = _prune_constant_sql()
