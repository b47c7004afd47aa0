"""Runnable jobs: each takes a session and the folder of source tables.

A job reads ``portfolio``, ``profiles``, ``transcript`` and ``event_feed``
from ``data_dir`` (one Parquet file each), does its work on the cluster and
returns the result as a DataFrame.  Jobs that save tables write them under
the session's folder in the shared file system (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import session as S
from offerlens.ml import evaluation
from offerlens.operators import (attribution, checks, cleaning, drift, encoding, features, history, labeling,
                                 merging, profiling, reporting, responses, sampling, splitting)
from offerlens.plans.feature_build import FeatureBuild
from offerlens.sources import feed, schemas, tables
from offerlens.sources import store as store_mod
from offerlens.sources.store import TableStore


def session_store(spark: SparkSession) -> TableStore:
    """The named-table store of this application."""
    return TableStore(spark, f"{S.session_root(spark)}/tables")


def _build(spark: SparkSession, data_dir: str, save: bool = True,
           save_clean: bool = False) -> FeatureBuild:
    return FeatureBuild(spark, data_dir, session_store(spark) if save else None,
                        save_clean=save_clean)


# cleaning -----------------------------------------------------------------

def clean_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat offer catalog with 0/1 channel flags, saved as ``clean_offers``."""
    return _build(spark, data_dir, save_clean=True).clean_offers


def clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer profiles, saved as ``clean_customers``."""
    return _build(spark, data_dir, save_clean=True).clean_customers


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat event log with offer id and capped amount, saved as ``clean_events``."""
    return _build(spark, data_dir, save_clean=True).clean_events


# labeling and split -------------------------------------------------------

def receipt_view_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt with each later or same-hour view, saved as ``receipt_view_pairs``."""
    transcript = tables.read_transcript(spark, data_dir)
    return session_store(spark).save(labeling.receipt_view_pairs(transcript), "receipt_view_pairs")


def label_offer_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labeled example per distinct receipt, saved as ``examples``."""
    return _build(spark, data_dir).examples


def receipt_time_cutoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person 0.75 quantile of receipt hours, saved as ``cutoffs``."""
    return _build(spark, data_dir).cutoffs


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples with the time-split flag; saves the split, training and test rows
    and reports the split checks."""
    build = _build(spark, data_dir)
    build.save_split_tables()
    rows, examples = build.split.count(), build.examples.count()
    join_check = spark.createDataFrame([("cutoff_join", rows, examples, rows == examples)],
                                       checks.CHECK_SCHEMA_LONG)
    report = (join_check.select("check", *[F.col(c).cast("double") for c in ("observed", "expected")], "passed")
              .unionByName(build.train_share_check())
              .unionByName(build.entity_coverage_check().select(
                  "check", F.col("observed").cast("double"), F.col("expected").cast("double"), "passed")))
    session_store(spark).save(report, "split_checks")
    return build.split


def point_in_time_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, purchase amounts up to their cutoff hour."""
    return _build(spark, data_dir, save=False).amounts


def duplicate_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts sent more than once for the same person, offer and hour."""
    return labeling.duplicate_receipts(tables.read_transcript(spark, data_dir))


def approx_receipt_cutoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, an approximate 0.75 quantile of receipt hours."""
    build = _build(spark, data_dir, save=False)
    return splitting.approx_receipt_cutoffs(build.examples)


# checks -------------------------------------------------------------------

def check_label_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, save=False).label_count_check()


def check_train_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, save=False).train_share_check()


def check_entity_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, save=False).entity_coverage_check()


def check_feature_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, save=False).feature_coverage_check()


def check_join_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir, save=False).join_cardinality_check()


def data_quality_report_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """All checks of the feature build in one table; strict mode raises on failure.
    The labeled examples and the split are saved once and shared by the checks."""
    build = _build(spark, data_dir)
    build.strict = strict
    return build.quality_report()


def orphan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows naming a person or offer that the profiles or catalog lack."""
    return checks.orphan_events(tables.read_transcript(spark, data_dir),
                                tables.read_portfolio(spark, data_dir),
                                tables.read_profiles(spark, data_dir))


# features -----------------------------------------------------------------

def offer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog offers with the longest training first-view delay, saved as
    ``offer_features``; reports whether every offer has training history."""
    build = _build(spark, data_dir)
    session_store(spark).save(build.feature_coverage_check(), "offer_feature_checks")
    return build.offer_features


def customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with log-scaled history features, saved as ``customer_features``;
    checks that the result holds one row per customer."""
    build = _build(spark, data_dir)
    out = build.customer_features
    rows, ids = out.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
    check = spark.createDataFrame([("customer_rows", rows, ids, rows == ids)],
                                  checks.CHECK_SCHEMA_LONG)
    session_store(spark).save(check, "customer_feature_checks")
    return out


def combined_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples joined to offer and customer features with gaps filled, saved
    as ``combined``; reports the rows each join keeps."""
    build = _build(spark, data_dir)
    session_store(spark).save(build.join_cardinality_check(), "combined_join_checks")
    return build.combined


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table, saved as ``feature_table``."""
    return _build(spark, data_dir).feature_table


def receipt_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with features from before their hour only, saved as ``receipt_time_features``."""
    build = _build(spark, data_dir)
    table = history.receipt_time_features(build.split, build.clean_offers, build.clean_customers, build.clean_events)
    return build.store.save(table, "receipt_time_features")


def one_hot_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer type as 0/1 columns, one per level seen after the first."""
    portfolio = tables.read_portfolio(spark, data_dir)
    levels = encoding.fit_levels(portfolio, "offer_type")
    encoded = encoding.one_hot(portfolio, "offer_type", levels)
    return encoded.select("id", *[f"offer_type_{lv}" for lv in levels[1:]])


def most_frequent_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modal offer type and the modal cleaned gender."""
    portfolio = tables.read_portfolio(spark, data_dir)
    customers = cleaning.clean_customers(tables.read_profiles(spark, data_dir))
    offers = encoding.most_frequent(portfolio, ["offer_type"]).withColumn("table_name", F.lit("portfolio"))
    genders = encoding.most_frequent(customers, ["gender"]).withColumn("table_name", F.lit("profiles"))
    return offers.unionByName(genders).select("table_name", "column_name", "level", "occurrences")



# rollups ------------------------------------------------------------------

def offer_view_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: training receipts, share viewed and first-view delays."""
    build = _build(spark, data_dir, save=False)
    return reporting.offer_view_summary(splitting.training_rows(build.split))


def channel_view_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of received offers viewed, per channel the offer was sent on."""
    build = _build(spark, data_dir, save=False)
    return reporting.channel_view_rate(build.examples, build.portfolio)


def demographic_view_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of received offers viewed, by gender and ten-year age band."""
    build = _build(spark, data_dir, save=False)
    return reporting.demographic_view_rate(build.examples, build.clean_customers)


def member_cohort_view_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of received offers viewed, by membership year."""
    build = _build(spark, data_dir, save=False)
    return reporting.member_cohort_view_rate(build.examples, build.clean_customers)


def offer_daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer and day: offers received, viewed and completed."""
    return reporting.offer_daily_funnel(tables.read_transcript(spark, data_dir))


def customer_spend_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: purchases and total and mean spend without outliers."""
    return reporting.customer_spend_summary(_build(spark, data_dir, save=False).clean_events)


def view_delay_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed offers per whole day of delay before the first view."""
    return reporting.view_delay_histogram(_build(spark, data_dir, save=False).examples)


def offer_completion_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of received offers completed in time, per offer and channel."""
    build = _build(spark, data_dir)
    return responses.offer_completion_rate(build.examples, build.transcript, build.portfolio)


def customer_response_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: receipts, views, completions and spend before and after the cutoff."""
    build = _build(spark, data_dir, save=False)
    return responses.customer_response_profile(build.split, build.clean_events)


def offer_return_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer, viewed or not: what customers spent while it was open and what rewards cost."""
    build = _build(spark, data_dir)
    return responses.offer_return_report(build.examples, build.transcript, build.clean_events, build.portfolio)


def view_delay_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer and day after receipt: the share not viewed by then, fair to receipts the log cuts short."""
    build = _build(spark, data_dir, save=False)
    return attribution.view_delay_survival(build.examples, build.transcript.agg(F.max("time")).first()[0])


def purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the open offer its customer viewed last, saved as ``credited_purchases``."""
    build = _build(spark, data_dir)
    credited = attribution.purchase_attribution(build.transcript, build.examples, build.portfolio)
    return build.store.save(credited, "credited_purchases")


def view_spend_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: what viewers spent beyond similar customers who didn't view it."""
    build = _build(spark, data_dir)
    return attribution.view_spend_effect(build.examples, build.clean_events, build.portfolio, build.clean_customers)


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: how far later receipts have moved from training receipts."""
    return drift.feature_drift(receipt_time_features_job(spark, data_dir))


# profiles -----------------------------------------------------------------

def _sources(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: tables.read_source(spark, data_dir, n) for n in names}


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the offer, customer and event tables."""
    return profiling.null_counts(_sources(spark, data_dir, ["portfolio", "profiles", "transcript"]))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, null and distinct values per scalar column of the four source tables."""
    return profiling.column_profile(
        _sources(spark, data_dir, ["portfolio", "profiles", "transcript", "event_feed"]))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level frequencies of offer type, cleaned gender and event name."""
    build = _build(spark, data_dir, save=False)
    return profiling.value_counts([("portfolio", build.portfolio, "offer_type"),
                                   ("profiles", build.clean_customers, "gender"),
                                   ("transcript", build.transcript, "event")])


def numeric_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of customer age and income and of purchase amounts."""
    build = _build(spark, data_dir, save=False)
    return profiling.numeric_histogram([("profiles", build.clean_customers, "age"),
                                        ("profiles", build.clean_customers, "income"),
                                        ("transcript", build.clean_events, "amount")])


def amount_threshold_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase amounts below 50 and at or above 50."""
    return profiling.amount_threshold_counts(tables.read_transcript(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations within the clean offer and clean customer tables."""
    build = _build(spark, data_dir, save=False)
    offers = profiling.correlation_matrix("portfolio", build.clean_offers, profiling.OFFER_NUMERIC)
    customers = profiling.correlation_matrix("profiles", build.clean_customers,
                                             profiling.CUSTOMER_NUMERIC)
    return offers.unionByName(customers)


def prune_correlated_columns_job(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Offer columns kept or dropped for strong correlation with a kept column."""
    build = _build(spark, data_dir, save=False)
    corr = profiling.correlation_matrix("portfolio", build.clean_offers, profiling.OFFER_NUMERIC)
    return profiling.prune_correlated(corr, threshold=threshold)


def prune_constant_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer columns that carry a single value over the catalog."""
    build = _build(spark, data_dir, save=False)
    flags = cleaning.clean_offers(build.portfolio, cleaning.ALL_CHANNELS).select("id", *cleaning.ALL_CHANNELS)
    return profiling.prune_constant(flags, features.offer_history(build.training))


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of clean purchase amounts."""
    events = _build(spark, data_dir, save=False).clean_events
    return profiling.approx_quantiles(events.where(F.col("amount").isNotNull()), "amount")


def approx_reach_by_offer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct receivers and viewers per offer."""
    return profiling.approx_reach_by_offer(tables.read_transcript(spark, data_dir))


# sources and sinks --------------------------------------------------------

def load_event_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed events; invalid lines are saved as ``feed_quarantine`` with a reason."""
    valid, bad = feed.load_event_feed(tables.read_event_feed(spark, data_dir))
    store = session_store(spark)
    store.save(bad, "feed_quarantine")
    return store.save(valid, "feed_events")


def merge_event_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log with the feed's new events merged in, saved as ``merged_events``
    (replacing the old version atomically); invalid feed lines are quarantined."""
    store = session_store(spark)
    valid, bad = feed.load_event_feed(tables.read_event_feed(spark, data_dir))
    store.save(bad, "feed_quarantine")
    base = merging.log_rows(tables.read_transcript(spark, data_dir))
    merged = store.save(merging.merge_feed(base, valid), "merged_events")
    return merged.select(*merging.MERGED_COLUMNS)


def write_clean_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean customers as headed CSV (twice, replacing) and read them back."""
    customers = _build(spark, data_dir, save=False).clean_customers
    folder = S.new_work_dir(spark, "clean_customers_csv")
    store_mod.write_headed_csv(customers, folder)
    store_mod.write_headed_csv(customers, folder)
    return store_mod.read_headed_csv(spark, folder, schemas.CLEAN_CUSTOMERS, drop_blank_header=False)


def save_named_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean offers twice under one name and read the table back by name."""
    offers = cleaning.clean_offers(tables.read_portfolio(spark, data_dir))
    store = session_store(spark)
    store.save(offers, "clean_offers")
    store.save(offers, "clean_offers")
    store.load("clean_offers")
    return spark.table("clean_offers")


# Per offer type, the share of received offers viewed among training rows.
DEFAULT_TABLE_SQL = """
SELECT o.offer_type, COUNT(*) AS examples, AVG(s.label) AS view_rate,
       COUNT(DISTINCT s.person) AS customers
FROM examples_split s JOIN clean_offers o ON s.offer_id = o.id
WHERE s.training_label = 1
GROUP BY o.offer_type
"""


def sql_over_tables_job(spark: SparkSession, data_dir: str, query: str = DEFAULT_TABLE_SQL,
                        root: str | None = None) -> DataFrame:
    """Save the clean and labeled tables, then run caller-written SQL over them.

    With a ``root`` they stay there, and any later session can query them through
    ``TableStore(spark, root).sql``.
    """
    build = FeatureBuild(spark, data_dir, TableStore(spark, root) if root else session_store(spark), save_clean=True)
    _ = (build.clean_offers, build.clean_customers, build.clean_events, build.examples)
    build.save_split_tables()
    names = ["clean_offers", "clean_customers", "clean_events", "examples", "examples_split",
             "cutoffs", "training", "testing"]
    return build.store.sql(query, names)


def preview_rows_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean customers by id."""
    return _build(spark, data_dir, save=False).clean_customers.orderBy("id").limit(n)


# splits and metrics -------------------------------------------------------

def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.training_rows(_build(spark, data_dir, save=False).split)


def random_split_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Seeded 70/30 train/validation split of the training examples."""
    return sampling.random_split(_training(spark, data_dir), seed=seed).select(
        "person", "offer_id", "received_time", "split")


def stratified_split_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Seeded split with exactly 30% of each label class in validation."""
    return sampling.stratified_split(_training(spark, data_dir), seed=seed).select(
        "person", "offer_id", "received_time", "label", "split")


def kfold_assign_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Five label-balanced folds of the training examples."""
    return sampling.kfold_assign(_training(spark, data_dir), k=k, seed=seed).select(
        "person", "offer_id", "received_time", "label", "fold")


def normalized_entropy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NE of the per-offer view-rate baseline on training and test rows."""
    scored = evaluation.offer_rate_baseline(_build(spark, data_dir, save=False).split)
    scored = scored.withColumn("split", F.when(F.col("training_label") == 1, "train").otherwise("test"))
    return evaluation.normalized_entropy(scored, group_cols=["split"]).select(
        "split", "rows", "base_rate", "log_loss", "entropy", "ne")


def threshold_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 predictions of the per-offer view-rate baseline."""
    scored = evaluation.offer_rate_baseline(_build(spark, data_dir, save=False).split)
    return scored.select("person", "offer_id", "received_time", "probability",
                         evaluation.predict(F.col("probability")).alias("prediction"))
