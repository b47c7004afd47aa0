"""The feature build as a chain of stages over the three source tables.

Each stage is computed lazily on first use.  With a table store every stage
is saved as a named table and later stages read the saved files back, which
cuts the lineage at stage boundaries: a lost executor costs a re-read of the
last saved stage, not a recomputation from the raw log.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import checks, cleaning, features, labeling, splitting
from offerlens.sources import tables
from offerlens.sources.store import TableStore

log = logging.getLogger(__name__)


class FeatureBuild:
    """Stages from raw offers, customers and events to the feature table."""

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None,
                 resume: bool = False, strict: bool = False, save_clean: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.resume = resume
        self.strict = strict
        # The clean tables are cheap projections of the sources; they are
        # saved only when asked for, since the clean log is as large as the log.
        self.save_clean = save_clean
        self.fill_values: dict | None = None

    # sources -----------------------------------------------------------
    @cached_property
    def portfolio(self) -> DataFrame:
        return tables.read_portfolio(self.spark, self.data_dir)

    @cached_property
    def profiles(self) -> DataFrame:
        return tables.read_profiles(self.spark, self.data_dir)

    @cached_property
    def transcript(self) -> DataFrame:
        return tables.read_transcript(self.spark, self.data_dir)

    def _stage(self, name: str, build, save: bool = True) -> DataFrame:
        if self.store is None or not save:
            return build()
        if self.resume and self.store.exists(name):
            log.info("stage %s already saved, reusing it", name)
            return self.store.load(name)
        return self.store.save(build(), name)

    # cleaning ------------------------------------------------------------
    @cached_property
    def clean_offers(self) -> DataFrame:
        return self._stage("clean_offers", lambda: cleaning.clean_offers(self.portfolio),
                           self.save_clean)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self._stage("clean_customers", lambda: cleaning.clean_customers(self.profiles),
                           self.save_clean)

    @cached_property
    def clean_events(self) -> DataFrame:
        return self._stage("clean_events", lambda: cleaning.clean_events(self.transcript),
                           self.save_clean)

    # labeling and split --------------------------------------------------
    @cached_property
    def examples(self) -> DataFrame:
        return self._stage("examples", lambda: labeling.label_examples(self.transcript))

    @cached_property
    def split(self) -> DataFrame:
        return self._stage("examples_split", lambda: splitting.temporal_split(self.examples))

    @cached_property
    def cutoffs(self) -> DataFrame:
        return self._stage("cutoffs", lambda: splitting.cutoffs_of(self.split))

    @cached_property
    def training(self) -> DataFrame:
        return splitting.training_rows(self.split)

    @cached_property
    def testing(self) -> DataFrame:
        return splitting.test_rows(self.split)

    def save_split_tables(self) -> None:
        """Save the split, cutoffs, training and test rows as named tables."""
        _ = self.cutoffs
        for name, rows in (("training", self.training), ("testing", self.testing)):
            if self.store is not None and not (self.resume and self.store.exists(name)):
                self.store.save(rows, name)

    # features ------------------------------------------------------------
    @cached_property
    def amounts(self) -> DataFrame:
        return features.point_in_time_amounts(self.clean_events, self.cutoffs)

    @cached_property
    def offer_features(self) -> DataFrame:
        return self._stage("offer_features",
                           lambda: features.offer_features(self.clean_offers, self.training))

    @cached_property
    def customer_features(self) -> DataFrame:
        return self._stage("customer_features", lambda: features.customer_features(
            self.clean_customers, self.training, features.largest_amounts(self.clean_events, self.cutoffs)))

    @cached_property
    def joined(self) -> DataFrame:
        """Examples with their features, gaps still open."""
        return self._stage("joined_examples", lambda: features.join_examples(
            self.split, self.offer_features, self.customer_features))

    @cached_property
    def combined(self) -> DataFrame:
        def build():
            table, self.fill_values = features.combined_table(self.joined)
            return table
        return self._stage("combined", build)

    @cached_property
    def feature_table(self) -> DataFrame:
        return self._stage("feature_table", lambda: features.feature_table(self.combined))

    # checks --------------------------------------------------------------
    def label_count_check(self) -> DataFrame:
        return checks.check_label_count(self.examples, self.transcript)

    def train_share_check(self) -> DataFrame:
        return checks.check_train_share(self.split)

    def entity_coverage_check(self) -> DataFrame:
        return checks.check_entity_coverage(self.split)

    def feature_coverage_check(self) -> DataFrame:
        return checks.check_feature_coverage(self.portfolio, self.training)

    def join_cardinality_check(self) -> DataFrame:
        return checks.check_join_cardinality(self.split, self.portfolio, self.profiles)

    def quality_report(self) -> DataFrame:
        report = checks.data_quality_report(
            self.label_count_check(), self.train_share_check(), self.entity_coverage_check(),
            self.feature_coverage_check(), self.join_cardinality_check())
        for row in report.where(~F.col("passed")).collect():
            log.warning("data-quality check %s failed: observed %s, expected %s",
                        row["check"], row["observed"], row["expected"])
        return checks.enforce(report, self.strict)
