"""Saved examples and history features that follow the event feed.

A delivery concerns few people beside the whole log.  Only their events are
read back, labeled and split again; everybody else's rows are copied as they
are.  All tables of an update are written first and then change together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.operators import cleaning, features, labeling, merging, splitting
from offerlens.session import new_work_dir
from offerlens.sources import feed, tables
from offerlens.sources.releases import Releases

KEY = ("person", "offer_id", "received_time")


def split_examples(events: DataFrame) -> DataFrame:
    """The labeled and split examples of merged events."""
    named = events.withColumn("value", F.create_map(F.lit(C.OFFER_KEY), "offer_id"))
    return splitting.temporal_split(labeling.label_examples(named))


def changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of ``now`` that equal none of ``before``: ``change`` is 'new' for a new key, else 'changed'."""
    old = before.select(*[F.col(c).alias(f"_old_{c}") for c in KEY], F.struct(*now.columns).alias("_old"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in KEY])
    return now.join(old, same_key, "left").where(~F.struct(*now.columns).eqNullSafe(F.col("_old"))).select(
        *now.columns, F.when(F.col("_old").isNull(), "new").otherwise("changed").alias("change"))


class SavedHistory:
    """The tables ``events``, ``examples``, ``cutoffs``, ``offer_features``, ``customer_features``,
    ``quarantine`` and ``changes`` (of the last delivery that brought new events) under ``root``.

    A delivery updates the people it names.  After changes to ``profiles`` itself, ``build`` again.
    """

    def __init__(self, spark: SparkSession, root: str, portfolio: DataFrame, profiles: DataFrame):
        self.tables = Releases(spark, root)
        self.offers = cleaning.clean_offers(portfolio)
        self.customers = cleaning.clean_customers(profiles)

    def _customer_features(self, customers: DataFrame, examples: DataFrame, events: DataFrame) -> DataFrame:
        amounts = features.largest_amounts(events, splitting.cutoffs_of(examples))
        return features.customer_features(customers, splitting.training_rows(examples), amounts)

    def _publish(self, events: list[str], examples: str, customers: DataFrame, **others: list[str]) -> None:
        write, rows = self.tables.write, self.tables.read_folders(examples)
        self.tables.publish(
            events=events, examples=[examples], cutoffs=[write(splitting.cutoffs_of(rows), "cutoffs")],
            offer_features=[write(features.offer_features(self.offers, splitting.training_rows(rows)), "offer_features")],
            customer_features=[write(customers, "customer_features")], **others)

    def build(self, transcript: DataFrame) -> None:
        """Saves all tables anew from the log alone."""
        log = self.tables.write(merging.log_rows(transcript), "events")
        events = self.tables.read_folders(log)
        examples = self.tables.write(split_examples(events), "examples")
        self._publish([log], examples, self._customer_features(self.customers, self.tables.read_folders(examples), events))

    def take_in(self, delivery: DataFrame) -> DataFrame:
        """Brings the tables up to date with a delivery of feed lines; returns the examples that are new or changed.

        Events that the log has already change nothing, so a delivery can be
        taken in again after a stop.  Invalid lines go to ``quarantine``, once each.
        """
        saved, write, read = self.tables.current(), self.tables.write, self.tables.read_folders
        valid, invalid = feed.load_event_feed(delivery)
        quarantined = saved.get("quarantine", [])
        if quarantined:
            invalid = invalid.join(read(*quarantined), "feed_id", "left_anti")
        quarantined = [*quarantined, write(invalid, "quarantine")]

        arrived = read(write(valid, "arrived"))
        senders = arrived.select("person").distinct()
        known = read(*saved["events"]).join(senders, "person", "left_semi")
        added = write(merging.new_events(known, arrived), "events")
        before = read(*saved["examples"])
        if read(added).isEmpty():
            self.tables.publish(quarantine=quarantined)
            return before.where(F.lit(False)).withColumn("change", F.lit("new"))

        people = read(added).select("person").distinct()
        events = [*saved["events"], added]
        theirs = read(*events).join(people, "person", "left_semi")
        renewed = read(write(split_examples(theirs), "renewed"))
        changed = write(changes(renewed, before.join(people, "person", "left_semi")), "changes")
        examples = write(before.join(people, "person", "left_anti").unionByName(renewed), "examples")

        as_customers = people.withColumnRenamed("person", "id")
        customers = read(*saved["customer_features"]).join(as_customers, "id", "left_anti").unionByName(
            self._customer_features(self.customers.join(as_customers, "id", "left_semi"), renewed, theirs))
        self._publish(events, examples, customers, quarantine=quarantined, changes=[changed])
        return read(changed)


def refresh_from_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves examples and history features from the log, takes in the feed and lists the examples it changed."""
    history = SavedHistory(spark, new_work_dir(spark, "history"), tables.read_portfolio(spark, data_dir),
                           tables.read_profiles(spark, data_dir))
    history.build(tables.read_transcript(spark, data_dir))
    return history.take_in(tables.read_event_feed(spark, data_dir))
