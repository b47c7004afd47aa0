"""Saved examples and features that follow the feed."""

import json

import pytest

from helpers import START, transcript
from offerlens.plans.refresh import SavedHistory, refresh_from_feed_job
from offerlens.sources import schemas, tables

FOLLOWING = ("examples", "cutoffs", "offer_features", "customer_features")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def history(spark, folder, data_dir):
    return SavedHistory(spark, folder, tables.read_portfolio(spark, data_dir), tables.read_profiles(spark, data_dir))


def delivery(spark, events):
    """Feed lines made up for the test from (person, event, time, value)."""
    lines = [json.dumps(dict(zip(("person", "event", "time", "value"), e, strict=True))) if isinstance(e, tuple) else e for e in events]
    return spark.createDataFrame([(i, START, line) for i, line in enumerate(lines)], schemas.EVENT_FEED)


@pytest.fixture
def small(spark, scratch, sf0001):
    out = history(spark, f"{scratch}/h", sf0001)
    out.build(transcript(spark, [
        ("a", "offer received", 0, "x", None), ("a", "offer received", 100, "y", None), ("a", "offer viewed", 5, "x", None),
        ("b", "offer received", 10, "x", None), ("b", "transaction", 10, None, 3.0)]))
    return out


def test_a_delivery_changes_older_examples(spark, small):
    news = delivery(spark, [
        ("a", "offer received", 200, {"offer id": "x"}),  # moves the cutoff from 75 to 150, so 'y' now trains
        ("b", "offer viewed", 12, {"offer id": "x"}),
        ("b", "offer viewed", 12, {"offer id": "x"}),
        ("a", "offer viewed", 5, {"offer id": "x"}),  # in the log already
        "{broken"])
    assert rows(small.take_in(news)) == [
        ("a", "x", 0, 5, 1, 150.0, 1, "changed"), ("a", "x", 200, None, 0, 150.0, 0, "new"),
        ("a", "y", 100, None, 0, 150.0, 1, "changed"), ("b", "x", 10, 2, 1, 10.0, 1, "changed")]
    assert rows(small.tables.read("cutoffs")) == [("a", 150.0), ("b", 10.0)]
    assert small.take_in(news).count() == 0
    assert small.tables.read("quarantine").count() == 1 and small.tables.read("events").count() == 7


def test_a_stop_leaves_the_tables_as_they_were(spark, small, monkeypatch):
    news = delivery(spark, [("b", "offer viewed", 12, {"offer id": "x"})])
    before = {name: rows(small.tables.read(name)) for name in FOLLOWING}
    with monkeypatch.context() as stopped:
        stopped.setattr(small.tables, "publish", lambda **_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            small.take_in(news)
    assert before == {name: rows(small.tables.read(name)) for name in FOLLOWING}
    assert [r.change for r in small.take_in(news).collect()] == ["changed"]
