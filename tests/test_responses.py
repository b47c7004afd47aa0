"""Hand-made receipts, completions and purchases, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from helpers import transcript
from offerlens.operators import attribution, cleaning, drift, labeling

# person, event, time, offer, amount
LOG = [
    ("p1", "offer received", 0, "A", None),
    ("p1", "offer viewed", 10, "A", None),
    ("p1", "transaction", 24, None, 4.5),         # in the last open hour
    ("p1", "offer completed", 24, "A", None),
    ("p1", "offer completed", 24, "A", None),     # repeated row
    ("p1", "transaction", 25, None, 2.0),         # one hour late
    ("p1", "offer received", 20, "A", None),      # the completion at 24 is this one's
    ("p1", "offer received", 40, "A", None),
    ("p1", "offer completed", 65, "A", None),     # one hour late
    ("p2", "offer received", 5, "B", None),
    ("p2", "offer received", 7, "gone", None),    # not in the catalog
    ("p2", "offer viewed", 7, "A", None),         # never received
]
CATALOG = [("A", 1.0, 3, ["web", "web", None, "email"]), ("B", 2.0, 5, [])]


@pytest.fixture
def log(spark):
    return transcript(spark, LOG)


@pytest.fixture
def portfolio(spark):
    return spark.createDataFrame([(i, "bogo", r, 1, d, c) for i, d, r, c in CATALOG],
                                 "id string, offer_type string, reward bigint, difficulty bigint, duration double, "
                                 "channels array<string>")


def test_survival_counts_receipts_until_the_log_ends(spark):
    log = transcript(spark, [("a", "offer received", 0, "A", None), ("a", "offer viewed", 5, "A", None),
                             ("b", "offer received", 0, "A", None), ("b", "offer viewed", 30, "A", None),
                             ("c", "offer received", 30, "A", None), ("d", "offer received", 0, "A", None),
                             ("d", "transaction", 40, None, 1.0)])
    got = attribution.view_delay_survival(labeling.label_examples(log), 40).collect()
    assert sorted(map(tuple, got)) == [("A", 0, 4, 1, 0.75), ("A", 1, 2, 1, 0.375)]


def test_purchases_go_to_the_last_offer_that_is_open(spark):
    log = transcript(spark, [("p", "offer received", 0, "A", None), ("p", "offer received", 16, "B", None),
                             ("p", "offer viewed", 10, "A", None), ("p", "offer viewed", 30, "B", None),
                             *[("p", "transaction", t, None, 1.0) for t in (9, 35, 50, 73)], ("q", "transaction", 35, None, 2.0)])
    offers = spark.createDataFrame([("A", 3.0), ("B", 1.0)], "id string, duration double")
    got = attribution.purchase_attribution(log, labeling.label_examples(log), offers)
    assert sorted((r.person, r.time, r.offer_id, r.received_time, r.viewed_time) for r in got.collect()) == [
        ("p", 9, None, None, None), ("p", 35, "B", 16, 30), ("p", 50, "A", 0, 10), ("p", 73, None, None, None),
        ("q", 35, None, None, None)]


def test_viewers_are_compared_with_the_nearest_others(spark):
    # Past spend and spend while open; the viewer lies between two others and nearer to none.
    people = {"viewer": (5.0, 9.0), "below": (4.0, 1.0), "above": (6.0, 2.0), "far": (20.0, 7.0), "alone": (5.0, 3.0)}
    rows = []
    for name, (past, now) in people.items():
        rows += [(name, "transaction", 1, None, past), (name, "offer received", 5, "A", None), (name, "transaction", 6, None, now)]
    log = transcript(spark, rows + [(n, "offer viewed", 5, "A", None) for n in ("viewer", "alone")])
    customers = spark.createDataFrame([(n, None if n == "alone" else "F", 34.0) for n in people] * 2, "id string, gender string, age double")
    offers = spark.createDataFrame([("A", 1.0)], "id string, duration double")
    got = attribution.view_spend_effect(labeling.label_examples(log), cleaning.clean_events(log), offers, customers)
    assert list(map(tuple, got.collect())) == [("A", 1, 1, 9.0, 1.5, 7.5)]


def test_similar_customers_are_found_in_running_frames(spark, log, portfolio, capsys):
    customers = spark.createDataFrame([("a", "F", 30)], "id string, gender string, age int")
    attribution.view_spend_effect(labeling.label_examples(log), cleaning.clean_events(log), portfolio, customers).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_drift_of_numbers_and_levels(spark):
    rows = spark.createDataFrame([(1, 1.0, "a"), (1, 1.0, "a"), (1, 2.0, "b"), (1, 4.0, None),
                                  (0, 2.0, "b"), (0, 4.0, "b"), (0, 4.0, "c"), (0, 4.0, "c")],
                                 "training_label int, x double, kind string")
    got = {r.feature: tuple(r)[1:] for r in drift.feature_drift(rows, ["kind"], ["x"]).collect()}
    assert got == {"x": (0.0, 0.0, 0.5), "kind": (0.25, 0.0, pytest.approx(2 / 3))}
    assert [tuple(r)[1:] for r in drift.feature_drift(rows.limit(0), ["kind"], ["x"]).collect()] == [(None,) * 3] * 2
