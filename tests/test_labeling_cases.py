"""Hand-made event log covering the labeling and split edge cases."""

import pytest
from pyspark.sql import functions as F

from helpers import transcript
from offerlens.operators import cleaning, features, labeling, splitting

# person, event, time, offer, amount
LOG = [
    ("p1", "offer received", 0, "A", None),
    ("p1", "offer viewed", 0, "A", None),        # same-hour view counts
    ("p1", "transaction", 10, None, 50.0),       # on the bound, kept
    ("p1", "transaction", 20, None, 50.01),      # above the bound, nulled
    ("p1", "offer received", 168, "B", None),    # never viewed
    ("p1", "offer received", 336, "A", None),
    ("p1", "transaction", 354, None, 10.0),      # on the cutoff, counted
    ("p1", "transaction", 355, None, 1.0),       # after the cutoff
    ("p1", "offer received", 408, "A", None),
    ("p1", "offer viewed", 420, "A", None),      # labels two receipts
    ("p2", "offer viewed", 5, "A", None),        # before the receipt, ignored
    ("p2", "offer received", 24, "A", None),     # zero time span
    ("p2", "offer received", 24, "A", None),     # duplicate
    ("p3", "transaction", 3, None, 7.0),         # no receipt, so no features
]

EXPECTED_SPLIT = {
    ("p1", "A", 0): (0, 1, 354.0, 1),
    ("p1", "B", 168): (None, 0, 354.0, 1),
    ("p1", "A", 336): (84, 1, 354.0, 1),
    ("p1", "A", 408): (12, 1, 354.0, 0),
    ("p2", "A", 24): (None, 0, 24.0, 1),
}


@pytest.fixture
def log(spark):
    return transcript(spark, LOG)


def test_examples_and_split(log):
    split = splitting.temporal_split(labeling.label_examples(log))
    got = {(r.person, r.offer_id, r.received_time): (r.duration_view, r.label, r.cutoff, r.training_label)
           for r in split.collect()}
    assert got == EXPECTED_SPLIT


def test_pairs_keep_every_later_view(log):
    pairs = labeling.receipt_view_pairs(log).collect()
    got = sorted((r.person, r.offer_id, r.received_time, r.viewed_time, r.label) for r in pairs)
    assert ("p1", "A", 0, 0, 1) in got and ("p1", "A", 0, 420, 1) in got
    assert ("p1", "B", 168, None, 0) in got
    assert ("p2", "A", 24, None, 0) in got
    assert len([g for g in got if g[:3] == ("p2", "A", 24)]) == 1


def test_duplicates(log):
    dup = labeling.duplicate_receipts(log).collect()
    assert [(r.person, r.offer_id, r.received_time, r.copies) for r in dup] == [("p2", "A", 24, 2)]


def test_customer_history_before_log(log):
    split = splitting.temporal_split(labeling.label_examples(log))
    training = splitting.training_rows(split)
    hist = {r.person: r for r in features.customer_history(training).collect()}
    assert hist["p1"].dmin == 0 and hist["p1"].dmax == 84
    assert hist["p1"].view_rate == pytest.approx(2 / 3)
    assert hist["p1"].receipt_rate == pytest.approx(100 * 3 / 336)
    assert hist["p2"].receipt_rate == 1.0 and hist["p2"].dmax is None
    amounts = {r.person: r for r in features.point_in_time_amounts(
        cleaning.clean_events(log), splitting.cutoffs_of(split)).collect()}
    assert (amounts["p1"].min_amount, amounts["p1"].max_amount, amounts["p1"].avg_amount) == (10.0, 50.0, 30.0)
    assert amounts["p2"].max_amount is None
    assert "p3" not in amounts


def test_point_in_time_ignores_later_events(spark, log):
    later = transcript(spark, LOG + [("p1", "transaction", 500, None, 1.0)])
    a = features.point_in_time_amounts(cleaning.clean_events(log), splitting.cutoffs_of(
        splitting.temporal_split(labeling.label_examples(log))))
    b = features.point_in_time_amounts(cleaning.clean_events(later), splitting.cutoffs_of(
        splitting.temporal_split(labeling.label_examples(later))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_null_offer_and_null_hour_never_match(spark):
    log = transcript(spark, [("q", "offer received", 5, None, None), ("q", "offer viewed", 9, None, None),
                             ("r", "offer received", None, "A", None), ("r", "offer viewed", 3, "A", None)])
    got = {(r.person, r.received_time): r.label for r in labeling.label_examples(log).collect()}
    assert got == {("q", 5): 0, ("r", None): 0}


def test_result_does_not_depend_on_partitioning(log):
    a = labeling.label_examples(log).collect()
    b = labeling.label_examples(log.repartition(7)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_cutoff_is_interpolated(spark):
    log = transcript(spark, [("p", "offer received", t, "A", None) for t in (0, 168, 336, 408)])
    [row] = splitting.receipt_cutoffs(labeling.label_examples(log)).collect()
    assert row.cutoff == 354.0


def test_approx_cutoff_is_a_receipt_hour_near_the_rank(spark):
    times = list(range(0, 720, 7))
    log = transcript(spark, [("p", "offer received", t, "A", None) for t in times])
    [row] = splitting.approx_receipt_cutoffs(labeling.label_examples(log)).collect()
    n = len(times)
    assert row.cutoff in times
    assert sum(t <= row.cutoff for t in times) >= (0.74) * n
    assert sum(t < row.cutoff for t in times) <= (0.76) * n


def test_same_values_any_flag_column(spark):
    df = spark.createDataFrame([("a", ["web", "web"]), ("b", []), ("c", None)], "id string, channels array<string>")
    got = {r.id: r.web for r in df.select("id", F.array_contains("channels", "web").cast("int").alias("web")).collect()}
    assert got == {"a": 1, "b": 0, "c": None}
