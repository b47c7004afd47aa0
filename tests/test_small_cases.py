"""Small cases of metrics, cleaning, encoding, filling and profiling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlens.functions import columns as C
from offerlens.ml import evaluation
from offerlens.operators import cleaning, encoding, features, profiling


def test_normalized_entropy_example(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.2), (1, 0.6), (1, 0.5)], "label int, p double")
    row = evaluation.normalized_entropy(df, prob_col="p").first()
    assert row.log_loss == pytest.approx(0.383119, abs=1e-6)
    assert row.entropy == pytest.approx(0.562335, abs=1e-6)
    assert row.ne == pytest.approx(0.681301, abs=1e-6)


def test_normalized_entropy_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.2)], "label int, p double")
    row = evaluation.normalized_entropy(df, prob_col="p").first()
    assert row.entropy is None and row.ne is None


def test_base_rate_prediction_scores_one(spark):
    df = spark.createDataFrame([(1, 0.75), (0, 0.75), (1, 0.75), (1, 0.75)], "label int, p double")
    assert evaluation.normalized_entropy(df, prob_col="p").first().ne == pytest.approx(1.0)


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (0.2,)], "p double")
    assert [r[0] for r in df.select(evaluation.predict(F.col("p"))).collect()] == [0, 1, 0]


def test_dates_and_bounds(spark):
    profiles = spark.createDataFrame(
        [("a", "O", 100.0, 1.0, 20170212), ("b", "M", 101.0, None, 20170230), ("c", None, None, 2.0, 2017021)],
        "id string, gender string, age double, income double, became_member_on long")
    got = {r.id: r for r in cleaning.clean_customers(profiles).collect()}
    assert got["a"].became_member_on == dt.date(2017, 2, 12) and got["a"].gender is None
    assert got["a"].age == 100.0 and got["b"].age is None
    assert got["b"].became_member_on is None and got["c"].became_member_on is None


def test_amount_parsing(spark):
    df = spark.createDataFrame([("12.5",), ("n/a",), ("NaN",), ("50",), ("50.01",), (None,)], "a string")
    got = [r[0] for r in df.select(C.null_above(C.decimal_number("a"), 50.0)).collect()]
    assert got == [12.5, None, None, 50.0, None, None]


def test_mean_fill_of_integers_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    values = features.fit_fill_values(df, numeric=("x",), dates=(), text=())
    got = [r[0] for r in features.apply_fill_values(df, values, ("x",), (), ()).collect()]
    assert got == [1.0, 2.0, 1.5]


def test_mode_tie_goes_to_lowest(spark):
    df = spark.createDataFrame([("M",), ("F",), (None,), (None,)], "g string")
    assert [r.level for r in encoding.most_frequent(df, ["g"]).collect()] == ["F"]
    assert features.fit_fill_values(df, numeric=(), dates=(), text=("g",)) == {"g": "F"}


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("bogo",), ("discount",), ("informational",), (None,)], "t string")
    out = encoding.one_hot(df, "t", ["bogo", "discount", "informational"])
    assert [(r.t_discount, r.t_informational) for r in out.collect()] == [(0, 0), (1, 0), (0, 1), (0, 0)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "x double")
    rows = profiling.numeric_histogram([("t", df, "x")]).orderBy("bin").collect()
    assert len(rows) == 10
    assert rows[0].rows == 1 and rows[1].rows == 1 and rows[9].rows == 1
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profiling.numeric_histogram([("t", const, "x")]).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[9].upper == 3.5 and sum(r.rows for r in rows) == 2


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.column_a, r.column_b): r.r for r in profiling.correlation_matrix("t", df, ["a", "b"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] is None and got[("b", "b")] is None


def test_prune_correlated_keeps_priority(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (2.0, 4.1, 1.0), (3.0, 6.0, 0.0)], "x double, y double, z double")
    corr = profiling.correlation_matrix("t", df, ["x", "y", "z"])
    got = {r.column_name: (r.kept, r.partner) for r in profiling.prune_correlated(corr, ["y", "x", "z"]).collect()}
    assert got == {"y": (True, None), "x": (False, "y"), "z": (True, None)}


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (None, None), (1.0, "b")], "d double, s string")
    got = {r.column_name: (r.rows, r.nulls) for r in profiling.null_counts({"t": df}).collect()}
    assert got == {"d": (3, 2), "s": (3, 1)}


def test_column_profile_counts_one_column_at_a_time(spark, capsys):
    df = spark.createDataFrame([("a", 1.0, [1]), ("A", None, None), ("a", 2.0, [1])], "s string, x double, l array<int>")
    got = profiling.column_profile({"t": df, "none": df.limit(0)})
    assert sorted(map(tuple, got.collect())) == [("none", "s", 0, 0, 0), ("none", "x", 0, 0, 0), ("t", "s", 3, 0, 2), ("t", "x", 2, 1, 2)]
    got.explain()
    assert "Expand" not in capsys.readouterr().out


def test_largest_amounts_leave_out_events_without_an_amount(spark):
    events = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("a", 9, 8.0), ("a", 1, None), ("b", 1, None)],
                                   "person string, time bigint, amount double")
    cutoffs = spark.createDataFrame([("a", 2.5), ("b", 2.5)], "person string, cutoff double")
    assert [tuple(r) for r in features.largest_amounts(events, cutoffs).collect()] == [("a", 7.0)]
