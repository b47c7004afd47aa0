"""The whole pipeline on the smallest tables, and its resume."""

import numpy as np
import pytest

from offerlens.ml import evaluation, gbdt
from offerlens.plans import modeling


def test_default_trees_beat_the_base_rate_on_later_receipts(spark, sf001):
    ne = {r.split: r.ne for r in modeling.gbdt_train_job(spark, sf001).collect()}
    assert set(ne) == set(modeling.SPLITS) and ne["test"] < 1


def test_calibration_adds_up_to_the_entropy(spark, sf0001, scratch, monkeypatch):
    run = modeling.ModelRun(spark, sf0001, settings=gbdt.GBTSettings(rounds=3, depth=2), root=f"{scratch}/run")
    scored = run.scores("gbdt")
    monkeypatch.setattr(run, "scores", lambda model: scored)  # one quick model stands in for all three
    parts = dict.fromkeys(("lr", "gbdt", "gbdt_lr"), 0.0)
    for r in run.calibration().collect():
        parts[r.model] += r.ne_part
    ne = evaluation.normalized_entropy(scored.where("split = 'test'"), prob_col="p1").first().ne
    assert parts == pytest.approx(dict.fromkeys(parts, ne))


@pytest.mark.parametrize("n", [0, 7, 43])
def test_calibration_deciles(spark, n):
    # Scores made up for the test, with many ties.
    rows = [(m, i, i % 3 % 2, (i * 7 % 5) / 5) for m in ("a", "b") for i in range(n)]
    scored = spark.createDataFrame(rows, "model string, k int, label int, p1 double")
    ordered = evaluation.ordered_for_ranks(scored, ("k",)).cache()
    got = {(r.model, r.decile): (r.rows, r.mean_prediction, r.view_rate)
           for r in evaluation.calibration(ordered, ("k",)).collect()}
    expected = {}
    for m in ("a", "b"):
        for d, part in enumerate(np.array_split(sorted((p, k, y) for x, k, y, p in rows if x == m), 10), 1):
            if len(part):
                expected[m, d] = (len(part), pytest.approx(part[:, 0].mean()), pytest.approx(part[:, 2].mean()))
    assert got == expected
