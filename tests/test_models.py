"""Model behaviour on planted data: signal is found, leaves are one-hot, CV is sane."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from offerlens.functions import partitioning
from offerlens.ml import boosting, evaluation, gbdt, tuning
from offerlens.operators import sampling
from offerlens.plans import modeling


@pytest.fixture(scope="module")
def planted(spark):
    # Invented rows: the label follows x1 * x2 > 0 (an interaction) with 10% noise.
    rng = np.random.default_rng(3)
    n = 1200
    x = rng.normal(size=(n, 3))
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(n) < 0.1)).astype(int)
    rows = [(f"p{i}", "o", i, int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "person string, offer_id string, received_time long, label int, "
                                     "x1 double, x2 double, x3 double")
    frame = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(df)
    return sampling.kfold_assign(frame, k=5, buckets=8).cache()


def test_gbdt_finds_planted_interaction(spark, planted):
    settings = gbdt.GBTSettings(rounds=20, depth=3, step=0.3, subsample=0.8, min_leaf_rows=5)
    train, test = planted.where("fold != 0"), planted.where("fold = 0")
    model = gbdt.train(train, settings)
    ne = evaluation.normalized_entropy(gbdt.score(model, test), prob_col="p1").first().ne
    assert ne < 0.8


def test_leaves_are_one_hot_per_tree(spark, planted, scratch):
    settings = gbdt.GBTSettings(rounds=5, depth=3, subsample=1.0, min_leaf_rows=5)
    model = gbdt.train(planted, settings)
    path = f"{scratch}/m"
    model.write().save(path)
    counts = gbdt.leaf_counts(spark, path)
    assert len(counts) == 5
    leaves = gbdt.with_leaves(model, planted)
    top = leaves.select(F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree").agg(F.max("leaf")).collect()
    assert all(r[1] < counts[r.tree] for r in top)
    encoder, cols = gbdt.leaf_encoder(spark, counts)
    hybrid = gbdt.hybrid_features(leaves, "leaves", counts, encoder, cols)
    arr = hybrid.select(vector_to_array("hybrid_features").alias("a")).collect()
    assert all(len(r.a) == 3 + sum(counts) for r in arr)
    for r in arr[:50]:
        start = 3
        for n in counts:
            assert sum(r.a[start:start + n]) == 1.0
            start += n
    importance = gbdt.feature_importance(spark, path, ["x1", "x2", "x3"]).collect()
    assert importance[0].rank == 1 and sum(r.gain for r in importance) == pytest.approx(1.0)


def test_cv_curve_matches_final_model_log_loss(spark, planted):
    settings = gbdt.GBTSettings(rounds=8, depth=3, subsample=1.0, min_leaf_rows=5)
    curve, models = gbdt.cv_curve(planted, settings, k=5)
    assert len(curve) == 8
    held = planted.where("fold = 0")
    scored = gbdt.score(models[0], held)
    row = evaluation.normalized_entropy(scored, prob_col="p1").first()
    losses = models[0].evaluateEachIteration(held)
    assert losses[-1] / 2 == pytest.approx(row.log_loss, rel=1e-6)


def test_tree_fits_share_their_passes_and_go_on_where_they_stopped(spark, planted):
    def last_job() -> int:
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    settings = {i: gbdt.GBTSettings(rounds=4, depth=depth, subsample=0.5, min_leaf_rows=5) for i, depth in enumerate((2, 3, 3, 3))}
    alone, models = gbdt.cv_curve(planted, settings[1])
    before = last_job()
    with boosting.side_by_side(planted, gbdt.cv_fits(settings), "fold") as fits:
        short = gbdt.cv_curves(fits, dict.fromkeys(settings, 2))
        longer = gbdt.cv_curves(fits, {1: 4})
    assert last_job() - before < 30  # for 20 fits, each of them with a job for each level of its trees
    assert [len(curve) for curve in short.values()] == [2] * 4
    assert longer[1] == pytest.approx(alone) and short[1] == pytest.approx(alone[:2])
    held = [m.evaluateEachIteration(planted.where(F.col("fold") == f)) for f, m in enumerate(models)]
    entropy = [gbdt._entropy(planted.where(F.col("fold") == f).agg(F.avg("label")).first()[0]) for f in range(5)]
    assert alone == pytest.approx([sum(h[i] / 2 / e for h, e in zip(held, entropy)) / 5 for i in range(4)], rel=1e-5)


def test_saved_trees_score_as_before(spark, planted, scratch):
    model = gbdt.train(planted, gbdt.GBTSettings(rounds=3, depth=3))
    model.write().save(f"{scratch}/trees")
    scores = [[r.p1 for r in gbdt.score(m, planted).orderBy("received_time").select("p1").collect()]
              for m in (model, boosting.BoostedTrees.load(f"{scratch}/trees"))]
    assert scores[0] == scores[1] and len(set(scores[0])) > 3


def test_tuner_runs_and_resumes(spark, planted, scratch):
    small = tuning.RANGES.copy()
    tuning.RANGES.update({"rounds": (3, 5, True), "depth": (2, 3, True)})
    try:
        first = tuning.tune(planted, f"{scratch}/trials", n_random=2, n_guided=1, seed=1)
        assert first.count() == 3 and first.where("best").count() == 1
        again = tuning.tune(planted, f"{scratch}/trials", n_random=2, n_guided=2, seed=1)
        assert again.count() == 4
        rows = {r.trial: r for r in again.collect()}
        assert all(not math.isnan(r.cv_ne) for r in rows.values())
    finally:
        tuning.RANGES.clear()
        tuning.RANGES.update(small)


def test_expected_improvement_prefers_unexplored_low_region():
    x = np.array([[0.1] * 6, [0.9] * 6, [0.5] * 6])
    y = np.array([0.5, 0.9, 0.7])
    cand = np.array([[0.05] * 6, [0.95] * 6])
    ei = tuning.expected_improvement(x, y, cand)
    assert ei[0] > ei[1]


def test_tune_job_saves_trials_table(spark, sf0001, scratch):
    small = tuning.RANGES.copy()
    tuning.RANGES.update({"rounds": (2, 3, True), "depth": (2, 3, True)})
    try:
        trials = modeling.gbdt_tune_job(spark, sf0001, n_random=2, n_guided=1,
                                        root=scratch)
        rows = trials.collect()
        assert [r.trial for r in sorted(rows, key=lambda r: r.trial)] == [1, 2, 3]
        assert sum(r.best for r in rows) == 1
        assert set(trials.columns) == {"trial", "rounds", "step", "feature_share", "depth", "min_split_gain",
                                       "min_leaf_rows", "best_round", "cv_ne", "best"}
    finally:
        tuning.RANGES.clear()
        tuning.RANGES.update(small)


def test_models_depend_on_rows_and_not_on_their_layout(planted):
    settings = gbdt.GBTSettings(rounds=3, depth=3)
    scores = []
    for laid_out in (planted.repartition(7), planted.orderBy("x1").coalesce(1)):
        model = gbdt.train(partitioning.by_key(laid_out, ["received_time"], 2), settings)
        scores.append([r.p1 for r in gbdt.score(model, planted).orderBy("received_time").select("p1").collect()])
    assert scores[0] == scores[1]
    assert [partitioning.parts_for(n) for n in (0, 1, 50_000, 50_001, 10 ** 9)] == [1, 1, 1, 2, 500]
    assert [partitioning.parts_for(n) for n in (5_600_000, 34_000_000)] == [24, 24]
    assert [partitioning.fits_at_once(n, 8) for n in (0, 500_000, 5_000_000, 34_000_000)] == [8, 8, 4, 1]


def test_trees_count_only_nodes_that_can_still_be_split():
    codes = np.array([[0, 1, 2, 3], [5, 5, 6, 6]], np.uint8)
    feature, cut = np.zeros(3, np.int16), np.array([1, boosting.NO_CUT, 2], np.uint8)
    block = (np.zeros(4, np.int8), codes, {0: np.array([1, 2, 3, 4], np.int32)})
    ((_, sums),) = boosting._histograms({0: (feature, cut, -1, np.array([False, True]))}, 1)([block])
    assert sums.shape == (2, 2, boosting.BINS)
    assert sums[0, 0].tolist() == [0, 0, 1, 1] + [0] * (boosting.BINS - 4)
    assert sums[1, 1, 6] == 7 and sums[1].sum() == 14
