"""Model training and comparison over the feature table.

``ModelRun`` owns one data folder's models: the feature table (built once and
saved), the train / validation / test assignment, the boosted trees, the
logistic regression and the hybrid.  Fitted models are saved in the shared
folder and reused by later calls in the same application, so scoring,
leaves and importance all read the model that training produced.

Splits: test rows are those after each person's cutoff; the other rows are
split 70/30 into model-training and validation rows by a seeded hash of the
example key, the same for all three models.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from functools import cached_property

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import session as S
from offerlens.functions.partitioning import by_key, held
from offerlens.ml import evaluation, gbdt, logistic, tuning
from offerlens.ml.boosting import BoostedTrees
from offerlens.operators import features, sampling, splitting
from offerlens.plans.feature_build import FeatureBuild
from offerlens.sources.store import TableStore, _Files

KEY = ("person", "offer_id", "received_time")
SPLITS = ("train", "validation", "test")
def _digest(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]


def file_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the source files' names, lengths and times of change."""
    files = _Files(spark)
    return _digest(data_dir, [files.stamps(f"{data_dir}/{name}.parquet") for name in ("portfolio", "profiles", "transcript")])


def data_root(spark: SparkSession, data_dir: str) -> str:
    """This application's folder for what is made of ``data_dir`` as its files are now."""
    return f"{S.session_root(spark)}/data-{file_state(spark, data_dir)}"


class ModelRun:
    """Feature table, splits and the three models of one data folder.

    Without ``settings`` the trees take the winner of a search on the folder's
    own later receipts (``settings``).  ``partitions`` is the number of parts
    that models are fit in, by default as ``parts_for`` says; other numbers give
    other models.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: gbdt.GBTSettings | None = None,
                 seed: int = 0, use_delay: bool = False, root: str | None = None,
                 resume: bool = True, partitions: int | None = None, candidates: int = 16):
        self.spark = spark
        self.data_dir = data_dir
        self.given = settings
        self.partitions = partitions
        self.candidates = candidates
        self.seed = seed
        self.use_delay = use_delay
        self.root = root or data_root(spark, data_dir)
        self.store = TableStore(spark, f"{self.root}/tables")
        self.build = FeatureBuild(spark, data_dir, self.store, resume=resume)
        self.feature_names = list(features.MODEL_FEATURES_WITH_DELAY if use_delay
                                  else features.MODEL_FEATURES)
        self._files = _Files(spark)

    def save_clean_tables(self) -> None:
        """Also save the clean offer, customer and event tables as the run builds them."""
        self.build.save_clean = True

    # data -----------------------------------------------------------------
    @cached_property
    def feature_table(self) -> DataFrame:
        return self.build.feature_table

    @cached_property
    def frame(self) -> DataFrame:
        """Every feature-table row with ``split`` and the ``features`` vector,
        saved and read back so model fits and scores start from files."""
        def build() -> DataFrame:
            table = sampling.random_split(self.feature_table, KEY, seed=self.seed)
            table = table.withColumn(
                "split", F.when(F.col("training_label") == 0, "test").otherwise(F.col("split")))
            assembler = VectorAssembler(inputCols=self.feature_names, outputCol="features")
            return assembler.transform(table).select(*KEY, "label", "training_label", "split", "features")
        return self._saved(f"model_frame_{_digest(self.feature_names, self.seed)}", build)

    def _saved(self, name: str, build) -> DataFrame:
        return self.store.load(name) if self.store.exists(name) else self.store.save(build(), name)

    def folded(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with their cross-validation ``fold``, laid out for fitting."""
        saved = self._saved(f"{name}_{_digest(self.feature_names, self.seed)}",
                            lambda: sampling.kfold_assign(rows, k=5, seed=self.seed))
        return by_key(saved, list(KEY), self.partitions)

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.folded(self.frame.where(F.col("split") == "train"), "train_rows")

    @cached_property
    def settings(self) -> gbdt.GBTSettings:
        """The given tree settings, or the best for this data folder, searched once and kept for later sessions."""
        if self.given:
            return self.given
        record = f"{S.shared_dir(self.spark)}/offerlens/settings/" + _digest(
            file_state(self.spark, self.data_dir), self.feature_names, self.seed, self.candidates, self.partitions)
        found = self._files.read_text(record)
        if found:
            return gbdt.GBTSettings(**json.loads(found))
        best = self.later_receipt_trials(self.candidates)[0]
        chosen = replace(tuning.settings_of(best.point, self.seed), rounds=best.best_round)
        self._files.write_text(record, json.dumps(chosen.as_dict()))
        return chosen

    def later_receipt_trials(self, n: int = 40) -> list[tuning.Trial]:
        """Tree settings by how well they predict each person's later training receipts, best first.

        The features are built anew from the earlier ones, as those of the test
        rows are built from training rows.  Random validation rows can't judge
        this, as their own labels are part of their features.  Every leaf holds
        20 rows or more.
        """
        store = TableStore(self.spark, f"{self.root}/later_receipts")
        inner = FeatureBuild(self.spark, self.data_dir, store, resume=True)
        inner.split = store.save(splitting.temporal_split(self.build.training.drop("cutoff", "training_label")), "split")
        assembler = VectorAssembler(inputCols=self.feature_names, outputCol="features")
        rows = store.save(assembler.transform(inner.feature_table).select(*KEY, "label", "training_label", "features"), "rows")
        with held(by_key(rows, list(KEY), self.partitions)) as laid_out:
            return tuning.race(laid_out.where("training_label = 1"), laid_out.where("training_label = 0"),
                               f"{self.root}/later_receipts/trials-{_digest(n, self.seed, self.feature_names, self.partitions)}",
                               n=n, seed=self.seed, min_leaf_rows=20)

    # saved models ---------------------------------------------------------
    def _model_path(self, kind: str, *parts) -> str:
        return f"{self.root}/models/{kind}-{_digest(self.feature_names, self.partitions, *parts)}"

    def _load_or_fit(self, kind: str, loader, fit, *parts):
        """The saved model, or a new one from ``fit``, and where it is saved."""
        base = self._model_path(kind, *parts)
        version = self._files.read_text(f"{base}/_current")
        if version:
            return loader.load(f"{base}/{version}"), f"{base}/{version}"
        model = fit()
        version = f"v-{_digest(base, id(model))}"
        model.write().save(f"{base}/{version}")
        self._files.write_text(f"{base}/_current", version)
        return model, f"{base}/{version}"

    @cached_property
    def _gbdt(self):
        def fit() -> BoostedTrees:
            with held(self.train_rows) as rows:
                return gbdt.train(rows, self.settings)
        return self._load_or_fit("boosted_trees", BoostedTrees, fit, self.settings.as_dict(), self.seed)

    @property
    def gbdt_model(self) -> BoostedTrees:
        return self._gbdt[0]

    @property
    def gbdt_path(self) -> str:
        return self._gbdt[1]

    def _cv_scores(self, kind: str, rows_fn, features_col: str, *parts) -> DataFrame:
        return self._saved(f"{kind}_cv_{_digest(self.feature_names, self.partitions, *parts)}",
                           lambda: logistic.fold_scores(rows_fn(), features_col=features_col))

    @cached_property
    def lr_scores(self) -> DataFrame:
        """Held-out log loss per fold and candidate strength."""
        return self._cv_scores("lr", lambda: self.train_rows, "features", self.seed)

    @cached_property
    def lr_c(self) -> float:
        return logistic.best_c(self.lr_scores)

    @cached_property
    def lr_model(self) -> LogisticRegressionModel:
        return self._load_or_fit("lr", LogisticRegressionModel,
                                 lambda: logistic.refit(self.train_rows, self.lr_c), self.seed)[0]

    @cached_property
    def leaf_counts(self) -> list[int]:
        return gbdt.leaf_counts(self.spark, self.gbdt_path)

    @cached_property
    def _trees(self) -> str:
        """Names the fitted trees, for what is made with them."""
        return _digest("boosted_trees", self.feature_names, self.settings.as_dict(), self.seed, self.partitions)

    @cached_property
    def hybrid_frame(self) -> DataFrame:
        """All rows with ``hybrid_features``: the features then one-hot leaves,
        saved and read back."""
        def build() -> DataFrame:
            encoder, cols = gbdt.leaf_encoder(self.spark, self.leaf_counts)
            leaves = gbdt.with_leaves(self.gbdt_model, self.frame)
            return gbdt.hybrid_features(leaves, "leaves", self.leaf_counts, encoder, cols).drop("leaves")
        return self._saved(f"hybrid_frame_{self._trees}", build)

    @cached_property
    def hybrid_train_rows(self) -> DataFrame:
        return self.folded(self.hybrid_frame.where(F.col("split") == "train"), f"hybrid_rows_{self._trees}")

    @cached_property
    def hybrid_scores(self) -> DataFrame:
        return self._cv_scores("gbdt_lr", lambda: self.hybrid_train_rows, "hybrid_features",
                               self.settings.as_dict(), self.seed)

    @cached_property
    def hybrid_c(self) -> float:
        return logistic.best_c(self.hybrid_scores)

    @cached_property
    def hybrid_model(self) -> LogisticRegressionModel:
        return self._load_or_fit(
            "gbdt_lr", LogisticRegressionModel,
            lambda: logistic.refit(self.hybrid_train_rows, self.hybrid_c, "hybrid_features"),
            self.settings.as_dict(), self.seed)[0]

    # scores ---------------------------------------------------------------
    def scores(self, model: str) -> DataFrame:
        """Key, label, split, ``p1`` and ``prediction`` of every row for ``model``."""
        if model == "gbdt":
            out = gbdt.score(self.gbdt_model, self.frame)
        elif model == "lr":
            out = logistic.score(self.lr_model, self.frame)
        elif model == "gbdt_lr":
            out = logistic.score(self.hybrid_model, self.hybrid_frame)
        else:
            raise ValueError(f"unknown model {model!r}")
        return out.select(*KEY, "label", "split", "p1", "prediction")

    def split_ne(self, model: str) -> DataFrame:
        ne = evaluation.normalized_entropy(self.scores(model), prob_col="p1", group_cols=["split"])
        return ne.select("split", "rows", "ne")

    def comparison(self) -> DataFrame:
        out = None
        for model in ("lr", "gbdt", "gbdt_lr"):
            part = self.split_ne(model).select(F.lit(model).alias("model"), "split", "rows", "ne")
            out = part if out is None else out.unionByName(part)
        return out

    def calibration(self) -> DataFrame:
        """The three models' test rows by tenths of their probability."""
        scored = None
        for model in ("lr", "gbdt", "gbdt_lr"):
            part = self.scores(model).where(F.col("split") == "test").select(
                F.lit(model).alias("model"), *KEY, "label", "p1")
            scored = part if scored is None else scored.unionByName(part)
        ordered = self.store.save(evaluation.ordered_for_ranks(scored, KEY), "ordered_test_scores")
        return evaluation.calibration(ordered, KEY)


# jobs ---------------------------------------------------------------------

def gbdt_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fit on model-training rows; NE per split.  The model is saved."""
    return ModelRun(spark, data_dir).split_ne("gbdt")


def gbdt_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test examples scored by the boosted trees."""
    scored = ModelRun(spark, data_dir).scores("gbdt").where(F.col("split") == "test")
    return scored.select(*KEY, "label", F.col("p1").alias("probability"), "prediction")


def gbdt_cv_curve_job(spark: SparkSession, data_dir: str,
                      settings: gbdt.GBTSettings = gbdt.GBTSettings()) -> DataFrame:
    """Five-fold mean held-out NE after each boosting round, over training rows."""
    run = ModelRun(spark, data_dir, settings)
    with held(run.folded(run.frame.where(F.col("training_label") == 1), "curve_rows")) as rows:
        curve, _ = gbdt.cv_curve(rows, run.settings)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(curve)], "round int, mean_ne double")


def gbdt_tune_job(spark: SparkSession, data_dir: str, n_random: int = 15, n_guided: int = 25,
                  seed: int = 0, root: str | None = None) -> DataFrame:
    """Settings search: random trials, then expected-improvement trials, each a
    five-fold cross-validation that stops early when it can't win.  The trials
    table is saved, and a search with the same ``root`` resumes from finished runs."""
    run = ModelRun(spark, data_dir, seed=seed, root=root)
    with held(run.folded(run.frame.where(F.col("training_label") == 1), "curve_rows")) as rows:
        trials = tuning.tune(rows, f"{run.root}/gbdt_trials-{seed}", n_random=n_random, n_guided=n_guided, seed=seed)
    return run.store.save(trials, "gbdt_trials")


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty features the trained trees split on most."""
    run = ModelRun(spark, data_dir)
    return gbdt.feature_importance(spark, run.gbdt_path, run.feature_names)


def leaf_indices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per example and tree, the leaf the example reaches."""
    run = ModelRun(spark, data_dir)
    leaves = gbdt.with_leaves(run.gbdt_model, run.frame)
    return leaves.select(*KEY, F.posexplode("leaves").alias("tree", "leaf"))


def leaf_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per example, the model features followed by one-hot tree leaves."""
    run = ModelRun(spark, data_dir)
    return run.hybrid_frame.select(*KEY, "label",
                                   vector_to_array("hybrid_features").alias("features"))


def lr_cv_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with its strength chosen by five-fold log loss; NE per split."""
    run = ModelRun(spark, data_dir)
    return run.split_ne("lr").withColumn("c", F.lit(run.lr_c))


def lr_cv_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out NE per fold and candidate strength, against the label entropy of
    all cross-validation rows."""
    run = ModelRun(spark, data_dir)
    p = run.train_rows.agg(F.avg(F.col("label").cast("double"))).first()[0]
    ent = gbdt._entropy(p)
    return run.lr_scores.select(
        F.col("fold").cast("int"), F.col("c").cast("double"),
        (F.col("log_loss") / F.lit(ent) if ent else F.lit(None).cast("double")).alias("ne"))


def hybrid_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on features plus one-hot tree leaves; NE per split."""
    return ModelRun(spark, data_dir).split_ne("gbdt_lr")


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NE of the three models on training, validation and test rows."""
    return ModelRun(spark, data_dir).comparison()


def calibration_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction against observed view rate on test rows, per model and probability decile."""
    return ModelRun(spark, data_dir).calibration()


def export_predictions(run: ModelRun, folder: str) -> DataFrame:
    """Write each model's test predictions as headed CSV under ``folder/<model>``."""
    from offerlens.sources.store import write_headed_csv
    out = None
    for model in ("lr", "gbdt", "gbdt_lr"):
        test = (run.scores(model).where(F.col("split") == "test")
                .select(F.lit(model).alias("model"), *KEY, F.col("p1").alias("probability"),
                        "prediction"))
        write_headed_csv(test, f"{folder}/{model}")
        part = read_predictions(run.spark, f"{folder}/{model}")
        out = part if out is None else out.unionByName(part)
    return out


PREDICTION_SCHEMA = ("model string, person string, offer_id string, received_time bigint, "
                     "probability double, prediction int")


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("header", True).schema(PREDICTION_SCHEMA).csv(folder)


def export_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the three models, one headed CSV folder per model."""
    run = ModelRun(spark, data_dir)
    return export_predictions(run, S.new_work_dir(spark, "predictions"))


def offer_view_run(spark: SparkSession, data_dir: str, root: str, strict: bool = False,
                   settings: gbdt.GBTSettings | None = None) -> DataFrame:
    """The whole pipeline into ``root``; rerunning with the same ``root`` resumes.

    Saves the clean tables, examples, cutoffs, training and test rows, the
    data-quality report, the offer, customer, combined and feature tables,
    the three models and their test predictions; returns the comparison.
    Finished stages are found by their saved tables and models and not redone.
    A ``root`` that was made of other source files is an error.
    """
    files, now = _Files(spark), file_state(spark, data_dir)
    if (files.read_text(f"{root}/source_files") or now) != now:
        raise ValueError(f"{root} was made of other source files; choose a new folder")
    files.write_text(f"{root}/source_files", now)
    run = ModelRun(spark, data_dir, settings=settings, root=root, resume=True)
    build = run.build
    build.strict = strict
    run.save_clean_tables()
    _ = (build.clean_offers, build.clean_customers, build.clean_events, build.examples)
    build.save_split_tables()
    if not run.store.exists("quality_report"):
        run.store.save(build.quality_report(), "quality_report")
    elif strict:
        from offerlens.operators import checks
        checks.enforce(run.store.load("quality_report"), True)
    _ = (build.offer_features, build.customer_features, build.combined, build.feature_table)
    _ = (run.gbdt_model, run.lr_model, run.hybrid_model)
    if not run.store.exists("model_comparison"):
        run.store.save(run.comparison(), "model_comparison")
    if not run.store.has_marker("predictions"):
        export_predictions(run, f"{root}/predictions")
        run.store.write_marker("predictions")
    return run.store.load("model_comparison")


def offer_view_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline from raw tables to the model comparison.

    A later call, also in another session, resumes for as long as the source files stay the same.
    """
    return offer_view_run(spark, data_dir, f"{S.shared_dir(spark)}/offerlens/offer_view_run-{file_state(spark, data_dir)}")

