"""Boosted trees: training, scoring, leaves, importance and CV curves."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.ml import evaluation
from offerlens.ml.boosting import BoostedTrees, SideBySide, side_by_side


@dataclass(frozen=True)
class GBTSettings:
    """Boosted-tree settings; rows per leaf and the per-round row sample
    follow the original analysis (20 rows, 20% of rows per boosting iteration)."""

    rounds: int = 100
    step: float = 0.1
    depth: int = 5
    feature_share: float = 1.0
    min_split_gain: float = 0.0
    min_leaf_rows: int = 20
    subsample: float = 0.2
    seed: int = 0

    def as_dict(self) -> dict:
        return asdict(self)


def train(frame: DataFrame, settings: GBTSettings, features_col: str = "features") -> BoostedTrees:
    with side_by_side(frame, {0: (settings, -1)}, features_col=features_col) as fits:
        fits.run({0: settings.rounds})
        return fits.model(0)


def score(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """Adds ``p1`` (probability of label 1) and ``prediction`` (0/1, strictly above 0.5)."""
    return (df.drop("prediction").withColumn("p1", model.probability(F.col("features")))
            .withColumn("prediction", evaluation.predict(F.col("p1"))))


def tree_splits(spark: SparkSession, model_path: str) -> DataFrame:
    """Split nodes of a saved model: tree, feature_index and gain."""
    nodes = F.arrays_zip(F.col("feature").alias("feature_index"), "threshold", "gain")
    return (spark.read.parquet(model_path).select("tree", F.inline(nodes).alias("feature_index", "threshold", "gain"))
            .where(F.col("threshold") < float("inf")).drop("threshold"))


def leaf_counts(spark: SparkSession, model_path: str) -> list[int]:
    """Leaves per tree in boosting order (one small row per tree)."""
    splits = F.size(F.filter("threshold", lambda t: t < float("inf")))
    return [r.n for r in spark.read.parquet(model_path).select("tree", (splits + 1).alias("n")).orderBy("tree").collect()]


def feature_importance(spark: SparkSession, model_path: str, feature_names, top: int = 20) -> DataFrame:
    """Split counts and gain shares per feature; the ``top`` most used, ties by name."""
    names = spark.createDataFrame(list(enumerate(feature_names)), "feature_index int, feature string")
    splits = (tree_splits(spark, model_path).groupBy("feature_index")
              .agg(F.count(F.lit(1)).alias("splits"), F.sum("gain").alias("_gain")))
    # One row per used feature: the ranking runs on a table no longer than
    # the feature list.
    total = F.sum("_gain").over(Window.partitionBy())
    by_splits = Window.partitionBy().orderBy(F.col("splits").desc(), F.col("feature"))
    ranked = (splits.join(names, "feature_index")
              .withColumn("gain", F.try_divide(F.col("_gain"), total))
              .withColumn("rank", F.row_number().over(by_splits)))
    return ranked.where(F.col("rank") <= top).select("feature", "splits", "gain", "rank")


def with_leaves(model: BoostedTrees, df: DataFrame, out: str = "leaves") -> DataFrame:
    """Adds an array of the leaf index (0-based, left to right) reached in each tree."""
    return df.withColumn(out, model.leaves(F.col("features")))


def leaf_encoder(spark: SparkSession, counts: list[int]):
    """A fitted one-hot encoder with exactly ``counts[i]`` slots for tree ``i``.

    Sizes come from the model, not from the data, so a leaf no row reaches
    still has its slot and every row has the same length.
    """
    cols = [f"_leaf_{i}" for i in range(len(counts))]
    sizes = spark.createDataFrame([tuple(float(n - 1) for n in counts)], [c for c in cols])
    encoder = OneHotEncoder(inputCols=cols, outputCols=[f"{c}_ohe" for c in cols], dropLast=False,
                            handleInvalid="error")
    return encoder.fit(sizes), cols


def hybrid_features(df: DataFrame, leaves_col: str, counts: list[int], encoder_model, leaf_cols,
                    base_col: str = "features", out: str = "hybrid_features") -> DataFrame:
    """The base feature vector followed by one 0/1 slot per leaf of each tree (sparse)."""
    spread = df.select("*", *[F.col(leaves_col)[i].cast("double").alias(c)
                              for i, c in enumerate(leaf_cols)])
    encoded = encoder_model.transform(spread)
    assembler = VectorAssembler(inputCols=[base_col] + [f"{c}_ohe" for c in leaf_cols], outputCol=out)
    return assembler.transform(encoded).drop(*leaf_cols, *[f"{c}_ohe" for c in leaf_cols])


def held_out_curve(fits: SideBySide, rounds: dict[int, int]) -> dict[int, list[float]]:
    """Goes on with fits up to their number of ``rounds``: NE on held rows after each round, from the first."""
    fits.run(rounds)
    return {key: fits.curve(key) for key in rounds}


def cv_fits(settings: dict[int, GBTSettings], k: int = 5) -> dict[tuple[int, int], tuple[GBTSettings, int]]:
    """Fits of cross-validations by trial and fold."""
    return {(trial, fold): (s, fold) for trial, s in settings.items() for fold in range(k)}


def cv_curves(fits: SideBySide, rounds: dict[int, int], k: int = 5) -> dict[int, list[float]]:
    """Goes on with trials up to their number of ``rounds``: mean held-out NE over ``k`` folds after each, from the first."""
    found = held_out_curve(fits, {(trial, fold): n for trial, n in rounds.items() for fold in range(k)})
    return {trial: [sum(at) / k for at in zip(*(found[trial, fold] for fold in range(k)), strict=True)] for trial in rounds}


def cv_curve(frame: DataFrame, settings: GBTSettings, fold_col: str = "fold", k: int = 5,
             features_col: str = "features") -> tuple[list[float], list[BoostedTrees]]:
    """Mean held-out NE after each round over ``k`` folds, and the fold models."""
    with side_by_side(frame, cv_fits({0: settings}, k), fold_col, features_col) as fits:
        curve = cv_curves(fits, {0: settings.rounds}, k)[0]
        return curve, [fits.model((0, fold)) for fold in range(k)]


def _entropy(p: float | None) -> float | None:
    import math
    if p is None or p <= 0 or p >= 1:
        return None
    return -(p * math.log(p) + (1 - p) * math.log(1 - p))
