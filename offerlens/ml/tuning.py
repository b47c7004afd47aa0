"""Boosted-tree settings search by normalized entropy.

``tune`` scores each trial by five-fold cross-validation (``gbdt.cv_curve``),
``race`` by one set of held rows.  The first trials of ``tune`` draw settings at
random, the rest maximise expected improvement under a Gaussian process.  A
trial starts with a short run and goes on only while it promises to win.  A run
that stops after r rounds is the whole truth about the same settings with r
rounds, and the later proposals learn from it as such.

Each finished run is written as its own small Parquet folder, so a search that
stops resumes from these.  Only the proposal of the next points, over at most a
few dozen finished runs, happens on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.ml import gbdt
from offerlens.sources.store import _Files

# Search ranges: (low, high, whole number?).
RANGES = {
    "rounds": (100, 300, True),
    "step": (0.01, 1.0, False),
    "feature_share": (0.1, 0.9, False),
    "depth": (5, 9, True),
    "min_split_gain": (0.001, 0.1, False),
    "min_leaf_rows": (5, 50, True),
}
TRIAL_SCHEMA = ("trial int, rounds int, step double, feature_share double, depth int, "
                "min_split_gain double, min_leaf_rows int, best_round int, cv_ne double")


@dataclass
class Trial:
    trial: int
    point: dict
    best_round: int
    cv_ne: float

    def row(self) -> tuple:
        p = self.point
        return (self.trial, int(p["rounds"]), float(p["step"]), float(p["feature_share"]),
                int(p["depth"]), float(p["min_split_gain"]), int(p["min_leaf_rows"]),
                int(self.best_round), float(self.cv_ne))


def from_unit(u: np.ndarray) -> dict:
    point = {}
    for x, (name, (lo, hi, whole)) in zip(u, RANGES.items()):
        v = lo + float(x) * (hi - lo)
        point[name] = int(round(v)) if whole else v
    return point


def to_unit(point: dict) -> np.ndarray:
    return np.array([(point[n] - lo) / (hi - lo) for n, (lo, hi, _) in RANGES.items()])


def random_points(n: int, seed: int, **least: float) -> list[dict]:
    """``n`` random points; ``least`` raises the values of a setting that lie below."""
    rng = np.random.default_rng(seed)
    points = [from_unit(rng.random(len(RANGES))) for _ in range(n)]
    return [p | {name: max(p[name], low) for name, low in least.items()} for p in points]


def _gp_posterior(x: np.ndarray, y: np.ndarray, cand: np.ndarray, length: float = 0.25,
                  noise: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    def kernel(a, b):
        d = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
        return np.exp(-0.5 * d / length ** 2)
    mu, sd = y.mean(), y.std() or 1.0
    z = (y - mu) / sd
    k = kernel(x, x) + noise * np.eye(len(x))
    ks = kernel(cand, x)
    chol = np.linalg.cholesky(k)
    alpha = np.linalg.solve(chol.T, np.linalg.solve(chol, z))
    mean = ks @ alpha
    v = np.linalg.solve(chol, ks.T)
    var = np.clip(1.0 - (v ** 2).sum(0), 1e-12, None)
    return mu + sd * mean, sd * np.sqrt(var)


def expected_improvement(x: np.ndarray, y: np.ndarray, cand: np.ndarray, xi: float = 0.01) -> np.ndarray:
    """Expected improvement below the best value (lower NE is better)."""
    mean, std = _gp_posterior(x, y, cand)
    gain = y.min() - mean - xi
    z = gain / std
    cdf = 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))
    pdf = np.exp(-0.5 * z ** 2) / math.sqrt(2.0 * math.pi)
    return gain * cdf + std * pdf


def observed(point: dict, rounds: int) -> np.ndarray:
    """Coordinates of a run of ``rounds`` rounds; rounds count by their logarithm, as early ones matter most."""
    return np.append(to_unit(point)[1:], math.log(rounds) / math.log(RANGES["rounds"][1]))


def propose(runs: list[tuple[dict, int, float]], n: int, seed: int, candidates: int = 4096) -> list[dict]:
    """``n`` points by expected improvement over finished runs (settings, rounds, NE).

    Within a batch each chosen point is assumed to score its predicted mean
    before the next is chosen.
    """
    rng = np.random.default_rng(seed)
    runs = [r for r in runs if math.isfinite(r[2])]
    x = np.array([observed(point, rounds) for point, rounds, _ in runs])
    y = np.array([ne for _, _, ne in runs])
    out = []
    for _ in range(n):
        points = [from_unit(u) for u in rng.random((candidates, len(RANGES)))]
        best = 0
        if len(y) > 1:
            places = np.array([observed(p, p["rounds"]) for p in points])
            best = int(np.argmax(expected_improvement(x, y, places)))
            mean, _ = _gp_posterior(x, y, places[best:best + 1])
            x, y = np.vstack([x, places[best]]), np.append(y, mean[0])
        out.append(points[best])
    return out


def settings_of(point: dict, seed: int, rounds: int | None = None) -> gbdt.GBTSettings:
    """Tree settings for a point of the search, or for its first ``rounds`` rounds."""
    return gbdt.GBTSettings(**{**point, "rounds": min(point["rounds"], rounds or point["rounds"])}, seed=seed)


def _best_round(trial: int, point: dict, curve: list[float]) -> Trial:
    finite = [(v, i) for i, v in enumerate(curve) if not math.isnan(v)]
    ne, idx = min(finite) if finite else (float("nan"), 0)
    return Trial(trial, point, idx + 1, ne)


def _order(t: Trial) -> tuple:
    return math.isnan(t.cv_ne), t.cv_ne, t.trial


def still_falling(t: Trial, rounds: int) -> bool:
    """Whether the best round so far lies in the second half of a run of ``rounds`` rounds."""
    return 2 * t.best_round > rounds


class TrialLog:
    """Finished trials under ``folder``, one Parquet folder per trial."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def done(self) -> list[Trial]:
        trials = [f"{self.folder}/{n}" for n in _Files(self.spark).list_names(self.folder) if n.startswith("trial=")]
        finished = [t for t in trials if _Files(self.spark).exists(f"{t}/_SUCCESS")]
        if not finished:
            return []
        rows = self.spark.read.schema(TRIAL_SCHEMA).parquet(*finished).collect()
        out = []
        for r in rows:
            point = {n: r[n] for n in RANGES}
            out.append(Trial(r["trial"], point, r["best_round"], r["cv_ne"]))
        return sorted(out, key=lambda t: t.trial)

    def add(self, trial: Trial) -> None:
        df = self.spark.createDataFrame([trial.row()], TRIAL_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/trial={trial.trial:04d}")


class _Fits(ExitStack):
    """Fits that go on from where they stopped, or start again if they aren't at hand, as after a stop of the search."""

    def __init__(self, start: Callable):
        super().__init__()
        self.start, self.running, self.fits = start, set(), None

    def of(self, trials: Iterable[int]) -> gbdt.SideBySide:
        if not self.running.issuperset(trials):
            self.close()
            self.fits = self.enter_context(self.start(trials))
        self.running = set(trials)
        return self.fits


def tune(frame: DataFrame, folder: str, n_random: int = 15, n_guided: int = 25, seed: int = 0,
         fold_col: str = "fold", k: int = 5, batch: int = 5, first_rounds: int = 5, keep: int = 4) -> DataFrame:
    """Run (or resume) the search and return the trials table with ``best``.

    ``batch`` guided trials run at a time, each first for ``first_rounds`` rounds.  A
    trial goes on for three times as many, and so on up to its own number,
    while its NE still falls and is in the best 1/``keep`` of all trials that
    ran as long.  Guided trials are chosen by all runs before their batch.
    Finished runs under ``folder`` are kept, and only missing ones run.
    """
    spark, folder = frame.sparkSession, folder.rstrip("/")
    runs: dict[int, dict[int, Trial]] = {}  # by rounds, then trial
    points: dict[int, dict] = {}

    def carry_out(new: dict[int, dict]) -> None:
        points.update(new)
        running, rounds = dict.fromkeys(new, first_rounds), first_rounds
        with _Fits(lambda some: gbdt.side_by_side(frame, gbdt.cv_fits({i: settings_of(points[i], seed) for i in some}, k),
                                                  fold_col)) as fits:
            while running:
                log = TrialLog(spark, f"{folder}/rounds={rounds}")
                done = {t.trial: t for t in log.done()}
                missing = {i: min(n, points[i]["rounds"]) for i, n in running.items() if i not in done}
                for i, curve in (gbdt.cv_curves(fits.of(missing), missing, k) if missing else {}).items():
                    done[i] = _best_round(i, points[i], curve)
                    log.add(done[i])
                as_long = runs.setdefault(rounds, {})
                as_long.update({i: done[i] for i in running})
                leading = {t.trial for t in sorted(as_long.values(), key=_order)[:max(1, len(as_long) // keep)]}
                rounds *= 3
                running = {i: min(rounds, points[i]["rounds"]) for i, ran in running.items()
                           if i in leading and ran < points[i]["rounds"] and still_falling(done[i], ran)}

    carry_out(dict(enumerate(random_points(n_random, seed), 1)))
    for at in range(n_random + 1, n_random + n_guided + 1, batch):
        known = [(t.point, min(rounds, t.point["rounds"]), t.cv_ne) for rounds in runs for t in runs[rounds].values()]
        some = propose(known, min(batch, n_random + n_guided + 1 - at), seed + at)
        carry_out(dict(enumerate(some, at)))
    best_runs = {i: min((r[i] for r in runs.values() if i in r), key=_order) for i in points}
    rows = [best_runs[i].row() for i in sorted(best_runs)]
    winner = min(best_runs.values(), key=_order, default=None)
    best = winner.trial if winner and math.isfinite(winner.cv_ne) else None
    return spark.createDataFrame(rows, TRIAL_SCHEMA).withColumn("best", F.col("trial").eqNullSafe(F.lit(best)))


def race(rows: DataFrame, held: DataFrame, folder: str, n: int = 40, seed: int = 0, first_rounds: int = 10,
         keep: int = 4, **least: float) -> list[Trial]:
    """Random candidates scored by their lowest NE on ``held`` after any round, best first.

    All run ``first_rounds`` rounds; the best one in ``keep`` go on for three
    times as many while their NE still falls, and so on, until a leader alone
    runs all its rounds.  A longer run goes on from the shorter one, so
    scores only get better.  ``least`` bounds settings from below.  Each finished
    run is saved under ``folder``, and a stopped race resumes from these.
    """
    points = dict(enumerate(random_points(n, seed, **least), 1))
    running, scores, rounds = list(points), {}, first_rounds
    both = [df.withColumn("held", F.lit(fold)) for fold, df in enumerate((rows, held))]
    with _Fits(lambda some: gbdt.side_by_side(both[0].unionAll(both[1]), {i: (settings_of(points[i], seed), 1) for i in some},
                                              "held")) as fits:
        while running:
            log = TrialLog(rows.sparkSession, f"{folder.rstrip('/')}/rounds={rounds}")
            done = {t.trial: t for t in log.done()}
            missing = {i: min(rounds, points[i]["rounds"]) for i in running if i not in done}
            for i, curve in (gbdt.held_out_curve(fits.of(missing), missing) if missing else {}).items():
                done[i] = _best_round(i, points[i], curve)
                log.add(done[i])
            scores.update({i: done[i] for i in running})
            ranked = sorted((scores[i] for i in running), key=_order)
            running = [t.trial for t in ranked[:max(1, len(ranked) // keep)]
                       if still_falling(t, rounds) and rounds < points[t.trial]["rounds"]]
            rounds = max(points[i]["rounds"] for i in running) if len(running) == 1 else rounds * 3
    return sorted(scores.values(), key=_order)
