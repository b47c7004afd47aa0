"""Boosted trees for two classes, grown from histograms that Spark adds up.

Many fits share each pass over the rows: trees with other settings, or with
other rows held out, grow side by side.  Features are cut into ``BINS`` bins.
For each level of a tree, tasks count their rows and sum what is left to learn
by node and bin; the sums meet in a shuffle, and only the chosen splits reach
the driver.  Sums are of whole numbers, so their order can't change a tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.ml.blocks import held_blocks, total

if TYPE_CHECKING:
    from offerlens.ml.gbdt import GBTSettings

BINS = 32
#: Rows from which the borders of the bins are taken; all rows, if there are no more.
BORDER_ROWS = 20_000
ROWS_PER_BLOCK = 250_000
#: So many rows, counted once for each fit, outweigh a task of their own.
ROWS_PER_TASK = 1_000_000
#: Rounds after which every row's score is brought up to date.
ROUNDS_PER_UPDATE = 10
#: Updates that build on each other before one starts from the rows again.
UPDATES_IN_A_ROW = 10
#: What is left to learn is counted in units of 1 / UNIT.
UNIT = 2 ** 20
NO_CUT = BINS


class BoostedTrees(MLWritable, MLReadable):
    """Complete trees of equal depth; node i has the children 2i+1 and 2i+2.

    ``feature``, ``threshold`` and ``gain`` hold a row for each tree and a column
    for each inner node, ``value`` a column for each leaf.  A row goes right where
    its feature is above the threshold, which is infinite where a node isn't split.
    """

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, gain: np.ndarray, value: np.ndarray):
        self.feature, self.threshold, self.gain, self.value = feature, threshold, gain, value

    def places(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, where in its lowest level each row of ``x`` ends."""
        rows, depth = np.arange(len(x)), self.value.shape[1].bit_length() - 1
        for feature, threshold in zip(self.feature, self.threshold, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            yield node - len(feature)

    def leaf_numbers(self) -> np.ndarray:
        """For each tree and place in its lowest level, the number of the leaf there, from the left."""
        reached = np.ones((len(self.value), 1), bool)
        while reached.shape[1] < self.value.shape[1]:
            first = reached.shape[1] - 1
            split = np.isfinite(self.threshold[:, first:2 * first + 1])
            reached = np.stack([reached, reached & split], axis=2).reshape(len(reached), -1)
        return np.cumsum(reached, axis=1) - 1

    def probability(self, features: Column) -> Column:
        """The probability of label 1 for a vector column."""
        @F.arrow_udf("double")
        def scored(x: pa.Array) -> pa.Array:
            return self._scored(x)
        return scored(vector_to_array(features))

    def probabilities(self, features: Column) -> Column:
        """The probability of label 1 for each member of a column of arrays of feature arrays."""
        @F.arrow_udf("array<double>")
        def scored(x: pa.Array) -> pa.Array:
            offsets = np.concatenate([[0], np.cumsum(x.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), self._scored(x.flatten()))
        return scored(features)

    def _scored(self, x: pa.Array) -> pa.Array:
        rows = _matrix(x)
        margin = np.zeros(len(rows))
        for value, place in zip(self.value, self.places(rows), strict=True):
            margin += value[place]
        return pa.array(_probability(margin))

    def leaves(self, features: Column) -> Column:
        """The leaf that a vector column reaches in each tree."""
        @F.arrow_udf("array<int>")
        def reached(x: pa.Array) -> pa.Array:
            rows, numbers = _matrix(x), self.leaf_numbers()
            found = np.array([number[place] for number, place in zip(numbers, self.places(rows), strict=True)], np.int32)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(numbers)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.T.ravel()))
        return reached(vector_to_array(features))

    def evaluateEachIteration(self, rows: DataFrame) -> list[float]:
        """Twice the mean log loss on ``rows`` after each round, as MLlib's boosted trees report it."""
        def losses(block: tuple) -> np.ndarray:
            label, x = block
            margin, out = np.zeros(len(x)), [float(len(x))]
            for value, place in zip(self.value, self.places(x), strict=True):
                margin += value[place]
                out.append(2 * _log_loss(label, margin).sum())
            return np.array(out)
        with held_blocks(rows.select(_sign(), vector_to_array("features")), lambda *columns: columns) as blocks:
            sums = total(blocks, losses)
        return list(sums[1:] / sums[0])

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, trees: BoostedTrees):
        super().__init__()
        self.trees = trees

    def saveImpl(self, path: str) -> None:
        t = self.trees
        rows = [(i, *(a[i].tolist() for a in (t.feature, t.threshold, t.gain, t.value))) for i in range(len(t.value))]
        schema = "tree int, feature array<int>, threshold array<double>, gain array<double>, value array<double>"
        SparkSession.active().createDataFrame(rows, schema).coalesce(1).write.parquet(path)


class _Reader(MLReader):
    def load(self, path: str) -> BoostedTrees:
        rows = SparkSession.active().read.parquet(path).orderBy("tree").collect()
        return BoostedTrees(*(np.array([r[c] for r in rows]) for c in ("feature", "threshold", "gain", "value")))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) if len(x) else np.zeros((0, 1))


def _sign() -> Column:
    return (2 * F.col("label").cast("double") - 1).alias("sign")


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * np.clip(margin, -300, 300)))


def _log_loss(sign: np.ndarray, margin: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -2 * sign * margin)


@dataclass
class _Growing:
    """A fit on its way: its settings, the fold it leaves out, and its trees by bins."""

    settings: GBTSettings
    left_out: int
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def start(cls, settings: GBTSettings, left_out: int) -> _Growing:
        inner = 2 ** settings.depth - 1
        shape = (settings.rounds, inner)
        return cls(settings, left_out, np.zeros(shape, np.int16), np.full(shape, NO_CUT, np.uint8), np.zeros(shape),
                   np.zeros((settings.rounds, inner + 1), np.float32))

    def part(self, first: int, last: int) -> list[tuple]:
        """What rows need to go through the trees from ``first`` to before ``last``."""
        return list(zip(self.feature[first:last], self.cut[first:last], self.value[first:last], strict=True))

    def grown(self, borders: list[np.ndarray]) -> BoostedTrees:
        table = np.full((len(borders), BINS + 1), np.inf)
        for row, border in zip(table, borders, strict=True):
            row[:len(border)] = border
        return BoostedTrees(self.feature.astype(int), table[self.feature, self.cut], self.gain, self.value.astype(float))


def _node(codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Where in level ``levels`` of a tree each column of ``codes`` stands."""
    node, rows, flat = np.zeros(codes.shape[1], np.int32), np.arange(codes.shape[1]), codes.ravel()
    for level in range(levels):
        at = node + (2 ** level - 1)
        node = 2 * node + (flat[feature[at].astype(np.int64) * len(rows) + rows] > cut[at])
    return node


def _borders(blocks: RDD, rows: int) -> list[np.ndarray]:
    """Where each feature's bins end: between its values, or at even shares of the rows if there are many."""
    every = -(-rows // BORDER_ROWS) or 1
    some = np.concatenate([np.zeros((0, 1))] if not rows else blocks.map(lambda b: b[2][::every]).collect())
    out = []
    for column in some.T:
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
            out.append(values)
        else:
            out.append((values[1:] + values[:-1]) / 2)
    return out


def _coded(borders: list[np.ndarray]):
    """Joins small blocks and replaces features by their bins.  A block has a name, by which its rows are sampled."""
    def joined(part: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
        def block(some: list[tuple], number: int) -> tuple:
            fold, sign, x = (np.concatenate(c) for c in zip(*some, strict=True))
            codes = np.array([np.searchsorted(b, column) for b, column in zip(borders, x.T, strict=True)], np.uint8)
            return (part, number), fold.astype(np.int8), sign.astype(np.int8), codes, {}, None
        some, rows, number = [], 0, 0
        for small in blocks:
            some.append(small)
            rows += len(small[0])
            if rows >= ROWS_PER_BLOCK:
                yield block(some, number)
                some, rows, number = [], 0, number + 1
        if some:
            yield block(some, number)
    return joined


def _scores(known: np.ndarray | None, codes: np.ndarray, trees: list[tuple]) -> Iterator[np.ndarray]:
    """The score of each row before and after each of ``trees``."""
    score = np.zeros(codes.shape[1], np.float32) if known is None else known
    yield score
    for feature, cut, value in trees:
        score = score + value[_node(codes, feature, cut, len(value).bit_length() - 1)]
        yield score


def _updated(trees: dict, left_out: dict, known: int):
    """Adds ``trees`` to the scores; after the first ``known`` of them, sums the log loss on held-out rows after each."""
    def update(block: tuple) -> tuple:
        name, fold, sign, codes, before, _ = block
        scores, losses = {}, {}
        for key, own in trees.items():
            held = np.flatnonzero(fold == left_out[key])
            losses[key] = np.zeros(len(own) - known)
            for r, score in enumerate(_scores(before.get(key), codes, own)):
                if r > known and len(held):
                    losses[key][r - known - 1] = _log_loss(sign[held], score[held].astype(float)).sum()
            scores[key] = score
        return name, fold, sign, codes, scores, losses
    return update


def _sampled(trees: dict, left_out: set[int], share: float, seed: int, number: int):
    """This round's rows, and for each fit what is left to learn about them."""
    def sample(block: tuple) -> tuple:
        name, fold, sign, codes, scores, _ = block
        rng = np.random.default_rng((seed, number, *name))
        rows = np.flatnonzero(rng.random(len(fold), np.float32) < share) if share < 1 else np.arange(len(fold))
        if len(left_out) == 1:  # no fit learns from these
            rows = rows[~np.isin(fold[rows], list(left_out))]
        sign, codes = sign[rows].astype(float), np.ascontiguousarray(codes[:, rows])
        left = {}
        for key, own in trees.items():
            *_, score = _scores(scores[key][rows] if key in scores else None, codes, own)
            slope = 4 * sign * _probability(-sign * score) if number else sign
            left[key] = np.rint(slope * UNIT).astype(np.int32)
        return fold[rows], codes, left
    return sample


def _histograms(growing: dict[int, tuple], level: int):
    """Rows and what is left to learn by node, feature and bin, for each fit; only nodes that can still be split count."""
    def summed(blocks: Iterable[tuple]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        for fold, codes, left in blocks:
            for i, (feature, cut, out, is_open) in growing.items():
                cells = np.count_nonzero(is_open) * BINS
                node = _node(codes, feature, cut, level)
                base = (np.cumsum(is_open) - 1)[node] * BINS
                rest = left[i].astype(float)
                taken = np.flatnonzero((fold != out) & is_open[node])
                whole = len(taken) == len(fold)
                if not whole:
                    base, rest = base[taken], rest[taken]
                found = np.empty((2, len(codes), cells))
                for f, column in enumerate(codes):
                    cell = base + (column if whole else column[taken])
                    found[0, f] = np.bincount(cell, minlength=cells)
                    found[1, f] = np.bincount(cell, rest, cells)
                sums[i] = sums[i] + found if i in sums else found
        yield from sums.items()
    return summed


def _best_splits(growing: dict[int, tuple[GBTSettings, np.ndarray]], number: int, level: int):
    """Each open node's best split: feature, bin, gain, and the mean left to learn in the node and on both sides."""
    def best(item: tuple) -> tuple:
        i, sums = item
        own, is_open = growing[i]
        nodes = np.count_nonzero(is_open)
        sums = sums.reshape(2, -1, nodes, BINS).transpose(0, 2, 1, 3)
        left = np.cumsum(sums, axis=3)
        whole = left[..., -1:]
        right = whole - left
        width = sums.shape[2]
        few = np.ones((nodes, width), bool)
        if own.feature_share < 1:
            order = np.random.default_rng((own.seed, number, level)).random((len(is_open), width)).argsort(axis=1)
            few = order[is_open] < max(1, int(np.ceil(own.feature_share * width)))

        def mean(s: np.ndarray) -> np.ndarray:
            return s[1] / UNIT / np.maximum(s[0], 1)

        gain = (left[0] * mean(left) ** 2 + right[0] * mean(right) ** 2 - whole[0] * mean(whole) ** 2) / np.maximum(whole[0], 1)
        allowed = (np.minimum(left[0], right[0]) >= max(1, own.min_leaf_rows)) & few[..., None]
        gain = np.where(allowed & (gain > 1e-12) & (gain >= own.min_split_gain), gain, 0).reshape(nodes, -1)
        at = gain.argmax(axis=1)
        rows, feature, cut = np.arange(nodes), at // BINS, at % BINS
        return i, feature, cut, gain[rows, at], mean(whole)[:, 0, 0], mean(left)[rows, feature, cut], mean(right)[rows, feature, cut]
    return best


def _spread(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at the true ``places``, zeros elsewhere."""
    out = np.zeros(len(places), values.dtype)
    out[places] = values
    return out


def _grow(blocks: RDD, fits: dict[int, _Growing], number: int) -> None:
    """Adds tree ``number`` to each of ``fits``, from this round's rows."""
    means = {i: np.zeros(1) for i in fits}
    is_open = {i: np.ones(1, bool) for i in fits}
    for level in range(max(f.settings.depth for f in fits.values())):
        deep = {i: f for i, f in fits.items() if f.settings.depth > level and is_open[i].any()}
        if not deep:
            break
        sums = blocks.mapPartitions(_histograms(
            {i: (f.feature[number], f.cut[number], f.left_out, is_open[i]) for i, f in deep.items()}, level))
        if (parts := blocks.getNumPartitions()) > 1:
            sums = sums.reduceByKey(np.add, min(parts, len(deep)))
        chosen = sums.map(_best_splits({i: (f.settings, is_open[i]) for i, f in deep.items()}, number, level)).collect()
        for i, *found in chosen:
            feature, cut, gain, mean, left, right = (_spread(values, is_open[i]) for values in found)
            fit, nodes = fits[i], slice(2 ** level - 1, 2 ** (level + 1) - 1)
            split = is_open[i] & (gain > 0)
            fit.feature[number, nodes] = np.where(split, feature, 0)
            fit.cut[number, nodes] = np.where(split, cut, NO_CUT)
            fit.gain[number, nodes] = np.where(split, gain, 0)
            before = mean if level == 0 else means[i]
            means[i] = np.column_stack([np.where(split, left, before), np.where(split, right, before)]).ravel()
            is_open[i] = np.repeat(split, 2)
    for i, fit in fits.items():
        leaves = fit.value.shape[1]
        fit.value[number] = np.repeat(means[i], leaves // len(means[i])) * (fit.settings.step if number else 1)


class SideBySide:
    """Fits that share their passes over the rows; see ``side_by_side``."""

    def __init__(self, coded: RDD, borders: list[np.ndarray], fits: dict, folds: dict[int, tuple[int, int]]):
        self.coded, self.borders, self.folds = coded, borders, folds
        self.fits = {key: _Growing.start(*fit) for key, fit in fits.items()}
        self.losses: dict = {key: [] for key in fits}
        self.scored, self.known, self.rounds, self.updates = coded, 0, 0, 0

    def run(self, rounds: dict) -> None:
        """Goes on with the fits that are keys of ``rounds`` until they have so many trees; others can't go on later."""
        last = max(rounds.values())
        for number in range(self.rounds, last):
            active = {key: self.fits[key] for key, n in rounds.items() if n > number}
            settings, left_out = next(iter(active.values())).settings, {f.left_out for f in active.values()}
            recent = {key: f.part(self.known, number) for key, f in active.items()}
            sample = self.scored.map(_sampled(recent, left_out, settings.subsample, settings.seed, number))
            sample.persist(StorageLevel.MEMORY_AND_DISK)
            _grow(sample, active, number)
            sample.unpersist()
            self.rounds = number + 1
            if self.rounds == last or self.rounds - self.known == ROUNDS_PER_UPDATE:
                self._update({key: min(n, self.rounds) for key, n in rounds.items() if n > self.known})

    def _update(self, rounds: dict) -> None:
        self.updates += 1
        anew = self.updates % UPDATES_IN_A_ROW == 0
        start = 0 if anew else self.known
        trees = {key: self.fits[key].part(start, n) for key, n in rounds.items()}
        update = _updated(trees, {key: self.fits[key].left_out for key in rounds}, self.known - start)
        newer = (self.coded if anew else self.scored).map(update).persist(StorageLevel.MEMORY_AND_DISK)
        sums = newer.map(lambda block: block[-1]).fold({}, lambda a, b: {key: a.get(key, 0) + b.get(key, 0) for key in a | b})
        for key, n in rounds.items():
            self.losses[key] += list(sums.get(key, np.zeros(n - self.known)))
        self.close()
        self.scored, self.known = newer, self.rounds

    def close(self) -> None:
        if self.scored is not self.coded:
            self.scored.unpersist()

    def curve(self, key) -> list[float]:
        """Normalized entropy on the rows that a fit leaves out after each round so far; NaN if they have one label or none."""
        rows, positive = self.folds.get(self.fits[key].left_out, (0, 0))
        if not 0 < positive < rows:
            return [float("nan")] * len(self.losses[key])
        p = positive / rows
        entropy = -(p * np.log(p) + (1 - p) * np.log(1 - p))
        return [float(loss / rows / entropy) for loss in self.losses[key]]

    def model(self, key) -> BoostedTrees:
        return self.fits[key].grown(self.borders)


@contextmanager
def side_by_side(rows: DataFrame, fits: dict, fold_col: str | None = None, features_col: str = "features") -> Iterator[SideBySide]:
    """Fits by their key, ready to run for as long as the block lasts.

    A fit is its settings and the fold that it leaves out.  All fits see the same
    sample of rows in a round, so they must agree in ``seed`` and ``subsample``.
    Rows are sampled by their place, so ``rows`` should be laid out by a key.
    """
    if len({(s.seed, s.subsample) for s, _ in fits.values()}) > 1:
        raise ValueError("fits that share their passes need the same seed and subsample")
    fold = F.col(fold_col).cast("int") if fold_col else F.lit(0)
    columns = rows.select(fold.alias("fold"), _sign(), vector_to_array(features_col))
    counted = columns.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("sign") > 0).alias("positive"))
    folds = {r.fold: (r.rows, r.positive) for r in counted.collect()}
    size = sum(n for n, _ in folds.values())
    with held_blocks(columns, lambda *block: block) as blocks:
        borders = _borders(blocks, size)
        # Neither samples nor sums depend on which blocks share a task.
        tasks = -(-size * len(fits) // ROWS_PER_TASK) or 1
        coded = blocks.mapPartitionsWithIndex(_coded(borders)).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        coded.count()
    together = SideBySide(coded, borders, fits, folds)
    try:
        yield together
    finally:
        together.close()
        coded.unpersist()
