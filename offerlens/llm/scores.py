"""Inner products of a set of asked vectors with all vectors of a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import new_work_dir

SCORED = "asked_id bigint, vec_id bigint, score bigint"
#: Asked vectors and rows whose scores a task holds at once.
SIDE = 1024
#: Scores that a task works out, where a table has too few files for that.
PER_TASK = 1 << 28


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    sizes = np.asarray(flat.value_lengths(), np.int64)
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def partial_scores(asked: np.ndarray, vectors: np.ndarray, lists: int = 1) -> list[np.ndarray]:
    """For each list of dimensions the score of every asked vector (row) with every vector."""
    width = min(asked.shape[1], vectors.shape[1])
    bound = float(np.abs(asked).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, width)
    exact = np.float64 if bound < 2 ** 53 else np.int64  # doubles hold whole numbers up to there
    a, v = asked.astype(exact), vectors.astype(exact)
    edges = np.linspace(0, width, lists + 1).astype(int)
    return [(a[:, i:j] @ v[:, i:j].T).astype(np.int64) for i, j in zip(edges[:-1], edges[1:], strict=True)]


def firsts(asked: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each asked vector's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, asked))
    asked = asked[order]
    return order[np.arange(len(order)) - np.searchsorted(asked, asked) < k]


def met(rows: DataFrame, asked: DataFrame, choose: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]],
        k: int, group: int) -> DataFrame:
    """Scored pairs (``asked_id``, ``vec_id``, ``score``) that ``choose`` picks.

    ``choose`` gets some asked vectors and a block of rows, and yields masks of
    pairs with all scores.  Of each mask a task sends the ``k`` highest scores
    of each asked vector.  Asked vectors are broadcast in groups of about
    ``group``; for each the rows are read where they lie, and the pairs saved.
    ``rows`` should be read from files.
    """
    spark, n_asked = rows.sparkSession, asked.count()
    groups = math.ceil(n_asked / group)
    folder = new_work_dir(spark, "scored-pairs")
    tasks = math.ceil(rows.count() * min(n_asked, group) / PER_TASK)
    if tasks > len(rows.inputFiles()):
        rows = rows.repartition(tasks, "vec_id")
    for part in range(groups):
        known = spark.sparkContext.broadcast(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == part).toArrow())

        def score(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            best: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
            for batch in batches:
                for at in range(0, len(batch), SIDE):
                    block = pa.Table.from_batches([batch.slice(at, SIDE)])
                    ids = block["vec_id"].to_numpy()
                    for start in range(0, len(known.value), SIDE):
                        some = known.value.slice(start, SIDE)
                        own = some["vec_id"].to_numpy()
                        for pick, (mask, scores) in enumerate(choose(some, block)):
                            a, b = np.nonzero(mask)
                            found = own[a], ids[b], scores[a, b]
                            if (start, pick) in best:
                                found = tuple(np.concatenate(x) for x in zip(best[start, pick], found, strict=True))
                            kept = firsts(*found, k)
                            best[start, pick] = tuple(x[kept] for x in found)
            for found in best.values():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["asked_id", "vec_id", "score"])

        rows.mapInArrow(score, SCORED).write.parquet(f"{folder}/group={part}")
        known.unpersist()
    if not groups:
        return spark.createDataFrame([], SCORED)
    return spark.read.schema(SCORED).parquet(*[f"{folder}/group={part}" for part in range(groups)])
