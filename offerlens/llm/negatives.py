"""Hard negatives for contrastive training: rows of another class that score almost as high as a positive.

Each anchor's scored rows arrive sorted by falling score (a secondary sort in
the shuffle), and one pass over them opens a window at each positive and gives
out the negatives that fall into it.  No anchor is ever held in memory.

Anchors meet the other rows in bounded groups: a group is broadcast, the rows
are read where they lie, and a task sends only what may still count.  So the
best positives come first, and then the negatives their windows can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.scores import matrix, met, partial_scores

MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def usable(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of the rows that can take part.

    Components are multiplied by ``scale`` and rounded down.  Rows without an
    id or a label are left out, and so are vectors that are null or hold a null or
    non-finite component.  Of rows with one id the smallest counts.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite) \
        .select("vec_id", F.struct("label", F.transform(x, lambda c: F.floor(c * scale)).alias("vector")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def windows(sorted_pairs: Iterator[tuple], low: int, high: int, k: int) -> Iterator[tuple]:
    """Negatives for each positive, from (anchor, falling score, kind, id) rows in that order.

    A window opens at a positive (kind 0) and takes the next ``k`` negatives
    (kind 1) whose score is ``low`` to ``high`` percent of the positive's.
    """
    current, opened = None, []
    for anchor, minus, kind, vec_id in sorted_pairs:
        score = -minus
        if anchor != current:
            current, opened = anchor, []
        if kind == 0:
            opened.append([vec_id, score, 0])
            continue
        # Scores only fall from here on, so a window that is full or too high above stays shut.
        opened = [w for w in opened if w[2] < k and 100 * score >= low * w[1]]
        for window in opened:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], vec_id, window[1], score


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, group: int = 16384) -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``rows`` and ``anchors`` hold ``vec_id``, ``label`` and ``vector``, without
    nulls and with one row for each id.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products.  Each
    takes the first ``negatives`` rows of other labels that score from ``low``
    to ``high`` (at most 100) percent of it.  Ties go to the smaller id.
    Anchors without positives, and positives without negatives, have no rows.
    A broadcast holds up to about ``group`` anchors.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("a window lies between 0 and 100 percent of the positive's score")
    order = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")

    def scored(some: pa.Table, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """All scores, and which pairs have one label."""
        return (partial_scores(matrix(some["vector"]), matrix(block["vector"]))[0],
                some["label"].to_numpy()[:, None] == block["label"].to_numpy())

    def alike(some: pa.Table, block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scores, same = scored(some, block)
        yield same & (some["vec_id"].to_numpy()[:, None] != block["vec_id"].to_numpy()), scores

    liked = met(rows, anchors, alike, positives, group).withColumnRenamed("asked_id", "anchor_id") \
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives).drop("nth")
    tops = liked.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("tops"))
    asked = anchors.join(tops, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")

    def inside(some: pa.Table, block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scores, same = scored(some, block)
        tops = some["tops"].to_pylist()
        for nth in range(positives):
            top = np.array([t[nth] if nth < len(t) else -1 for t in tops])[:, None]  # below 0 no window takes anything
            yield ~same & (100 * scores <= high * top) & (100 * scores >= low * top), scores

    near = met(rows, asked, inside, negatives, group).distinct().withColumnRenamed("asked_id", "anchor_id")
    keyed = liked.withColumn("kind", F.lit(0)).union(near.withColumn("kind", F.lit(1))).select(
        "anchor_id", (-F.col("score")).alias("minus"), "kind", "vec_id")

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = windows((row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True)),
                        low, high, negatives)
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        while some := list(islice(found, 10000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types, strict=True)], names=names)

    # Rows go to their anchor's partition and are sorted there by the whole key.
    return keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", "minus", "kind", "vec_id").mapInArrow(mine, MINED)
