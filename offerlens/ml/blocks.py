"""Rows as numpy blocks, for fits that go over them many times.

Fits that start from other points or leave out other rows can share a pass:
each task adds up what its blocks say about all of them, and only the sums
leave the executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Each column as an array; a column of equally long arrays as a matrix."""
    return [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) if pa.types.is_list(c.type)
            else c.to_numpy(zero_copy_only=False) for c in batch.columns]


@contextmanager
def held_blocks(df: DataFrame, made: Callable) -> Iterator[RDD]:
    """What ``made`` returns for the columns of each batch of ``df``, kept by the executors for as long as the block runs."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = pickle.dumps(made(*_columns(batch)), protocol=5)
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["block"])

    blocks = df.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row["block"]))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def total(blocks: RDD, part: Callable) -> np.ndarray:
    """The sum of the arrays that ``part`` returns for each block, of which there must be one."""
    def summed(some: Iterable) -> Iterator[np.ndarray]:
        parts = map(part, some)
        for first in parts:
            yield reduce(add, parts, first)
    return blocks.mapPartitions(summed).treeReduce(add)
