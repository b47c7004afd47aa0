"""Row layout for iterative algorithms.

MLlib samples rows by partition, so a model depends on how its rows are laid
out.  A layout by key makes it depend on the rows and the number of parts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

#: MLlib runs a job for each tree level or solver step, so a part must hold enough rows to outweigh its task.
ROWS_PER_PART = 50_000
#: Every task of every step reports to the driver, so long tables have longer parts before they have more.
PARTS = 24
MOST_ROWS_PER_PART = 2_000_000
#: Each fit keeps its own copy of its rows in memory; so many rows fit in beside each other.
ROWS_AT_ONCE = 20_000_000


def parts_for(rows: int, rows_per_part: int = ROWS_PER_PART) -> int:
    """How many parts ``rows`` rows are fit in."""
    return max(1, min(-(-rows // rows_per_part), PARTS), -(-rows // MOST_ROWS_PER_PART))


def fits_at_once(rows: int, most: int) -> int:
    """How many fits on ``rows`` rows each run beside each other, ``most`` or fewer."""
    return max(1, min(most, ROWS_AT_ONCE // max(1, rows)))


def by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` in ``partitions`` parts by a hash of ``keys``, each in the order of the keys.

    Without a number ``parts_for`` the counted rows is taken, so ``df`` should be read from files.
    """
    return df.repartition(partitions or parts_for(df.count()), *keys).sortWithinPartitions(*keys)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` in memory for as long as the block runs."""
    df = df.cache()
    try:
        yield df
    finally:
        df.unpersist()
