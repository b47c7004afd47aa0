"""A keyed table that streams upsert into, one folder per micro-batch.

Each micro-batch writes its new and changed rows to ``root/batch=<id>``,
replacing that folder, so a batch that is replayed after a restart writes
the same rows again instead of adding copies.  The current table has one row
for each key: that of the latest batch, or the one that is lowest in a column.

Every ``snapshot_every`` batches the current table is also written as a
snapshot (``root/_snapshot_<id>``, marked complete by a ``_DONE`` file).
Readers take the latest complete snapshot and only the batches after it;
``batch`` is a partition column, so the older folders are pruned from the
scan and a read costs the snapshot plus the recent changes, not the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.sources.store import _Files

SNAPSHOT_PREFIX = "_snapshot_"
BATCH_PREFIX = "batch="


class ChangelogTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str,
                 snapshot_every: int = 50, lowest: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.lowest = lowest
        self._files = _Files(spark)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotent write of one micro-batch's rows; snapshots every few batches."""
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:012d}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(batch_id)

    def _latest_snapshot(self) -> int | None:
        ids = []
        for name in self._files.list_names(self.root):
            if name.startswith(SNAPSHOT_PREFIX) and self._files.exists(f"{self.root}/{name}/_DONE"):
                ids.append(int(name[len(SNAPSHOT_PREFIX):]))
        return max(ids) if ids else None

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).withColumn("batch", F.lit(None).cast("bigint"))

    def changes(self, after: int | None = None) -> DataFrame:
        """Batch rows (with ``batch``), only those after batch ``after`` when given.

        A batch that a stop left half written is no part of the table until it is
        replayed.  Only a table without batches is empty; a failed read is an error.
        """
        folders = [f"{self.root}/{name}" for name in sorted(self._files.list_names(self.root))
                   if name.startswith(BATCH_PREFIX) and (after is None or int(name[len(BATCH_PREFIX):]) > after)
                   and self._files.exists(f"{self.root}/{name}/_SUCCESS")]
        if not folders:
            return self._empty()
        return self.spark.read.option("basePath", self.root).parquet(*folders)

    def current(self) -> DataFrame:
        """The row that stands for each key."""
        return self._merge(self._latest_snapshot())

    def snapshot(self, batch_id: int) -> None:
        """Write the current table as of ``batch_id`` as a snapshot."""
        folder = f"{self.root}/{SNAPSHOT_PREFIX}{batch_id:012d}"
        if self._files.exists(f"{folder}/_DONE"):
            return
        self._merge(self._latest_snapshot(), upto=batch_id).write.mode("overwrite").parquet(folder)
        self._files.write_text(f"{folder}/_DONE", "done")

    def _merge(self, base: int | None, upto: int | None = None) -> DataFrame:
        """The row that stands for each key, from snapshot ``base`` and the batches after it
        (up to ``upto`` when given)."""
        changes = self.changes(base)
        if upto is not None:
            changes = changes.where(F.col("batch") <= upto)
        if base is not None:
            snap = self.spark.read.parquet(f"{self.root}/{SNAPSHOT_PREFIX}{base:012d}")
            batch_type = changes.schema["batch"].dataType
            changes = snap.withColumn("batch", F.lit(base).cast(batch_type)).unionByName(changes)
        values = [c for c in changes.columns if c not in self.keys and c != "batch"]
        row = F.struct(*values)
        standing = F.min_by(row, F.col(self.lowest)) if self.lowest else F.max_by(row, F.col("batch"))
        return changes.groupBy(*self.keys).agg(standing.alias("_v")).select(*self.keys, "_v.*")
