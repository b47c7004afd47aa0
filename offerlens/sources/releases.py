"""Tables that change together.

A release names the folders that make up each of its tables.  It becomes
current when one small file is replaced, so readers see all tables as they
were before an update or all as they are after it, wherever a stop falls.
A table can grow by a folder without being written anew.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.store import _Files

Release = dict[str, list[str]]


class Releases:
    """The releases under ``root``, which one writer updates at a time.

    Folders that this object wrote are removed once the last ``keep`` releases
    no longer name them.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._files = _Files(spark)
        self._written: list[str] = []
        self._published: list[Release] = []

    def current(self) -> Release:
        """The folders of each table; empty before the first release."""
        text = self._files.read_text(f"{self.root}/_release")
        return json.loads(text) if text else {}

    def write(self, df: DataFrame, name: str) -> str:
        """Writes ``df`` to a new folder for table ``name``, which no release names yet."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(f"{self.root}/{folder}")
        self._written.append(folder)
        return folder

    def read_folders(self, *folders: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def read(self, name: str) -> DataFrame:
        """Table ``name`` of the current release."""
        return self.read_folders(*self.current()[name])

    def publish(self, **changed: list[str]) -> None:
        """Makes the current release, with the folders of the ``changed`` tables, the new one."""
        before = self.current()
        release = before | changed
        self._files.write_text(f"{self.root}/_release", json.dumps(release))
        self._published = [*(self._published or [before]), release][-self.keep - 1:]
        named = {f for r in self._published for folders in r.values() for f in folders}
        for folder in [f for f in self._written if f not in named]:
            self._files.remove(f"{self.root}/{folder}")
            self._written.remove(folder)
