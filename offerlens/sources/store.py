"""Named tables, CSV folders and SQL over saved tables.

A named table is a Parquet folder under a root in the shared file system.
Each save writes a new version folder and then moves a small pointer file to
it, so a save that stops half-way leaves the previous version readable and a
save can read the table it replaces.  Readers always see one complete
version.  Old versions go once enough newer ones exist and nobody holds them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

POINTER = "_current"
#: Versions that this process wrote, by table folder, oldest first.  Only these are ever removed.
_WRITTEN: dict[str, list[str]] = {}


class _Files:
    """Tiny text files through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self._conf)

    def write_text(self, path: str, text: str) -> None:
        """Replaces the file as a whole: readers see the old text or the new one."""
        jpath, fs = self._fs(path)
        new, _ = self._fs(f"{path}.{uuid.uuid4().hex}")
        out = fs.create(new, True)
        try:
            out.writeBytes(text)
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        option = self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(option, 1)
        options[0] = option.getEnumConstants()[1]  # OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(new, fs.makeQualified(jpath), options)

    def read_text(self, path: str) -> str | None:
        jpath, fs = self._fs(path)
        if not fs.exists(jpath):
            return None
        stream = fs.open(jpath)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream))
        try:
            return reader.readLine()
        finally:
            reader.close()

    def exists(self, path: str) -> bool:
        jpath, fs = self._fs(path)
        return bool(fs.exists(jpath))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty when it is missing)."""
        jpath, fs = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(jpath)]

    def remove(self, path: str) -> None:
        jpath, fs = self._fs(path)
        fs.delete(jpath, True)

    def stamps(self, path: str) -> list[tuple[str, int, int]]:
        """Name, length and time of change of the file, or of each file directly in the folder."""
        jpath, fs = self._fs(path)
        return sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(jpath))


class TableStore:
    """Saved tables addressed by name under ``root``.

    A table that was loaded stays readable for the next ``keep`` saves of its
    name, and for as long as a ``reading`` block holds it.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._files = _Files(spark)

    def _pointer(self, name: str) -> str:
        return f"{self.root}/{name}/{POINTER}"

    def current_path(self, name: str) -> str | None:
        version = self._files.read_text(self._pointer(name))
        return f"{self.root}/{name}/{version}" if version else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        Reading back cuts the lineage: later steps start from the saved files,
        so a lost executor costs a re-read, not a recomputation of the chain.
        """
        version = f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{version}")
        self._files.write_text(self._pointer(name), version)
        _WRITTEN.setdefault(f"{self.root}/{name}", []).append(version)
        self._remove_old(name)
        return self.load(name)

    def _remove_old(self, name: str) -> None:
        """Removes what this process wrote before its last ``keep`` versions and the current one, unless it is held."""
        table = f"{self.root}/{name}"
        written, current = _WRITTEN[table], self._files.read_text(self._pointer(name))
        for version in written[:-self.keep - 1]:
            if version != current and not self._files.list_names(f"{table}/_held/{version}"):
                self._files.remove(f"{table}/{version}")
                written.remove(version)

    @contextmanager
    def reading(self, name: str) -> Iterator[DataFrame]:
        """The table as it is now, held for as long as the block runs, also against saves by other processes."""
        while True:
            path = self.current_path(name)
            if path is None:
                raise KeyError(f"no saved table named {name!r} under {self.root}")
            hold = f"{self.root}/{name}/_held/{path.rsplit('/', 1)[1]}/{uuid.uuid4().hex}"
            self._files.write_text(hold, "held")
            if self._files.exists(path):
                break
            self._files.remove(hold)  # removed before the hold was seen: take the version after it
        try:
            yield self.spark.read.parquet(path)
        finally:
            self._files.remove(hold)

    def names(self) -> list[str]:
        """All saved tables."""
        return [n for n in sorted(self._files.list_names(self.root)) if self._files.exists(self._pointer(n))]

    def load(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"no saved table named {name!r} under {self.root}")
        df = self.spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        return df

    def register(self, names: list[str] | None = None) -> None:
        """Make saved tables (all by default) visible to ``spark.sql`` under their names."""
        for name in self.names() if names is None else names:
            self.load(name)

    def sql(self, query: str, names: list[str] | None = None) -> DataFrame:
        """Run caller-written SQL over the saved tables ``names``, or over all, whichever session saved them."""
        self.register(names)
        return self.spark.sql(query)

    def write_marker(self, name: str, text: str = "done") -> None:
        self._files.write_text(f"{self.root}/_markers/{name}", text)

    def has_marker(self, name: str) -> bool:
        return self._files.exists(f"{self.root}/_markers/{name}")


def write_headed_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headed CSV files, replacing the folder's content."""
    (df.write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"').option("dateFormat", "yyyy-MM-dd").csv(folder))


def read_headed_csv(spark: SparkSession, folder: str, schema, drop_blank_header: bool = True) -> DataFrame:
    """Read headed CSV against ``schema``; empty fields read as null, quoted empty ones as empty text.

    With ``drop_blank_header`` the files are expected to start with an unnamed
    row-number column (as a pandas index is written) which is left out.
    """
    from pyspark.sql import types as T
    fields = list(schema.fields)
    if drop_blank_header:
        fields = [T.StructField("_index", T.StringType())] + fields
    df = (spark.read.option("header", True).option("enforceSchema", True)
          .option("multiLine", True).option("escape", '"')  # a quoted field may hold line breaks and quotes
          .option("nullValue", "\x01").option("emptyValue", "")  # else both would read as null
          .option("dateFormat", "yyyy-MM-dd").schema(T.StructType(fields)).csv(folder))
    return df.drop("_index") if drop_blank_header else df
