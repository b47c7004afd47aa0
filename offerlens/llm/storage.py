"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerlens.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once and read back, so that a lost executor costs a read and not a recomputation."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
