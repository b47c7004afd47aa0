"""Readers for the source tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources import schemas


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read source table ``name`` from ``folder`` as ``{folder}/{name}.{fmt}``.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines).  The declared schema
    keeps types stable whatever the file holds.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def read_portfolio(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_source(spark, folder, "portfolio", fmt)


def read_profiles(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_source(spark, folder, "profiles", fmt)


def read_transcript(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_source(spark, folder, "transcript", fmt)


def read_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "event_feed")


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON lines with nested array and map values, read with ``schema``."""
    return spark.read.schema(schema).json(path)
