"""Batch readers for landed tables and local collections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet scans take the filters and column lists of the plan above them,
    so callers select only what they need and let Catalyst prune.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def from_collection(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Distribute a small local collection (examples and tests)."""
    return spark.createDataFrame(list(rows), schema)


def read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of plain text files: ``file_name, value``."""
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_name").alias("file_name"), "value"))
