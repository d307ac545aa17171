"""Projections and filters used across the jobs, named for what they do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_nested(df: DataFrame, **paths: str) -> DataFrame:
    """Pick nested fields under new names: ``project_nested(df, account="UserData.Uid")``.

    On Parquet only the named nested fields are read.
    """
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def project_array_field(df: DataFrame, path: str, alias: str) -> DataFrame:
    """One field of every array element, as an array (``Data.Data`` gives all payloads)."""
    return df.withColumn(alias, F.col(path))


def explode_changes(df: DataFrame, column: str = "Data") -> DataFrame:
    """One row per element of a struct array, its fields as columns; none for null or empty."""
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.inline(column))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` (case-sensitive for text)."""
    return df.where(F.col(column) == value)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop nulls; empty strings stay."""
    return df.where(F.col(column).isNotNull())


def filter_after(df: DataFrame, column: str, bound: str) -> DataFrame:
    """Rows strictly after ``bound`` (text comparison of ``yyyy-MM-dd`` days)."""
    return df.where(F.col(column) > bound)
