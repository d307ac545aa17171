"""Named grouped and global aggregates (each a single partial-then-final aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def global_stats(df: DataFrame, column: str) -> DataFrame:
    """One row: ``total``, ``count`` and ``mean`` of a column, in one pass.

    With no non-null values the result is ``(null, 0, null)``.
    """
    return df.agg(F.sum(column).alias("total"), F.count(column).alias("count"), F.avg(column).alias("mean"))


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct tuples of ``cols``; nulls are equal to each other."""
    return df.select(*cols).distinct()


def count_distinct_by(df: DataFrame, keys: list[str], column: str, alias: str = "distinct_count") -> DataFrame:
    """Exact number of distinct non-null values of ``column`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias))


def sum_by(df: DataFrame, keys: list[str], column: str, alias: str = "total") -> DataFrame:
    """Sum of ``column`` per key."""
    return df.groupBy(*keys).agg(F.sum(column).alias(alias))


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL that names DataFrames as ``{name}`` placeholders.

    Spark substitutes each frame as a relation of the query, so named
    intermediate results can be queried without global temp views.
    """
    return spark.sql(query, **frames)
