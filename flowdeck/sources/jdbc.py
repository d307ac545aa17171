"""JDBC reads of earlier report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              push_down_predicate: bool = True) -> DataFrame:
    """Read a table (or ``(SELECT ...) alias``) over JDBC.

    Large tables should name a numeric ``partition_column`` with bounds so
    that executors read ranges in parallel instead of one task reading all.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    reader = reader.option("pushDownPredicate", str(push_down_predicate).lower())
    return reader.load()
