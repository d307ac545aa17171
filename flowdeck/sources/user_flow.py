"""Readers for game action logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck import schemas


def read_user_flow_json(spark: SparkSession, paths: str | list[str], mode: str = "PERMISSIVE") -> DataFrame:
    """Scan JSON Lines action logs with the declared schema.

    Change payloads come back as raw JSON text whatever their shape, and the
    delivering file's name is kept in ``file_name`` (the zone is part of it).
    A broken line becomes a row whose fields are all null (``mode`` can turn
    that into a failure with ``FAILFAST``). Paths may be globs over many
    zone and month files.
    """
    return (spark.read.schema(schemas.USER_FLOW).option("mode", mode).json(paths)
            .withColumn("file_name", F.col("_metadata.file_name")))


def read_user_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Landed action logs: the ``user_flow`` Parquet table of ``folder``, read with the declared schema."""
    return spark.read.schema(schemas.USER_FLOW_LANDED).parquet(f"{folder.rstrip('/')}/user_flow.parquet")
