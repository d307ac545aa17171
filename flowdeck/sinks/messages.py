"""Publishing messages to a topic: Kafka, or a Parquet landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_kafka(df: DataFrame, brokers: str, topic: str | None = None) -> None:
    """Write ``key, value`` (binary or string) rows to Kafka.

    Needs the ``spark-sql-kafka`` package on the classpath. When ``topic`` is
    None each row's ``topic`` column chooses it.
    """
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", brokers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def land_messages(df: DataFrame, folder: str) -> DataFrame:
    """Append messages to a Parquet landing partitioned by topic; return them.

    This is the layout the landing readers consume. The rows are returned
    as read back from the files just written.
    """
    import uuid

    batch = "b" + uuid.uuid4().hex
    df.withColumn("_batch", F.lit(batch)).write.mode("append").partitionBy("topic", "_batch").parquet(folder)
    schema = T.StructType(df.schema.fields + [T.StructField("_batch", T.StringType())])
    back = df.sparkSession.read.schema(schema).parquet(folder)
    return back.where(F.col("_batch") == batch).select(*df.columns)
