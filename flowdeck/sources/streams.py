"""Streaming sources: Kafka, sockets, agent landing folders and topic landings.

Every message source yields the Kafka column layout
``key, value, topic, partition, offset, timestamp`` so the same transforms
serve a live topic and a replay of its landed files.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowdeck import schemas

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def kafka_stream(spark: SparkSession, brokers: str, topics: str | list[str],
                 starting_offsets: str = "latest", group_id: str | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Direct Kafka read (needs the ``spark-sql-kafka`` package).

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON map such as
    :func:`starting_offsets_json` builds; it only applies to a query's first
    run, after which the checkpoint decides where reading resumes.
    """
    options = kafka_options(brokers, topics, starting_offsets, group_id, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select(*MESSAGE_COLUMNS)


def kafka_options(brokers: str, topics: str | list[str], starting_offsets: str = "latest", group_id: str | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """The options of the Kafka reader, as :func:`kafka_stream` sets them."""
    options = {"kafka.bootstrap.servers": brokers, "subscribe": topics if isinstance(topics, str) else ",".join(topics),
               "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_group_stream(spark: SparkSession, brokers: str, topics: str | list[str], group_id: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """Kafka read under a named consumer group (the group id is used for quotas
    and monitoring; progress itself lives in the query checkpoint)."""
    return kafka_stream(spark, brokers, topics, starting_offsets, group_id)


def starting_offsets_json(seeds: list[tuple[str, int, int]], topic: str, partitions: list[int]) -> str:
    """Kafka ``startingOffsets`` for ``topic``: seeded partitions start at their
    saved until-offset, the others at the latest offset (-1).

    ``seeds`` are (topic, partition, until_offset) rows of a saved offset
    table (one row per partition, so a small list); rows of other topics are
    ignored.
    """
    start = {str(p): -1 for p in partitions}
    for seed_topic, partition, until in seeds:
        if seed_topic == topic:
            start[str(partition)] = int(until)
    return json.dumps({topic: start})


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (no replay: for development only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def agent_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event bodies that a log agent lands as text files: ``file_name, value``.

    The file source remembers which files it has read in the checkpoint, so
    after a restart only files that arrived since are picked up.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(F.col("_metadata.file_name").alias("file_name"), "value")


def landing_stream(spark: SparkSession, folder: str, schema: StructType = schemas.MESSAGE,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   file_format: str = "parquet") -> DataFrame:
    """Files arriving in a landing folder, read as a stream with a declared schema.

    ``file_glob`` selects the files of one table when several share a
    folder. Rows keep the columns of ``schema``.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed table ``<folder>/<name>.parquet``, a file or a folder of part files, as a stream.

    A streaming read takes folders only. The pattern in the path's last
    letter matches the table itself, whichever of the two it is.
    """
    if schema is None:
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return landing_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema, None, max_files_per_trigger)


def user_flow_json_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Action-log JSON files as they land, with the declared schema and file name."""
    reader = spark.readStream.schema(schemas.USER_FLOW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_dir).withColumn("file_name", F.col("_metadata.file_name"))


def partition_starts(present: DataFrame, seeds: DataFrame, topic: str) -> DataFrame:
    """``topic, partition, start``: where a first run begins to read each partition of ``topic``.

    A partition with a row in ``seeds`` starts at its saved ``untilOffset``,
    any other behind the newest of the messages already ``present``.
    """
    ends = (present.where(F.col("topic") == topic).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("_end")))
    saved = (seeds.where(F.col("topic") == topic).groupBy("topic", "partition")
             .agg(F.max("untilOffset").alias("_saved")))
    return ends.join(saved, ["topic", "partition"], "full") \
        .select("topic", "partition", F.coalesce("_saved", "_end").alias("start"))


def saved_starts(present: DataFrame, seeds: DataFrame, topic: str, checkpoint: str) -> DataFrame:
    """:func:`partition_starts` of a query's first run, kept beside its checkpoint for every later run."""
    path = f"{checkpoint.rstrip('/')}.starts"
    spark = seeds.sparkSession
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        partition_starts(present, seeds, topic).coalesce(1).write.mode("append").parquet(path)
        return spark.read.parquet(path)


def from_starts(messages: DataFrame, starts: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` from the start of their partition on.

    For a replayed landing this is what ``startingOffsets`` does for Kafka.
    Partitions without a start appeared later and are read whole. ``starts``
    holds one row per partition, which bounds the broadcast.
    """
    return (messages.where(F.col("topic") == topic).join(F.broadcast(starts), ["topic", "partition"], "left")
            .where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start"))
