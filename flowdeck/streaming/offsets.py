"""Where a restarted job reads on after its saved offsets."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.sinks.tables import stage
from flowdeck.sources.streams import starting_offsets_json
from flowdeck.sources.tables import read_table

MESSAGE_TABLES = ["word_messages", "user_messages", "device_messages", "json_messages", "access_messages"]


def topic_resume_offsets(messages: DataFrame, saved: DataFrame) -> DataFrame:
    """Per topic partition: the next offset to read, how many messages wait there and how many are lost.

    A saved offset that lies before the first message still kept moves up to
    it, and one behind the end moves back. A partition without a saved offset
    starts at its end, one without messages at its saved offset.
    """
    partition = ["topic", "partition"]
    offsets = stage(messages.select(*partition, "offset").distinct(), "message_offsets")
    ends = offsets.groupBy(*partition).agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))
    marks = saved.groupBy(*partition).agg(F.max("untilOffset").alias("saved_offset"))
    start = F.coalesce(F.least(F.greatest("saved_offset", "first_offset"), "end_offset"), "saved_offset")
    known = (ends.join(marks, partition, "full")
             .withColumn("start_offset", F.when(F.col("saved_offset").isNull(), F.col("end_offset")).otherwise(start)))
    known = stage(known, "partition_starts")
    waiting = (offsets.join(known.select(*partition, "start_offset"), partition).where(F.col("offset") >= F.col("start_offset"))
               .groupBy(*partition).agg(F.count(F.lit(1)).alias("waiting")))
    lost = F.greatest(F.coalesce(F.col("first_offset") - F.col("saved_offset"), F.lit(0)), F.lit(0))
    return (known.join(waiting, partition, "left")
            .select(*partition, "first_offset", "end_offset", "saved_offset", "start_offset",
                    F.coalesce("waiting", F.lit(0)).alias("waiting"), lost.cast("long").alias("lost")))


TOPIC_RESUME_OFFSETS_SQL = """
WITH messages AS (
    SELECT topic, partition, "offset" FROM word_messages UNION SELECT topic, partition, "offset" FROM user_messages
    UNION SELECT topic, partition, "offset" FROM device_messages UNION SELECT topic, partition, "offset" FROM json_messages
    UNION SELECT topic, partition, "offset" FROM access_messages
), ends AS (
    SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset FROM messages GROUP BY 1, 2
), known AS (
    SELECT topic, partition, first_offset, end_offset, untilOffset AS saved_offset,
           CASE WHEN first_offset IS NULL THEN untilOffset WHEN untilOffset IS NULL OR untilOffset > end_offset THEN end_offset
                WHEN untilOffset < first_offset THEN first_offset ELSE untilOffset END AS start_offset
    FROM ends FULL JOIN saved_offsets USING (topic, partition)
)
SELECT topic, partition, first_offset, end_offset, saved_offset, start_offset,
       (SELECT count(*) FROM messages m WHERE m.topic = k.topic AND m.partition = k.partition AND m."offset" >= k.start_offset)
           AS waiting, CASE WHEN saved_offset < first_offset THEN first_offset - saved_offset ELSE 0 END AS lost
FROM known k
"""


def starting_offsets(resume: DataFrame, topic: str) -> str:
    """The ``startingOffsets`` option for ``topic`` from :func:`topic_resume_offsets` (a row per partition)."""
    rows = resume.where(F.col("topic") == topic).select("partition", "start_offset").collect()
    return json.dumps({topic: {str(row.partition): row.start_offset for row in sorted(rows)}})


def saved_starting_offsets(saved: DataFrame, topic: str, partitions: int = 0) -> str:
    """The ``startingOffsets`` option for ``topic`` from saved records alone, for a topic that is not landed.

    ``saved`` has ``topic, partition`` and ``untilOffset`` (or ``until_offset``,
    as the offset record stream writes it). Of several records of a partition the
    farthest counts. Partitions below ``partitions`` without a record start at their end.
    """
    until = "untilOffset" if "untilOffset" in saved.columns else "until_offset"
    rows = saved.where(F.col("topic") == topic).groupBy("topic", "partition").agg(F.max(until).alias("until")).collect()
    numbers = sorted({*range(partitions), *(row.partition for row in rows)})
    return starting_offsets_json([tuple(row) for row in rows], topic, numbers)


def waiting_messages(messages: DataFrame, resume: DataFrame) -> DataFrame:
    """The ``messages`` that a restarted job reads next; ``resume`` is from :func:`topic_resume_offsets`."""
    starts = resume.select("topic", "partition", "start_offset")
    return (messages.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
            .select(messages.columns))


def topic_resume_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Next offsets of all message topics landed in ``folder``, after its saved offsets."""
    messages = reduce(DataFrame.unionByName, (
        read_table(spark, folder, name).select("topic", "partition", "offset") for name in MESSAGE_TABLES))
    return topic_resume_offsets(messages, read_table(spark, folder, "saved_offsets"))
