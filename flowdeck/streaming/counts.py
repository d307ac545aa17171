"""Per-micro-batch counts: words, keys, occupations, JSON keys, device readings.

Each job is a batch function of one micro-batch (so every batch starts from
zero) plus a sink that writes the batch's rows to its own partition of a
result table. The ``*_job`` functions replay a landed topic as a stream.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.plans.messages import (DEVICE_LINES_SQL, DEVICE_READINGS_FROM_LINES_SQL, device_readings,
                                      json_keys)
from flowdeck.session import run_folder
from flowdeck.sinks.streams import jdbc_batch_writer, text_batch_writer
from flowdeck.sources.streams import agent_stream, from_starts, saved_starts, table_stream
from flowdeck.sources.tables import read_table
from flowdeck.streaming.runner import per_batch, run_to_end, with_batch
from flowdeck.streaming.tables import BatchTable

log = logging.getLogger(__name__)

# Trigger intervals of the topic jobs.
WORD_INTERVAL = "2 seconds"
LOG_INTERVAL = "3 seconds"
RECORD_INTERVAL = "5 seconds"


# ---- batch functions -------------------------------------------------------------


def batch_word_count(batch: DataFrame, column: str = "value") -> DataFrame:
    """``word, count`` of one batch: single-space tokens, empties kept, bytes decoded."""
    text = C.utf8(column) if dict(batch.dtypes).get(column) == "binary" else F.col(column)
    return (batch.select(F.explode(C.tokens(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def batch_key_count(batch: DataFrame, by: str = "key") -> DataFrame:
    """Messages per decoded ``key`` (or ``value``) of one batch; null is a group."""
    return batch.groupBy(C.utf8(by).alias(by)).agg(F.count(F.lit(1)).alias("count"))


def occupation_field(batch: DataFrame, sep: str = "|", index: int = 3) -> DataFrame:
    """Adds ``occupation`` (field ``index``, untrimmed) and ``_short`` for short records."""
    parts = C.split_exact(C.utf8("value"), sep)
    return batch.select("*", F.get(parts, index).alias("occupation"), (F.size(parts) <= index).alias("_short"))


def batch_occupation_count(batch: DataFrame) -> DataFrame:
    """Records per occupation of one batch (records without the field skipped)."""
    return (occupation_field(batch).where(~F.col("_short"))
            .groupBy("occupation").agg(F.count(F.lit(1)).alias("count")))


def batch_offset_ranges(batch: DataFrame) -> DataFrame:
    """Per topic partition present in the batch: half-open offset range and its size."""
    return (batch.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
            .withColumn("size", F.col("until_offset") - F.col("from_offset")))


def batch_occupation_counts_with_offsets(batch: DataFrame) -> DataFrame:
    """Occupation counts per topic partition, stamped with that partition's range."""
    counts = (occupation_field(batch).where(~F.col("_short"))
              .groupBy("occupation", "topic", "partition").agg(F.count(F.lit(1)).alias("num")))
    # One row per topic partition: bounded by the partition count.
    ranges = F.broadcast(batch_offset_ranges(batch).drop("size"))
    return counts.join(ranges, ["topic", "partition"]) \
        .select("occupation", "num", "topic", "partition", "from_offset", "until_offset")


def batch_json_keys(batch: DataFrame) -> DataFrame:
    """Distinct top-level keys of the object messages of one batch."""
    return json_keys(batch).select(F.explode("keys").alias("key")).distinct()


def batch_device_daily_count(batch: DataFrame, tz: str = "+08:00") -> DataFrame:
    """Valid readings per (local day, device) of one batch, repeats counted."""
    return device_readings(batch, tz).groupBy("day", "device").agg(F.count(F.lit(1)).alias("count"))


def batch_log_lines(batch: DataFrame) -> DataFrame:
    """Access-log messages as decoded ``key, value`` text."""
    return batch.select(C.utf8("key").alias("key"), C.utf8("value").alias("value"))


# ---- stream jobs -------------------------------------------------------------------


def count_per_batch(stream: DataFrame, count, table: BatchTable, checkpoint: str,
                    interval: str | None = None, available_now: bool = False, preview: int = 0):
    """Start writing ``count(batch)`` of every micro-batch to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(count(batch), batch_id)
        if preview:
            batch.sparkSession.read.parquet(f"{table.path}/batch_id={batch_id}").show(preview, truncate=False)
    return per_batch(stream, with_batch(handle), checkpoint, interval, available_now)


def count_to_database(stream: DataFrame, count, url: str, table: str, checkpoint: str,
                      properties: dict[str, str] | None = None, interval: str | None = None,
                      available_now: bool = False):
    """Start appending ``count(batch)`` of every micro-batch to a JDBC table, each batch once.

    The table must exist, with the columns of the counts, ``query_id`` and ``batch_id``.
    """
    write = jdbc_batch_writer(url, table, properties)
    return per_batch(stream, with_batch(lambda batch, batch_id: write(count(batch), batch_id)), checkpoint, interval,
                     available_now)


def start_stream_word_count(stream: DataFrame, table: BatchTable, checkpoint: str, interval: str = WORD_INTERVAL):
    """Word counts of each micro-batch of a topic, every ``interval`` (2 seconds), stored per batch."""
    return count_per_batch(stream, batch_word_count, table, checkpoint, interval)


def start_log_passthrough(stream: DataFrame, table: BatchTable, checkpoint: str, interval: str = LOG_INTERVAL,
                          preview: int = 10):
    """Access-log messages as text every ``interval`` (3 seconds), printing each batch's first rows."""
    return count_per_batch(stream, batch_log_lines, table, checkpoint, interval, preview=preview)


def _replay(spark: SparkSession, name: str, stream: DataFrame, count, interval: str | None = None,
            preview: int = 0) -> DataFrame:
    """Run ``count`` over all of ``stream``, on its batch interval if it has one, then stop."""
    base = run_folder(spark, f"streams/{name}")
    table = BatchTable(f"{base}/result")
    query = count_per_batch(stream, count, table, f"{base}/checkpoint", interval, interval is None, preview)
    try:
        if interval:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
    return table.read(spark)


def stream_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per micro-batch of the word topic's landing."""
    return _replay(spark, "stream_word_count", table_stream(spark, folder, "word_messages"), batch_word_count,
                   WORD_INTERVAL)


def stream_key_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per key per micro-batch of the word topic's landing."""
    return _replay(spark, "stream_key_count", table_stream(spark, folder, "word_messages"), batch_key_count)


def stream_occupation_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records per occupation per micro-batch of the user-record topic; logs short records."""
    def count(batch: DataFrame) -> DataFrame:
        marked = occupation_field(batch)
        short = marked.where("_short").count()
        if short:
            log.warning("stream_occupation_count: %d short records skipped", short)
        return marked.where(~F.col("_short")).groupBy("occupation").agg(F.count(F.lit(1)).alias("count"))
    return _replay(spark, "stream_occupation_count", table_stream(spark, folder, "user_messages"),
                   count)


def stream_occupation_counts_with_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation counts stamped with offset ranges, one table partition per batch."""
    return _replay(spark, "stream_occupation_counts_with_offsets", table_stream(spark, folder, "user_messages"),
                   batch_occupation_counts_with_offsets)


def stream_offset_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the offset ranges consumed per batch from the word topic."""
    return _replay(spark, "stream_offset_ranges", table_stream(spark, folder, "word_messages"),
                   batch_offset_ranges)


def stream_json_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct top-level keys per micro-batch of the JSON topic."""
    return _replay(spark, "stream_json_keys", table_stream(spark, folder, "json_messages"), batch_json_keys)


def stream_log_passthrough_job(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log messages passed through as text, with each batch previewed."""
    return _replay(spark, "stream_log_passthrough", table_stream(spark, folder, "access_messages"), batch_log_lines,
                   LOG_INTERVAL, preview=10).select("key", "value")


def landing_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per micro-batch of text files landing in a folder (here: the text table)."""
    return _replay(spark, "landing_word_count", table_stream(spark, folder, "text_lines"), batch_word_count)


def landing_word_count(spark: SparkSession, landing_dir: str, table: BatchTable, checkpoint: str,
                       interval: str = RECORD_INTERVAL, available_now: bool = False,
                       max_files_per_trigger: int | None = None):
    """Count words per batch of text files that an agent lands in ``landing_dir``."""
    return count_per_batch(agent_stream(spark, landing_dir, max_files_per_trigger), batch_word_count,
                           table, checkpoint, interval, available_now)


def device_batch_writer(table: BatchTable, text_root: str, tz: str = "+08:00"):
    """Handler: counts per (day, device) into ``table`` and ``day|device:count`` text per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch_device_daily_count(batch, tz)
        table.write(counts, batch_id)
        written = batch.sparkSession.read.parquet(f"{table.path}/batch_id={batch_id}")
        lines = written.select(F.format_string("%s|%s:%d", "day", "device", "count").alias("value"))
        text_batch_writer(text_root)(lines, batch_id)
    return handle


def stream_device_daily_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per local day and device per micro-batch, each batch also saved as text."""
    base = run_folder(spark, "streams/stream_device_daily_count")
    table = BatchTable(f"{base}/result")
    handler = with_batch(device_batch_writer(table, f"{base}/text"))
    run_to_end(table_stream(spark, folder, "device_messages"), handler, f"{base}/checkpoint")
    return table.read(spark)


# ---- resuming from saved offsets -------------------------------------------------------


def resume_word_count(stream: DataFrame, present: DataFrame, seeds: DataFrame, topic: str, counts: BatchTable,
                      ranges: BatchTable, checkpoint: str, interval: str | None = RECORD_INTERVAL,
                      available_now: bool = False):
    """Count words per batch starting at saved offsets; audit each batch's ranges.

    On a first run the seed rows of ``topic`` decide where each partition
    starts; an unseeded one starts behind the messages already ``present``.
    These starts are saved, and after that the checkpoint resumes exactly
    after the last completed batch, so nothing is repeated or skipped.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch_word_count(batch), batch_id)
        ranges.write(batch_offset_ranges(batch), batch_id)
    starts = saved_starts(present, seeds, topic, checkpoint)
    return per_batch(from_starts(stream, starts, topic), with_batch(handle), checkpoint, interval, available_now)


# Topic of the saved word-stream offsets.
WORD_TOPIC = "word_lines"


def stream_resume_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the word-topic count from the folder's saved offsets."""
    base = run_folder(spark, "streams/stream_resume_word_count")
    counts = BatchTable(f"{base}/result")
    resume_word_count(table_stream(spark, folder, "word_messages"), read_table(spark, folder, "word_messages"),
                      read_table(spark, folder, "saved_offsets"),
                      WORD_TOPIC, counts, BatchTable(f"{base}/ranges"), f"{base}/checkpoint",
                      available_now=True).awaitTermination()
    return counts.read(spark)


# ---- results of replaying one landed file (a single micro-batch, batch 0) ----------------

_WORDS_SQL = "SELECT unnest(string_split(decode(value), ' ')) AS word FROM {table}"

STREAM_WORD_COUNT_ONE_BATCH_SQL = f"""
SELECT CAST(0 AS BIGINT) AS batch_id, word, count(*) AS count FROM ({_WORDS_SQL.format(table='word_messages')}) GROUP BY 2
"""

LANDING_WORD_COUNT_ONE_BATCH_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY 2
"""

STREAM_KEY_COUNT_ONE_BATCH_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, decode(key) AS key, count(*) AS count FROM word_messages GROUP BY 2
"""

STREAM_OCCUPATION_COUNT_ONE_BATCH_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, string_split(decode(value), '|')[4] AS occupation, count(*) AS count
FROM user_messages WHERE len(string_split(decode(value), '|')) >= 4 GROUP BY 2
"""

STREAM_OFFSET_RANGES_ONE_BATCH_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, topic, partition, min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, max("offset") + 1 - min("offset") AS size
FROM word_messages GROUP BY topic, partition
"""

STREAM_OCCUPATION_COUNTS_WITH_OFFSETS_ONE_BATCH_SQL = """
WITH r AS (SELECT topic, partition, min("offset") AS f, max("offset") + 1 AS u FROM user_messages GROUP BY 1, 2)
SELECT CAST(0 AS BIGINT) AS batch_id, string_split(decode(m.value), '|')[4] AS occupation, count(*) AS num,
       m.topic, m.partition, any_value(r.f) AS from_offset, any_value(r.u) AS until_offset
FROM user_messages m JOIN r ON m.topic = r.topic AND m.partition = r.partition
WHERE len(string_split(decode(m.value), '|')) >= 4
GROUP BY 2, 4, 5
"""

STREAM_JSON_KEYS_ONE_BATCH_SQL = """
SELECT DISTINCT CAST(0 AS BIGINT) AS batch_id, unnest(json_keys(decode(value))) AS key
FROM json_messages WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
"""

STREAM_LOG_PASSTHROUGH_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM access_messages"

STREAM_RESUME_WORD_COUNT_ONE_BATCH_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, word, count(*) AS count FROM (
    SELECT unnest(string_split(decode(m.value), ' ')) AS word
    FROM word_messages m JOIN saved_offsets s ON m.topic = s.topic AND m.partition = s.partition
    WHERE s.topic = 'word_lines' AND m."offset" >= s.untilOffset
) GROUP BY 2
"""


STREAM_DEVICE_DAILY_COUNT_ONE_BATCH_SQL = f"""
SELECT CAST(0 AS BIGINT) AS batch_id, day, device, count(*) AS count
FROM ({DEVICE_READINGS_FROM_LINES_SQL.format(lines=DEVICE_LINES_SQL)}) GROUP BY 2, 3
"""
