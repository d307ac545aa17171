"""Stream jobs whose results accumulate across micro-batches.

Running totals use Structured Streaming state (kept in the checkpoint, so a
restarted query neither loses nor double counts): exact de-duplication and
grouped aggregation in update mode. Each batch's changed result rows go to
an :class:`~flowdeck.streaming.tables.UpdateLog`; the current result is the
latest row per key. For large state, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowdeck.functions import columns as C
from flowdeck.plans import game_reports as G
from flowdeck.plans.messages import device_readings
from flowdeck.plans.weblog import ACCESS_COLUMNS, MESSAGE_KEY, parse_access_lines
from flowdeck.session import run_folder
from flowdeck.sources.streams import table_stream
from flowdeck.streaming.counts import batch_offset_ranges, batch_word_count
from flowdeck.streaming.runner import per_batch, with_batch
from flowdeck.streaming.tables import BatchTable, UpdateLog


# Batches between snapshots of a result's update log.
COMPACT_EVERY = 100
# Offsets of a partition whose messages share one entry of state.
OFFSET_BLOCK = 65536


def _to_log(log: UpdateLog, compact_every: int = COMPACT_EVERY):
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch.sparkSession)
    return handle


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str, interval: str | None,
         available_now: bool):
    return per_batch(stream, handler, checkpoint, interval, available_now, output_mode=output_mode)


# ---- running word totals -------------------------------------------------------------


def running_word_count(messages: DataFrame, log: UpdateLog, checkpoint: str, interval: str | None = "2 seconds",
                       available_now: bool = False):
    """Keep word totals over all batches; each batch records the words it changed."""
    words = messages.select(F.explode(C.tokens(C.utf8("value"))).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _run(totals, _to_log(log), checkpoint, "update", interval, available_now)


def stream_running_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals over the word topic's landing."""
    base = run_folder(spark, "streams/stream_running_word_count")
    log = UpdateLog(f"{base}/result", ["word"])
    running_word_count(table_stream(spark, folder, "word_messages"), log, f"{base}/checkpoint",
                       available_now=True).awaitTermination()
    return log.current(spark)


# ---- web access --------------------------------------------------------------------------


def _unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first row of each offset of one block that no earlier batch had.

    The state lists the offsets seen as ranges, such as ``0-499,510-600``.
    """
    seen = np.zeros(OFFSET_BLOCK, dtype=bool)
    for each in state.get[0].split(",") if state.exists else []:
        first, last = map(int, each.split("-"))
        seen[first:last + 1] = True
    for part in parts:
        # Rows without an offset have a block of their own and count as one message.
        places = part["offset"].fillna(0).astype("int64").to_numpy() % OFFSET_BLOCK
        fresh = ~seen[places] & ~pd.Series(places).duplicated().to_numpy()
        seen[places] = True
        yield part[fresh].drop(columns="_block")
    edges = np.flatnonzero(np.diff(np.r_[False, seen, False])).reshape(-1, 2)
    state.update((",".join(f"{first}-{end - 1}" for first, end in edges.tolist()),))


def unique_messages(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop messages landed twice, across all batches.

    Without ``horizon`` copies are recognised after any delay. The state keeps
    ranges of offsets, one short text per ``OFFSET_BLOCK`` offsets of a
    partition, so it stays small while offsets have few gaps, and a busy
    partition is spread over tasks by its blocks. With ``horizon`` (such as
    "2 days") copies are only recognised within that span of broker time,
    and the state is bounded by it; a message older than the newest broker
    time minus ``horizon`` is dropped as late, so the horizon must exceed
    the longest out-of-order delivery delay.
    """
    if horizon is None:
        blocks = messages.withColumn("_block", F.expr(f"offset DIV {OFFSET_BLOCK}"))
        return blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
            _unseen, messages.schema, "seen string", "append", GroupStateTimeout.NoTimeout)
    return messages.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def access_counts_per_minute(messages: DataFrame, log: UpdateLog, checkpoint: str,
                             interval: str | None = "3 seconds", available_now: bool = False):
    """Keep request counts per (minute, status) up to date, no row dropped for lateness."""
    rows = parse_access_lines(unique_messages(messages)).where("_ok")
    counts = (rows.groupBy(F.date_trunc("minute", "ts").alias("window_start"), "status")
              .agg(F.count(F.lit(1)).alias("requests")))
    return _run(counts, _to_log(log), checkpoint, "update", interval, available_now)


def stream_access_counts_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute request counts by status over the access topic's landing."""
    base = run_folder(spark, "streams/stream_access_counts_per_minute")
    log = UpdateLog(f"{base}/result", ["window_start", "status"])
    access_counts_per_minute(table_stream(spark, folder, "access_messages"), log, f"{base}/checkpoint",
                             available_now=True).awaitTermination()
    return log.current(spark)


def access_table_stream(messages: DataFrame, table: BatchTable, quarantine: BatchTable, checkpoint: str,
                        interval: str | None = "3 seconds", available_now: bool = False):
    """Append each batch of parsed access lines to the table; bad lines to quarantine.

    Messages landed twice are dropped across batches; a retried batch
    overwrites its own partition, so the table holds each message once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(batch)
        rows = parsed.where("_ok").select(*ACCESS_COLUMNS).withColumn("day", F.date_format("ts", "yyyy-MM-dd"))
        table.write(rows.hint("rebalance", "day"), batch_id, partition_by=["day"])
        quarantine.write(parsed.where(~F.col("_ok")).select("topic", "partition", "offset",
                                                             C.utf8("value").alias("value")), batch_id)
    return per_batch(unique_messages(messages), with_batch(handle), checkpoint, interval, available_now)


def stream_access_log_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the access topic's landing into the access table as a stream."""
    base = run_folder(spark, "streams/stream_access_log_table")
    table = BatchTable(f"{base}/table")
    access_table_stream(table_stream(spark, folder, "access_messages"), table, BatchTable(f"{base}/quarantine"),
                        f"{base}/checkpoint", available_now=True).awaitTermination()
    return table.read(spark).select(*ACCESS_COLUMNS)


# ---- daily game totals ----------------------------------------------------------------------


def daily_active_accounts_stream(flow: DataFrame, log: UpdateLog, checkpoint: str,
                                 interval: str | None = None, available_now: bool = False):
    """Keep distinct active roles per (day, zone) up to date as action files arrive.

    State holds each (day, zone, role) once, so a role seen again in a later
    batch or a late row for an older day updates the right count exactly.
    """
    keyed = flow.select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                        F.col("UserData.Uid").alias("account"))
    counts = (keyed.dropDuplicates(["day", "zone_id", "account"])
              .groupBy("day", "zone_id").agg(F.count("account").alias("active_accounts")))
    return _run(counts, _to_log(log), checkpoint, "update", interval, available_now)


def stream_daily_active_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active roles kept up to date over the action-log landing."""
    base = run_folder(spark, "streams/stream_daily_active_accounts")
    log = UpdateLog(f"{base}/result", ["day", "zone_id"])
    daily_active_accounts_stream(table_stream(spark, folder, "user_flow"), log, f"{base}/checkpoint",
                                 available_now=True).awaitTermination()
    return log.current(spark)


def daily_recharge_stream(flow: DataFrame, totals: UpdateLog, checkpoint: str,
                          interval: str | None = None, available_now: bool = False):
    """Keep recharge orders, payers and amount per (day, zone) up to date.

    One stateful query: every order row contributes to ``orders`` and
    ``amount``, and a de-duplicated branch contributes each (day, zone, role)
    once to ``payers``. Both branches are unioned into a single grouped
    aggregation in update mode, so a batch writes only the (day, zone) pairs
    it changed and never re-reads earlier output.
    """
    orders = G.recharge_orders(flow)
    zero = F.lit(0).cast("bigint")
    order_rows = orders.select("day", "zone_id", F.lit(1).cast("bigint").alias("o"), zero.alias("p"), "amount")
    payer_rows = (orders.select("day", "zone_id", "account").dropDuplicates(["day", "zone_id", "account"])
                  .select("day", "zone_id", zero.alias("o"), F.col("account").isNotNull().cast("bigint").alias("p"),
                          F.lit(0).cast("decimal(18,2)").alias("amount")))
    sums = (order_rows.unionByName(payer_rows).groupBy("day", "zone_id")
            .agg(F.sum("o").alias("orders"), F.sum("p").alias("payers"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount")))
    return _run(sums, _to_log(totals), checkpoint, "update", interval, available_now)


def stream_daily_recharge_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily recharge totals kept up to date over the action-log landing."""
    base = run_folder(spark, "streams/stream_daily_recharge_totals")
    totals = UpdateLog(f"{base}/result", ["day", "zone_id"])
    daily_recharge_stream(table_stream(spark, folder, "user_flow"), totals, f"{base}/checkpoint",
                          available_now=True).awaitTermination()
    return totals.current(spark).select("day", "zone_id", "orders", "payers", "amount")


# ---- event-time windows with watermarks --------------------------------------------------------

# Local days (UTC+8) start at 16:00 UTC: the offset of day windows.
LOCAL_DAY_START = "16 hours"
LOCAL_ZONE = "+08:00"


def _local_day(window_start: F.Column) -> F.Column:
    return C.local_day_from_epoch_ms(F.unix_millis(window_start), LOCAL_ZONE)


def device_windowed_counts(messages: DataFrame, log: UpdateLog, checkpoint: str, lateness: str = "2 days",
                           interval: str | None = "2 seconds", available_now: bool = False):
    """Readings per device in local-day event-time windows, kept up to date until the watermark passes.

    A day is closed once the watermark (latest reading time minus
    ``lateness``) passes its end: its state is released, and readings that
    arrive for it later are dropped. Open days are counted as they stand.
    """
    readings = device_readings(messages).withColumn("event_time", F.timestamp_millis("reading_ms"))
    counts = (readings.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day", "1 day", LOCAL_DAY_START).alias("w"), "device")
              .agg(F.count(F.lit(1)).alias("readings")))
    out = counts.select(_local_day(F.col("w.start")).alias("day"), "device", "readings")
    return _run(out, _to_log(log), checkpoint, "update", interval, available_now)


def _to_table(table: BatchTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
    return handle


def stream_device_windowed_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings per local day of the device topic's landing (two-day watermark)."""
    base = run_folder(spark, "streams/stream_device_windowed_counts")
    log = UpdateLog(f"{base}/result", ["day", "device"])
    device_windowed_counts(table_stream(spark, folder, "device_messages"), log, f"{base}/checkpoint",
                           available_now=True).awaitTermination()
    return log.current(spark).select("day", "device", "readings")


def local_event_time(date_text: F.Column, zone_hours: int = 8) -> F.Column:
    """A local ``yyyy-MM-dd HH:mm:ss`` text (UTC+``zone_hours``) as a TIMESTAMP instant."""
    wall = C.local_time(date_text)
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)
    return F.timestamp_seconds(seconds - zone_hours * 3600)


def diamond_spend_watermarked(flow: DataFrame, table: BatchTable, checkpoint: str, lateness: str = "2 days",
                              interval: str | None = None, available_now: bool = False):
    """Daily diamond spend per zone, each day written once it is final.

    A day is final when the watermark (latest action time minus
    ``lateness``) passes its end; actions arriving later than that are
    dropped rather than reopening a written day.
    """
    uses = (flow.where(F.exists("Data", lambda x: x["Type"] == G.DIAMOND_USE))
            .select(local_event_time(F.col("Date")).alias("event_time"), C.zone_of().alias("zone_id"),
                    F.explode(F.filter("Data", lambda x: x["Type"] == G.DIAMOND_USE)).alias("c"))
            .select("event_time", "zone_id", C.json_long("c.Data", "use").alias("spend"))
            .where(F.col("spend").isNotNull() & F.col("event_time").isNotNull()))
    sums = (uses.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day", "1 day", LOCAL_DAY_START).alias("w"), "zone_id")
            .agg(F.sum("spend").alias("amount")))
    out = sums.select(_local_day(F.col("w.start")).alias("day"), "zone_id", "amount")
    return _run(out, _to_table(table), checkpoint, "append", interval, available_now)


def stream_diamond_spend_watermarked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final daily diamond spend per zone over the action-log landing (two-day lateness)."""
    base = run_folder(spark, "streams/stream_diamond_spend_watermarked")
    table = BatchTable(f"{base}/result")
    diamond_spend_watermarked(table_stream(spark, folder, "user_flow"), table, f"{base}/checkpoint",
                              available_now=True).awaitTermination()
    return table.read(spark).select("day", "zone_id", "amount")


# ---- the saved offset record ------------------------------------------------------------------


def offset_record_stream(messages: DataFrame, counts: BatchTable, records: BatchTable, checkpoint: str,
                         interval: str | None = "5 seconds", available_now: bool = False):
    """Count words per batch, then save per partition the range last consumed.

    The record is a new version per batch (``records/batch_id=N``), written
    only after that batch's counts: the latest version carries forward the
    partitions the batch did not touch, with ``untilOffset`` never moving
    backwards.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts.write(batch_word_count(batch), batch_id)
        ranges = batch_offset_ranges(batch).select("topic", "partition", "from_offset", "until_offset")
        previous = records.read_batch(spark, batch_id - 1) if batch_id else None
        merged = ranges
        if previous is not None:
            carried = previous.select(ranges.columns).join(ranges.select("topic", "partition"), ["topic", "partition"], "left_anti")
            merged = (ranges.alias("r").join(previous.alias("p"), ["topic", "partition"], "left")
                      .select("topic", "partition", F.col("r.from_offset"),
                              F.greatest("r.until_offset", F.coalesce("p.until_offset", "r.until_offset"))
                              .alias("until_offset"))
                      .unionByName(carried))
        record = C.json_record(F.col("topic"), F.col("partition"), F.col("from_offset").alias("fromOffset"),
                               F.col("until_offset").alias("untilOffset"))
        records.write(merged.withColumn("record", record), batch_id)

    return per_batch(messages, with_batch(handle), checkpoint, interval, available_now)


def latest_offset_records(spark: SparkSession, records: BatchTable) -> DataFrame:
    """The newest saved record per topic partition."""
    versions = records.read(spark)
    last = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(last, "batch_id").select("topic", "partition", "from_offset", "until_offset", "record")


def final_offset_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the word stream over the landing and return the saved offset records."""
    base = run_folder(spark, "streams/final_offset_records")
    records = BatchTable(f"{base}/records")
    offset_record_stream(table_stream(spark, folder, "word_messages"), BatchTable(f"{base}/counts"), records,
                         f"{base}/checkpoint", available_now=True).awaitTermination()
    return latest_offset_records(spark, records)


# ---- final results once the whole landing has been read ---------------------------------------

STREAM_RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(decode(value), ' ')) AS word FROM word_messages)
GROUP BY 1
"""

FINAL_OFFSET_RECORDS_ONE_BATCH_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       '{"topic":"' || topic || '","partition":' || partition || ',"fromOffset":' || min("offset")
       || ',"untilOffset":' || (max("offset") + 1) || '}' AS record
FROM word_messages GROUP BY topic, partition
"""


def stream_access_counts_per_minute_sql() -> str:
    from flowdeck.plans.weblog import ACCESS_LOG_TABLE_SQL

    return (f"SELECT date_trunc('minute', ts) AS window_start, status, count(*) AS requests "
            f"FROM ({ACCESS_LOG_TABLE_SQL}) GROUP BY 1, 2")
