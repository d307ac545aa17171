"""Web visits and search logins, written while both logs keep arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.plans.weblog import ACCESS_LOG_TABLE_SQL, ACCESS_VISITOR_SESSIONS_SQL, access_visitor_sessions, parse_access_lines
from flowdeck.session import run_folder
from flowdeck.sinks.tables import stage
from flowdeck.sources.streams import table_stream
from flowdeck.streaming.runner import per_batch, with_batch
from flowdeck.streaming.stateful import local_event_time, unique_messages
from flowdeck.streaming.tables import BatchTable

LOCAL_SECONDS = 8 * 3600  # local time is UTC+8
GAP_MINUTES = 30
LATE_MINUTES = 30
VISIT_COLUMNS = ["ip", "visit_start", "visit_end", "requests", "paths", "from_search"]


def broker_local_time(timestamp: Column) -> Column:
    """A broker's timestamp as local wall-clock time."""
    return C.epoch_ms_to_ntz(F.unix_millis(timestamp) + LOCAL_SECONDS * 1000)


# ---- visits, each written once it has ended ------------------------------------------------


def visitor_session_stream(messages: DataFrame, visits: BatchTable, waiting: BatchTable, checkpoint: str,
                           interval: str | None = "3 seconds", available_now: bool = False):
    """Write every visit of the access log to ``visits`` as soon as no request can extend it.

    Messages must arrive in order of their timestamp. A request that reaches
    the topic over ``LATE_MINUTES`` after its time is dropped, so a visit has
    ended when a message is newer than its last request by that and the gap.
    Requests of open visits wait in ``waiting``, which keeps one version per
    batch: a retried batch starts from the version before and replaces its own.
    """
    late, gap = (F.expr(f"INTERVAL {minutes} MINUTES") for minutes in (LATE_MINUTES, GAP_MINUTES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = broker_local_time(F.col("timestamp"))
        parsed = parse_access_lines(batch).where("_ok").join(
            batch.select("topic", "partition", "offset", arrived.alias("arrived")), ["topic", "partition", "offset"])
        requests = parsed.where((F.col("ts") >= F.col("arrived") - late) & F.col("ip").isNotNull()) \
            .select("ip", "ts", "path", "search_query")
        clock = F.lit(batch.agg(F.max(arrived)).first()[0])
        if batch_id:
            requests = requests.unionByName(waiting.read_batch(spark, batch_id - 1))
        requests = stage(requests, "open_requests")
        known = stage(access_visitor_sessions(requests, GAP_MINUTES), "open_visits")
        ended = F.coalesce(F.col("visit_end") + gap + late < clock.cast("timestamp_ntz"), F.lit(False))
        visits.write(known.where(ended), batch_id)
        still_open = known.where(~ended).select(F.col("ip").alias("_ip"), "visit_start", "visit_end")
        waiting.write(requests.join(still_open, (F.col("ip") == F.col("_ip")) & F.col("ts").between(
            F.col("visit_start"), F.col("visit_end")), "left_semi"), batch_id)

    # Copies of a message bear its timestamp, so they arrive next to it and soon leave the state.
    return per_batch(unique_messages(messages, "1 hour"), with_batch(handle), checkpoint, interval, available_now)


STREAM_VISITOR_SESSIONS_SQL = f"""
WITH arrived AS (
    SELECT DISTINCT topic, partition, "offset", CAST(timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 8 HOUR AS landed_at
    FROM access_messages
), in_time AS (
    SELECT r.* FROM ({ACCESS_LOG_TABLE_SQL}) r JOIN arrived a USING (topic, partition, "offset")
    WHERE r.ts >= a.landed_at - INTERVAL 30 MINUTE
)
SELECT * FROM ({ACCESS_VISITOR_SESSIONS_SQL.replace(ACCESS_LOG_TABLE_SQL, "SELECT * FROM in_time")})
WHERE visit_end + INTERVAL 60 MINUTE < (SELECT max(landed_at) FROM arrived)
"""


def stream_visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ended visits of the access topic's landing."""
    base = run_folder(spark, "streams/stream_visitor_sessions")
    visits = BatchTable(f"{base}/visits")
    visitor_session_stream(table_stream(spark, folder, "access_messages"), visits, BatchTable(f"{base}/waiting"),
                           f"{base}/checkpoint", available_now=True).awaitTermination()
    return visits.read(spark).select(VISIT_COLUMNS)


# ---- logins that follow a search -------------------------------------------------------------


def search_login_stream(messages: DataFrame, logins: DataFrame, table: BatchTable, checkpoint: str,
                        within_minutes: int = 60, lateness: str = "5 days 1 hour", interval: str | None = None,
                        available_now: bool = False):
    """Write each pair of a web search and a game login that follows from the same IP within ``within_minutes``.

    Either side may come first. Both wait in Spark's state until the slower
    log has passed their time by ``lateness``; then they can't find a match any
    more and are forgotten. Pairs are joined by IP and hour, so a busy IP is
    spread over many tasks.
    """
    text = parse_access_lines(messages).where("_ok AND search_query IS NOT NULL AND ip IS NOT NULL").select(
        "topic", "partition", "offset", "ip", "search_query", local_event_time(F.date_format("ts", "yyyy-MM-dd HH:mm:ss")).alias("searched"))
    searches = text.withWatermark("searched", lateness).dropDuplicates(["topic", "partition", "offset", "searched"])
    hour = F.floor(F.unix_seconds("searched") / 3600)
    spans = F.sequence(hour, F.floor((F.unix_seconds("searched") + within_minutes * 60) / 3600))
    searches = searches.withColumn("hour", F.explode(spans))

    begun = F.filter("Data", lambda change: change["Type"] == "UserLogin")
    entered = (logins.select(F.col("UserData.Uid").alias("account"), F.col("UserData.LastVisitIp").alias("login_ip"),
                             F.explode(begun).alias("change"))
               .select("account", "login_ip", F.timestamp_seconds(C.json_long("change.Data", "Time")).alias("logged_in"))
               .where("account IS NOT NULL AND login_ip IS NOT NULL AND logged_in IS NOT NULL"))
    entered = (entered.withWatermark("logged_in", lateness).dropDuplicates(["account", "login_ip", "logged_in"])
               .withColumn("login_hour", F.floor(F.unix_seconds("logged_in") / 3600)))
    pairs = searches.join(entered, F.expr(
        f"ip = login_ip AND hour = login_hour AND logged_in >= searched AND logged_in <= searched + INTERVAL {int(within_minutes)} MINUTES"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select(
            "topic", "partition", "offset", "ip", "search_query", broker_local_time(F.col("searched")).alias("searched_at"),
            "account", broker_local_time(F.col("logged_in")).alias("login_at")), batch_id)

    return per_batch(pairs, handle, checkpoint, interval, available_now)


STREAM_SEARCH_LOGINS_SQL = f"""
WITH changes AS (
    SELECT UserData.Uid AS account, UserData.LastVisitIp AS ip, unnest(Data) AS d FROM login_flow
), logins AS (
    SELECT DISTINCT account, ip, make_timestamp((CAST(json_extract_string(d.Data, '$.Time') AS BIGINT) + 28800) * 1000000) AS login_at
    FROM changes WHERE d.Type = 'UserLogin' AND regexp_full_match(json_extract_string(d.Data, '$.Time'), '-?[0-9]+')
    AND account IS NOT NULL AND ip IS NOT NULL
)
SELECT s.topic, s.partition, s."offset", s.ip, s.search_query, s.ts AS searched_at, l.account, l.login_at
FROM ({ACCESS_LOG_TABLE_SQL}) s JOIN logins l ON l.ip = s.ip AND l.login_at >= s.ts AND l.login_at <= s.ts + INTERVAL 60 MINUTE
WHERE s.search_query IS NOT NULL
"""


def stream_search_logins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Searches matched to logins, from the folder's access and login logs read as streams."""
    base = run_folder(spark, "streams/stream_search_logins")
    table = BatchTable(f"{base}/pairs")
    search_login_stream(table_stream(spark, folder, "access_messages"), table_stream(spark, folder, "login_flow"), table,
                        f"{base}/checkpoint", available_now=True).awaitTermination()
    return table.read(spark).drop("batch_id")
