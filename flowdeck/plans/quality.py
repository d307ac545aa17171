"""Ingestion and data quality of the action logs, and the daily report run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowdeck.functions import columns as C
from flowdeck.plans import game_reports as G
from flowdeck.session import run_folder
from flowdeck.sinks.tables import ReportTable
from flowdeck.sources.user_flow import read_user_flow

log = logging.getLogger(__name__)

# Time values above this are epoch milliseconds rather than seconds.
MILLIS_THRESHOLD = 100_000_000_000

TYPED_FLOW = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("epoch_sec", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("account", T.LongType()),
    T.StructField("real_account", T.LongType()),
    T.StructField("platform", T.LongType()),
    T.StructField("vip_lv", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("changes", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("zone_id", T.StringType()),
])
TYPED_COLUMNS = ["day", "zone_id", "event_time", "epoch_sec", "op", "account", "real_account",
                 "platform", "vip_lv", "ip", "changes", "file_name"]


def typed_flow(flow: DataFrame) -> DataFrame:
    """Readable actions as typed columns (unreadable rows, with a null Date, excluded)."""
    t = F.col("Time")
    return flow.where(F.col("Date").isNotNull()).select(
        C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
        C.local_time("Date").alias("event_time"),
        F.when(t > MILLIS_THRESHOLD, F.floor(t / 1000)).otherwise(t).cast("bigint").alias("epoch_sec"),
        F.col("Op").alias("op"), F.col("UserData.Uid").alias("account"),
        F.col("UserData.Account").alias("real_account"), F.col("UserData.Platform").alias("platform"),
        F.col("UserData.VipLv").alias("vip_lv"), F.col("UserData.LastVisitIp").alias("ip"),
        F.coalesce(F.size("Data"), F.lit(0)).cast("int").alias("changes"), "file_name")


INGEST_USER_FLOW_SQL = """
SELECT substr(Date, 1, 10) AS day, string_split(file_name, '_')[4] AS zone_id,
       CAST(Date AS TIMESTAMP) AS event_time,
       CASE WHEN Time > 100000000000 THEN Time // 1000 ELSE Time END AS epoch_sec,
       Op AS op, UserData.Uid AS account, UserData.Account AS real_account,
       UserData.Platform AS platform, UserData.VipLv AS vip_lv, UserData.LastVisitIp AS ip,
       CAST(coalesce(len(Data), 0) AS INTEGER) AS changes, file_name
FROM user_flow WHERE Date IS NOT NULL
"""


def ingest_user_flow(flow: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write readable actions to a table partitioned by day and zone.

    Unreadable rows go, unchanged, to the quarantine table. Returns the
    written table, read back with its declared schema (partition values stay
    text: a day is never re-inferred as a date).
    """
    flow.where(F.col("Date").isNull()).write.mode("append").parquet(quarantine_path)
    # Rebalance: adaptive execution sizes the write tasks evenly by (day, zone),
    # splitting a hot zone-day and merging small ones, so files stay near the
    # advisory partition size however skewed the input is.
    (typed_flow(flow).hint("rebalance", "day", "zone_id")
     .write.mode("append").partitionBy("day", "zone_id").parquet(table_path))
    spark = flow.sparkSession
    return spark.read.schema(TYPED_FLOW).parquet(table_path).select(*TYPED_COLUMNS)


def ingest_user_flow_job(spark: SparkSession, folder: str, table_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Ingest the folder's action logs into a new typed table."""
    base = run_folder(spark, "tables/user_flow_typed")
    return ingest_user_flow(read_user_flow(spark, folder), table_path or f"{base}/table",
                            quarantine_path or f"{base}/quarantine")


def user_flow_quality_report(flow: DataFrame) -> DataFrame:
    """Per delivered file: unreadable, repeated, account-less, millisecond and late rows.

    Repeats are counted by grouping SHA-256 digests of whole rows (nulls
    equal), so neither texts nor change arrays are shuffled.
    """
    readable = F.col("Date").isNotNull()
    file_month = F.regexp_extract("file_name", r"_([^_]*)\.json$", 1)
    marks = {"unreadable": ~readable, "no_account": readable & F.col("UserData.Uid").isNull(),
             "millis_time": F.col("Time") > MILLIS_THRESHOLD, "late": readable & (C.month_of("Date") != file_month)}
    digest = F.sha2(F.to_json(F.struct(*flow.columns), {"ignoreNullFields": "false"}), 256)
    copies = (flow.select("file_name", digest.alias("_digest"), *[mark.alias(name) for name, mark in marks.items()])
              .groupBy("file_name", "_digest", *marks).agg(F.count(F.lit(1)).alias("_copies")))
    per_file = copies.groupBy("file_name").agg(
        F.sum("_copies").alias("rows"), F.sum(F.col("_copies") - 1).alias("repeated"),
        *[F.sum(F.when(F.col(name), F.col("_copies")).otherwise(0)).alias(name) for name in marks])
    return per_file.select("file_name", *[F.col(c).cast("bigint").alias(c) for c in
                                         ["rows", "unreadable", "repeated", "no_account", "millis_time", "late"]])


USER_FLOW_QUALITY_REPORT_SQL = """
WITH distinct_rows AS (
    SELECT file_name, count(*) AS d FROM (SELECT DISTINCT * FROM user_flow) GROUP BY file_name
)
SELECT f.file_name, count(*) AS rows,
       count(*) FILTER (WHERE Date IS NULL) AS unreadable,
       count(*) - any_value(d.d) AS repeated,
       count(*) FILTER (WHERE Date IS NOT NULL AND UserData.Uid IS NULL) AS no_account,
       count(*) FILTER (WHERE Time > 100000000000) AS millis_time,
       count(*) FILTER (WHERE Date IS NOT NULL
                        AND substr(Date, 1, 7) <> regexp_extract(f.file_name, '_([^_]*)\\.json$', 1)) AS late
FROM user_flow f JOIN distinct_rows d ON f.file_name = d.file_name
GROUP BY f.file_name
"""


def user_flow_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts per delivered file of the folder's action logs."""
    return user_flow_quality_report(read_user_flow(spark, folder))


# The five daily reports, in the order they are produced.
DAILY_REPORTS = [
    ("daily_active_accounts", G.daily_active_accounts),
    ("daily_account_ips", G.daily_account_ips),
    ("daily_vip_levels", G.daily_vip_levels),
    ("recharge_orders", G.recharge_orders),
    ("daily_diamond_spend", G.daily_diamond_spend),
]

REPORT_FIELDS = ["Date", "Op", "Data", "UserData", "file_name"]


def report_input(flow: DataFrame) -> DataFrame:
    """The narrow projection all five reports read.

    Only the columns they use are kept, and change arrays are cut to what
    they need: every change of a recharge order, and diamond-use changes of
    other actions.
    """
    kept = F.when(F.col("Op") == "SettleOrder", F.col("Data")).otherwise(
        F.filter("Data", lambda x: x["Type"] == G.DIAMOND_USE))
    user = F.struct(*[F.col(f"UserData.{f}").alias(f) for f in ["LastVisitIp", "Platform", "Uid", "VipLv"]])
    return flow.select("Date", "Op", kept.alias("Data"), F.when(F.col("UserData").isNotNull(), user).alias("UserData"),
                       "file_name")


def append_daily_reports(flow: DataFrame, tables: dict[str, ReportTable] | None = None,
                         stage_path: str | None = None, parallel: int = 5) -> dict[str, DataFrame]:
    """Read the logs once, append the five daily reports, return the appended rows of each.

    The narrow projection is written once to the work folder; each report
    then scans that small table instead of re-reading and re-parsing the
    raw logs. The five appends are independent Spark jobs and are submitted
    from ``parallel`` threads, so small reports do not wait for large ones.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = flow.sparkSession
    path = stage_path or run_folder(spark, "stage/daily_reports")
    report_input(flow).write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)

    def produce(item):
        name, report = item
        return name, ((tables or {}).get(name) or ReportTable.in_work_root(spark, name)).append(report(staged))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(produce, DAILY_REPORTS))


def daily_reports_run(flow: DataFrame, tables: dict[str, ReportTable] | None = None,
                      stage_path: str | None = None, parallel: int = 5) -> DataFrame:
    """Append the five daily reports of ``flow``; return how many rows each gained."""
    appended = append_daily_reports(flow, tables, stage_path, parallel)
    counts = [(name, rows.count()) for name, rows in appended.items()]
    log.info("daily reports appended: %s", counts)
    return flow.sparkSession.createDataFrame(counts, "report string, rows_written bigint")


def daily_reports_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Produce the five daily reports from one read of the folder's action logs."""
    return daily_reports_run(read_user_flow(spark, folder))


DAILY_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows_written FROM ({sql})"
    for name, sql in [
        ("daily_active_accounts", G.DAILY_ACTIVE_ACCOUNTS_SQL),
        ("daily_account_ips", G.DAILY_ACCOUNT_IPS_SQL),
        ("daily_vip_levels", G.DAILY_VIP_LEVELS_SQL),
        ("recharge_orders", G.RECHARGE_ORDERS_SQL),
        ("daily_diamond_spend", G.DAILY_DIAMOND_SPEND_SQL),
    ])
