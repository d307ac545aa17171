"""The five daily game reports and the per-second change listing.

Input is the action log (``user_flow``): one row per player action, with
``UserData.Uid`` as the role the reports call "account" and the zone taken
from the name of the file the row was delivered in.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.sinks.tables import ReportTable, stage
from flowdeck.sources.user_flow import read_user_flow

log = logging.getLogger(__name__)

DIAMOND_USE = "UseDiamond"


def with_day_zone(flow: DataFrame) -> DataFrame:
    """Add ``day`` (first 10 characters of Date) and ``zone_id`` (from the file name)."""
    return flow.withColumn("day", C.day_of("Date")).withColumn("zone_id", C.zone_of("file_name"))


def daily_active_accounts(flow: DataFrame) -> DataFrame:
    """Distinct non-null roles per (day, zone); all-null groups give 0.

    Spark plans the distinct count as a partial aggregate on
    (day, zone, role) before the shuffle, so a role with millions of actions
    crosses the network once per map task, not once per action.
    """
    return (flow.select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                        F.col("UserData.Uid").alias("account"))
            .groupBy("day", "zone_id")
            .agg(F.count_distinct("account").alias("active_accounts")))


DAILY_ACTIVE_ACCOUNTS_SQL = """
SELECT substr(Date, 1, 10) AS day, string_split(file_name, '_')[4] AS zone_id,
       count(DISTINCT UserData.Uid) AS active_accounts
FROM user_flow
GROUP BY 1, 2
"""


def daily_account_ips(flow: DataFrame) -> DataFrame:
    """Distinct (day, zone, login IP, role) with a non-null IP; '' is a value."""
    return (flow.select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                        F.col("UserData.LastVisitIp").alias("ip"), F.col("UserData.Uid").alias("account"))
            .where(F.col("ip").isNotNull())
            .distinct())


DAILY_ACCOUNT_IPS_SQL = """
SELECT DISTINCT substr(Date, 1, 10) AS day, string_split(file_name, '_')[4] AS zone_id,
       UserData.LastVisitIp AS ip, UserData.Uid AS account
FROM user_flow
WHERE UserData.LastVisitIp IS NOT NULL
"""


def daily_vip_levels(flow: DataFrame) -> DataFrame:
    """Distinct (day, zone, role, VIP level): a level change gives one row per level."""
    return (flow.select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                        F.col("UserData.Uid").alias("account"), F.col("UserData.VipLv").alias("vip_lv"))
            .distinct())


DAILY_VIP_LEVELS_SQL = """
SELECT DISTINCT substr(Date, 1, 10) AS day, string_split(file_name, '_')[4] AS zone_id,
       UserData.Uid AS account, UserData.VipLv AS vip_lv
FROM user_flow
"""


def recharge_orders(flow: DataFrame) -> DataFrame:
    """One row per ``SettleOrder`` action, repeats kept, with its summed amount.

    The amount adds the ``Amount`` key of every change payload of the action,
    whatever the change type, as exact DECIMAL(18,2). It is a pure per-row
    projection: a scan, a pushed-down filter on ``Op`` and no shuffle.
    """
    return (flow.where(F.col("Op") == "SettleOrder")
            .select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                    C.sum_json_decimal("Data", "Amount").alias("amount"),
                    F.col("UserData.Uid").alias("account"), F.col("UserData.Platform").alias("platform")))


RECHARGE_ORDERS_SQL = """
SELECT substr(Date, 1, 10) AS day, string_split(file_name, '_')[4] AS zone_id,
       CAST(coalesce(list_sum(list_transform(Data, lambda d: coalesce(
           TRY_CAST(json_extract_string(d.Data, '$.Amount') AS DECIMAL(18, 2)), 0))), 0) AS DECIMAL(18, 2)) AS amount,
       UserData.Uid AS account, UserData.Platform AS platform
FROM user_flow
WHERE Op = 'SettleOrder'
"""


def diamond_uses(flow: DataFrame) -> DataFrame:
    """One row per ``UseDiamond`` change: ``day, zone_id, account, spend``.

    ``spend`` is the integer under ``use``, null when the payload lacks it
    (legacy payloads carry ``give``). Non-diamond changes are removed inside
    the array before it is exploded, so only matching changes become rows.
    """
    kept = F.filter("Data", lambda x: x["Type"] == DIAMOND_USE)
    narrow = flow.select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                         F.col("UserData.Uid").alias("account"), "Data")
    return (narrow.where(F.exists("Data", lambda x: x["Type"] == DIAMOND_USE))
            .select("day", "zone_id", "account", F.explode(kept).alias("change"))
            .select("day", "zone_id", "account", C.json_long("change.Data", "use").alias("spend")))


def daily_diamond_spend_with_skips(flow: DataFrame) -> DataFrame:
    """Per (day, zone): diamonds spent, changes counted and changes skipped."""
    return (diamond_uses(flow).groupBy("day", "zone_id")
            .agg(F.sum("spend").alias("amount"), F.count("spend").alias("counted"),
                 F.count_if(F.col("spend").isNull()).alias("skipped")))


def daily_diamond_spend(flow: DataFrame) -> DataFrame:
    """Diamonds spent per (day, zone) over every ``UseDiamond`` change, any action."""
    return (daily_diamond_spend_with_skips(flow).where(F.col("counted") > 0)
            .select("day", "zone_id", "amount"))


DAILY_DIAMOND_SPEND_SQL = """
WITH changes AS (
    SELECT Date, file_name, unnest(Data) AS d FROM user_flow
), spends AS (
    SELECT substr(Date, 1, 10) AS day, string_split(file_name, '_')[4] AS zone_id,
           json_extract_string(d.Data, '$.use') AS u
    FROM changes WHERE d.Type = 'UseDiamond'
)
SELECT day, zone_id, CAST(sum(CAST(u AS BIGINT)) AS BIGINT) AS amount
FROM spends
WHERE regexp_full_match(u, '-?[0-9]+')
GROUP BY 1, 2
"""


def changes_at_second(flow: DataFrame, at: str) -> DataFrame:
    """Every state change of the actions logged at local second ``at``."""
    return (flow.where(F.col("Date") == at)
            .select(F.col("Date").alias("date_time"), F.col("Op").alias("op"),
                    F.col("UserData.Uid").alias("account"), "file_name",
                    F.inline("Data"))
            .select("date_time", "op", "account", "file_name",
                    F.col("Type").alias("change_type"), F.col("Data").alias("change_data")))


def actions_at_second(flow: DataFrame, at: str) -> DataFrame:
    """The actions logged at local second ``at``, one row per action with its changes as an array."""
    return (flow.where(F.col("Date") == at)
            .select(F.col("Date").alias("date_time"), F.col("Op").alias("op"),
                    F.col("UserData.Uid").alias("account"), "file_name", F.col("Data").alias("changes")))


# A local second present in the sample action logs.
SAMPLE_SECOND = "2024-03-01 11:13:40"

CHANGES_AT_SECOND_SQL = """
WITH hits AS (
    SELECT Date, Op, UserData.Uid AS account, file_name, unnest(Data) AS d
    FROM user_flow WHERE Date = '{at}'
)
SELECT Date AS date_time, Op AS op, account, file_name, d.Type AS change_type, d.Data AS change_data
FROM hits
"""


# ---- jobs over a folder of landed tables ---------------------------------


def _report(spark: SparkSession, name: str, result: DataFrame, table: ReportTable | None) -> DataFrame:
    return (table or ReportTable.in_work_root(spark, name)).append(result)


def daily_active_accounts_job(spark: SparkSession, folder: str, table: ReportTable | None = None) -> DataFrame:
    """Append daily active accounts to the account report; return the rows added."""
    return _report(spark, "daily_active_accounts", daily_active_accounts(read_user_flow(spark, folder)), table)


def daily_account_ips_job(spark: SparkSession, folder: str, table: ReportTable | None = None) -> DataFrame:
    """Append the day/zone/IP/role combinations to the IP report."""
    return _report(spark, "daily_account_ips", daily_account_ips(read_user_flow(spark, folder)), table)


def daily_vip_levels_job(spark: SparkSession, folder: str, table: ReportTable | None = None) -> DataFrame:
    """Append the VIP levels seen per day to the VIP report."""
    return _report(spark, "daily_vip_levels", daily_vip_levels(read_user_flow(spark, folder)), table)


def recharge_orders_job(spark: SparkSession, folder: str, table: ReportTable | None = None) -> DataFrame:
    """Append one row per recharge order to the recharge report."""
    return _report(spark, "recharge_orders", recharge_orders(read_user_flow(spark, folder)), table)


def daily_diamond_spend_job(spark: SparkSession, folder: str, table: ReportTable | None = None) -> DataFrame:
    """Append daily diamond spend to its report and log the skipped changes."""
    totals = stage(daily_diamond_spend_with_skips(read_user_flow(spark, folder)), "diamond_spend")
    skipped = totals.agg(F.sum("skipped")).first()[0] or 0
    log.warning("daily_diamond_spend: %d diamond-use changes lack an integer 'use' and were skipped", skipped)
    report = totals.where(F.col("counted") > 0).select("day", "zone_id", "amount")
    return _report(spark, "daily_diamond_spend", report, table)


def changes_at_second_job(spark: SparkSession, folder: str, at: str = SAMPLE_SECOND) -> DataFrame:
    """Changes of the actions logged at one second (default: a sample second)."""
    return changes_at_second(read_user_flow(spark, folder), at)
