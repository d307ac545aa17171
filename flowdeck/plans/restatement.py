"""Correct reported days once late rows have arrived.

Game servers deliver a row of March in the file of April if it was held up over
the month's end. Reports made before that lack it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.plans import game_reports as G
from flowdeck.plans.game_metrics import ZONE_SQL
from flowdeck.session import run_folder
from flowdeck.sinks.tables import FigureTable, stage
from flowdeck.sources.user_flow import read_user_flow

FIGURES = ["accounts", "recharge", "spend"]


def day_figures(flow: DataFrame) -> DataFrame:
    """Per (day, zone): late rows, and each figure ``_before`` they arrived and ``_after``.

    Rows are first added up per role, so the busiest role is a few rows when
    its day is counted. One read of the log gives both versions.
    """
    file_month = F.regexp_extract("file_name", r"_([^_]*)\.json$", 1)
    spend = F.aggregate(
        F.filter(F.coalesce("Data", F.array().cast("array<struct<Type:string,Data:string>>")),
                 lambda change: change["Type"] == G.DIAMOND_USE), F.lit(0).cast("long"),
        lambda total, change: total + F.coalesce(C.json_long(change["Data"], "use"), F.lit(0)))
    rows = flow.where(F.col("Date").isNotNull()).select(
        C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"), (file_month > C.month_of("Date")).alias("late"),
        F.col("UserData.Uid").alias("account"), spend.alias("spend"),
        F.when(F.col("Op") == "SettleOrder", C.sum_json_decimal("Data", "Amount")).alias("recharge"))
    on_time = ~F.col("late")
    roles = rows.groupBy("day", "zone_id", "account").agg(
        F.count_if("late").alias("late_rows"), F.max(on_time).alias("seen"),
        *[part for name in ("recharge", "spend") for part in (
            F.sum(F.when(on_time, F.col(name))).alias(f"{name}_before"), F.sum(name).alias(f"{name}_after"))])
    known = F.col("account").isNotNull()
    nothing = F.lit(0).cast("decimal(28,2)")
    return roles.groupBy("day", "zone_id").agg(
        F.sum("late_rows").alias("late_rows"),
        F.count_if(known & F.col("seen")).alias("accounts_before"), F.count_if(known).alias("accounts_after"),
        *[F.coalesce(F.sum(f"recharge_{when}"), nothing).cast("decimal(28,2)").alias(f"recharge_{when}")
          for when in ("before", "after")],
        *[F.coalesce(F.sum(f"spend_{when}"), F.lit(0)).cast("long").alias(f"spend_{when}") for when in ("before", "after")])


def figures_of(days: DataFrame, when: str) -> DataFrame:
    """The report rows of :func:`day_figures`, as of ``when`` (``before`` or ``after``)."""
    return days.select("day", "zone_id", *[F.col(f"{name}_{when}").alias(name) for name in FIGURES])


def restate_late_days(flow: DataFrame, report: FigureTable) -> DataFrame:
    """Correct ``report`` for all (day, zone) pairs with late rows; return their figures before and after."""
    late = stage(day_figures(flow).where("late_rows > 0"), "late_days")
    report.correct(figures_of(late, "after"))
    return late


RESTATE_LATE_DAYS_SQL = f"""
WITH flagged AS (
    SELECT *, substr(Date, 1, 10) AS day, {ZONE_SQL} AS zone_id,
           regexp_extract(file_name, '_([^_]*)\\.json$', 1) > substr(Date, 1, 7) AS late
    FROM user_flow WHERE Date IS NOT NULL
), accounts AS (
    SELECT day, zone_id, count(*) FILTER (WHERE late) AS late_rows,
           count(DISTINCT UserData.Uid) FILTER (WHERE NOT late) AS accounts_before,
           count(DISTINCT UserData.Uid) AS accounts_after
    FROM flagged GROUP BY 1, 2
), orders AS (
    SELECT day, zone_id, late, coalesce(list_sum(list_transform(Data, lambda d: coalesce(
           TRY_CAST(json_extract_string(d.Data, '$.Amount') AS DECIMAL(18, 2)), 0))), 0) AS amount
    FROM flagged WHERE Op = 'SettleOrder'
), recharge AS (
    SELECT day, zone_id, sum(amount) FILTER (WHERE NOT late) AS before, sum(amount) AS after FROM orders GROUP BY 1, 2
), uses AS (
    SELECT day, zone_id, late, unnest(Data) AS d FROM flagged
), spend AS (
    SELECT day, zone_id, sum(CAST(json_extract_string(d.Data, '$.use') AS BIGINT)) FILTER (WHERE NOT late) AS before,
           sum(CAST(json_extract_string(d.Data, '$.use') AS BIGINT)) AS after
    FROM uses WHERE d.Type = 'UseDiamond' AND regexp_full_match(json_extract_string(d.Data, '$.use'), '-?[0-9]+')
    GROUP BY 1, 2
)
SELECT a.day, a.zone_id, late_rows, accounts_before, accounts_after,
       CAST(coalesce(r.before, 0) AS DECIMAL(28, 2)) AS recharge_before,
       CAST(coalesce(r.after, 0) AS DECIMAL(28, 2)) AS recharge_after,
       CAST(coalesce(s.before, 0) AS BIGINT) AS spend_before, CAST(coalesce(s.after, 0) AS BIGINT) AS spend_after
FROM accounts a
LEFT JOIN recharge r ON r.day = a.day AND r.zone_id IS NOT DISTINCT FROM a.zone_id
LEFT JOIN spend s ON s.day = a.day AND s.zone_id IS NOT DISTINCT FROM a.zone_id
WHERE late_rows > 0
"""


def restate_late_days_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Correct the day figures at ``path`` from the folder's action logs.

    Without a path, a new table is first filled with the figures of the rows that were on time.
    """
    flow = read_user_flow(spark, folder)
    report = FigureTable(path or f"{run_folder(spark, 'reports/day_figures')}/table", ["day", "zone_id"])
    if path is None:
        report.correct(figures_of(day_figures(flow), "before"))
    return restate_late_days(flow, report)
