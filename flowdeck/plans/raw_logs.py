"""The five daily reports straight from raw JSON log files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.plans.quality import append_daily_reports
from flowdeck.sinks.tables import ReportTable
from flowdeck.sources.user_flow import read_user_flow_json

# The column that a report's total adds up; the others list combinations.
TOTALS = {"daily_active_accounts": "active_accounts", "recharge_orders": "amount", "daily_diamond_spend": "amount"}


def report_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Per (report, day, zone): its rows and the exact sum of its figure, null where it has none."""
    def one(name: str, rows: DataFrame) -> DataFrame:
        figure = F.col(TOTALS[name]) if name in TOTALS else F.lit(None)
        return (rows.groupBy("day", "zone_id")
                .agg(F.count(F.lit(1)).alias("report_rows"), F.sum(figure.cast("decimal(18,2)")).cast("decimal(28,2)").alias("total"))
                .select(F.lit(name).alias("report"), "day", "zone_id", "report_rows", "total"))

    return reduce(DataFrame.unionByName, (one(name, rows) for name, rows in reports.items()))


def reports_from_json_logs(spark: SparkSession, paths: str | list[str],
                           tables: dict[str, ReportTable] | None = None) -> DataFrame:
    """Append the five daily reports of the log files at ``paths``; return their totals per day and zone.

    Paths may be folders or globs. The zone comes from each file's name. The
    files are parsed once: a narrow projection of them feeds all five reports.
    """
    return report_totals(append_daily_reports(read_user_flow_json(spark, paths), tables))
