"""Which web searches bring new players to the game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.operators.ordered import latest_match
from flowdeck.plans.weblog import ACCESS_LOG_TABLE_SQL, access_log_table
from flowdeck.sources.tables import read_table
from flowdeck.sources.user_flow import read_user_flow

CREDIT_HOURS = 168


def role_origins(flow: DataFrame) -> DataFrame:
    """``account, created, ip``: second and login IP of every role's creation (the smallest IP of that second)."""
    created = flow.where((F.col("Op") == "CreateRole") & F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())
    # Nulls are the smallest fields of a struct, so rows without an IP must not hide those with one.
    first = F.min(F.struct("Date", F.col("UserData.LastVisitIp").isNull().alias("none"), F.col("UserData.LastVisitIp").alias("ip")))
    return (created.groupBy(F.col("UserData.Uid").alias("account")).agg(first.alias("first"))
            .select("account", C.local_time("first.Date").alias("created"), "first.ip"))


def search_signup_attribution(flow: DataFrame, access: DataFrame, hours: int = CREDIT_HOURS) -> DataFrame:
    """Per web search: the new roles whose IP it last brought to the site before they were created.

    A search counts for ``hours`` hours. Roles without such a search are
    counted in one row whose search is null.
    """
    roles = role_origins(flow)
    visits = access.where("search_query IS NOT NULL").select(
        "ip", F.col("ts").alias("created"), F.struct("search_host", "search_query").alias("search"))
    credited = latest_match(roles, visits, "ip", "created", "search", F.expr(f"INTERVAL {int(hours)} HOURS"))
    # Roles are counted per IP and second first: the join then meets few rows of a busy IP.
    made = roles.groupBy("ip", "created").agg(F.count(F.lit(1)).alias("roles"))
    joined = made.join(credited.where("search IS NOT NULL"), ["ip", "created"], "left")
    return (joined.groupBy("search.search_host", "search.search_query")
            .agg(F.sum("roles").alias("new_roles")))


SEARCH_SIGNUP_ATTRIBUTION_SQL = f"""
WITH created AS (
    SELECT UserData.Uid AS account, Date, UserData.LastVisitIp AS ip FROM user_flow
    WHERE Op = 'CreateRole' AND Date IS NOT NULL AND UserData.Uid IS NOT NULL
), roles AS (
    SELECT c.account, CAST(c.Date AS TIMESTAMP) AS created, min(c.ip) AS ip
    FROM created c JOIN (SELECT account, min(Date) AS Date FROM created GROUP BY 1) f USING (account, Date) GROUP BY 1, 2
), visits AS (
    SELECT ip, ts, search_host, search_query FROM ({ACCESS_LOG_TABLE_SQL}) WHERE search_query IS NOT NULL
), credited AS (
    SELECT r.account, v.search_host, v.search_query,
           row_number() OVER (PARTITION BY r.account ORDER BY v.ts DESC, v.search_host NULLS FIRST, v.search_query) AS n
    FROM roles r LEFT JOIN visits v ON v.ip = r.ip AND v.ts <= r.created AND v.ts >= r.created - INTERVAL 168 HOUR
)
SELECT search_host, search_query, count(*) AS new_roles FROM credited WHERE n = 1 GROUP BY 1, 2
"""


def search_signup_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """New roles per web search, from the folder's action and access logs."""
    return search_signup_attribution(read_user_flow(spark, folder), access_log_table(read_table(spark, folder, "access_messages")))
