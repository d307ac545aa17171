"""Login IPs: location lookups, the IP dimension and IP-based groupings.

The dimension (``ip_geo``) holds resolved IPs; ``geo_answers`` holds what
the location service replied. Refreshing the dimension is an anti join
(IPs seen but not resolved) followed by an equi join to the best answer,
both planned by Spark: broadcast when the measured side is small enough,
a shuffle join otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck import schemas
from flowdeck.functions import columns as C
from flowdeck.operators.graph import connected_components
from flowdeck.plans import game_reports as G
from flowdeck.session import run_folder
from flowdeck.sinks.tables import ReportTable
from flowdeck.sources.tables import read_table
from flowdeck.sources.user_flow import read_user_flow

ZONE_SQL = "string_split(file_name, '_')[4]"

# Refresh cut-off used by the sample runs: IPs seen strictly after this day.
SAMPLE_AFTER_DAY = "2024-04-01"


def unresolved_ips(ip_facts: DataFrame, geo_dim: DataFrame, after_day: str) -> DataFrame:
    """Distinct IPs seen strictly after ``after_day`` that the dimension lacks.

    A null IP in the dimension never matches anything (unlike ``NOT IN``,
    which a single null would empty).
    """
    seen = ip_facts.where(F.col("day") > after_day).select("ip").distinct()
    known = geo_dim.select("ip").where(F.col("ip").isNotNull())
    return seen.join(known, "ip", "left_anti")


UNRESOLVED_IPS_SQL = f"""
WITH facts AS ({G.DAILY_ACCOUNT_IPS_SQL})
SELECT DISTINCT ip FROM facts
WHERE day > '{SAMPLE_AFTER_DAY}' AND ip NOT IN (SELECT ip FROM ip_geo WHERE ip IS NOT NULL)
"""


def best_answers(geo_answers: DataFrame) -> DataFrame:
    """One successful answer per IP: the latest, ties broken by the smallest attributes.

    Attributes compare as text in column order, a null before any text.
    """
    ok = geo_answers.where((F.col("code") == 0) & F.col("data.ip").isNotNull())
    order = F.struct(-F.unix_micros(F.col("asked_at")), *[F.col(f"data.{a}") for a in schemas.GEO_ATTRIBUTES])
    best = ok.groupBy(F.col("data.ip").alias("ip")).agg(F.min_by("data", order).alias("d"))
    return best.select("ip", *[F.col(f"d.{a}").alias(a) for a in schemas.GEO_ATTRIBUTES])


def enrich_ips(ips: DataFrame, geo_answers: DataFrame) -> DataFrame:
    """The twelve location attributes for each IP with a successful answer."""
    return ips.select("ip").join(best_answers(geo_answers), "ip")


_ATTRS_SQL = ", ".join(f"data.{a} AS {a}" for a in schemas.GEO_ATTRIBUTES)
_ORDER_SQL = ", ".join(f"data.{a} NULLS FIRST" for a in schemas.GEO_ATTRIBUTES)

ENRICH_IPS_SQL = f"""
WITH ips AS ({UNRESOLVED_IPS_SQL}),
ranked AS (
    SELECT data.ip AS ip, {_ATTRS_SQL},
           row_number() OVER (PARTITION BY data.ip ORDER BY asked_at DESC, {_ORDER_SQL}) AS rn
    FROM geo_answers WHERE code = 0 AND data.ip IS NOT NULL
)
SELECT r.ip, {", ".join(schemas.GEO_ATTRIBUTES)} FROM ranked r JOIN ips USING (ip) WHERE rn = 1
"""


def ip_country(geo_dim: DataFrame) -> DataFrame:
    """``ip, country``: the smallest non-null country per IP of the dimension."""
    return (geo_dim.where(F.col("ip").isNotNull() & F.col("country").isNotNull())
            .groupBy("ip").agg(F.min("country").alias("country")))


def active_accounts_by_country(ip_facts: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Distinct roles per (day, country), each counted in every country its IPs map to."""
    countries = geo_dim.where(F.col("ip").isNotNull() & F.col("country").isNotNull()) \
        .select("ip", "country").distinct()
    facts = ip_facts.where(F.col("account").isNotNull()).select("day", "ip", "account")
    return (facts.join(countries, "ip", "left")
            .groupBy("day", "country").agg(F.count_distinct("account").alias("accounts")))


ACTIVE_ACCOUNTS_BY_COUNTRY_SQL = f"""
WITH facts AS ({G.DAILY_ACCOUNT_IPS_SQL}),
countries AS (SELECT DISTINCT ip, country FROM ip_geo WHERE ip IS NOT NULL AND country IS NOT NULL)
SELECT f.day, c.country, count(DISTINCT f.account) AS accounts
FROM facts f LEFT JOIN countries c ON f.ip = c.ip
WHERE f.account IS NOT NULL
GROUP BY 1, 2
"""


def recharge_by_country(flow: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Per (month, country of the order's login IP): recharge orders and amount.

    Orders are summed per IP before the join, so a busy IP joins as one row a month.
    """
    orders = (flow.where(F.col("Op") == "SettleOrder")
              .select(F.substring(C.day_of("Date"), 1, 7).alias("month"),
                      C.sum_json_decimal("Data", "Amount").alias("amount"),
                      F.col("UserData.LastVisitIp").alias("ip"))
              .groupBy("month", "ip").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    return (orders.join(ip_country(geo_dim), "ip", "left").groupBy("month", "country")
            .agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


RECHARGE_BY_COUNTRY_SQL = f"""
WITH orders AS (
    SELECT substr(Date, 1, 7) AS month, UserData.LastVisitIp AS ip,
           CAST(coalesce(list_sum(list_transform(Data, lambda d: coalesce(
               TRY_CAST(json_extract_string(d.Data, '$.Amount') AS DECIMAL(18, 2)), 0))), 0) AS DECIMAL(18, 2)) AS amount
    FROM user_flow WHERE Op = 'SettleOrder'
), country AS (
    SELECT ip, min(country) AS country FROM ip_geo WHERE ip IS NOT NULL AND country IS NOT NULL GROUP BY ip
)
SELECT o.month, c.country, count(*) AS orders, CAST(sum(o.amount) AS DECIMAL(28, 2)) AS amount
FROM orders o LEFT JOIN country c ON o.ip = c.ip
GROUP BY 1, 2
"""


def first_seen_ips_daily(ip_facts: DataFrame) -> DataFrame:
    """Per (day, zone): IPs seen there on the first day they appear anywhere."""
    seen = ip_facts.where(F.col("day").isNotNull()).select("day", "zone_id", "ip").distinct()
    first = seen.groupBy("ip").agg(F.min("day").alias("day"))
    return (seen.join(first, ["ip", "day"])
            .groupBy("day", "zone_id").agg(F.count_distinct("ip").alias("new_ips")))


FIRST_SEEN_IPS_DAILY_SQL = f"""
WITH facts AS ({G.DAILY_ACCOUNT_IPS_SQL}),
seen AS (SELECT DISTINCT day, zone_id, ip FROM facts WHERE day IS NOT NULL),
firsts AS (SELECT ip, min(day) AS day FROM seen GROUP BY ip)
SELECT s.day, s.zone_id, count(DISTINCT s.ip) AS new_ips
FROM seen s JOIN firsts f ON s.ip = f.ip AND s.day = f.day
GROUP BY 1, 2
"""


def shared_ip_roles(flow: DataFrame, min_roles: int = 5) -> DataFrame:
    """Login IPs used by at least ``min_roles`` distinct roles over the whole log."""
    ip = F.col("UserData.LastVisitIp")
    return (flow.where(ip.isNotNull() & (ip != "") & F.col("UserData.Uid").isNotNull())
            .groupBy(ip.alias("ip"))
            .agg(F.count_distinct("UserData.Uid").alias("roles"),
                 F.count_distinct(C.zone_of()).alias("zones"),
                 F.min(C.day_of("Date")).alias("first_day"), F.max(C.day_of("Date")).alias("last_day"))
            .where(F.col("roles") >= min_roles))


SHARED_IP_ROLES_SQL = f"""
SELECT UserData.LastVisitIp AS ip, count(DISTINCT UserData.Uid) AS roles,
       count(DISTINCT {ZONE_SQL}) AS zones,
       min(substr(Date, 1, 10)) AS first_day, max(substr(Date, 1, 10)) AS last_day
FROM user_flow
WHERE UserData.LastVisitIp IS NOT NULL AND UserData.LastVisitIp <> '' AND UserData.Uid IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT UserData.Uid) >= 5
"""


def linked_role_groups(flow: DataFrame) -> DataFrame:
    """Roles grouped into components linked by shared login IPs."""
    ip = F.col("UserData.LastVisitIp")
    roles = flow.select(F.col("UserData.Uid").alias("node")).where(F.col("node").isNotNull()).distinct()
    links = (flow.where(ip.isNotNull() & (ip != "") & F.col("UserData.Uid").isNotNull())
             .select(F.col("UserData.Uid").alias("node"), ip.alias("hub")).distinct())
    groups = connected_components(roles, links)
    return groups.select(F.col("node").alias("role_id"), F.col("component").alias("group_id"),
                         F.col("size").alias("group_size"))


# ---- jobs over a folder of landed tables ---------------------------------------


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return G.daily_account_ips(read_user_flow(spark, folder))


def unresolved_ips_job(spark: SparkSession, folder: str, after_day: str = SAMPLE_AFTER_DAY) -> DataFrame:
    """IPs seen after ``after_day`` that ``ip_geo`` does not hold.

    A day after ``after_day`` implies a ``Date`` text greater than it, so
    that weaker condition is added where the scan can use it: Parquet skips
    row groups whose newest ``Date`` is not later.
    """
    recent = read_user_flow(spark, folder).where(F.col("Date") > after_day)
    return unresolved_ips(G.daily_account_ips(recent), read_table(spark, folder, "ip_geo"), after_day)


def enrich_ips_job(spark: SparkSession, folder: str, after_day: str = SAMPLE_AFTER_DAY) -> DataFrame:
    """Location attributes for the unresolved IPs with a successful answer."""
    return enrich_ips(unresolved_ips_job(spark, folder, after_day), read_table(spark, folder, "geo_answers"))


def refresh_ip_geo(spark: SparkSession, ip_report: DataFrame, dimension_path: str,
                   geo_answers: DataFrame, after_day: str) -> DataFrame:
    """Append location rows for newly seen IPs to the dimension; return them.

    Rerunnable: IPs already in the dimension are excluded by the anti join,
    so a second run over the same inputs appends nothing, and an IP whose
    answers all failed stays unresolved and is asked for again next time.
    Existing rows are never rewritten. The new rows are staged before the
    append, because the append changes the table they are computed from.
    """
    dim = spark.read.schema(schemas.GEO_DIM).parquet(dimension_path)
    new_rows = enrich_ips(unresolved_ips(ip_report, dim, after_day), geo_answers)
    staged = f"{dimension_path}.staging/{uuid.uuid4().hex}"
    new_rows.write.mode("errorifexists").parquet(staged)
    added = spark.read.schema(schemas.GEO_DIM).parquet(staged)
    added.write.mode("append").parquet(dimension_path)
    return added


def refresh_ip_geo_job(spark: SparkSession, folder: str, after_day: str = SAMPLE_AFTER_DAY,
                       dimension_path: str | None = None, ip_report: ReportTable | None = None) -> DataFrame:
    """Refresh the IP dimension from the action logs of ``folder``.

    An ``ip_report`` table is read as it is. Without one, the report of the
    folder is appended first and read back from its table, as the daily
    pipeline does. The dimension table starts as a copy of the folder's
    ``ip_geo`` when it does not exist yet; without a ``dimension_path``, every
    run starts from a fresh copy.
    """
    facts = ip_report.read(spark) if ip_report else \
        ReportTable.in_work_root(spark, "daily_account_ips").append(_facts(spark, folder))
    target = dimension_path or run_folder(spark, "dims/ip_geo")
    try:
        spark.read.schema(schemas.GEO_DIM).parquet(target).limit(0).collect()
    except AnalysisException:
        read_table(spark, folder, "ip_geo").write.parquet(target)
    return refresh_ip_geo(spark, facts, target, read_table(spark, folder, "geo_answers"), after_day)


def active_accounts_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roles per day and country of their login IPs."""
    return active_accounts_by_country(_facts(spark, folder), read_table(spark, folder, "ip_geo"))


def recharge_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recharge orders and amount per month and login-IP country."""
    return recharge_by_country(read_user_flow(spark, folder), read_table(spark, folder, "ip_geo"))


def first_seen_ips_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """IPs first seen per day and zone."""
    return first_seen_ips_daily(_facts(spark, folder))


def shared_ip_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """IPs shared by five or more roles."""
    return shared_ip_roles(read_user_flow(spark, folder))


def linked_role_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Role clusters linked by shared login IPs."""
    return linked_role_groups(read_user_flow(spark, folder))
