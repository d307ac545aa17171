"""Places for login IPs that the location service has not answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.sources.tables import read_table
from flowdeck.sources.user_flow import read_user_flow

LENGTHS = range(24, 32)
_NUMBER = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"^{_NUMBER}(\.{_NUMBER}){{3}}"


def address_number(ip: Column | str) -> Column:
    """An IPv4 address as a number; null for any other text."""
    text = F.col(ip) if isinstance(ip, str) else ip
    parts = F.transform(F.split(text, r"\."), lambda part: part.try_cast("long"))
    return F.when(text.rlike(ADDRESS + r"\z"), F.aggregate(parts, F.lit(0).cast("long"), lambda number, part: number * 256 + part))


def _networks(addresses: DataFrame) -> DataFrame:
    """``addresses`` once for each network around them: adds ``length`` and ``network``."""
    return (addresses.withColumn("length", F.explode(F.array(*[F.lit(length) for length in LENGTHS])))
            .withColumn("network", F.call_function("shiftright", F.col("number"), 32 - F.col("length"))))


def locate_unanswered_ips(ips: DataFrame, known: DataFrame) -> DataFrame:
    """The country of the smallest known network around each of ``ips`` (``ip``) that is not ``known`` itself.

    ``known`` has ``ip, country``. A longest-prefix match as an equi join:
    known addresses are counted per network of each length, and an unknown
    address looks up its own eight networks.
    """
    placed = (known.where(F.col("country").rlike(r"\S")).select(address_number("ip").alias("number"), "country")
              .where("number IS NOT NULL").distinct())
    usual = (_networks(placed).groupBy("length", "network", "country").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("length", "network").agg(F.min(F.struct(-F.col("n"), "country"))["country"].alias("country")))
    open_ips = (ips.select("ip").distinct().withColumn("number", address_number("ip")).where("number IS NOT NULL")
                .join(placed.select("number").distinct(), "number", "left_anti"))
    best = F.max(F.when(F.col("country").isNotNull(), F.struct("length", "country")))
    return (_networks(open_ips).join(usual, ["length", "network"], "left").groupBy("ip").agg(best.alias("best"))
            .select("ip", F.col("best.length").alias("prefix_length"), "best.country"))


LOCATE_UNANSWERED_IPS_SQL = rf"""
WITH known AS (
    SELECT DISTINCT ip, country FROM (
        SELECT ip, country FROM ip_geo UNION ALL SELECT data.ip, data.country FROM geo_answers WHERE code = 0)
    WHERE regexp_matches(country, '\S') AND regexp_full_match(ip, '{ADDRESS[1:]}')
), placed AS (
    SELECT country, list_reduce(list_transform(string_split(ip, '.'), lambda p: CAST(p AS BIGINT)), lambda a, b: a * 256 + b) AS n
    FROM known
), asked AS (
    SELECT ip, list_reduce(list_transform(string_split(ip, '.'), lambda p: CAST(p AS BIGINT)), lambda a, b: a * 256 + b) AS n
    FROM (SELECT DISTINCT UserData.LastVisitIp AS ip FROM user_flow)
    WHERE regexp_full_match(ip, '{ADDRESS[1:]}') AND ip NOT IN (SELECT ip FROM known)
), votes AS (
    SELECT a.ip, l.length, p.country, count(*) AS c
    FROM asked a CROSS JOIN range(24, 32) l(length) JOIN placed p ON p.n >> (32 - l.length) = a.n >> (32 - l.length)
    GROUP BY 1, 2, 3
), best AS (
    SELECT ip, length, country, row_number() OVER (PARTITION BY ip ORDER BY length DESC, c DESC, country) AS k FROM votes
)
SELECT a.ip, CAST(b.length AS INTEGER) AS prefix_length, b.country FROM asked a LEFT JOIN best b ON b.ip = a.ip AND b.k = 1
"""


def locate_unanswered_ips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Countries for the login IPs of the folder that neither its dimension nor its answers locate."""
    answers = read_table(spark, folder, "geo_answers").where("code = 0").select("data.ip", "data.country")
    known = read_table(spark, folder, "ip_geo").select("ip", "country").unionByName(answers)
    return locate_unanswered_ips(read_user_flow(spark, folder).select(F.col("UserData.LastVisitIp").alias("ip")), known)
