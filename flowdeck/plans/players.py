"""Where players stay, leave and spend: churn, lifetime value and roles online."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.plans.game_metrics import ROLE_CREATIONS_SQL, ZONE_SQL, role_creations
from flowdeck.plans.game_reports import RECHARGE_ORDERS_SQL, recharge_orders
from flowdeck.sources.tables import read_table
from flowdeck.sources.user_flow import read_user_flow

LOCAL_SECONDS = 8 * 3600  # local time is UTC+8
LAST_DAY_NUMBER = 30


def churned_roles(flow: DataFrame, days: int = 7) -> DataFrame:
    """Per (zone, month of creation): roles, and those idle for more than ``days`` days when the log ends.

    A role seen in two zones counts in each. The end of the log is the latest
    action of any role.
    """
    roles = (flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())
             .groupBy(C.zone_of().alias("zone_id"), F.col("UserData.Uid").alias("account"))
             .agg(F.max("Date").alias("last"), F.min("UserData.CreateTime").alias("created")))
    end = flow.agg(F.max("Date")).scalar()
    idle = C.local_time("last") < C.local_time(end) - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    month = F.substring(C.local_day_from_epoch_ms(F.col("created") * 1000), 1, 7)
    return roles.groupBy("zone_id", month.alias("created_month")).agg(
        F.count(F.lit(1)).alias("roles"), F.count_if(idle).alias("churned"))


CHURNED_ROLES_SQL = f"""
WITH roles AS (
    SELECT {ZONE_SQL} AS zone_id, UserData.Uid AS account, max(Date) AS last, min(UserData.CreateTime) AS created
    FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL GROUP BY 1, 2
)
SELECT zone_id, strftime(make_timestamp((created + 28800) * 1000000), '%Y-%m') AS created_month, count(*) AS roles,
       count(*) FILTER (WHERE CAST(last AS TIMESTAMP)
                              < (SELECT CAST(max(Date) AS TIMESTAMP) - INTERVAL 168 HOUR FROM user_flow)) AS churned
FROM roles GROUP BY 1, 2
"""


def lifetime_value_curve(flow: DataFrame, last: int = LAST_DAY_NUMBER) -> DataFrame:
    """Per (month of creation, zone, days since creation): recharge amount so far per role.

    Only roles whose creation lies that many days before the end of the log
    count. Orders are summed per role and day, then per day of creation, so
    the running sums are taken over a table that the calendar bounds.
    """
    end = F.to_date(C.day_of(flow.agg(F.max("Date")).scalar()))
    creations = role_creations(flow).withColumn("day", F.col("day").try_cast("date"))
    paid = (recharge_orders(flow).where("account IS NOT NULL AND day IS NOT NULL")
            .groupBy("account", F.col("day").try_cast("date").alias("paid_on")).agg(F.sum("amount").alias("amount")))
    cohorts = (creations.groupBy("day", "zone_id").agg(F.count(F.lit(1)).alias("roles"))
               .select("day", "zone_id", F.lit(0).alias("first"), "roles", F.lit(0).cast("decimal(28,2)").alias("amount")))
    after = F.date_diff("paid_on", "day")
    spent = (paid.join(creations, "account").where(after.between(0, last))
             .groupBy("day", "zone_id", after.alias("first")).agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
             .select("day", "zone_id", "first", F.lit(0).cast("long").alias("roles"), "amount"))
    numbers = F.sequence("first", F.least(F.lit(last), F.date_diff(end, "day")))
    return (cohorts.unionByName(spent)
            .select(F.date_format("day", "yyyy-MM").alias("cohort_month"), "zone_id",
                    F.explode(numbers).alias("day_number"), "roles", "amount")
            .groupBy("cohort_month", "zone_id", "day_number")
            .agg(F.sum("roles").alias("roles"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
            .withColumn("value", F.col("amount").cast("double") / F.col("roles")))


LIFETIME_VALUE_CURVE_SQL = f"""
WITH roles AS (SELECT account, CAST(day AS DATE) AS day, zone_id FROM ({ROLE_CREATIONS_SQL})),
observed AS (
    SELECT account, day, zone_id, CAST(n AS INTEGER) AS day_number FROM roles, range(0, 31) AS days(n)
    WHERE day + CAST(n AS INTEGER) <= (SELECT CAST(substr(max(Date), 1, 10) AS DATE) FROM user_flow)
), orders AS (
    SELECT account, CAST(day AS DATE) AS paid_on, sum(amount) AS amount
    FROM ({RECHARGE_ORDERS_SQL}) WHERE account IS NOT NULL GROUP BY 1, 2
), per_role AS (
    SELECT r.account, r.day, r.zone_id, r.day_number, coalesce(sum(o.amount), 0) AS amount
    FROM observed r LEFT JOIN orders o ON o.account = r.account AND o.paid_on BETWEEN r.day AND r.day + r.day_number
    GROUP BY 1, 2, 3, 4
)
SELECT strftime(day, '%Y-%m') AS cohort_month, zone_id, day_number, count(*) AS roles,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount, CAST(sum(amount) AS DOUBLE) / count(*) AS value
FROM per_role GROUP BY 1, 2, 3
"""


def login_sessions(logins: DataFrame) -> DataFrame:
    """``zone_id, role, began, ended`` (epoch seconds) of every login that a logout follows directly.

    Events collapse to one per second first, so the log's duration bounds
    what one role brings to the window, however busy it is.
    """
    kinds = F.filter("Data", lambda change: change["Type"].isin("UserLogin", "UserLogout"))
    events = (logins.where(F.col("UserData.Uid").isNotNull())
              .select(C.zone_of().alias("zone_id"), F.col("UserData.Uid").alias("role"), F.explode(kinds).alias("change"))
              .select("zone_id", "role", (F.col("change.Type") == "UserLogin").alias("login"),
                      C.json_long("change.Data", "Time").alias("began"))
              .where("began IS NOT NULL").distinct())
    by_time = Window.partitionBy("zone_id", "role").orderBy("began", "login")
    return (events.withColumns({"_next": F.lead("login").over(by_time), "ended": F.lead("began").over(by_time)})
            .where("login AND NOT _next").select("zone_id", "role", "began", "ended"))


def hourly_online_roles(logins: DataFrame) -> DataFrame:
    """Per (zone, local hour): roles online at some time of it, and the most at any one second.

    The peak is a running sum of arrivals and departures, which are added up
    per second beforehand: at most 3,600 rows an hour.
    """
    def hour_of(second):
        return F.floor((second + LOCAL_SECONDS) / 3600)

    hours = (login_sessions(logins)
             .withColumn("_hour", F.explode(F.sequence(hour_of(F.col("began")), hour_of(F.col("ended") - 1))))
             .withColumn("_start", F.col("_hour") * 3600 - LOCAL_SECONDS))
    roles = hours.groupBy("zone_id", "_hour").agg(F.count_distinct("role").alias("roles"))
    moves = F.array(F.struct(F.greatest("began", "_start").alias("second"), F.lit(1).alias("change")),
                    F.struct(F.least("ended", F.col("_start") + 3600).alias("second"), F.lit(-1).alias("change")))
    seconds = (hours.select("zone_id", "_hour", F.inline(moves))
               .groupBy("zone_id", "_hour", "second").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("zone_id", "_hour").orderBy("second")
    peaks = (seconds.withColumn("online", F.sum("change").over(so_far))
             .groupBy("zone_id", "_hour").agg(F.max("online").alias("peak_roles")))
    return (roles.join(peaks, ["zone_id", "_hour"])
            .select("zone_id", C.epoch_ms_to_ntz(F.col("_hour") * 3_600_000).alias("hour"), "roles", "peak_roles"))


HOURLY_ONLINE_ROLES_SQL = f"""
WITH changes AS (SELECT {ZONE_SQL} AS zone_id, UserData.Uid AS role, unnest(Data) AS d FROM login_flow),
events AS (
    SELECT DISTINCT zone_id, role, d.Type AS type, TRY_CAST(json_extract_string(d.Data, '$.Time') AS BIGINT) AS t
    FROM changes WHERE d.Type IN ('UserLogin', 'UserLogout') AND role IS NOT NULL
), followed AS (
    SELECT *, lead(type) OVER w AS next_type, lead(t) OVER w AS ended FROM events WHERE t IS NOT NULL
    WINDOW w AS (PARTITION BY zone_id, role ORDER BY t, type DESC)
), hours AS (
    SELECT zone_id, role, t, ended, unnest(range((t + 28800) // 3600, (ended - 1 + 28800) // 3600 + 1)) AS h
    FROM followed WHERE type = 'UserLogin' AND next_type = 'UserLogout'
), parts AS (
    SELECT zone_id, role, h, greatest(t, h * 3600 - 28800) AS began, ended FROM hours
), online AS (
    SELECT a.zone_id, a.h, a.began, count(DISTINCT b.role) AS n
    FROM (SELECT DISTINCT zone_id, h, began FROM parts) a
    JOIN parts b ON a.zone_id = b.zone_id AND a.h = b.h AND b.began <= a.began AND a.began < b.ended
    GROUP BY 1, 2, 3
), peaks AS (SELECT zone_id, h, max(n) AS peak_roles FROM online GROUP BY 1, 2)
SELECT zone_id, make_timestamp(h * 3600000000) AS hour, count(DISTINCT role) AS roles, any_value(peak_roles) AS peak_roles
FROM parts JOIN peaks USING (zone_id, h) GROUP BY zone_id, h
"""


# ---- jobs over a folder of landed tables ---------------------------------------


def churned_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churned roles of the folder's action logs."""
    return churned_roles(read_user_flow(spark, folder))


def lifetime_value_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recharge amount per new role by days since creation, from the folder's action logs."""
    return lifetime_value_curve(read_user_flow(spark, folder))


def hourly_online_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Roles online per zone and hour, from the folder's login logs."""
    return hourly_online_roles(read_table(spark, folder, "login_flow"))
