"""Who plays again: rolling active accounts and returning roles, from small stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.plans.game_metrics import ZONE_SQL
from flowdeck.session import run_folder
from flowdeck.sinks.tables import FigureTable, ReportTable
from flowdeck.sources.user_flow import read_user_flow

WINDOWS = (7, 28)
SKETCH_LG_K = 14  # 16,384 hashes: each estimate is within about 1% of all roles compared


def _known(flow: DataFrame) -> DataFrame:
    return flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())


# ---- accounts active within the last days ----------------------------------------------


def record_activity(flow: DataFrame, store: ReportTable) -> DataFrame:
    """Add who was active to ``store``: the distinct (day, zone, account) of ``flow``.

    Give it newly delivered actions only. Late rows land under their own day,
    and actions recorded before change nothing.
    """
    return store.append(_known(flow).select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                                            F.col("UserData.Uid").alias("account")).distinct())


def rolling_active_accounts(activity: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per (day, zone): distinct accounts active on that day or the ones before, for each length of ``windows``.

    An active day makes an account count until the window has passed, or until
    its next active day takes over. So each stored row adds one arrival and one
    departure, and no account is compared or counted once per window day.
    """
    days = activity.select("zone_id", "account", F.col("day").try_cast("date").alias("day")).where("day IS NOT NULL").distinct()
    first, last = (F.lit(day).cast("date") for day in days.agg(F.min("day"), F.max("day")).first())
    # A row per day that an account was active: the calendar bounds them.
    again = F.lead("day").over(Window.partitionBy("zone_id", "account").orderBy("day"))
    names = [f"active_{width}d" for width in windows]
    moves = [F.struct("day", *[F.lit(1).alias(name) for name in names])]
    for width, name in zip(windows, names):
        gone = F.least(F.date_add("day", width), F.col("again"))
        moves.append(F.struct(gone.alias("day"), *[F.lit(-1 if each == name else 0).alias(each) for each in names]))
    changes = (days.withColumn("again", again).select("zone_id", F.inline(F.array(*moves)))
               .groupBy("zone_id", "day").agg(*[F.sum(name).alias(name) for name in names]))
    calendar = days.select("zone_id").distinct().select(
        "zone_id", F.explode(F.sequence(first, last)).alias("day"), *[F.lit(0).cast("long").alias(name) for name in names])
    so_far = Window.partitionBy("zone_id").orderBy("day")
    return (changes.where(F.col("day") <= last).unionByName(calendar).groupBy("zone_id", "day")
            .agg(*[F.sum(name).alias(name) for name in names])
            .select(F.date_format("day", "yyyy-MM-dd").alias("day"), "zone_id",
                    *[F.sum(name).over(so_far).alias(name) for name in names]))


ROLLING_ACTIVE_ACCOUNTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT CAST(substr(Date, 1, 10) AS DATE) AS day, {ZONE_SQL} AS zone_id, UserData.Uid AS account
    FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM active
)
SELECT strftime(d.day, '%Y-%m-%d') AS day, z.zone_id,
       count(DISTINCT a.account) FILTER (WHERE a.day > d.day - INTERVAL 7 DAY) AS active_7d,
       count(DISTINCT a.account) AS active_28d
FROM days d CROSS JOIN (SELECT DISTINCT zone_id FROM active) z
LEFT JOIN active a ON a.zone_id = z.zone_id AND a.day <= d.day AND a.day > d.day - INTERVAL 28 DAY
GROUP BY 1, 2
"""


def rolling_active_accounts_job(spark: SparkSession, folder: str, store: ReportTable | None = None) -> DataFrame:
    """Record the folder's actions in ``store``, then count accounts active within 7 and 28 days.

    Without a store, a new one is made.
    """
    store = store or ReportTable(f"{run_folder(spark, 'reports/activity')}/table")
    record_activity(read_user_flow(spark, folder), store)
    return rolling_active_accounts(store.read(spark))


# ---- roles that came back ------------------------------------------------------------------


def role_summaries(flow: DataFrame) -> DataFrame:
    """``month, zone_id, roles``: a theta sketch of the roles seen, at most 128 KB each."""
    return (_known(flow).groupBy(C.month_of("Date").alias("month"), C.zone_of().alias("zone_id"))
            .agg(F.theta_sketch_agg("UserData.Uid", SKETCH_LG_K).alias("roles")))


def approx_returning_roles(summaries: DataFrame) -> DataFrame:
    """Per (month, zone): estimated roles that returned from the month before, joined, or stayed away.

    Only the stored summaries are read: sketches can be intersected and
    subtracted. Without a month before, all roles joined.
    """
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    before = summaries.select(following.alias("_month"), F.col("zone_id").alias("_zone"), F.col("roles").alias("_before"))
    both = summaries.join(before, (F.col("month") == F.col("_month")) & F.col("zone_id").eqNullSafe(F.col("_zone")), "left")

    def size(sketch):
        return F.theta_sketch_estimate(sketch).cast("double")

    known = F.col("_before").isNotNull()
    return both.select(
        "month", "zone_id", F.when(known, size(F.theta_intersection("roles", "_before"))).otherwise(0.0).alias("returned_estimate"),
        F.when(known, size(F.theta_difference("roles", "_before"))).otherwise(size("roles")).alias("joined_estimate"),
        F.when(known, size(F.theta_difference("_before", "roles"))).otherwise(0.0).alias("away_estimate"))


RETURNING_ROLES_SQL = f"""
WITH seen AS (
    SELECT DISTINCT substr(Date, 1, 7) AS month, {ZONE_SQL} AS zone_id, UserData.Uid AS role
    FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
), months AS (
    SELECT DISTINCT month, zone_id, strftime(CAST(month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS before FROM seen
)
SELECT m.month, m.zone_id, count(*) FILTER (WHERE n.role IS NOT NULL AND p.role IS NOT NULL) AS returned,
       count(*) FILTER (WHERE p.role IS NULL) AS joined, count(*) FILTER (WHERE n.role IS NULL) AS away
FROM months m
JOIN (SELECT DISTINCT zone_id, role FROM seen) r ON r.zone_id = m.zone_id
LEFT JOIN seen n ON n.month = m.month AND n.zone_id = m.zone_id AND n.role = r.role
LEFT JOIN seen p ON p.month = m.before AND p.zone_id = m.zone_id AND p.role = r.role
WHERE n.role IS NOT NULL OR p.role IS NOT NULL GROUP BY 1, 2
"""


def approx_returning_roles_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store a summary per month and zone of the folder's actions at ``path``, and compare neighbouring months."""
    summaries = role_summaries(read_user_flow(spark, folder))
    store = FigureTable(path or f"{run_folder(spark, 'reports/role_summaries')}/table", ["month", "zone_id"])
    store.correct(summaries)
    return approx_returning_roles(store.read(spark, summaries.schema))
