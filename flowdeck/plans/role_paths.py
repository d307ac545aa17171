"""What roles do in order: milestones of new roles, broken balance chains and the history of each role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.operators.ordered import latest_before
from flowdeck.plans.game_metrics import CURRENCY_PATTERN_SQL, ROLE_CREATIONS_SQL, ZONE_SQL, currency_changes, role_creations
from flowdeck.sinks.tables import ReportTable, stage
from flowdeck.sources.user_flow import read_user_flow


def new_role_milestones(flow: DataFrame) -> DataFrame:
    """Per (month of creation, zone): roles created, then levelled up, then paying, in this order.

    Each step is a join with the roles that reached the one before and a
    minimum over what follows. Actions of one second are collapsed first, and
    the minimums start in every map task, so a busy role never gathers in one.
    """
    creates = F.col("Op") == "CreateRole"
    level = F.col("UserData.Lv")
    seconds = stage(
        flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())
        .groupBy(F.col("UserData.Uid").alias("account"), "Date")
        .agg(F.max(level).alias("level"), F.max(creates).alias("creates"), F.min(F.when(creates, level)).alias("start"),
             F.max(F.col("Op") == "SettleOrder").alias("pays")), "role_seconds")
    created = seconds.where("creates").groupBy("account").agg(F.min(F.struct("Date", "start")).alias("first")) \
        .select("account", F.col("first.Date").alias("after"), F.col("first.start").alias("first_level"))

    def reach(step: DataFrame, condition: str) -> DataFrame:
        return (seconds.join(step, "account").where(F.col("Date") > F.col("after")).where(condition)
                .groupBy("account").agg(F.min("Date").alias("after")))

    levelled = stage(reach(created, "level > first_level").select("account", "after", F.lit(True).alias("levelled")), "levelled_roles")
    paid = reach(levelled, "pays").select("account", F.lit(True).alias("paid"))
    return (role_creations(flow).join(levelled.drop("after"), "account", "left").join(paid, "account", "left")
            .groupBy(F.substring("day", 1, 7).alias("cohort_month"), "zone_id")
            .agg(F.count(F.lit(1)).alias("created"), F.count("levelled").alias("levelled"), F.count("paid").alias("paid")))


NEW_ROLE_MILESTONES_SQL = f"""
WITH actions AS (
    SELECT UserData.Uid AS account, Date, Op, UserData.Lv AS lv FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
), made AS (
    SELECT account, min(Date) AS Date FROM actions WHERE Op = 'CreateRole' GROUP BY 1
), started AS (
    SELECT m.account, m.Date, min(a.lv) AS lv FROM made m JOIN actions a USING (account, Date) WHERE a.Op = 'CreateRole' GROUP BY 1, 2
), levelled AS (
    SELECT a.account, min(a.Date) AS Date FROM actions a JOIN started s USING (account) WHERE a.Date > s.Date AND a.lv > s.lv GROUP BY 1
), paid AS (
    SELECT DISTINCT a.account FROM actions a JOIN levelled l USING (account) WHERE a.Date > l.Date AND a.Op = 'SettleOrder'
)
SELECT substr(r.day, 1, 7) AS cohort_month, r.zone_id, count(*) AS created, count(l.account) AS levelled, count(p.account) AS paid
FROM ({ROLE_CREATIONS_SQL}) r LEFT JOIN levelled l USING (account) LEFT JOIN paid p USING (account) GROUP BY 1, 2
"""


def currency_balance_breaks(flow: DataFrame) -> DataFrame:
    """Currency changes whose old balance is not what any change just before them left.

    A chain holds the changes of one (zone, role, currency). The order within a
    second is unknown, so all changes of the second before count, and the other
    ones of the same second. Chains are scanned hour by hour, joined at their borders.
    """
    chain = ["zone_id", "account", "currency"]
    moves = (currency_changes(flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull()))
             .select(*chain, "Date", F.struct(C.json_long("change_data", "old").alias("old"),
                                              C.json_long("change_data", "new").alias("new")).alias("move"))
             .where("move.old IS NOT NULL AND move.new IS NOT NULL"))
    seconds = (moves.groupBy(*chain, "Date").agg(F.collect_set("move").alias("moves"))
               .withColumns({"left": F.struct("Date", F.col("moves.new").alias("new")), "hour": F.substring("Date", 1, 13)}))
    known = latest_before(seconds, chain, "hour", ["Date"], "left", "before").where("before IS NOT NULL")
    each = known.select("*", F.explode("moves").alias("move"))
    follows = F.array_contains("before.new", F.col("move.old")) | F.exists(
        "moves", lambda other: (other["new"] == F.col("move.old")) & (other != F.col("move")))
    return each.where(~follows).select(
        *chain, F.col("Date").alias("changed_at"), F.col("move.old").alias("old_balance"),
        F.col("move.new").alias("new_balance"), F.col("before.Date").alias("previous_at"))


CURRENCY_BALANCE_BREAKS_SQL = f"""
WITH changes AS (
    SELECT {ZONE_SQL} AS zone_id, UserData.Uid AS account, Date, unnest(Data) AS d FROM user_flow
    WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
), moves AS (
    SELECT DISTINCT zone_id, account, regexp_extract(d.Type, '{CURRENCY_PATTERN_SQL}', 2) AS currency, Date,
           CAST(json_extract_string(d.Data, '$.old') AS BIGINT) AS o, CAST(json_extract_string(d.Data, '$.new') AS BIGINT) AS n
    FROM changes WHERE regexp_matches(d.Type, '{CURRENCY_PATTERN_SQL}')
    AND regexp_full_match(json_extract_string(d.Data, '$.old'), '-?[0-9]+')
    AND regexp_full_match(json_extract_string(d.Data, '$.new'), '-?[0-9]+')
), seconds AS (
    SELECT *, lag(Date) OVER (PARTITION BY zone_id, account, currency ORDER BY Date) AS before
    FROM (SELECT DISTINCT zone_id, account, currency, Date FROM moves)
)
SELECT m.zone_id, m.account, m.currency, m.Date AS changed_at, m.o AS old_balance, m.n AS new_balance, s.before AS previous_at
FROM moves m JOIN seconds s USING (zone_id, account, currency, Date)
WHERE s.before IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM moves p WHERE p.zone_id = m.zone_id AND p.account = m.account AND p.currency = m.currency AND p.n = m.o
    AND (p.Date = s.before OR (p.Date = m.Date AND (p.o <> m.o OR p.n <> m.n))))
"""


def role_history(flow: DataFrame) -> DataFrame:
    """Each role's name, real account and VIP level with the span of time in which they held.

    Of several states in one second, the one with the highest VIP level,
    account and name counts. Equal neighbours are found day by day, so only
    the changes of a role meet in one window.
    """
    user = F.col("UserData")
    state = F.struct(user["VipLv"].alias("vip_lv"), user["Account"].alias("account"), user["RoleName"].alias("role_name"))
    seconds = (flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())
               .groupBy(user["Uid"].alias("role_id"), "Date").agg(F.max(state).alias("state"))
               .withColumn("day", C.day_of("Date")))
    starts = latest_before(seconds, ["role_id"], "day", ["Date"], "state", "before") \
        .where(~F.col("state").eqNullSafe(F.col("before")))
    following = F.lead("Date").over(Window.partitionBy("role_id").orderBy("Date"))
    return (starts.withColumn("until", following)
            .select("role_id", C.local_time("Date").alias("valid_from"), C.local_time("until").alias("valid_to"),
                    "state.role_name", "state.account", "state.vip_lv"))


ROLE_HISTORY_SQL = """
WITH ranked AS (
    SELECT UserData.Uid AS role_id, Date, UserData.RoleName AS role_name, UserData.Account AS account, UserData.VipLv AS vip_lv,
           row_number() OVER (PARTITION BY UserData.Uid, Date ORDER BY UserData.VipLv DESC NULLS LAST,
                              UserData.Account DESC NULLS LAST, UserData.RoleName DESC NULLS LAST) AS k
    FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
), marked AS (
    SELECT *, lag(Date) OVER w IS NULL OR lag(role_name) OVER w IS DISTINCT FROM role_name
              OR lag(account) OVER w IS DISTINCT FROM account OR lag(vip_lv) OVER w IS DISTINCT FROM vip_lv AS begins
    FROM ranked WHERE k = 1 WINDOW w AS (PARTITION BY role_id ORDER BY Date)
)
SELECT role_id, CAST(Date AS TIMESTAMP) AS valid_from,
       CAST(lead(Date) OVER (PARTITION BY role_id ORDER BY Date) AS TIMESTAMP) AS valid_to, role_name, account, vip_lv
FROM marked WHERE begins
"""


# ---- jobs over a folder of landed tables ---------------------------------------


def new_role_milestones_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the folder's new roles level up and then pay."""
    return new_role_milestones(read_user_flow(spark, folder))


def currency_balance_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Broken balance chains in the folder's action logs."""
    return currency_balance_breaks(read_user_flow(spark, folder))


def role_history_job(spark: SparkSession, folder: str, table: ReportTable | None = None) -> DataFrame:
    """Write the history of the folder's roles to a table; return its rows."""
    return (table or ReportTable.in_work_root(spark, "role_history")).append(role_history(read_user_flow(spark, folder)))
