"""Further daily and monthly metrics over the action log.

Each metric is one declarative plan over ``user_flow``: filters on top-level
and nested columns reach the Parquet scan, nested-field pruning reads only
the ``UserData`` fields used, and every distinct count is planned by Spark
as a partial aggregation before the shuffle, so hot roles and hot zones are
collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.operators.joins import join_on_keys
from flowdeck.operators.ranking import top_n_per_group
from flowdeck.plans import game_reports as G
from flowdeck.sinks.tables import stage
from flowdeck.sources.user_flow import read_user_flow

ZONE_SQL = "string_split(file_name, '_')[4]"
CURRENCY_PATTERN_SQL = "^(Give|Use)(" + "|".join(C.CURRENCIES) + ")$"


def _base(flow: DataFrame) -> DataFrame:
    return flow.select(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                       F.col("UserData.Uid").alias("account"), "Date", "Op", "file_name")


# ---- currency and item flows ----------------------------------------------


def currency_changes(flow: DataFrame) -> DataFrame:
    """One row per Give/Use change of the eight currencies.

    Columns: Date, day, zone_id, account, change_type, change_data, direction
    ('give' or 'use'), currency. The array is filtered to currency changes
    before it is exploded.
    """
    pattern = "^(Give|Use)(" + "|".join(C.CURRENCIES) + ")$"
    kept = F.filter("Data", lambda x: x["Type"].rlike(pattern))
    narrow = flow.select("Date", C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                         F.col("UserData.Uid").alias("account"), "Data")
    exploded = (narrow.where(F.exists("Data", lambda x: x["Type"].rlike(pattern)))
                .select("Date", "day", "zone_id", "account", F.explode(kept).alias("c")))
    direction, currency = C.currency_change(F.col("c.Type"))
    return exploded.select("Date", "day", "zone_id", "account", F.col("c.Type").alias("change_type"),
                           F.col("c.Data").alias("change_data"),
                           direction.alias("direction"), currency.alias("currency"))


def daily_currency_flow(flow: DataFrame) -> DataFrame:
    """Per (day, zone, currency): amounts granted ('give') and spent ('use')."""
    changes = currency_changes(flow.where(F.col("Date").isNotNull()))
    amount = F.when(F.col("direction") == "give", C.json_long("change_data", "give")) \
        .otherwise(C.json_long("change_data", "use"))
    return (changes.select("day", "zone_id", "currency", "direction", amount.alias("amount"))
            .where(F.col("amount").isNotNull())
            .groupBy("day", "zone_id", "currency")
            .agg(F.coalesce(F.sum(F.when(F.col("direction") == "give", F.col("amount"))), F.lit(0)).cast("bigint").alias("granted"),
                 F.coalesce(F.sum(F.when(F.col("direction") == "use", F.col("amount"))), F.lit(0)).cast("bigint").alias("spent")))


DAILY_CURRENCY_FLOW_SQL = f"""
WITH changes AS (
    SELECT substr(Date, 1, 10) AS day, {ZONE_SQL} AS zone_id, unnest(Data) AS d
    FROM user_flow WHERE Date IS NOT NULL
), typed AS (
    SELECT day, zone_id,
           lower(regexp_extract(d.Type, '{CURRENCY_PATTERN_SQL}', 1)) AS direction,
           regexp_extract(d.Type, '{CURRENCY_PATTERN_SQL}', 2) AS currency,
           json_extract_string(d.Data, CASE WHEN d.Type LIKE 'Give%' THEN '$.give' ELSE '$.use' END) AS a
    FROM changes WHERE regexp_matches(d.Type, '{CURRENCY_PATTERN_SQL}')
)
SELECT day, zone_id, currency,
       CAST(coalesce(sum(CASE WHEN direction = 'give' THEN CAST(a AS BIGINT) END), 0) AS BIGINT) AS granted,
       CAST(coalesce(sum(CASE WHEN direction = 'use' THEN CAST(a AS BIGINT) END), 0) AS BIGINT) AS spent
FROM typed WHERE regexp_full_match(a, '-?[0-9]+')
GROUP BY 1, 2, 3
"""


def currency_change_audit(flow: DataFrame) -> DataFrame:
    """Currency changes whose payload lacks a field or whose balances do not add up."""
    changes = currency_changes(flow)
    old = C.json_long("change_data", "old")
    new = C.json_long("change_data", "new")
    amount = F.when(F.col("direction") == "give", C.json_long("change_data", "give")) \
        .otherwise(C.json_long("change_data", "use"))
    expected = F.when(F.col("direction") == "give", old + amount).otherwise(old - amount)
    problem = (F.when(old.isNull() | new.isNull() | amount.isNull(), F.lit("missing_field"))
               .when(new != expected, F.lit("mismatch")))
    return (changes.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("day", "zone_id", "account", "change_type", "change_data", "problem"))


CURRENCY_CHANGE_AUDIT_SQL = f"""
WITH changes AS (
    SELECT substr(Date, 1, 10) AS day, {ZONE_SQL} AS zone_id, UserData.Uid AS account, unnest(Data) AS d
    FROM user_flow
), vals AS (
    SELECT day, zone_id, account, d.Type AS change_type, d.Data AS change_data,
           CASE WHEN regexp_full_match(json_extract_string(d.Data, '$.old'), '-?[0-9]+')
                THEN CAST(json_extract_string(d.Data, '$.old') AS BIGINT) END AS o,
           CASE WHEN regexp_full_match(json_extract_string(d.Data, '$.new'), '-?[0-9]+')
                THEN CAST(json_extract_string(d.Data, '$.new') AS BIGINT) END AS n,
           CASE WHEN regexp_full_match(json_extract_string(d.Data, CASE WHEN d.Type LIKE 'Give%' THEN '$.give' ELSE '$.use' END), '-?[0-9]+')
                THEN CAST(json_extract_string(d.Data, CASE WHEN d.Type LIKE 'Give%' THEN '$.give' ELSE '$.use' END) AS BIGINT) END AS a,
           d.Type LIKE 'Give%' AS is_give
    FROM changes WHERE regexp_matches(d.Type, '{CURRENCY_PATTERN_SQL}')
)
SELECT day, zone_id, account, change_type, change_data,
       CASE WHEN o IS NULL OR n IS NULL OR a IS NULL THEN 'missing_field' ELSE 'mismatch' END AS problem
FROM vals
WHERE o IS NULL OR n IS NULL OR a IS NULL OR n <> CASE WHEN is_give THEN o + a ELSE o - a END
"""


def item_flow_daily(flow: DataFrame) -> DataFrame:
    """Per (day, item id): quantities added (AddProp) and removed (RemoveProp)."""
    kept = F.filter("Data", lambda x: x["Type"].isin("AddProp", "RemoveProp"))
    changes = (flow.where(F.col("Date").isNotNull() & F.exists("Data", lambda x: x["Type"].isin("AddProp", "RemoveProp")))
               .select(C.day_of("Date").alias("day"), F.explode(kept).alias("c")))
    added = F.col("c.Type") == "AddProp"
    item = F.when(added, C.json_long("c.Data", "id")).otherwise(C.json_long("c.Data", "it"))
    qty = C.json_long("c.Data", "ct")
    return (changes.select("day", added.alias("added"), item.alias("item_id"), qty.alias("qty"))
            .where(F.col("item_id").isNotNull() & F.col("qty").isNotNull())
            .groupBy("day", "item_id")
            .agg(F.coalesce(F.sum(F.when(F.col("added"), F.col("qty"))), F.lit(0)).cast("bigint").alias("added"),
                 F.coalesce(F.sum(F.when(~F.col("added"), F.col("qty"))), F.lit(0)).cast("bigint").alias("removed")))


ITEM_FLOW_DAILY_SQL = """
WITH changes AS (
    SELECT substr(Date, 1, 10) AS day, unnest(Data) AS d FROM user_flow WHERE Date IS NOT NULL
), vals AS (
    SELECT day, d.Type = 'AddProp' AS added,
           json_extract_string(d.Data, CASE WHEN d.Type = 'AddProp' THEN '$.id' ELSE '$.it' END) AS i,
           json_extract_string(d.Data, '$.ct') AS q
    FROM changes WHERE d.Type IN ('AddProp', 'RemoveProp')
)
SELECT day, CAST(i AS BIGINT) AS item_id,
       CAST(coalesce(sum(CASE WHEN added THEN CAST(q AS BIGINT) END), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(CASE WHEN NOT added THEN CAST(q AS BIGINT) END), 0) AS BIGINT) AS removed
FROM vals WHERE regexp_full_match(i, '-?[0-9]+') AND regexp_full_match(q, '-?[0-9]+')
GROUP BY 1, 2
"""


# ---- activity counts -------------------------------------------------------


def daily_op_counts(flow: DataFrame) -> DataFrame:
    """Per (day, zone, action code): actions and distinct acting roles."""
    return (_base(flow.where(F.col("Date").isNotNull()))
            .groupBy("day", "zone_id", F.col("Op").alias("op"))
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("account").alias("roles")))


DAILY_OP_COUNTS_SQL = f"""
SELECT substr(Date, 1, 10) AS day, {ZONE_SQL} AS zone_id, Op AS op,
       count(*) AS actions, count(DISTINCT UserData.Uid) AS roles
FROM user_flow WHERE Date IS NOT NULL
GROUP BY 1, 2, 3
"""


def monthly_active_accounts(flow: DataFrame) -> DataFrame:
    """Per (month, zone): distinct roles and distinct real accounts."""
    return (flow.where(F.col("Date").isNotNull())
            .groupBy(C.month_of("Date").alias("month"), C.zone_of().alias("zone_id"))
            .agg(F.count_distinct("UserData.Uid").alias("active_accounts"),
                 F.count_distinct("UserData.Account").alias("active_real_accounts")))


MONTHLY_ACTIVE_ACCOUNTS_SQL = f"""
SELECT substr(Date, 1, 7) AS month, {ZONE_SQL} AS zone_id,
       count(DISTINCT UserData.Uid) AS active_accounts,
       count(DISTINCT UserData.Account) AS active_real_accounts
FROM user_flow WHERE Date IS NOT NULL
GROUP BY 1, 2
"""


def multi_role_accounts(flow: DataFrame) -> DataFrame:
    """Real accounts behind at least two roles, with role, zone and action counts."""
    return (flow.where(F.col("UserData.Account").isNotNull() & F.col("UserData.Uid").isNotNull())
            .groupBy(F.col("UserData.Account").alias("account"))
            .agg(F.count_distinct("UserData.Uid").alias("roles"),
                 F.count_distinct(C.zone_of()).alias("zones"),
                 F.count(F.lit(1)).alias("actions"))
            .where(F.col("roles") >= 2))


MULTI_ROLE_ACCOUNTS_SQL = f"""
SELECT UserData.Account AS account, count(DISTINCT UserData.Uid) AS roles,
       count(DISTINCT {ZONE_SQL}) AS zones, count(*) AS actions
FROM user_flow WHERE UserData.Account IS NOT NULL AND UserData.Uid IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT UserData.Uid) >= 2
"""


def payer_conversion(flow: DataFrame) -> DataFrame:
    """Per (month, zone): active roles, roles with a recharge order, and their ratio."""
    uid = F.col("UserData.Uid")
    return (flow.where(F.col("Date").isNotNull() & uid.isNotNull())
            .groupBy(C.month_of("Date").alias("month"), C.zone_of().alias("zone_id"))
            .agg(F.count_distinct(uid).alias("active_roles"),
                 F.count_distinct(F.when(F.col("Op") == "SettleOrder", uid)).alias("paying_roles"))
            .withColumn("conversion", F.col("paying_roles").cast("double") / F.col("active_roles")))


PAYER_CONVERSION_SQL = f"""
SELECT substr(Date, 1, 7) AS month, {ZONE_SQL} AS zone_id,
       count(DISTINCT UserData.Uid) AS active_roles,
       count(DISTINCT CASE WHEN Op = 'SettleOrder' THEN UserData.Uid END) AS paying_roles,
       count(DISTINCT CASE WHEN Op = 'SettleOrder' THEN UserData.Uid END) / count(DISTINCT UserData.Uid) AS conversion
FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
GROUP BY 1, 2
"""


def vip_level_changes(flow: DataFrame) -> DataFrame:
    """Roles whose VIP level changed within a day, with the range of levels seen."""
    vip = F.col("UserData.VipLv")
    return (flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull() & vip.isNotNull())
            .groupBy(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"),
                     F.col("UserData.Uid").alias("account"))
            .agg(F.min(vip).alias("min_vip"), F.max(vip).alias("max_vip"),
                 F.count_distinct(vip).alias("levels"))
            .where(F.col("levels") >= 2))


VIP_LEVEL_CHANGES_SQL = f"""
SELECT substr(Date, 1, 10) AS day, {ZONE_SQL} AS zone_id, UserData.Uid AS account,
       min(UserData.VipLv) AS min_vip, max(UserData.VipLv) AS max_vip,
       count(DISTINCT UserData.VipLv) AS levels
FROM user_flow
WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL AND UserData.VipLv IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT UserData.VipLv) >= 2
"""


# ---- recharge rollups ------------------------------------------------------


def daily_recharge_totals(flow: DataFrame) -> DataFrame:
    """Per (day, zone): recharge orders, distinct paying roles and exact amount."""
    return (G.recharge_orders(flow).groupBy("day", "zone_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("account").alias("payers"),
                 F.sum("amount").alias("amount")))


_ORDERS_SQL = G.RECHARGE_ORDERS_SQL

DAILY_RECHARGE_TOTALS_SQL = f"""
WITH orders AS ({_ORDERS_SQL})
SELECT day, zone_id, count(*) AS orders, count(DISTINCT account) AS payers,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM orders GROUP BY 1, 2
"""

# Client platform codes of UserData.Platform.
PLATFORM_NAMES = {0: "unknown", 1: "android", 2: "ios"}


def recharge_by_platform(flow: DataFrame) -> DataFrame:
    """Per (day, client platform): recharge orders and exact amount."""
    name = F.lit(None).cast("string")
    for code, label in sorted(PLATFORM_NAMES.items(), reverse=True):
        name = F.when(F.col("platform") == code, F.lit(label)).otherwise(name)
    return (G.recharge_orders(flow).groupBy("day", "platform")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
            .select("day", "platform", name.alias("platform_name"), "orders", "amount"))


RECHARGE_BY_PLATFORM_SQL = f"""
WITH orders AS ({_ORDERS_SQL})
SELECT day, platform,
       CASE platform WHEN 0 THEN 'unknown' WHEN 1 THEN 'android' WHEN 2 THEN 'ios' END AS platform_name,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM orders GROUP BY 1, 2
"""


def top_diamond_spenders(flow: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` roles per zone with the most diamonds spent over the whole log."""
    spent = (G.diamond_uses(flow).where(F.col("spend").isNotNull() & F.col("account").isNotNull())
             .groupBy("zone_id", "account").agg(F.sum("spend").alias("spent")))
    return top_n_per_group(spent, ["zone_id"], [F.col("spent").desc(), F.col("account").asc()], n) \
        .select("zone_id", "rank", "account", "spent")


TOP_DIAMOND_SPENDERS_SQL = f"""
WITH changes AS (
    SELECT {ZONE_SQL} AS zone_id, UserData.Uid AS account, unnest(Data) AS d FROM user_flow
), spent AS (
    SELECT zone_id, account, CAST(sum(CAST(json_extract_string(d.Data, '$.use') AS BIGINT)) AS BIGINT) AS spent
    FROM changes
    WHERE d.Type = 'UseDiamond' AND account IS NOT NULL
      AND regexp_full_match(json_extract_string(d.Data, '$.use'), '-?[0-9]+')
    GROUP BY 1, 2
), ranked AS (
    SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY spent DESC, account) AS INTEGER) AS rank,
           account, spent
    FROM spent
)
SELECT * FROM ranked WHERE rank <= 10
"""


# ---- new roles, retention and first payments --------------------------------


def role_creations(flow: DataFrame) -> DataFrame:
    """One row per created role: ``account, day, zone_id`` of its creation.

    The creation day is the earliest ``CreateRole`` day; its zone the
    smallest zone among that day's ``CreateRole`` rows (``min`` of a
    (day, zone) struct gives both at once, in one partial aggregation).
    """
    first = (flow.where((F.col("Op") == "CreateRole") & F.col("Date").isNotNull()
                        & F.col("UserData.Uid").isNotNull())
             .groupBy(F.col("UserData.Uid").alias("account"))
             .agg(F.min(F.struct(C.day_of("Date").alias("day"), C.zone_of().alias("zone_id"))).alias("c")))
    return first.select("account", "c.day", "c.zone_id")


def new_roles_daily(flow: DataFrame) -> DataFrame:
    """Roles created per (day, zone)."""
    return role_creations(flow).groupBy("day", "zone_id").agg(F.count(F.lit(1)).alias("new_roles"))


ROLE_CREATIONS_SQL = f"""
SELECT account, min(day) AS day, min(zone_id) FILTER (WHERE rk = 1) AS zone_id FROM (
    SELECT UserData.Uid AS account, substr(Date, 1, 10) AS day, {ZONE_SQL} AS zone_id,
           dense_rank() OVER (PARTITION BY UserData.Uid ORDER BY substr(Date, 1, 10)) AS rk
    FROM user_flow
    WHERE Op = 'CreateRole' AND Date IS NOT NULL AND UserData.Uid IS NOT NULL
) GROUP BY account
"""

NEW_ROLES_DAILY_SQL = f"""
WITH roles AS ({ROLE_CREATIONS_SQL})
SELECT day, zone_id, count(*) AS new_roles FROM roles GROUP BY 1, 2
"""


def _days_after_creation(flow: DataFrame, rows: DataFrame, creations: DataFrame) -> DataFrame:
    """``account, offset`` = days between each distinct active day and creation."""
    active = rows.select(F.col("UserData.Uid").alias("account"), C.day_of("Date").alias("day")) \
        .where(F.col("account").isNotNull() & F.col("day").isNotNull()).distinct()
    joined = active.join(creations.select("account", F.col("day").alias("cohort_day")), "account")
    offset = F.date_diff(F.col("day").try_cast("date"), F.col("cohort_day").try_cast("date"))
    return joined.select("account", offset.alias("offset"))


def role_retention(flow: DataFrame) -> DataFrame:
    """Per creation (day, zone): new roles and those active 1 and 7 days later.

    The creations (one small row per new role) are staged once, because both
    the cohorts and the activity join read them.
    """
    creations = stage(role_creations(flow), "role_creations")
    offsets = _days_after_creation(flow, flow, creations)
    flags = (offsets.where(F.col("offset").isin(1, 7)).groupBy("account")
             .agg(F.max((F.col("offset") == 1).cast("int")).alias("d1"),
                  F.max((F.col("offset") == 7).cast("int")).alias("d7")))
    return (creations.join(flags, "account", "left")
            .groupBy(F.col("day").alias("cohort_day"), "zone_id")
            .agg(F.count(F.lit(1)).alias("new_roles"),
                 F.coalesce(F.sum("d1"), F.lit(0)).cast("bigint").alias("retained_d1"),
                 F.coalesce(F.sum("d7"), F.lit(0)).cast("bigint").alias("retained_d7")))


ROLE_RETENTION_SQL = f"""
WITH roles AS ({ROLE_CREATIONS_SQL}),
active AS (
    SELECT DISTINCT UserData.Uid AS account, substr(Date, 1, 10) AS day
    FROM user_flow WHERE UserData.Uid IS NOT NULL AND Date IS NOT NULL
)
SELECT r.day AS cohort_day, r.zone_id, count(*) AS new_roles,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.account = r.account
                                      AND CAST(a.day AS DATE) = CAST(r.day AS DATE) + 1)) AS retained_d1,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.account = r.account
                                      AND CAST(a.day AS DATE) = CAST(r.day AS DATE) + 7)) AS retained_d7
FROM roles r GROUP BY 1, 2
"""


def new_role_payer_funnel(flow: DataFrame) -> DataFrame:
    """Per creation (day, zone): roles paying on day 0 and within 7 days (creations staged once)."""
    creations = stage(role_creations(flow), "role_creations")
    offsets = _days_after_creation(flow, flow.where(F.col("Op") == "SettleOrder"), creations)
    flags = (offsets.where(F.col("offset").between(0, 7)).groupBy("account")
             .agg(F.max((F.col("offset") == 0).cast("int")).alias("d0"), F.lit(1).alias("d7")))
    return (creations.join(flags, "account", "left")
            .groupBy(F.col("day").alias("cohort_day"), "zone_id")
            .agg(F.count(F.lit(1)).alias("new_roles"),
                 F.coalesce(F.sum("d0"), F.lit(0)).cast("bigint").alias("paid_d0"),
                 F.coalesce(F.sum("d7"), F.lit(0)).cast("bigint").alias("paid_d7"))
            .withColumn("rate_d7", F.col("paid_d7").cast("double") / F.col("new_roles")))


NEW_ROLE_PAYER_FUNNEL_SQL = f"""
WITH roles AS ({ROLE_CREATIONS_SQL}),
paid AS (
    SELECT DISTINCT UserData.Uid AS account, substr(Date, 1, 10) AS day
    FROM user_flow WHERE Op = 'SettleOrder' AND UserData.Uid IS NOT NULL AND Date IS NOT NULL
), flags AS (
    SELECT r.account, r.day AS cohort_day, r.zone_id,
           EXISTS (SELECT 1 FROM paid p WHERE p.account = r.account AND p.day = r.day) AS d0,
           EXISTS (SELECT 1 FROM paid p WHERE p.account = r.account
                   AND CAST(p.day AS DATE) BETWEEN CAST(r.day AS DATE) AND CAST(r.day AS DATE) + 7) AS d7
    FROM roles r
)
SELECT cohort_day, zone_id, count(*) AS new_roles,
       count(*) FILTER (WHERE d0) AS paid_d0, count(*) FILTER (WHERE d7) AS paid_d7,
       count(*) FILTER (WHERE d7) / count(*) AS rate_d7
FROM flags GROUP BY 1, 2
"""


# ---- dashboards --------------------------------------------------------------


def revenue_per_active_account(flow: DataFrame) -> DataFrame:
    """Per (day, zone): recharge amount per active role and per paying role."""
    active = G.daily_active_accounts(flow).where(F.col("day").isNotNull()) \
        .withColumnRenamed("active_accounts", "active")
    totals = daily_recharge_totals(flow).select("day", "zone_id", "payers", "amount")
    joined = join_on_keys(active, totals, ["day", "zone_id"])
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(28,2)"))
    payers = F.coalesce(F.col("payers"), F.lit(0).cast("bigint"))
    return joined.select(
        "day", "zone_id", "active", payers.alias("payers"), amount.alias("amount"),
        F.when(F.col("active") > 0, amount.cast("double") / F.col("active")).alias("arpu"),
        F.when(payers > 0, amount.cast("double") / payers).alias("arppu"))


_DAA_SQL = G.DAILY_ACTIVE_ACCOUNTS_SQL
_DIAMOND_SQL = G.DAILY_DIAMOND_SPEND_SQL

REVENUE_PER_ACTIVE_ACCOUNT_SQL = f"""
WITH active AS ({_DAA_SQL}), totals AS ({DAILY_RECHARGE_TOTALS_SQL})
SELECT a.day, a.zone_id, a.active_accounts AS active, coalesce(t.payers, 0) AS payers,
       CAST(coalesce(t.amount, 0) AS DECIMAL(28, 2)) AS amount,
       CASE WHEN a.active_accounts > 0 THEN CAST(coalesce(t.amount, 0) AS DOUBLE) / a.active_accounts END AS arpu,
       CASE WHEN coalesce(t.payers, 0) > 0 THEN CAST(t.amount AS DOUBLE) / t.payers END AS arppu
FROM active a LEFT JOIN totals t ON a.day = t.day AND a.zone_id IS NOT DISTINCT FROM t.zone_id
WHERE a.day IS NOT NULL
"""


def daily_zone_dashboard(flow: DataFrame) -> DataFrame:
    """One row per (day, zone): active roles, new roles, recharge and diamond spend."""
    keys = ["day", "zone_id"]
    active = G.daily_active_accounts(flow).where(F.col("day").isNotNull())
    new_roles = new_roles_daily(flow)
    totals = daily_recharge_totals(flow).withColumnRenamed("amount", "recharge")
    spend = G.daily_diamond_spend(flow).withColumnRenamed("amount", "diamond_spend")
    joined = join_on_keys(join_on_keys(join_on_keys(active, new_roles, keys), totals, keys), spend, keys)
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "day", "zone_id", "active_accounts",
        F.coalesce("new_roles", zero).alias("new_roles"), F.coalesce("orders", zero).alias("orders"),
        F.coalesce("payers", zero).alias("payers"),
        F.coalesce("recharge", F.lit(0).cast("decimal(28,2)")).alias("recharge"),
        F.coalesce("diamond_spend", zero).alias("diamond_spend"))


DAILY_ZONE_DASHBOARD_SQL = f"""
WITH active AS ({_DAA_SQL}), roles AS ({NEW_ROLES_DAILY_SQL}), totals AS ({DAILY_RECHARGE_TOTALS_SQL}),
spend AS ({_DIAMOND_SQL})
SELECT a.day, a.zone_id, a.active_accounts, coalesce(r.new_roles, 0) AS new_roles,
       coalesce(t.orders, 0) AS orders, coalesce(t.payers, 0) AS payers,
       CAST(coalesce(t.amount, 0) AS DECIMAL(28, 2)) AS recharge, coalesce(s.amount, 0) AS diamond_spend
FROM active a
LEFT JOIN roles r ON a.day = r.day AND a.zone_id IS NOT DISTINCT FROM r.zone_id
LEFT JOIN totals t ON a.day = t.day AND a.zone_id IS NOT DISTINCT FROM t.zone_id
LEFT JOIN spend s ON a.day = s.day AND a.zone_id IS NOT DISTINCT FROM s.zone_id
WHERE a.day IS NOT NULL
"""


# ---- jobs over a folder of landed tables -------------------------------------


def _job(query):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return query(read_user_flow(spark, folder))
    run.__name__ = f"{query.__name__}_job"
    run.__doc__ = f"{query.__doc__.splitlines()[0]} (over the folder's action logs)"
    return run


daily_currency_flow_job = _job(daily_currency_flow)
currency_change_audit_job = _job(currency_change_audit)
item_flow_daily_job = _job(item_flow_daily)
daily_op_counts_job = _job(daily_op_counts)
monthly_active_accounts_job = _job(monthly_active_accounts)
multi_role_accounts_job = _job(multi_role_accounts)
payer_conversion_job = _job(payer_conversion)
vip_level_changes_job = _job(vip_level_changes)
daily_recharge_totals_job = _job(daily_recharge_totals)
recharge_by_platform_job = _job(recharge_by_platform)
top_diamond_spenders_job = _job(top_diamond_spenders)
new_roles_daily_job = _job(new_roles_daily)
role_retention_job = _job(role_retention)
new_role_payer_funnel_job = _job(new_role_payer_funnel)
revenue_per_active_account_job = _job(revenue_per_active_account)


# ---- play sessions -------------------------------------------------------------


def role_sessions(flow: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Play sessions per role: runs of actions with gaps of at most ``gap_minutes``."""
    from flowdeck.operators.sessions import session_summary

    rows = (flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())
            .select(F.col("UserData.Uid").alias("account"), C.local_time("Date").alias("t"),
                    F.col("Op").alias("op"), C.zone_of().alias("zone_id")))
    s = session_summary(rows, "account", "t", gap_minutes, distinct=["op", "zone_id"])
    return s.select("account", "session_start", "session_end", F.col("rows").alias("actions"),
                    F.col("op_distinct").alias("ops"), F.col("zone_id_distinct").alias("zones"))


ROLE_SESSIONS_SQL = f"""
WITH rows AS (
    SELECT UserData.Uid AS account, CAST(Date AS TIMESTAMP) AS t, Op AS op, {ZONE_SQL} AS zone_id
    FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(t) OVER (PARTITION BY account ORDER BY t) IS NULL
                     OR t > lag(t) OVER (PARTITION BY account ORDER BY t) + INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS new_session
    FROM rows
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY account ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid
    FROM marked
)
SELECT account, min(t) AS session_start, max(t) AS session_end, count(*) AS actions,
       count(DISTINCT op) AS ops, count(DISTINCT zone_id) AS zones
FROM numbered GROUP BY account, sid
"""

role_sessions_job = _job(role_sessions)
daily_zone_dashboard_query = _job(daily_zone_dashboard)


def daily_zone_dashboard_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the daily zone dashboard table and return its rows.

    The four inputs come from one read of the action logs: the narrow
    projection that the daily reports share is staged once, and every part
    of the dashboard scans that instead of the raw logs.
    """
    from flowdeck.plans.quality import report_input
    from flowdeck.session import run_folder

    target = path or run_folder(spark, "tables/daily_zone_dashboard")
    narrow = stage(report_input(read_user_flow(spark, folder)), "dashboard_input")
    daily_zone_dashboard(narrow).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---- payment channels and role levels ------------------------------------------


def recharge_by_channel(flow: DataFrame) -> DataFrame:
    """Per (day, payment channel): settled order changes and their exact amount.

    Each ``SettleOrder`` change of a recharge action is one order; its
    payload names the channel (null when absent, a group of its own).
    """
    kept = F.filter("Data", lambda x: x["Type"] == "SettleOrder")
    changes = (flow.where(F.col("Op") == "SettleOrder")
               .select(C.day_of("Date").alias("day"), F.explode(kept).alias("c")))
    return (changes.select("day", C.json_text("c.Data", "Channel").alias("channel"),
                           F.coalesce(C.json_decimal("c.Data", "Amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"))
            .groupBy("day", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))


RECHARGE_BY_CHANNEL_SQL = """
WITH c AS (SELECT substr(Date, 1, 10) AS day, unnest(Data) AS d FROM user_flow WHERE Op = 'SettleOrder')
SELECT day, json_extract_string(d.Data, '$.Channel') AS channel, count(*) AS orders,
       CAST(sum(coalesce(TRY_CAST(json_extract_string(d.Data, '$.Amount') AS DECIMAL(18, 2)), 0)) AS DECIMAL(28, 2)) AS amount
FROM c WHERE d.Type = 'SettleOrder' GROUP BY 1, 2
"""


def role_level_distribution(flow: DataFrame) -> DataFrame:
    """Per zone: how many roles stand at each level, by the latest level seen there.

    A role's latest level in a zone is its ``Lv`` on its latest action there
    (the higher level when two actions share that second); ``max`` of a
    (Date, Lv) struct finds it in one partial aggregation.
    """
    latest = (flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull()
                         & F.col("UserData.Lv").isNotNull())
              .groupBy(C.zone_of().alias("zone_id"), F.col("UserData.Uid").alias("account"))
              .agg(F.max(F.struct(F.col("Date"), F.col("UserData.Lv").alias("lv"))).alias("last")))
    return (latest.groupBy("zone_id", F.col("last.lv").alias("level"))
            .agg(F.count(F.lit(1)).alias("roles")))


ROLE_LEVEL_DISTRIBUTION_SQL = f"""
WITH ranked AS (
    SELECT {ZONE_SQL} AS zone_id, UserData.Uid AS account, UserData.Lv AS lv,
           row_number() OVER (PARTITION BY {ZONE_SQL}, UserData.Uid ORDER BY Date DESC, UserData.Lv DESC) AS rn
    FROM user_flow WHERE Date IS NOT NULL AND UserData.Uid IS NOT NULL AND UserData.Lv IS NOT NULL
)
SELECT zone_id, lv AS level, count(*) AS roles FROM ranked WHERE rn = 1 GROUP BY 1, 2
"""

recharge_by_channel_job = _job(recharge_by_channel)
role_level_distribution_job = _job(role_level_distribution)
