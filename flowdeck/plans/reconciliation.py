"""Compare the shop's order export with the recharge orders in the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.plans.game_reports import RECHARGE_ORDERS_SQL, recharge_orders
from flowdeck.sources.tables import read_table
from flowdeck.sources.user_flow import read_user_flow

DAY, ACCOUNT, PRICE = 1, 2, 6  # positions in an exported line


def exported_orders(lines: DataFrame) -> DataFrame:
    """``day, account, amount`` of every distinct export line with a role id and a price."""
    fields = F.split("value", "\t", -1)
    price = F.get(fields, PRICE)
    return (lines.select("value").distinct()
            .select(C.day_of(F.get(fields, DAY)).alias("day"), C.whole_number(F.get(fields, ACCOUNT)).alias("account"),
                    F.when(price.rlike(r"^[+-]?\d+(\.\d+)?$"), price.try_cast("decimal(18,2)")).alias("amount"))
            .where("account IS NOT NULL AND amount IS NOT NULL"))


def recharge_reconciliation(lines: DataFrame, flow: DataFrame) -> DataFrame:
    """Per (day, role): number and amount of orders on both sides, where they differ.

    Both sides are added up in one aggregation instead of being joined.
    """
    logged = recharge_orders(flow.where(F.col("Op") == "SettleOrder").distinct()).where("day IS NOT NULL AND account IS NOT NULL")
    both = (exported_orders(lines).withColumn("logged", F.lit(False))
            .unionByName(logged.select("day", "account", "amount").withColumn("logged", F.lit(True))))
    nothing = F.lit(0).cast("decimal(18,2)")
    sides = {"exported": ~F.col("logged"), "logged": F.col("logged")}
    sums = both.groupBy("day", "account").agg(
        *[F.count_if(side).alias(f"{name}_orders") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("amount")).otherwise(nothing)).cast("decimal(28,2)").alias(f"{name}_amount")
          for name, side in sides.items()])
    difference = (F.col("exported_amount") - F.col("logged_amount")).cast("decimal(28,2)")
    return (sums.where("exported_orders <> logged_orders OR exported_amount <> logged_amount")
            .withColumn("difference", difference))


RECHARGE_RECONCILIATION_SQL = f"""
WITH lines AS (
    SELECT string_split(value, chr(9)) AS f FROM (SELECT DISTINCT value FROM order_lines)
), exported AS (
    SELECT substr(f[2], 1, 10) AS day, CAST(f[3] AS BIGINT) AS account, count(*) AS n, sum(CAST(f[7] AS DECIMAL(18, 2))) AS amount
    FROM lines WHERE len(f) >= 7 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[7], '[+-]?[0-9]+(\\.[0-9]+)?')
    GROUP BY 1, 2
), logged AS (
    SELECT day, account, count(*) AS n, sum(amount) AS amount
    FROM ({RECHARGE_ORDERS_SQL.replace("FROM user_flow", "FROM (SELECT DISTINCT * FROM user_flow)")})
    WHERE day IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2
), sides AS (
    SELECT day, account, coalesce(e.n, 0) AS en, coalesce(l.n, 0) AS ln, coalesce(e.amount, 0) AS ea, coalesce(l.amount, 0) AS la
    FROM exported e FULL JOIN logged l USING (day, account)
)
SELECT day, account, en AS exported_orders, ln AS logged_orders, CAST(ea AS DECIMAL(28, 2)) AS exported_amount,
       CAST(la AS DECIMAL(28, 2)) AS logged_amount, CAST(ea - la AS DECIMAL(28, 2)) AS difference
FROM sides WHERE en <> ln OR ea <> la
"""


def recharge_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Roles and days whose exported and logged orders differ."""
    return recharge_reconciliation(read_table(spark, folder, "order_lines"), read_user_flow(spark, folder))
