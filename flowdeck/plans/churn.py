"""Learn from past play which roles are about to leave the game."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.sinks.tables import ReportTable, stage
from flowdeck.sources.user_flow import read_user_flow

log = logging.getLogger(__name__)

QUIET_DAYS = 7  # a role has left if it does nothing for so long
RECENT_DAYS = 28  # only roles seen within these days are judged
SPANS = (3, 7, 14, 28)
HELD_OUT = 5  # every fifth role is kept from learning


def role_habits(flow: DataFrame, cut: str) -> DataFrame:
    """Per role seen within ``RECENT_DAYS`` before ``cut``: how it has played until then, and whether it ``has_left``.

    Actions are added up per role and day first, so a busy role is a few rows.
    """
    age = F.timestamp_diff("SECOND", C.local_time("Date"), F.lit(cut).cast("timestamp_ntz"))
    days = (flow.where(F.col("Date").isNotNull() & F.col("UserData.Uid").isNotNull())
            .select(F.col("UserData.Uid").alias("role_id"), age.alias("age"), F.col("UserData.Lv").alias("level"),
                    F.col("UserData.VipLv").alias("vip"), (F.col("Op") == "SettleOrder").alias("pays"))
            .groupBy("role_id", F.ceil(F.col("age") / 86400).alias("day"))
            .agg(F.min("age").alias("latest"), F.max("age").alias("earliest"), F.count(F.lit(1)).alias("actions"),
                 F.max("level").alias("level"), F.max("vip").alias("vip"), F.count_if("pays").alias("orders")))
    past = F.col("latest") > 0

    def before(value):
        return F.when(past, value)

    habits = days.groupBy("role_id").agg(
        F.min(before(F.col("latest"))).alias("quiet"), F.max(before(F.col("earliest"))).alias("known"),
        *[F.count_if(past & (F.col("day") <= span)).alias(f"days_{span}") for span in SPANS],
        *[F.sum(F.when(past & (F.col("day") <= span), F.col("actions")).otherwise(0)).alias(f"actions_{span}") for span in SPANS],
        F.coalesce(F.max(before(F.col("level"))), F.lit(0)).alias("level"), F.coalesce(F.max(before(F.col("vip"))), F.lit(0)).alias("vip"),
        F.coalesce(F.sum(before(F.col("orders"))), F.lit(0)).alias("orders"),
        (F.count_if(~past) == 0).alias("has_left"))
    return habits.where(F.col("quiet") <= RECENT_DAYS * 86400)


def _features(habits: DataFrame) -> DataFrame:
    """Habits on scales that suit a linear model."""
    names = [name for name in habits.columns if name not in ("role_id", "has_left")]
    # How long a role has been quiet says most against how often it usually plays.
    usual = F.col("days_28") / F.least(F.lit(28.0), F.col("known") / 86400 + 1)
    scaled = habits.select("role_id", "has_left", *[F.log1p(F.greatest(F.col(name), F.lit(0))).alias(name) for name in names],
                           usual.alias("usual"), (usual * F.col("quiet") / 86400).alias("missed"),
                           F.exp(-usual * QUIET_DAYS).alias("silence"))
    return VectorAssembler(inputCols=[*names, "usual", "missed", "silence"], outputCol="features").transform(scaled)


def learn_churn(habits: DataFrame) -> LogisticRegressionModel | None:
    """A model of ``has_left`` from all roles but the held-out ones; none if they all did the same."""
    known = _features(habits.where(F.col("role_id") % HELD_OUT != 0)).withColumn("label", F.col("has_left").cast("double"))
    if known.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.001, maxIter=100).fit(known)


def predict_churn(habits: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``role_id, held_out, has_left, risk``; without a model every risk is one half."""
    held_out = (F.col("role_id") % HELD_OUT == 0).alias("held_out")
    if model is None:
        return habits.select("role_id", held_out, "has_left", F.lit(0.5).alias("risk"))
    return model.transform(_features(habits)).select(
        "role_id", held_out, "has_left", vector_to_array("probability")[1].alias("risk"))


def churn_quality(scored: DataFrame) -> dict[str, float | None]:
    """Mean squared errors on the held-out roles: of the risks, and of giving every role the usual share."""
    left = F.col("has_left").cast("double")
    usual = scored.where("NOT held_out").agg(F.avg(left)).first()[0]
    return scored.where("held_out").agg(
        F.count(F.lit(1)).alias("roles"), F.avg((F.col("risk") - left) ** 2).alias("error"),
        F.avg((F.lit(usual) - left) ** 2).alias("usual_error")).first().asDict()


def churn_risk_job(spark: SparkSession, folder: str, current: ReportTable | None = None) -> DataFrame:
    """Risks as of ``QUIET_DAYS`` before the log's end, beside what happened since.

    The quality on held-out roles is logged. The risks of the roles active at
    the end of the log go to the table ``current``.
    """
    flow = read_user_flow(spark, folder)
    end, cut = flow.agg(F.max("Date"), C.local_time(F.max("Date")) - F.expr(f"INTERVAL {QUIET_DAYS * 24} HOURS")).first()
    if end is None:  # no readable action
        return predict_churn(role_habits(flow, "1970-01-01 00:00:00"), None)
    habits = stage(role_habits(flow, str(cut)), "role_habits")
    model = learn_churn(habits)
    scored = stage(predict_churn(habits, model), "churn_risks")
    log.info("churn risks on held-out roles: %s", churn_quality(scored))
    after = C.local_time(F.lit(end)) + F.expr("INTERVAL 1 SECOND")  # the last action itself counts as past
    (current or ReportTable.in_work_root(spark, "churn_risk_now")).append(
        predict_churn(role_habits(flow, str(spark.range(1).select(after).first()[0])), model).select("role_id", "risk"))
    return scored
