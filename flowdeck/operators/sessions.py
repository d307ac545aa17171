"""Gap-based sessions that stay balanced when one key is extremely hot.

A session of a key starts at its first event and at every event more than
``gap`` after the previous one. A plain window over all events of a key
would send a bot with a third of all rows to one task. Instead:

1. Events are reduced to distinct (key, time) points (a partial aggregation,
   so a hot key is collapsed in every map task). Gaps only depend on these,
   and an hour holds at most 3,600 distinct seconds, so each (key, hour)
   bucket is bounded whatever the key's volume.
2. Inside each (key, hour) bucket a window finds local sessions.
3. Local sessions (a few per key and hour) are stitched across bucket
   borders with a second window over their start and end times.
4. Each point learns its session start from the stitched pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowdeck.sinks.tables import stage


def _sessions_of_points(points: DataFrame, key: str, ts: str, gap_minutes: int, bucket: str) -> DataFrame:
    """``points`` (distinct in key and ts) with the ``session_start`` each belongs to.

    If ``points`` already has a ``_bucket`` column (and is partitioned by
    key and bucket), the window reuses that partitioning.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    if "_bucket" not in points.columns:
        points = points.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w)
    numbered = (points
                .withColumn("_new", (prev.isNull() | (F.col(ts) > prev + gap)).cast("int"))
                .withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .drop("_new"))
    # Written once: both the stitching and the final lookup read it.
    local = stage(numbered, "session_points")
    pieces = local.groupBy(key, "_bucket", "_local").agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"))
    wk = Window.partitionBy(key).orderBy("_start")
    prev_end = F.lag("_end").over(wk)
    stitched = (pieces.withColumn("_new", (prev_end.isNull() | (F.col("_start") > prev_end + gap)).cast("int"))
                .withColumn("_sid", F.sum("_new").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("session_start", F.min("_start").over(Window.partitionBy(key, "_sid"))))
    return (local.join(stitched.select(key, "_bucket", "_local", "session_start"), [key, "_bucket", "_local"])
            .drop("_bucket", "_local"))


def session_starts(df: DataFrame, key: str, ts: str, gap_minutes: int = 30,
                   bucket: str = "hour") -> DataFrame:
    """Distinct ``key, ts`` points with the ``session_start`` they belong to."""
    points = df.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull()).distinct()
    return _sessions_of_points(points, key, ts, gap_minutes, bucket)


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int = 30) -> DataFrame:
    """``df`` with a ``session_start`` column for each row (null key or time dropped)."""
    return df.join(session_starts(df, key, ts, gap_minutes), [key, ts])


def _tagger(name: str):
    """One-argument lambda for ``transform``: value -> (name, value)."""
    return lambda v: F.struct(F.lit(name).alias("k"), v.alias("v"))


def session_summary(df: DataFrame, key: str, ts: str, gap_minutes: int = 30,
                    distinct: Sequence[str] = (), any_not_null: Sequence[str] = ()) -> DataFrame:
    """One row per session: ``key, session_start, session_end, rows``.

    Plus ``<c>_distinct`` (distinct non-null values) for each column of
    ``distinct`` and ``<c>_any`` (some non-null value) for each column of
    ``any_not_null``. The input is read once: rows collapse to per-second
    points carrying their count and their set of values (bounded by what
    one key does within one second), sessions are found on the points, and
    one aggregation over the points' exploded values gives every measure:
    each point's row count is added once (at position 0 of its values),
    distinct values are counted by Spark's partial distinct aggregation.
    """
    # Identical (key, second, values) rows collapse in every map task, so a hot
    # key's volume is gone before its hours are dealt. Per-second value sets and
    # the per-hour window then share one partitioning by (key, hour).
    flags = [F.col(c).isNotNull().alias(f"_nn_{c}") for c in any_not_null]
    tuples = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
              .select(key, ts, *[F.col(c).cast("string").alias(c) for c in distinct], *flags)
              .groupBy(key, ts, *distinct, *[f"_nn_{c}" for c in any_not_null]).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.date_trunc("hour", F.col(ts))).repartition(key, "_bucket"))
    aggs = [F.sum("_n").alias("_rows")]
    aggs += [F.collect_set(c).alias(f"_set_{c}") for c in distinct]
    aggs += [F.max(f"_nn_{c}").alias(f"_any_{c}") for c in any_not_null]
    points = tuples.groupBy(key, "_bucket", ts).agg(*aggs)
    assigned = _sessions_of_points(points, key, ts, gap_minutes, "hour")
    tagged = [F.transform(f"_set_{c}", _tagger(c)) for c in distinct]
    values = F.concat(*tagged) if len(tagged) > 1 else (tagged[0] if tagged else F.array())
    exploded = assigned.select("*", F.posexplode_outer(values).alias("_pos", "_kv"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    measures = [F.max(ts).alias("session_end"), F.sum(F.when(first, F.col("_rows"))).alias("rows")]
    measures += [F.count_distinct(F.when(F.col("_kv.k") == c, F.col("_kv.v"))).alias(f"{c}_distinct")
                 for c in distinct]
    measures += [F.max(f"_any_{c}").alias(f"{c}_any") for c in any_not_null]
    return exploded.groupBy(key, "session_start").agg(*measures)
