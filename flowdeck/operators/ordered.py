"""What came before a row in its group, without one task per group.

A plain window over a group sends all its rows to one task, however busy its
key is. Here every group is cut into pieces (an hour, a day), a window runs over
each piece, and what a piece hands to the next ones is passed on in a second
window that sees one row per piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowdeck.sinks.tables import stage


def latest_before(rows: DataFrame, group: Sequence[str], piece: str, order: Sequence[str], value: str,
                  name: str = "latest") -> DataFrame:
    """``rows`` with ``name``: the last non-null ``value`` of the rows that come earlier in their group.

    Rows are ordered by ``piece``, then by ``order`` (nulls first), which must
    leave no ties. Null group keys are equal to one another. The rows are
    written once, as two passes read them.
    """
    rows = stage(rows, "ordered_rows")
    inside = Window.partitionBy(*group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ends = (rows.where(F.col(value).isNotNull()).groupBy(*group, piece)
            .agg(F.max_by(value, F.struct(*order)).alias("_end")))
    # Pieces without a value still ask for one, so they take part with a null.
    asked = rows.select(*group, piece).distinct()
    keys = [*group, piece]
    pieces = _null_safe(asked, ends, keys, ["_end"])
    across = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    handed = pieces.withColumn("_handed", F.last("_end", ignorenulls=True).over(across)).drop("_end").where("_handed IS NOT NULL")
    known = rows.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    return (_null_safe(known, handed, keys, ["_handed"])
            .select(*rows.columns, F.coalesce("_inside", "_handed").alias(name)))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Left join in which null keys meet null keys; keeps the columns of ``left`` and ``values``."""
    other = right.select(*[F.col(key).alias(f"_{at}") for at, key in enumerate(keys)], *values)
    same = reduce(lambda a, b: a & b, [left[key].eqNullSafe(other[f"_{at}"]) for at, key in enumerate(keys)])
    return left.join(other, same, "left").select(*left.columns, *values)


def latest_match(points: DataFrame, events: DataFrame, key: str, at: str, value: str, within: Column) -> DataFrame:
    """As-of join: ``points`` (``key, at``) with the latest event's ``at`` and ``value`` for the same key.

    An event counts if it is not later than the point and at most ``within``
    (an interval) earlier. Of events at the same time, the smallest ``value``
    counts. Points without such an event get nulls; nulls in ``key`` or ``at``
    match nothing. Repeated points give one row. Adds ``event_at`` and ``value``.
    """
    asked = points.select(key, at).distinct()
    first = (events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at)
             .agg(F.min(value).alias("_value")).select(key, at, F.struct(F.col(at), "_value").alias("_event")))
    # At the same time, the event comes before the point that it may win.
    both = (first.withColumn("_point", F.lit(False))
            .unionByName(asked.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("_point", F.lit(True)),
                         allowMissingColumns=True)
            .withColumn("_hour", F.date_trunc("hour", F.col(at))))
    found = latest_before(both, [key], "_hour", [at, "_point"], "_event", "_found").where("_point")
    near = found.select(key, at, F.when(F.col(at) <= F.col(f"_found.{at}") + within, F.col("_found")).alias("_found"))
    return (_null_safe(asked, near, [key, at], ["_found"])
            .select(key, at, F.col(f"_found.{at}").alias("event_at"), F.col("_found._value").alias(value)))
