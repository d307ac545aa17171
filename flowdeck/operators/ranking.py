"""Ordering, top-k and ranking without funnelling data into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_count(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Total order: count descending, then key ascending (ties are deterministic)."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a total order, with a 1-based ``rank`` (INT).

    ``orderBy().limit()`` plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its best ``n`` and only those
    reach the final merge, so the sort never sees the whole input. The rank
    is then numbered over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows per group, with a 1-based ``rank`` (INT).

    A ``row_number() <= n`` filter lets Spark insert a partial window group
    limit before the shuffle, so each group ships at most ``n`` rows per
    map task even when one group holds most of the data.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N in a total order, without a single-task window.

    The rows are range-partitioned by the order and sorted inside each
    partition; ``monotonically_increasing_id`` then encodes (partition,
    position). That frame is written once to the work folder, the partition
    sizes (one small row per partition) become offsets, and rank = offset +
    position + 1. The order must be total (unique) for ranks to be unique.
    """
    from flowdeck.sinks.tables import stage

    positioned = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_id", F.monotonically_increasing_id()), "global_rank")
    part = F.shiftright(F.col("_id"), 33)
    position = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # One row per partition: the offsets table is bounded by the partition count.
    ranked = positioned.withColumn("_part", part).join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + position + 1).cast("bigint")) \
        .drop("_part", "_offset", "_id")
