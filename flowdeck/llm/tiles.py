"""Compare all rows of a group with one another, block by block.

A group is dealt into blocks of bounded size, and every pair of blocks becomes
a tile that one task compares. No task ever holds a whole large group, and
tiles return few rows: how rows hang together, not which pairs are alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.sinks.tables import stage


def deal_tiles(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    """``rows`` once for each tile they belong to, with ``block, tile_a, tile_b``.

    ``rows`` has an ``id``; blocks hold about ``size`` rows. Rows of block b
    are in the tiles (b, c) of all blocks c of their group. It is read twice.
    """
    sizes = stage(rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("_blocks")), "tile_blocks")
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    return (dealt.withColumn("_other", F.explode_outer(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"tile_a": F.least("block", "_other"), "tile_b": F.greatest("block", "_other")})
            .drop("_blocks", "_other"))


def roots_of(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's component, for a symmetric matrix of links."""
    root = np.arange(len(linked))
    some = np.flatnonzero(linked.any(axis=1))
    near = linked[np.ix_(some, some)]
    label = np.arange(len(some))
    while len(some):
        lowest = np.concatenate([np.where(near[at:at + 256], label, len(some)).min(axis=1)
                                 for at in range(0, len(some), 256)])
        fresh = np.minimum(label, lowest)
        fresh = fresh[fresh]
        if (fresh == label).all():
            break
        label = fresh
    root[some] = some[label]
    return root
