"""Words and lines of a text column, in built-in SQL functions.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def words(text: Column | str) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), SPACE + "+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(items: Column, width: int) -> Column:
    """64-bit hashes of all runs of ``width`` neighbouring ``items`` (hashes or words).

    Fewer items than ``width`` give an empty array.
    """
    return F.when(F.size(items) >= width, F.transform(
        F.sequence(F.lit(0), F.size(items) - width),
        lambda i: F.xxhash64(*[F.get(items, i + k) for k in range(width)]),
    )).otherwise(F.array().cast("array<bigint>"))


def set_aside(frame: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``frame`` with neutral names for all columns but ``used``, and the selection that gives its columns back.

    An operator can then add columns of its own, whatever the caller's are called.
    """
    names = {name: name if name in used else f"own{at}_" for at, name in enumerate(frame.columns)}
    return (frame.toDF(*names.values()), [F.col(inner).alias(name) for name, inner in names.items()])
