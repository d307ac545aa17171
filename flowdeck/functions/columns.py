"""Scalar and generator column expressions.

All of them are compositions of built-in Spark SQL functions, so they stay
inside the JVM, take part in whole-stage code generation where Spark allows,
and are pushed and pruned by Catalyst like any other expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Wall-clock text layout of event times in the logs.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# The eight in-game currencies; a change type is 'Give' or 'Use' + one of them.
CURRENCIES = ["Diamond", "Gold", "KingMoney", "BloodMoney", "Prestige",
              "TowerMoney", "GuildMoney", "CrossMoney"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_exact(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator, keeping every empty piece."""
    return F.split(_col(c), re.escape(sep), -1)


def tokens(c: ColumnOrName) -> Column:
    """Pieces between single spaces: empty tokens, case and punctuation kept.

    An empty line gives one empty token; ``n`` spaces give ``n + 1`` tokens.
    """
    return split_exact(c, " ")


def field_at(c: ColumnOrName, sep: str, index: int, strict: bool = False) -> Column:
    """The 0-based field ``index`` after a literal split, with no trimming.

    Lenient mode gives null for a short line; strict mode fails the job.
    """
    parts = split_exact(c, sep)
    if not strict:
        return F.get(parts, index)
    return F.when(F.size(parts) > index, F.get(parts, index)).otherwise(
        F.raise_error(F.concat(F.lit(f"line has no field {index}: "), F.coalesce(_col(c), F.lit("null")))))


def whole_number(c: ColumnOrName) -> Column:
    """Text to BIGINT when it is a plain integer (optional sign), else null."""
    text = _col(c)
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def day_of(c: ColumnOrName) -> Column:
    """First 10 characters of a ``yyyy-MM-dd HH:mm:ss`` text: its day."""
    return F.substring(_col(c), 1, 10)


def month_of(c: ColumnOrName) -> Column:
    """First 7 characters: ``yyyy-MM``."""
    return F.substring(_col(c), 1, 7)


def zone_of(file_name: ColumnOrName = "file_name") -> Column:
    """Zone id: token 3 (0-based) of the file name split on ``_``."""
    return F.get(F.split(_col(file_name), "_", -1), 3)


def local_time(c: ColumnOrName) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; null if unreadable."""
    text = _col(c)
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def json_text(c: ColumnOrName, key: str) -> Column:
    """The text of one top-level key of a JSON object (case-sensitive)."""
    return F.get_json_object(_col(c), f"$['{key}']")


def json_long(c: ColumnOrName, key: str) -> Column:
    """An integer under a top-level key, or null when missing or not integral."""
    text = json_text(c, key)
    return F.when(text.rlike(r"^-?\d+$"), text.try_cast("bigint"))


def json_decimal(c: ColumnOrName, key: str, precision: int = 18, scale: int = 2) -> Column:
    """A decimal under a key, whether written as text or as a number."""
    return json_text(c, key).try_cast(f"decimal({precision},{scale})")


def sum_json_decimal(changes: ColumnOrName, key: str, precision: int = 18, scale: int = 2) -> Column:
    """Within one row, sum a decimal key over every change payload.

    Missing keys, nulls, non-object payloads and a null or empty array all
    count as zero; the sum stays exact and keeps its declared type.
    """
    dtype = f"decimal({precision},{scale})"
    zero = F.lit(0).cast(dtype)
    return F.aggregate(
        F.coalesce(_col(changes), F.array().cast(f"array<struct<Type:string,Data:string>>")),
        zero,
        lambda acc, x: (acc + F.coalesce(json_decimal(x["Data"], key, precision, scale), zero)).cast(dtype),
    )


# 0001-01-02 and 9999-12-31 at midnight UTC: days that every zone can write with four digits.
FIRST_DAY_MS, LAST_DAY_MS = -62_135_510_400_000, 253_402_214_400_000


def epoch_ms_to_ntz(c: ColumnOrName) -> Column:
    """Epoch milliseconds as the UTC wall-clock time, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(c), epoch)


def local_day_from_epoch_ms(c: ColumnOrName, tz: str = "+08:00") -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond instant in zone ``tz``; null outside the years 1 to 9999."""
    writable = F.when(_col(c).between(FIRST_DAY_MS, LAST_DAY_MS), _col(c))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_ms_to_ntz(writable))
    return F.date_format(local, "yyyy-MM-dd")


def key_count_line(key: ColumnOrName, count: ColumnOrName, fmt: str = "%s:%d") -> Column:
    """``key:count`` text lines (a null key prints as ``null``)."""
    return F.format_string(fmt, _col(key), _col(count))


def json_record(*cols: ColumnOrName) -> Column:
    """A JSON object text of the given columns."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def utf8(c: ColumnOrName) -> Column:
    """Message bytes as text."""
    return _col(c).cast("string")


def payload_bytes(c: ColumnOrName) -> Column:
    """Text as UTF-8 message bytes."""
    return _col(c).cast("binary")


def envelope_field(c: ColumnOrName, index: int, field_sep: str = "\u0001", value_sep: str = "\u0002") -> Column:
    """Value of field ``index`` of a JSON envelope's ``message``, by position.

    The message holds ``name<value_sep>value`` fields separated by
    ``field_sep``; the value is the text after the first ``value_sep``, or
    null when the field or the separator is missing or the line is not a
    JSON object with a string ``message``.
    """
    doc = F.try_parse_json(_col(c))
    is_text = F.schema_of_variant(F.try_variant_get(doc, "$.message", "variant")) == "STRING"
    field = F.get(F.split(F.when(is_text, F.variant_get(doc, "$.message", "string")), re.escape(field_sep), -1),
                  index)
    return F.when(F.instr(field, value_sep) > 0, F.substring(field, F.instr(field, value_sep) + 1, 1 << 30))


def message_part(df, part: str = "value"):
    """Keep a message's ``key`` or ``value``, decoded as text."""
    return df.select(utf8(part).alias(part))


def currency_change(type_col: ColumnOrName) -> tuple[Column, Column]:
    """(direction, currency) of a change type: ('give'|'use', 'Diamond'), or nulls."""
    t = _col(type_col)
    pattern = "^(Give|Use)(" + "|".join(CURRENCIES) + ")$"
    direction = F.lower(F.regexp_extract(t, pattern, 1))
    currency = F.regexp_extract(t, pattern, 2)
    matched = t.rlike(pattern)
    return (F.when(matched, direction), F.when(matched, currency))
