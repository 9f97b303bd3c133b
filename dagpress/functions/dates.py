"""Dates of revisions and releases.

An input date is ``struct<timestamp struct<seconds, microseconds>, offset_bytes,
offset, negative_utc>``: ``offset_bytes`` is the raw ``+HHMM`` text as found in
the object; when it is null the date is in the legacy form (``offset`` in
minutes, ``negative_utc`` marking ``-0000``).  Published dates are three
columns: a UTC instant, an offset in minutes and the raw offset bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds since the epoch of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z:
# instants outside this range cannot be stored and are reset to the epoch.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799

# A raw offset counts as a number only when it is a sign and four digits.
OFFSET_PATTERN = "\\A[+-][0-9]{4}\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_in_range(date: Column | str) -> Column:
    s = _col(date)["timestamp"]["seconds"]
    return s.between(F.lit(MIN_SECONDS), F.lit(MAX_SECONDS))


def overflowing(date: Column | str) -> Column:
    """True for a non-null date whose seconds lie outside years 1 to 9999."""
    s = _col(date)["timestamp"]["seconds"]
    return s.isNotNull() & ~seconds_in_range(date)


def instant(date: Column | str) -> Column:
    """UTC instant; epoch 0 when the seconds overflow; null for a null date.

    The range test guards the multiplication so that nothing overflows under
    ANSI arithmetic.
    """
    d = _col(date)
    s = d["timestamp"]["seconds"]
    us = F.coalesce(d["timestamp"]["microseconds"].cast("bigint"), F.lit(0).cast("bigint"))
    micros = F.when(seconds_in_range(d), s * F.lit(1000000) + us).otherwise(F.lit(0).cast("bigint"))
    return F.when(s.isNull(), F.lit(None).cast("timestamp")).otherwise(F.timestamp_micros(micros))


def raw_offset(date: Column | str) -> Column:
    """Raw offset bytes: ``offset_bytes`` when present, else the legacy offset
    written as sign and HHMM (``-0000`` for 0 with ``negative_utc``)."""
    d = _col(date)
    minutes = d["offset"]
    negative = (minutes < 0) | ((minutes == 0) & F.coalesce(d["negative_utc"], F.lit(False)))
    sign = F.when(negative, F.lit("-")).otherwise(F.lit("+"))
    magnitude = F.abs(minutes.cast("bigint"))
    legacy = F.format_string(
        "%s%02d%02d", sign, F.floor(magnitude / 60).cast("bigint"), magnitude % 60
    ).cast("binary")
    legacy = F.when(minutes.isNull(), F.lit(None).cast("binary")).otherwise(legacy)
    return F.when(d.isNull(), F.lit(None).cast("binary")).otherwise(
        F.coalesce(d["offset_bytes"], legacy)
    )


def offset_minutes(raw: Column) -> Column:
    """Minutes east of UTC parsed from raw offset bytes; 0 unless the bytes
    are a sign and exactly four digits."""
    text = raw.cast("string")
    hours = F.substring(text, 2, 2).cast("int")
    mins = F.substring(text, 4, 2).cast("int")
    value = F.when(F.substring(text, 1, 1) == "-", -1).otherwise(1) * (hours * 60 + mins)
    return F.when(text.rlike(OFFSET_PATTERN), value).otherwise(F.lit(0)).cast("smallint")


def date_columns(date: Column | str, prefix: str) -> list[Column]:
    """(instant, offset, raw) named ``<prefix>``, ``<prefix>_offset`` and
    ``<prefix>_raw_offset_bytes``; a null date gives three nulls."""
    d = _col(date)
    raw = raw_offset(d)
    offset = F.when(d.isNull(), F.lit(None).cast("smallint")).otherwise(offset_minutes(raw))
    return [
        instant(d).alias(prefix),
        offset.alias(f"{prefix}_offset"),
        raw.alias(f"{prefix}_raw_offset_bytes"),
    ]
