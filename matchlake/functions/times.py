"""Parsing of the API's ISO 8601 date-time text into timestamps.

Results are ``TIMESTAMP_NTZ`` values, so nothing depends on the session time
zone: text with an offset (``Z``, ``+02:00``) becomes the instant as UTC wall
time; text without one keeps the wall time as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time with up to six fraction digits, then an optional zone.
ISO_DATETIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_timestamp(c: Column) -> Column:
    """Parse trimmed ISO date-time text; anything else (``n/a``, ``''``) is null."""
    text = F.trim(c)
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    # The cast reads the wall time and passes over the zone.
    wall = F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    return F.timestamp_add("MINUTE", -offset, wall)


def iso_is_valid(c: Column) -> Column:
    """True when the text parses under :func:`parse_iso_timestamp` (false on null)."""
    return F.coalesce(parse_iso_timestamp(c).isNotNull(), F.lit(False))


def whole_units_between(start: Column, end: Column, unit: str) -> Column:
    """Whole ``unit`` (SECOND, MINUTE, HOUR, DAY) from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    per = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600, "DAY": 86400}[unit] * 1_000_000
    return F.floor(micros / F.lit(per)).cast("bigint")
