"""Lenient conversions for values that arrive as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season year assumed when a standings document carries no season start date.
DEFAULT_SEASON_YEAR = "2024"


def lenient_long(text: Column) -> Column:
    """Integer from JSON text: numbers and digit strings cast, anything else NULL."""
    return text.try_cast("bigint")


def lenient_int(text: Column) -> Column:
    """As :func:`lenient_long`, as a 32-bit integer."""
    return text.try_cast("int")


def parse_zoneless_timestamp(text: Column) -> Column:
    """ISO-8601 text to a zoneless timestamp; a zone suffix is dropped, junk gives NULL."""
    return text.try_cast("timestamp_ntz")


def season_year(start_date: Column) -> Column:
    """First four characters of the season start date as an integer, 2024 if absent."""
    return F.substring(F.coalesce(start_date, F.lit(DEFAULT_SEASON_YEAR)), 1, 4).try_cast("int")


def object_keys(text: Column) -> Column:
    """Top-level keys of a text that is exactly one JSON object, else NULL.

    ``json_object_keys`` alone also accepts single quotes and text after the
    object; read as the only element of a strict array, such text fails.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.when(F.size(alone) == 1, F.json_object_keys(text))


def has_key(keys: Column, name: str) -> Column:
    """True when a ``json_object_keys`` array holds ``name``."""
    return F.array_contains(keys, F.lit(name))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a zoneless timestamp, independent of the session time zone.

    Casting a zoneless timestamp to ``timestamp`` reads it in the session time
    zone, which shifts differences across daylight-saving changes;
    ``timestamp_diff`` on zoneless values is plain wall-clock arithmetic.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
