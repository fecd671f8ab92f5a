"""Decoding of live-event topic records.

A record is valid when its payload is a JSON object holding all seven keys
(values may be null, extra keys are ignored).  Integers accept numbers and
digit strings; the event timestamp is parsed zoneless with any zone suffix
dropped.  Invalid records are kept apart with a reason instead of stopping
the consumer.  The same functions serve batch reads and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.parsing import (
    has_key, lenient_int, lenient_long, object_keys, parse_zoneless_timestamp,
)

DECODED_COLUMNS = ["match_id", "home_team", "away_team", "event_type", "team", "minute",
                   "event_time"]
ARRIVAL_COLUMNS = ["broker_time", "topic_partition", "record_offset"]


def is_valid(payload: Column) -> Column:
    """True when the payload is a JSON object holding all seven keys.

    The keys are extracted once: the test is a single expression, so a
    filter on it parses each payload's keys one time.
    """
    required = F.array(*[F.lit(k) for k in schemas.EVENT_KEYS])
    found = F.size(F.array_intersect(object_keys(payload), required))
    return F.coalesce(found == F.lit(len(schemas.EVENT_KEYS)), F.lit(False))


def reject_reason(payload: Column) -> Column:
    """Why a record cannot be stored, or NULL when it is valid.

    The detailed reason (first missing key in the listed order) is only
    worked out for invalid records.
    """
    keys = object_keys(payload)
    reason = F.when(payload.isNull(), F.lit("null_payload")).when(keys.isNull(),
                                                                  F.lit("invalid_json"))
    for key in schemas.EVENT_KEYS:
        reason = reason.when(~has_key(keys, key), F.lit(f"missing_key:{key}"))
    return F.when(is_valid(payload), F.lit(None).cast("string")).otherwise(reason)


def classify(messages: DataFrame) -> DataFrame:
    """Add ``_reason`` (NULL when valid) and the parsed payload ``_event``."""
    return messages.select(
        "*", reject_reason(F.col("payload")).alias("_reason"),
        F.from_json("payload", schemas.EVENT_PAYLOAD).alias("_event"))


def decoded_columns(event: Column) -> list[Column]:
    return [
        lenient_long(event["match_id"]).alias("match_id"),
        event["home_team"].alias("home_team"),
        event["away_team"].alias("away_team"),
        event["event_type"].alias("event_type"),
        event["team"].alias("team"),
        lenient_int(event["minute"]).alias("minute"),
        parse_zoneless_timestamp(event["timestamp"]).alias("event_time"),
    ]


def decode_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid records with their seven decoded fields.

    ``keep`` lists record columns to carry along (default: partition, offset
    and broker time).
    """
    keep = ARRIVAL_COLUMNS if keep is None else keep
    # Parse into one struct column first: selecting fields straight off
    # from_json lets the optimizer split it into one parse per field.
    parsed = (messages.where(is_valid(F.col("payload")))
              .select(*keep, F.from_json("payload", schemas.EVENT_PAYLOAD).alias("_event")))
    return parsed.select(*keep, *decoded_columns(F.col("_event")))


def event_rejects(messages: DataFrame) -> DataFrame:
    """Records that cannot be stored, with the reason."""
    return (messages.where(~is_valid(F.col("payload")))
            .select("topic_partition", "record_offset", "broker_time", "payload",
                    reject_reason(F.col("payload")).alias("reason")))


def live_event_rows(messages: DataFrame) -> DataFrame:
    """Rows of the live events table: one per valid record, keyed by its offset."""
    return decode_events(messages, keep=["topic_partition", "record_offset"])


def encode_events(events: DataFrame) -> DataFrame:
    """Encode decoded events as JSON messages with exactly the seven keys.

    NULL values are written as null and the timestamp as zoneless ISO-8601
    text with microseconds, so decoding the message gives the fields back.
    """
    body = F.struct(
        F.col("match_id"), F.col("home_team"), F.col("away_team"), F.col("event_type"),
        F.col("team"), F.col("minute"),
        F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"))
    return events.select("topic_partition", "record_offset",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
