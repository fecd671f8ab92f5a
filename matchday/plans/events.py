"""Batch jobs over the live-event topic log (``event_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import events as ev
from matchday.operators import scores
from matchday.plans.common import overwritten, table
from matchday.plans.loading import merged_matches
from matchday.sources import events as src
from matchday.streaming.sources import TOPIC, publish_to_kafka


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.decode_events(table(spark, tables_dir, "event_messages"))


def backfill_live_events(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Overwrite the live events table from the whole retained topic in one batch."""
    rows = src.live_event_rows(table(spark, tables_dir, "event_messages"))
    return overwritten(spark, target_dir, live_events=rows)


def event_rejects(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Overwrite the rejects table with the topic's records that are no valid events."""
    rows = src.event_rejects(table(spark, tables_dir, "event_messages"))
    return overwritten(spark, target_dir, event_rejects=rows)


def publish_events(spark: SparkSession, tables_dir: str, servers: str | None = None, topic: str = TOPIC) -> DataFrame:
    """Send the stored live events as JSON messages to the ``topic`` and return them.

    ``servers`` is the address of the brokers.  Without one nothing is sent.
    """
    messages = src.encode_events(src.live_event_rows(table(spark, tables_dir, "event_messages")))
    if servers is not None:
        publish_to_kafka(messages, servers, topic)
    return messages


def live_score_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals counted from the live feed next to the final scores that were loaded later."""
    events = src.decode_events(table(spark, tables_dir, "event_messages"), keep=["payload"])
    return scores.live_score_check(scores.match_scores(events), merged_matches(spark, tables_dir))


def latest_events(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return ev.latest_events(_events(spark, tables_dir), n)


def event_type_distribution(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return ev.event_type_distribution(ev.latest_events(_events(spark, tables_dir), n))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.duplicate_events(table(spark, tables_dir, "event_messages"))


def late_events(spark: SparkSession, tables_dir: str, allowed_minutes: int = 5) -> DataFrame:
    return ev.late_events(_events(spark, tables_dir), allowed_minutes)


def match_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.match_event_summary(_events(spark, tables_dir))


def cards_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.cards_per_team(_events(spark, tables_dir))


def event_team_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_team_mismatch(_events(spark, tables_dir))


def event_minute_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_minute_buckets(_events(spark, tables_dir))


def approx_distinct_event_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.approx_distinct_event_matches(_events(spark, tables_dir))


def approx_minute_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.approx_minute_quantiles(_events(spark, tables_dir))


def approx_top_event_teams(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return ev.top_event_teams(_events(spark, tables_dir), n)
