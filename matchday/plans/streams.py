"""Streaming jobs run to completion over a folder's topic log.

Each job streams ``event_messages`` from the tables folder with an
``availableNow`` trigger into a fresh folder below the shared checkpoint
folder, waits for the stream to drain, and returns the stored result.  In
production the same query functions run continuously on the Kafka source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.plans.common import table
from matchday.session import scratch_path
from matchday.sources.database import append_rows
from matchday.sources.tables import table_path
from matchday.streaming import live
from matchday.streaming.sources import read_event_files, subscribe

DRAIN = {"availableNow": True}


def _run(spark: SparkSession, tables_dir: str, start, **kwargs) -> live.StreamTables:
    tables = live.StreamTables(scratch_path(spark, "stream"))
    records = _event_records(spark, tables_dir)
    query = start(records, tables, trigger=DRAIN, **kwargs)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return tables


def _event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's topic log as a stream: a table folder, or one file read by name."""
    path = table_path(tables_dir, "event_messages")
    if "://" not in path and os.path.isfile(path):
        return read_event_files(spark, os.path.dirname(path), os.path.basename(path))
    return read_event_files(spark, path)


def ingest_live_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live events table as the ingest stream stores it."""
    tables = _run(spark, tables_dir, live.ingest_live_events)
    return live.read_live_events(spark, tables)


def export_live_events(spark: SparkSession, tables_dir: str, url: str | None = None,
                       properties: dict[str, str] | None = None, start: str = "earliest",
                       app_dir: str | None = None) -> DataFrame:
    """Store every live event in the database at ``url``, batch by batch, and return how far each topic partition is.

    Without a ``url`` the events go to a table in ``app_dir``, which also keeps
    the position, so the next run goes on from there.  ``start`` (latest or
    earliest) matters for the first run only.  An event's ``id`` grows with its
    offset within the topic partition.
    """
    tables = live.StreamTables(app_dir or scratch_path(spark, "stream"))
    log = table(spark, tables_dir, "event_messages")
    records = subscribe(_event_records(spark, tables_dir), log, f"{tables.root}/positions", start)

    def store(events: DataFrame) -> None:
        place = F.shiftleft(F.col("topic_partition").cast("bigint"), 44) + F.col("record_offset")
        rows = events.select(place.alias("id"), *(c for c in events.columns if c not in ("topic_partition", "record_offset")))
        append_rows(rows, url, "live_events", properties or {}, key="id")

    query = live.ingest_live_events(records, tables, trigger=DRAIN, store=store if url else None)
    query.awaitTermination()
    return live.read_progress(spark, tables)


def live_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _run(spark, tables_dir, live.live_event_counts)
    return live.read_counts(spark, tables, "live_event_counts")


def live_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _run(spark, tables_dir, live.live_scores)
    return live.read_counts(spark, tables, "live_scores")


def live_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables in which every match in the feed counts with its score so far."""
    tables = _run(spark, tables_dir, live.live_league_table, matches=table(spark, tables_dir, "matches"))
    return live.read_live_league_table(spark, tables)


def event_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _run(spark, tables_dir, live.event_counts_per_window)
    return live.read_counts(spark, tables, "event_counts_per_window")


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _run(spark, tables_dir, live.live_feed)
    return live.read_live_feed(spark, tables)
