"""Live-event streaming queries.

Every query decodes the topic with the same functions as the batch jobs, so
a stream and a batch over the same records store the same rows.  State and
progress live in a checkpoint folder; outputs go through the idempotent
batch tables of :mod:`matchday.streaming.sinks`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchday import schemas
from matchday.operators import events as ev
from matchday.operators import scores
from matchday.operators.iterative import StepStore
from matchday.sources import events as src
from matchday.streaming import sinks


class InvalidEventError(RuntimeError):
    """Raised in strict mode when a micro-batch holds a record that cannot be stored."""


@dataclass
class StreamTables:
    """Where one streaming application keeps its outputs and checkpoints."""
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _start(df: DataFrame, name: str, tables: StreamTables, handler, output_mode: str = "append",
           trigger: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", tables.checkpoint(name))
              .foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


PROGRESS = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                         *(T.StructField(name, T.LongType()) for name in ("stored", "rejected", "next_offset"))])


def ingest_live_events(records: DataFrame, tables: StreamTables, strict: bool = False,
                       trigger: dict | None = None,
                       store: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Append every valid event to ``live_events`` and every invalid record to ``event_rejects``.

    With ``store``, the events of each batch are handed to it instead.  It
    gets a batch again if that was interrupted, and must not store it twice.

    Nothing is deduplicated, windowed or dropped for lateness.  In strict mode
    a batch holding an invalid record fails the query before anything of it
    is written, so the batch is retried after a restart.
    """
    spark = records.sparkSession
    sinks.ensure_table(spark, tables.table("live_events"), schemas.LIVE_EVENTS)
    sinks.ensure_table(spark, tables.table("event_rejects"), schemas.EVENT_REJECTS)
    # Batches are kept while they are stored.  Parsed structs and payloads take many times the
    # space of flat columns, so only rejects keep their payload.
    rejected = F.col("_reason").isNotNull()
    classified = src.classify(records).select(
        "topic_partition", "record_offset", "_reason", F.when(rejected, F.col("broker_time")).alias("broker_time"),
        F.when(rejected, F.col("payload")).alias("payload"), *src.decoded_columns(F.col("_event")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejects = (batch.where(F.col("_reason").isNotNull())
                       .select("topic_partition", "record_offset", "broker_time", "payload",
                               F.col("_reason").alias("reason")))
            if strict:
                first = rejects.orderBy(*ev.arrival_asc()).limit(1).collect()
                if first:
                    raise InvalidEventError(
                        f"record {first[0]['topic_partition']}:{first[0]['record_offset']} "
                        f"rejected: {first[0]['reason']}")
            valid = batch.where(F.col("_reason").isNull()).select(
                "topic_partition", "record_offset", *src.DECODED_COLUMNS)
            if store is None:
                sinks.write_batch(valid, tables.table("live_events"), batch_id)
            else:
                store(valid)
            sinks.write_batch(rejects, tables.table("event_rejects"), batch_id)
            arrived = batch.select("topic_partition", F.col("_reason").isNull().cast("bigint").alias("stored"),
                                   F.col("_reason").isNotNull().cast("bigint").alias("rejected"),
                                   (F.col("record_offset") + 1).alias("next_offset"))
            before = sinks.snapshot(spark, tables.table("progress"), PROGRESS, batch_id - 1)
            sinks.write_snapshot(before.unionByName(arrived).groupBy("topic_partition").agg(
                F.sum("stored").alias("stored"), F.sum("rejected").alias("rejected"),
                F.max("next_offset").alias("next_offset")), tables.table("progress"), batch_id)
        finally:
            batch.unpersist()

    return _start(classified, "ingest_live_events", tables, handle, trigger=trigger)


def read_live_events(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return sinks.read_appended(spark, tables.table("live_events"), schemas.LIVE_EVENTS)


def read_progress(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """How many records of each topic partition were stored and rejected, and where a restart goes on."""
    return sinks.latest_snapshot(spark, tables.table("progress"), PROGRESS)


def read_event_rejects(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return sinks.read_appended(spark, tables.table("event_rejects"), schemas.EVENT_REJECTS)


LIVE_COUNTS = T.StructType([T.StructField("match_id", T.LongType()),
                            T.StructField("event_type", T.StringType()),
                            T.StructField("n", T.LongType())])
LIVE_SCORES = T.StructType([T.StructField("match_id", T.LongType()),
                            T.StructField("team", T.StringType()),
                            T.StructField("goals", T.LongType())])
MATCH_SCORES = T.StructType([T.StructField(name, T.LongType())
                             for name in ("match_id", "live_home", "live_away", "unassigned")])
LEAGUE_TABLE = T.StructType([
    T.StructField("competition_id", T.LongType()), T.StructField("team_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    *(T.StructField(name, T.LongType()) for name in ("played", "points", "goals_for", "goals_against", "live_matches"))])
WINDOW_COUNTS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("event_type", T.StringType()),
                              T.StructField("n", T.LongType())])


def _changelog(updated: DataFrame, name: str, tables: StreamTables,
               trigger: dict | None) -> StreamingQuery:
    root = tables.table(name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, root, batch_id)

    return _start(updated, name, tables, handle, output_mode="update", trigger=trigger)


def live_event_counts(records: DataFrame, tables: StreamTables,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running count per (match, event type); changed counts are written per batch."""
    events = src.decode_events(records)
    counts = events.groupBy("match_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return _changelog(counts, "live_event_counts", tables, trigger)


def live_scores(records: DataFrame, tables: StreamTables,
                trigger: dict | None = None) -> StreamingQuery:
    """Running goals per (match, team) from GOAL events; a replayed payload counts once.

    The de-duplication state holds the payload texts of goal events seen so
    far, which is exactly what "identical to an earlier record" requires.
    """
    events = src.decode_events(records, keep=["payload"])
    goals = (events.where((F.col("event_type") == "GOAL") & F.col("match_id").isNotNull()
                          & F.col("team").isNotNull())
             .dropDuplicates(["payload"]))
    scores = goals.groupBy("match_id", "team").agg(F.count(F.lit(1)).alias("goals"))
    return _changelog(scores, "live_scores", tables, trigger)


def live_league_table(records: DataFrame, tables: StreamTables, matches: DataFrame,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the scores of the matches in the feed and the league tables they lead to current.

    Every batch renews both.  A replayed payload counts once.  What the
    finished matches add up to is computed once, when the stream starts.
    """
    spark = records.sparkSession
    store = StepStore(spark, "live-league-table")
    finished = store.put(scores.finished_totals(matches), pin=True)
    under_way = store.put(scores.matches_under_way(matches), pin=True)
    scores_root, table_root = tables.table("match_scores"), tables.table("live_league_table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = sinks.snapshot(spark, scores_root, MATCH_SCORES, batch_id - 1)
        changed = batch.persist()
        try:
            now = before.join(changed, "match_id", "left_anti").unionByName(changed)
            sinks.write_snapshot(now, scores_root, batch_id)
        finally:
            changed.unpersist()
        now = sinks.snapshot(spark, scores_root, MATCH_SCORES, batch_id)
        sinks.write_snapshot(scores.live_league_table(finished, under_way, now), table_root, batch_id)

    goals = scores.match_scores(src.decode_events(records, keep=["payload"]))
    return _start(goals, "live_league_table", tables, handle, output_mode="update", trigger=trigger)


def read_live_league_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return sinks.latest_snapshot(spark, tables.table("live_league_table"), LEAGUE_TABLE)


def event_counts_per_window(records: DataFrame, tables: StreamTables,
                            trigger: dict | None = None) -> StreamingQuery:
    """Events per type in aligned one-hour event-time windows.

    No watermark: late events still update their own window, as required, at
    the cost of keeping one count per (hour, type) in state.
    """
    events = src.decode_events(records).where(F.col("event_time").isNotNull())
    counts = (events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      "event_type", "n"))
    return _changelog(counts, "event_counts_per_window", tables, trigger)


def read_counts(spark: SparkSession, tables: StreamTables, name: str) -> DataFrame:
    schema, key = {"live_event_counts": (LIVE_COUNTS, ["match_id", "event_type"]),
                   "live_scores": (LIVE_SCORES, ["match_id", "team"]),
                   "event_counts_per_window": (WINDOW_COUNTS, ["window_start", "event_type"])}[name]
    return sinks.read_changelog(spark, tables.table(name), schema, key)


FEED = T.StructType([T.StructField("arrival_rank", T.IntegerType()),
                     *[f for f in schemas.LIVE_EVENTS.fields],
                     T.StructField("broker_time", T.TimestampNTZType())])
DISTRIBUTION = T.StructType([T.StructField("event_type", T.StringType()),
                             T.StructField("n", T.LongType()),
                             T.StructField("share", T.DoubleType())])


def live_feed(records: DataFrame, tables: StreamTables, n: int = 50,
              trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` latest-arrived events and their type distribution current.

    Each micro-batch merges its own top ``n`` (by arrival) with the ``n`` rows
    that the batch before left, which are all the state there is.  A replayed
    batch starts from the same rows and so gives the same result.  Every task
    sends its own top ``n`` at most, which a state store with one key for all
    events could not do.  Refreshes every five seconds by default.
    """
    spark = records.sparkSession
    feed_root, dist_root = tables.table("live_feed"), tables.table("live_feed_distribution")
    events = src.decode_events(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = sinks.snapshot(spark, feed_root, FEED, batch_id - 1)
        merged = (batch.select(*ev.LIVE_COLUMNS, "broker_time")
                  .unionByName(previous.drop("arrival_rank")))
        top = ev.latest_events(merged, n, extra=["broker_time"])
        top = top.select(*[f.name for f in FEED.fields]).persist()
        try:
            sinks.write_snapshot(top, feed_root, batch_id)
            sinks.write_snapshot(ev.event_type_distribution(top), dist_root, batch_id)
        finally:
            top.unpersist()

    return _start(events, "live_feed", tables, handle,
                  trigger=trigger or {"processingTime": "5 seconds"})


def read_live_feed(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return sinks.latest_snapshot(spark, tables.table("live_feed"), FEED).drop("broker_time")


def read_feed_distribution(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Count and share of each event type among the events of the feed."""
    return sinks.latest_snapshot(spark, tables.table("live_feed_distribution"), DISTRIBUTION)
