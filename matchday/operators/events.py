"""Analytics over decoded live events and raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def arrival_desc() -> list:
    """Last arrival first: broker time, then partition, then offset, descending."""
    return [F.col("broker_time").desc(), F.col("topic_partition").desc(),
            F.col("record_offset").desc()]


def arrival_asc() -> list:
    return [F.col("broker_time").asc(), F.col("topic_partition").asc(),
            F.col("record_offset").asc()]


ARRIVAL_COLUMNS = ["broker_time", "topic_partition", "record_offset"]
LIVE_COLUMNS = ["topic_partition", "record_offset", "match_id", "home_team", "away_team",
                "event_type", "team", "minute", "event_time"]


def latest_events(events: DataFrame, n: int = 50, extra: list[str] | None = None) -> DataFrame:
    """The ``n`` valid events that arrived last, ranked 1 = last arrival.

    Arrival is broker time, then partition, then offset, not event time.  The
    sort-and-limit plans as a per-partition top-n merged on one task, so at
    most ``n`` rows per partition move.
    """
    top = events.orderBy(*arrival_desc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*arrival_desc())).alias("arrival_rank"),
                      *LIVE_COLUMNS, *(extra or []))


def event_type_distribution(latest: DataFrame) -> DataFrame:
    """Count and share of each event type among the given (latest) events."""
    counts = latest.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("event_type", "n", (F.col("n") / total).alias("share"))


def duplicate_events(messages: DataFrame) -> DataFrame:
    """Payload texts received more than once, with their first arrival."""
    first = F.struct(*ARRIVAL_COLUMNS)
    return (messages.where(F.col("payload").isNotNull())
            .groupBy("payload")
            .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.col("first.topic_partition").alias("first_partition"),
                    F.col("first.record_offset").alias("first_offset"), "copies"))


def late_events(events: DataFrame, allowed_minutes: int = 5,
                block: str = "minute") -> DataFrame:
    """Events whose time is more than ``allowed_minutes`` behind the high water mark.

    The high water mark of a record is the greatest event time among records
    that arrived strictly before it, across all partitions.  A running maximum
    over one global order would put every record in one task, so arrival is
    cut into time blocks (``date_trunc(block, broker_time)``): each block's
    maximum goes into a small table (one row per block, so its size is
    bounded by the time span, not the data) whose prefix maximum is broadcast
    back, and inside a block a window gives the running maximum.
    """
    timed = (events.where(F.col("event_time").isNotNull())
             .select(*LIVE_COLUMNS, "broker_time")
             .withColumn("_block", F.date_trunc(block, F.col("broker_time").cast("timestamp"))))
    inside = (Window.partitionBy("_block").orderBy(*arrival_asc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    # Both windows share one shuffle by block; the block table below reads
    # the same shuffle, so the topic is decoded once.
    marked = (timed.withColumn("_inside", F.max("event_time").over(inside))
                   .withColumn("_bmax", F.max("event_time").over(Window.partitionBy("_block"))))
    block_max = marked.groupBy("_block").agg(F.max("_bmax").alias("_bmax"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_block", F.max("_bmax").over(before).alias("_prefix"))
    marked = (marked.join(F.broadcast(prefix), "_block")
                    .withColumn("high_water", F.greatest("_prefix", "_inside")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("high_water"))
    return (marked.where(F.col("event_time")
                         < F.col("high_water") - F.expr(f"INTERVAL {allowed_minutes} MINUTES"))
                  .select("topic_partition", "record_offset", "event_time",
                          F.floor(seconds / F.lit(1_000_000)).cast("bigint")
                           .alias("lateness_seconds")))


EVENT_TYPES = {"goals": "GOAL", "yellow_cards": "YELLOW_CARD", "red_cards": "RED_CARD",
               "substitutions": "SUBSTITUTION", "var_reviews": "VAR_REVIEW"}


def match_event_summary(events: DataFrame) -> DataFrame:
    """Per match: event counts by kind, time span and distinct teams."""
    counts = [F.count(F.when(F.col("event_type") == t, F.lit(1))).alias(name)
              for name, t in EVENT_TYPES.items()]
    return events.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_events"), *counts,
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("team").alias("distinct_teams"))


def cards_per_team(events: DataFrame) -> DataFrame:
    """Yellow and red cards per team name (exact text)."""
    return (events.where(F.col("team").isNotNull()
                         & F.col("event_type").isin("YELLOW_CARD", "RED_CARD"))
            .groupBy("team")
            .agg(F.count(F.when(F.col("event_type") == "YELLOW_CARD", F.lit(1)))
                  .alias("yellow_cards"),
                 F.count(F.when(F.col("event_type") == "RED_CARD", F.lit(1)))
                  .alias("red_cards")))


def event_team_mismatch(events: DataFrame) -> DataFrame:
    """Events credited to a team that is neither side of their match."""
    home = F.coalesce(F.col("team") == F.col("home_team"), F.lit(False))
    away = F.coalesce(F.col("team") == F.col("away_team"), F.lit(False))
    return (events.where(F.col("team").isNotNull() & ~home & ~away)
            .select("topic_partition", "record_offset", "match_id", "home_team", "away_team",
                    "team"))


def event_minute_buckets(events: DataFrame) -> DataFrame:
    """Events per type and fifteen-minute period; 7 holds stoppage time after 90."""
    bucket = F.least(F.ceil(F.col("minute") / F.lit(15)), F.lit(7)).cast("int")
    return (events.where(F.col("minute") >= 1)
            .groupBy("event_type", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_event_matches(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct matches with events, per day."""
    return (events.where(F.col("event_time").isNotNull() & F.col("match_id").isNotNull())
            .groupBy(F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("match_id", rsd).cast("bigint").alias("matches_est")))


def approx_minute_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the event minute per type.

    ``percentile_approx`` returns values from the data with a rank error of at
    most n / accuracy and merges partial sketches across partitions.
    """
    q = F.percentile_approx("minute", [0.5, 0.9, 0.99], accuracy)
    return (events.where(F.col("minute").isNotNull())
            .groupBy("event_type").agg(q.alias("q"))
            .select("event_type", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def top_event_teams(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` team names mentioned most often.

    Counting per name is a partial aggregation whose size is the number of
    distinct names, so the counts are exact; the top-n is a bounded sort.
    """
    counts = (events.where(F.col("team").isNotNull())
              .groupBy("team").agg(F.count(F.lit(1)).alias("n_est")))
    return counts.orderBy(F.col("n_est").desc(), F.col("team")).limit(n)
