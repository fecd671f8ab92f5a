"""Streaming jobs: stream equals batch, restarts and replayed batches add nothing."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.plans import events, streams, streams_sql
from matchday.sources.tables import read_table
from matchday.streaming import live
from matchday.streaming.sources import read_event_files
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_root

STREAM_CASES = {
    "ingest_live_events": (streams.ingest_live_events, streams_sql.INGEST_LIVE_EVENTS),
    "live_event_counts": (streams.live_event_counts, streams_sql.LIVE_EVENT_COUNTS),
    "live_scores": (streams.live_scores, streams_sql.LIVE_SCORES),
    "event_counts_per_window": (streams.event_counts_per_window,
                                streams_sql.EVENT_COUNTS_PER_WINDOW),
    "live_league_table": (streams.live_league_table, streams_sql.LIVE_LEAGUE_TABLE),
    "live_score_check": (events.live_score_check, streams_sql.LIVE_SCORE_CHECK),
    "live_feed": (streams.live_feed, streams_sql.LIVE_FEED),
    "export_live_events": (streams.export_live_events, streams_sql.EXPORT_LIVE_EVENTS),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_result(spark, name):
    tables_dir = os.path.join(data_root(), "odd")
    job, sql = STREAM_CASES[name]
    assert_same_rows(job(spark, tables_dir), duckdb_result(tables_dir, sql), name)


def _split_topic(spark, tables_dir: str, target: str, parts: int) -> list[str]:
    """Write the topic log as ``parts`` files, in arrival order."""
    msgs = read_table(spark, tables_dir, "event_messages")
    bucket = F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("broker_time",
                                                                      "topic_partition",
                                                                      "record_offset"))
    staged = msgs.withColumn("_part", bucket).toPandas()
    paths = []
    for i in range(1, parts + 1):
        frame = spark.createDataFrame(staged[staged["_part"] == i].drop(columns="_part"),
                                      schemas.EVENT_MESSAGES)
        path = os.path.join(target, f"staged-{i}")
        frame.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_and_replay_add_nothing(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    staged = _split_topic(spark, tables_dir, str(tmp_path / "staged"), 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    tables = live.StreamTables(str(tmp_path / "app"))

    def land(i):
        src = [f for f in os.listdir(staged[i]) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(staged[i], src), landing / f"part-{i}.parquet")

    def run():
        records = read_event_files(spark, str(landing), max_files_per_trigger=1)
        q = live.ingest_live_events(records, tables, trigger={"availableNow": True})
        q.awaitTermination()
        q.stop()
        q2 = live.live_event_counts(read_event_files(spark, str(landing)), tables,
                                    trigger={"availableNow": True})
        q2.awaitTermination()
        q2.stop()

    land(0)
    land(1)
    run()
    land(2)
    run()
    # Replay the last micro-batch: drop its commit so the restart runs it again.
    commits = tables.checkpoint("ingest_live_events") + "/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    run()

    stored = live.read_live_events(spark, tables)
    expected = events.backfill_live_events(spark, tables_dir)
    assert stored.count() == expected.count()
    assert stored.select("topic_partition", "record_offset").distinct().count() == stored.count()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    counts = live.read_counts(spark, tables, "live_event_counts")
    assert_same_rows(counts, duckdb_result(tables_dir, streams_sql.LIVE_EVENT_COUNTS), "counts")


def test_subscription_starts_at_the_end_and_resumes(spark, tmp_path):
    log = read_table(spark, os.path.join(data_root(), "sf0.001"), "event_messages")
    ends = log.agg(F.max("record_offset")).first()[0]
    folder, app = str(tmp_path / "event_messages.parquet"), str(tmp_path / "app")

    def run(start="latest"):
        progress = streams.export_live_events(spark, str(tmp_path), start=start, app_dir=app).collect()
        return sum(r.stored + r.rejected for r in progress)

    log.where(F.col("record_offset") < 100).write.parquet(folder)
    assert run() == 0  # nothing arrived since the first start
    more = log.where(F.col("record_offset").between(100, 199))
    more.write.mode("append").parquet(folder)
    assert run() == more.count()
    log.where(F.col("record_offset") >= 200).write.mode("append").parquet(folder)
    rest = log.where(F.col("record_offset") >= 100)
    assert ends > 200 and run("earliest") == rest.count()  # the stored position counts, not the new start
    stored = live.read_live_events(spark, live.StreamTables(app))
    assert stored.count() == stored.select("topic_partition", "record_offset").distinct().count()
    assert run() == rest.count()


def test_snapshots_stay_small_and_replay_changes_nothing(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    staged = _split_topic(spark, tables_dir, str(tmp_path / "staged"), 7)
    landing, tables = tmp_path / "landing", live.StreamTables(str(tmp_path / "app"))
    landing.mkdir()
    matches = read_table(spark, tables_dir, "matches")

    def run(start, **options):
        query = start(read_event_files(spark, str(landing), max_files_per_trigger=1), tables,
                      trigger={"availableNow": True}, **options)
        query.awaitTermination()

    def results():
        feed, table = live.read_live_feed(spark, tables), live.read_live_league_table(spark, tables)
        return sorted(map(repr, feed.collect())), sorted(map(repr, table.collect()))

    seen = []
    for part in (range(5), range(5, 7)):  # the second run starts from the checkpoint
        for i in part:
            name = next(f for f in os.listdir(staged[i]) if f.endswith(".parquet"))
            shutil.copy(os.path.join(staged[i], name), landing / f"part-{i}.parquet")
        run(live.live_feed)
        run(live.live_league_table, matches=matches)
        seen.append(results())
    assert seen[0][1] != seen[1][1]  # the tables change while records arrive
    for name in ("live_feed", "live_feed_distribution", "match_scores", "live_league_table"):
        assert len([f for f in os.listdir(tables.table(name)) if f.startswith("slot=")]) == 4

    for name in ("live_feed", "live_league_table"):  # without its commit, the last batch runs again
        commits = tables.checkpoint(name) + "/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for file in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, file)):
                os.remove(os.path.join(commits, file))
    run(live.live_feed)
    run(live.live_league_table, matches=matches)
    assert results() == seen[1]
    assert_same_rows(live.read_live_feed(spark, tables), duckdb_result(tables_dir, streams_sql.LIVE_FEED), "feed")
    assert_same_rows(live.read_live_league_table(spark, tables),
                     duckdb_result(tables_dir, streams_sql.LIVE_LEAGUE_TABLE), "tables")


def test_strict_mode_stops_on_invalid_record(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    records = read_event_files(spark, tables_dir, "event_messages.parquet")
    tables = live.StreamTables(str(tmp_path / "strict"))
    q = live.ingest_live_events(records, tables, strict=True, trigger={"availableNow": True})
    with pytest.raises(Exception):
        q.awaitTermination()
    assert live.read_live_events(spark, tables).count() == 0


def test_publish_round_trip(spark):
    tables_dir = os.path.join(data_root(), "odd")
    published = events.publish_events(spark, tables_dir)
    stored = events.backfill_live_events(spark, tables_dir)
    decoded = __import__("matchday.sources.events", fromlist=["decode_events"]).decode_events(
        published.select("topic_partition", "record_offset",
                         F.lit(None).cast("timestamp_ntz").alias("broker_time"),
                         F.col("value").alias("payload")),
        keep=["topic_partition", "record_offset"])
    assert decoded.count() == stored.count()
    assert decoded.exceptAll(stored).count() == 0
    keys = published.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert {tuple(sorted(r["k"])) for r in keys} == {tuple(sorted(schemas.EVENT_KEYS))}


def test_kept_batches_are_smaller_than_their_payloads(spark, tmp_path):
    # Made-up events: every payload has a long key that is not stored.
    event = {"match_id": 1, "home_team": "A", "away_team": "B", "event_type": "GOAL", "team": "A", "minute": 1,
             "timestamp": "2025-01-01T12:00:00", "note": "?"}
    topic = str(tmp_path / "topic")
    (spark.range(20_000).select(F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"),
                                F.lit("2025-01-01").cast("timestamp_ntz").alias("broker_time"),
                                F.replace(F.lit(json.dumps(event)), F.lit("?"), F.lpad(F.col("id").cast("string"), 500, "x"))
                                .alias("payload")).write.parquet(topic))
    kept = []

    def store(events):
        assert events.count() == 20_000
        infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        kept.append(sum(info.memSize() + info.diskSize() for info in infos))

    spark.catalog.clearCache()
    query = live.ingest_live_events(read_event_files(spark, topic), live.StreamTables(str(tmp_path / "app")),
                                    trigger={"availableNow": True}, store=store)
    query.awaitTermination()
    assert 0 < sum(kept) < 20_000 * 500 / 4
