"""Keyed tables rewrite only touched buckets, and team records follow from changed matches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import records, teams
from matchday.operators.matches import finished_matches, team_games
from matchday.operators.merge import changed_rows, load_sequence, upsert
from matchday.sources.keyed import NEIGHBOURS, KeyedTable

START = dt.datetime(2024, 8, 1)


def match_row(rng, match_id: int, teams_up_to: int = 9) -> tuple:
    """A made-up match; some have unknown teams, dates, goals or winners."""
    def maybe(value, share=0.1):
        return None if rng.random() < share else value
    finished = rng.random() < 0.7
    goals = [maybe(int(rng.integers(0, 4))) if finished else None for _ in range(2)]
    winner = maybe(["HOME_TEAM", "AWAY_TEAM", "DRAW"][rng.integers(3)]) if finished else None
    home, away = (maybe(int(t), 0.05) for t in rng.integers(1, teams_up_to, 2))
    return (match_id, 1, home, away, 1, "FINISHED" if finished else "TIMED",
            maybe(START + dt.timedelta(days=int(rng.integers(0, 40))), 0.05), *goals, winner, START)


def same(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(a.columns).collect()))


def incoming(spark, rows):
    df = spark.createDataFrame(rows, schemas.MATCHES)
    return df.select("*", F.lit(5).alias("sync_id"), F.lit(0).alias("code_rank"), F.lit(0).alias("position")).withColumn(
        "seq", load_sequence()).drop("sync_id", "code_rank", "position")


def test_only_touched_buckets_are_written(spark, tmp_path):
    rng = np.random.default_rng(1)
    stored = spark.createDataFrame([match_row(rng, i) for i in range(40 * NEIGHBOURS)], schemas.MATCHES)
    table = KeyedTable(spark, str(tmp_path / "matches"), "id", schemas.MATCHES, bucket_rows=2 * NEIGHBOURS)
    table.create(stored, 1)
    old = table.contents(1)["folders"]
    assert len(old) > 10 and same(stored, table.read(1))

    changes = incoming(spark, [match_row(rng, i) for i in [*range(100), 10 ** 9]])
    written = table.apply(changed_rows(table.read(1), changes, "matches"), 1, 2)
    new = table.contents(2)["folders"]
    assert 1 <= len(written) <= 2 and {b for b in new if new[b] != old.get(b)} == set(map(str, written))
    assert same(table.read(2), upsert(stored, changes, "matches")) and same(stored, table.read(1))
    assert table.contents(2)["rows"] == 40 * NEIGHBOURS + 1

    assert table.apply(changed_rows(table.read(2), changes, "matches"), 2, 3) == []  # the same again changes nothing
    assert same(table.read(3), table.read(2)) and table.changes(3).count() == 0


def test_a_grown_table_is_dealt_anew_and_versions_are_final(spark, tmp_path):
    rng = np.random.default_rng(2)
    table = KeyedTable(spark, str(tmp_path / "t"), "id", schemas.MATCHES, bucket_rows=NEIGHBOURS)
    table.create(spark.createDataFrame([], schemas.MATCHES), 0)
    assert table.read(0).count() == 0
    changes = incoming(spark, [match_row(rng, i) for i in range(8 * NEIGHBOURS)])
    table.apply(changed_rows(table.read(0), changes, "matches"), 0, 1)
    table.apply(changed_rows(table.read(1), incoming(spark, [match_row(rng, 10 ** 6)]), "matches"), 1, 2)
    assert table.contents(2)["n_buckets"] > 1 and table.read(2).count() == 8 * NEIGHBOURS + 1
    with pytest.raises(Exception, match="exists"):
        table.create(table.read(1), 1)


def test_records_equal_a_recomputation_after_random_syncs(spark, tmp_path):
    rng = np.random.default_rng(3)
    matches = KeyedTable(spark, str(tmp_path / "matches"), "id", schemas.MATCHES)
    table = KeyedTable(spark, str(tmp_path / "records"), "team_id", records.RECORDS)
    matches.create(spark.createDataFrame([match_row(rng, i) for i in range(80)], schemas.MATCHES), 0)
    table.create(records.team_records(matches.read(0)), 0)
    for version in range(1, 7):  # later syncs take back many results, so that lists run short
        ids = rng.choice(100 + 10 * version, 10 + 12 * version, replace=False)
        rows = [match_row(rng, int(i), 12) for i in ids]
        if version % 2 == 0:
            rows = [(*r[:5], "AWARDED", *r[6:]) for r in rows]
        matches.apply(changed_rows(matches.read(version - 1), incoming(spark, rows), "matches"), version - 1, version)
        changes = records.record_changes(table.read(version - 1), matches.changes(version), matches.read(version))
        table.apply(changes, version - 1, version)
        games = team_games(finished_matches(matches.read(version)))
        assert same(teams.team_stats(games), records.stats_of(table.read(version))), version
        assert same(teams.team_form(games), records.form_of(table.read(version))), version
