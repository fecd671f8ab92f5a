"""Load rules on small hand-built documents: upserts, rejects, standings."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import documents, loading

T0 = dt.datetime(2024, 7, 1)
LOAD = dt.datetime(2025, 1, 2, 6, 0)


def _payloads(spark, docs):
    rows = [(sync, code, endpoint, T0 + dt.timedelta(days=sync),
             body if isinstance(body, str) else json.dumps(body))
            for sync, code, endpoint, body in docs]
    return spark.createDataFrame(rows, schemas.API_PAYLOADS)


def _stored_matches(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCHES)


def _match(mid, home, away, status="SCHEDULED", date="2024-12-01T15:00:00Z", score=None,
           matchday=1):
    item = {"id": mid, "homeTeam": {"id": home}, "awayTeam": {"id": away}, "status": status,
            "utcDate": date, "matchday": matchday}
    if score is not None:
        item["score"] = score
    return item


def _teams_doc(*teams):
    return {"teams": [{"id": i, "name": n, "shortName": s, "tla": t, "crest": f"c{i}"}
                      for i, n, s, t in teams]}


@pytest.fixture()
def base_docs():
    return [
        (1, "CL", "competition", {"id": 10, "area": {"name": "Europe"}}),
        (1, "PL", "competition", {"id": 20, "area": None}),
        (1, "CL", "teams", _teams_doc((1, "Alder", "Ald", "ALD"), (3, "Birch", "Bir", "BIR"))),
        (1, "PL", "teams", _teams_doc((1, "Alder FC", "AFC", "AFC"), (6, "Cedar", "Ced", "CED"))),
        (2, "CL", "competition", {"id": 10, "area": {"name": "Europa"}}),
        (2, "XX", "competition", {"id": 99}),
    ]


def test_teams_first_and_last_sighting(spark, base_docs):
    stored = spark.createDataFrame([], schemas.TEAMS)
    load = loading.prepare_load(_payloads(spark, base_docs), stored, LOAD)
    teams = {r["id"]: r for r in load.merged_teams.collect()}
    # Team 1 seen by CL then PL in one sync: name and tla from PL, short name from CL.
    assert teams[1]["name"] == "Alder FC" and teams[1]["tla"] == "AFC"
    assert teams[1]["short_name"] == "Ald" and teams[1]["crest_url"] == "c1"
    assert teams[1]["created_at"] == LOAD
    assert set(teams) == {1, 3, 6}


def test_competitions_keep_code_update_name_and_null_country(spark, base_docs):
    stored = spark.createDataFrame([(20, "Old name ", "PL", "Somewhere", T0)],
                                   schemas.COMPETITIONS)
    load = loading.prepare_load(_payloads(spark, base_docs), spark.createDataFrame([], schemas.TEAMS),
                                LOAD)
    comps = {r["id"]: r for r in loading.merged(load, "competitions", stored).collect()}
    assert comps[20]["name"] == "Premier League" and comps[20]["country"] is None
    assert comps[20]["created_at"] == T0
    assert comps[10]["country"] == "Europa" and comps[10]["name"] == "Champions League"
    assert 99 not in comps  # untracked code is ignored


def test_match_upsert_is_partial(spark, base_docs):
    stored = _stored_matches(spark, [
        (8, 10, 6, 1, 6, "SCHEDULED", dt.datetime(2024, 12, 1), None, None, None, T0),
        (9, 20, None, None, None, "SCHEDULED", dt.datetime(2025, 5, 31), None, None, None, T0),
        (1, 10, 1, 3, 1, "FINISHED", dt.datetime(2024, 8, 1), 2, 0, "HOME_TEAM", T0),
    ])
    docs = base_docs + [
        (2, "CL", "matches", {"matches": [
            _match(8, 6, 1, "FINISHED", "2024-12-08T15:00:00+00:00",
                   {"winner": "HOME_TEAM", "fullTime": {"home": 1, "away": "0"}}),
            _match(9, 1, 3),
            _match(1, 1, 3, "FINISHED", "2024-08-01T00:00:00Z"),
            _match(77, 1, 99),
            {"id": 78, "homeTeam": {"id": 1}},
            {"homeTeam": {"id": 1}, "awayTeam": {"id": 3}},
        ]}),
    ]
    load = loading.prepare_load(_payloads(spark, docs), spark.createDataFrame([], schemas.TEAMS),
                                LOAD)
    merged = {r["id"]: r for r in loading.merged(load, "matches", stored).collect()}
    assert merged[8]["status"] == "FINISHED" and merged[8]["home_goals"] == 1
    assert merged[8]["away_goals"] == 0 and merged[8]["winner"] == "HOME_TEAM"
    assert merged[8]["match_date"] == dt.datetime(2024, 12, 1)
    assert merged[9]["home_team_id"] is None and merged[9]["away_team_id"] is None
    assert merged[1]["home_goals"] is None and merged[1]["winner"] is None
    assert 77 not in merged and 78 not in merged
    rules = {(r["item_position"], r["rule"]) for r in loading.payload_rejects(load).collect()}
    assert rules == {(3, "unknown_team"), (4, "missing_team_key"), (5, "missing_id")}


def test_document_rules_and_report(spark, base_docs):
    docs = base_docs + [
        (1, "CL", "matches", '{"matches": [{"id": 1, '),
        (1, "PD", "matches", {"matches": []}),
        (1, "PL", "standings", {"standings": [{"type": "TOTAL", "table": [{"team": {"id": 1}}]}]}),
        (1, "BL1", "teams", {"count": 0}),
        (2, "CL", "competition", {"id": 10}),
    ]
    load = loading.prepare_load(_payloads(spark, docs), spark.createDataFrame([], schemas.TEAMS),
                                LOAD)
    rejects = {(r["sync_id"], r["code"], r["endpoint"], r["rule"])
               for r in loading.payload_rejects(load).where(F.col("item_position").isNull())
               .collect()}
    assert (1, "CL", "matches", "invalid_json") in rejects
    assert (1, "PD", "matches", "no_competition") in rejects
    assert (1, "PL", "standings", "missing_field") in rejects
    assert (1, "BL1", "teams", "missing_list") in rejects
    report = {(r["sync_id"], r["code"], r["endpoint"]): r
              for r in loading.sync_report(load, _payloads(spark, docs)).collect()}
    assert len(report) == 2 * 5 * 4
    assert report[(1, "CL", "teams")]["status"] == "loaded"
    assert report[(1, "CL", "teams")]["items"] == 2
    assert report[(1, "SA", "teams")]["status"] == "missing"
    assert report[(1, "CL", "matches")]["status"] == "rejected"


def test_standings_total_stage_groups_and_season(spark, base_docs):
    entry = {"team": {"id": 1}, "position": 1, "playedGames": 3, "won": 2, "draw": 1, "lost": 0,
             "goalsFor": 5, "goalsAgainst": 1, "goalDifference": 4, "points": "7"}
    docs = base_docs + [
        (1, "CL", "standings", {"season": {"startDate": "2023-08-11"}, "standings": [
            {"type": "TOTAL", "group": "GROUP_A", "table": [entry, dict(entry, team={"id": 3})]},
            {"type": "HOME", "group": "GROUP_A", "table": [entry]},
            {"type": "TOTAL", "group": "GROUP_B", "table": [dict(entry, team={"id": 6})]}]}),
        (2, "CL", "standings", {"standings": [{"type": "TOTAL", "table": [entry]}]}),
    ]
    stored = spark.createDataFrame([], schemas.STANDINGS)
    load = loading.prepare_load(_payloads(spark, docs), spark.createDataFrame([], schemas.TEAMS),
                                LOAD)
    rows = loading.appended_standings(load, stored).collect()
    assert len(rows) == 4
    assert {r["season_year"] for r in rows if r["sync_id"] == 1} == {2023}
    assert {r["season_year"] for r in rows if r["sync_id"] == 2} == {2024}
    assert all(r["points"] == 7 and r["competition_id"] == 10 for r in rows)
    flat = documents.flat_standings(load.documents).collect()
    assert {r["group_name"] for r in flat if r["sync_id"] == 1} == {"GROUP_A", "GROUP_B"}


def test_reloading_a_sync_replaces_its_standings(spark, base_docs):
    entry = {"team": {"id": 1}, "position": 1, "playedGames": 3, "won": 2, "draw": 1, "lost": 0,
             "goalsFor": 5, "goalsAgainst": 1, "goalDifference": 4, "points": 7}
    docs = base_docs + [(1, "CL", "standings", {"standings": [{"type": "TOTAL",
                                                               "table": [entry]}]})]
    load = loading.prepare_load(_payloads(spark, docs), spark.createDataFrame([], schemas.TEAMS),
                                LOAD)
    once = loading.appended_standings(load, spark.createDataFrame([], schemas.STANDINGS))
    twice = loading.appended_standings(load, once)
    assert once.count() == twice.count() == 1


def test_stored_copies_of_a_document_count_once(spark, base_docs):
    docs = base_docs + [
        (1, "CL", "matches", {"matches": [_match(5, 1, 3), _match(6, 1, 99)]}),
        (1, "PL", "standings", {"standings": [{"type": "TOTAL", "table": [{"team": {"id": 1}}]}]}),
    ]
    once = loading.prepare_load(_payloads(spark, docs), spark.createDataFrame([], schemas.TEAMS),
                                LOAD)
    twice = loading.prepare_load(_payloads(spark, docs + docs),
                                 spark.createDataFrame([], schemas.TEAMS), LOAD)
    for a, b in [(once.match_items, twice.match_items), (once.team_items, twice.team_items),
                 (loading.payload_rejects(once), loading.payload_rejects(twice)),
                 (documents.flat_matches(once.documents), documents.flat_matches(twice.documents))]:
        assert a.count() == b.count() > 0
    report = loading.sync_report(twice, _payloads(spark, docs + docs))
    row = report.where("sync_id = 1 AND code = 'CL' AND endpoint = 'matches'").first()
    assert (row["items"], row["rejected_items"]) == (2, 1)
