"""Hand-worked team statistics, form and dashboard rules on nine matches."""

from __future__ import annotations

import datetime as dt

from matchday import schemas
from matchday.operators import matches as m
from matchday.operators import quality, reports, teams

D = dt.datetime
ROWS = [
    (1, 10, 1, 2, 1, "FINISHED", D(2024, 8, 1), 2, 0, "HOME_TEAM", D(2024, 7, 1)),
    (2, 10, 3, 1, 2, "FINISHED", D(2024, 8, 8), 2, 1, "HOME_TEAM", D(2024, 7, 1)),
    (3, 10, 2, 1, 3, "FINISHED", D(2024, 8, 15), 3, 1, "HOME_TEAM", D(2024, 7, 1)),
    (4, 20, 1, 3, 1, "FINISHED", D(2024, 8, 22), 0, 0, "DRAW", D(2024, 7, 1)),
    (5, 20, 2, 1, None, "FINISHED", D(2024, 8, 29), 0, 1, "AWAY_TEAM", D(2024, 7, 1)),
    (6, 10, 1, 3, 4, "FINISHED", D(2024, 8, 29), 1, 4, "AWAY_TEAM", D(2024, 7, 1)),
    (7, 10, 4, 5, 5, "FINISHED", D(2024, 9, 5), None, None, None, D(2024, 7, 1)),
    (8, 10, 6, 1, 6, "SCHEDULED", D(2024, 12, 1), None, None, None, D(2024, 7, 1)),
    (9, 20, None, None, None, "SCHEDULED", D(2025, 5, 31), None, None, None, D(2024, 7, 1)),
    # An exact stored copy and an AWARDED match: neither changes anything.
    (6, 10, 1, 3, 4, "FINISHED", D(2024, 8, 29), 1, 4, "AWAY_TEAM", D(2024, 7, 1)),
    (10, 10, 1, 2, 7, "AWARDED", D(2024, 9, 9), 3, 0, "HOME_TEAM", D(2024, 7, 1)),
]


def _matches(spark):
    return spark.createDataFrame(ROWS, schemas.MATCHES)


def test_team_stats_and_form(spark):
    games = m.team_games(m.finished_matches(_matches(spark)))
    stats = {r["team_id"]: r for r in teams.team_stats(games).collect()}
    assert set(stats) == {1, 2, 3, 4, 5}
    one = stats[1]
    assert (one["games_played"], one["wins"], one["draws"], one["goals_scored"],
            one["goals_conceded"], one["clean_sheets"]) == (6, 2, 1, 6, 9, 3)
    assert one["win_rate"] == 0.333 and one["goals_per_game"] == 1.0
    assert stats[3]["win_rate"] == 0.667 and stats[3]["goals_per_game"] == 2.0
    assert stats[4]["wins"] is None and stats[4]["goals_scored"] is None
    assert stats[4]["clean_sheets"] == 0 and stats[4]["win_rate"] is None
    form = {r["team_id"]: r["last_5_form"] for r in teams.team_form(games).collect()}
    assert form[1] == ["L", "W", "D", "L", "L"]
    assert form[2] == ["L", "W", "L"] and form[3] == ["W", "D", "W"]
    assert form[4] == ["L"] and form[5] == ["L"]


def test_ranking_overview_and_matchdays(spark):
    matches = _matches(spark)
    team_names = spark.createDataFrame(
        [(i, f"Team {i}", None, None, None, D(2024, 1, 1)) for i in range(1, 7)], schemas.TEAMS)
    stats = teams.team_stats(m.team_games(m.finished_matches(matches)))
    ranking = reports.team_ranking(reports.team_analysis(stats, team_names)).collect()
    assert [r["team_id"] for r in sorted(ranking, key=lambda r: r["rank"])] == [4, 5, 3, 1, 2]
    comps = spark.createDataFrame([(10, "A", "CL", None, D(2024, 1, 1)),
                                   (20, "B", "PL", None, D(2024, 1, 1))], schemas.COMPETITIONS)
    overview = reports.overview_counts(matches, team_names, comps).first()
    assert tuple(overview) == (10, 6, 2, 15)
    by_day = {r["matchday"]: (r["total_goals"], r["num_matches"])
              for r in reports.goals_by_matchday(matches).collect()}
    assert by_day == {1: (2, 2), 2: (3, 1), 3: (4, 1), 4: (5, 1), 5: (None, 1)}
    gate = quality.quality_gate(matches, stats, D(2024, 9, 5)).first()
    assert (gate["recent_matches"], gate["teams_computed"]) == (4, 5)


def test_gate_fails_without_statistics(spark):
    import pytest
    empty = spark.createDataFrame([], schemas.MATCHES)
    stats = teams.team_stats(m.team_games(m.finished_matches(empty)))
    row = quality.quality_gate(empty, stats, D(2024, 9, 5)).first()
    assert tuple(row) == (0, 0)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(row)
    total = reports.total_goals(empty).first()["total"]
    assert total == 0


def test_results_do_not_depend_on_partitioning(spark):
    matches = _matches(spark)
    games = m.team_games(m.finished_matches(matches))
    spread = m.team_games(m.finished_matches(matches.repartition(7)))
    a = sorted(map(tuple, teams.rolling_form(games).collect()))
    b = sorted(map(tuple, teams.rolling_form(spread).collect()))
    assert a == b
    stats = teams.team_stats(games).collect()
    assert sum(r["games_played"] for r in stats) == 2 * 7
    assert sum(r["goals_scored"] or 0 for r in stats) == sum(r["goals_conceded"] or 0
                                                             for r in stats)
