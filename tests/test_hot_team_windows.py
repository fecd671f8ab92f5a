"""Chunked per-team windows give the same rows as one window over the whole team."""

from __future__ import annotations

import datetime as dt
import random

from matchday import schemas
from matchday.operators import matches as m
from matchday.operators import schedule, teams


def _hot_team_matches(spark):
    """Made-up fixtures: team 1 plays most games, several a day, some undated or against itself."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        day = dt.datetime(2024, 8, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 60))
        date = None if i % 97 == 0 else day
        home, away = (1, rng.randrange(2, 40)) if i % 3 else (rng.randrange(2, 40), 1)
        if i % 211 == 0:
            away = home = 1
        hg, ag = rng.randrange(0, 4), rng.randrange(0, 4)
        winner = None if i % 53 == 0 else (
            "HOME_TEAM" if hg > ag else "AWAY_TEAM" if hg < ag else "DRAW")
        rows.append((i, 10, home, away, 1, "FINISHED", date, hg, ag, winner, day))
    return spark.createDataFrame(rows, schemas.MATCHES)


def test_chunked_windows_match_whole_team_windows(spark):
    matches = _hot_team_matches(spark)
    games = m.team_games(m.finished_matches(matches))
    finished = m.finished_matches(matches)
    for fine, whole in [(teams.rolling_form(games, 5, chunk="hour"),
                         teams.rolling_form(games, 5, chunk="year")),
                        (teams.rolling_goal_average(games, chunk="hour"),
                         teams.rolling_goal_average(games, chunk="year")),
                        (schedule.rest_days(finished, chunk="hour"),
                         schedule.rest_days(finished, chunk="year")),
                        (teams.longest_streaks(games, chunk="hour"),
                         teams.longest_streaks(games, chunk="year"))]:
        a = sorted(map(repr, fine.collect()))
        b = sorted(map(repr, whole.collect()))
        assert len(a) == len(b) and a == b


def test_current_streak_equals_sequential_count(spark):
    matches = _hot_team_matches(spark)
    games = m.team_games(m.finished_matches(matches))
    got = {r["team_id"]: (r["latest_result"], r["streak_length"])
           for r in teams.current_streak(games).collect()}
    rows = [r for r in games.collect() if r["team_id"] is not None]
    by_team = {}
    for r in rows:
        by_team.setdefault(r["team_id"], []).append(r)
    for team, tg in by_team.items():
        # Recency: dated first (newest first), undated last; then id descending; HOME first.
        tg.sort(key=lambda r: (r["match_date"] is None,
                               -(r["match_date"].timestamp() if r["match_date"] else 0),
                               -r["match_id"], 0 if r["side"] == "HOME" else 1))
        latest = tg[0]["result"]
        n = 0
        while n < len(tg) and tg[n]["result"] == latest:
            n += 1
        assert got[team] == (latest, n), team

