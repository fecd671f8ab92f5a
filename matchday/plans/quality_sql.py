"""Reference SQL (DuckDB dialect) stating what the quality jobs return.

``as_of`` takes the jobs' default, the latest ``created_at`` of the matches.
"""

_LENGTH_RULES = {
    "competitions": {"name": 100, "code": 20, "country": 100},
    "teams": {"name": 150, "short_name": 50, "tla": 10},
    "matches": {"status": 30, "winner": 30},
}


def _violations() -> str:
    parts = []
    for table, limits in _LENGTH_RULES.items():
        parts.append(f"SELECT '{table}' AS table_name, id AS key, 'duplicate_key' AS rule "
                     f"FROM {table} GROUP BY id HAVING count(*) > 1")
        if table != "matches":
            parts.append(f"SELECT '{table}', id, 'null_name' FROM {table} WHERE name IS NULL")
        for column, limit in limits.items():
            parts.append(f"SELECT '{table}', id, 'too_long:{column}' FROM {table} "
                         f"WHERE length({column}) > {limit}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + ")"


CONSTRAINT_VIOLATIONS = _violations()

ORPHAN_REFERENCES = """
SELECT 'matches' AS table_name, 'competition_id' AS column_name, competition_id AS key, count(*) AS n_rows
FROM matches WHERE competition_id IS NOT NULL AND competition_id NOT IN (SELECT id FROM competitions) GROUP BY ALL
UNION ALL
SELECT 'matches', 'home_team_id', home_team_id, count(*) FROM matches
WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT id FROM teams) GROUP BY ALL
UNION ALL
SELECT 'matches', 'away_team_id', away_team_id, count(*) FROM matches
WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT id FROM teams) GROUP BY ALL
UNION ALL
SELECT 'standings', 'competition_id', competition_id, count(*) FROM standings
WHERE competition_id IS NOT NULL AND competition_id NOT IN (SELECT id FROM competitions) GROUP BY ALL
UNION ALL
SELECT 'standings', 'team_id', team_id, count(*) FROM standings
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams) GROUP BY ALL"""

RECENT_MATCH_COUNT = """
SELECT count(DISTINCT id) AS recent_matches FROM matches
WHERE match_date > (SELECT max(created_at) FROM matches) - INTERVAL 7 DAYS"""

QUALITY_GATE = """
SELECT (SELECT count(DISTINCT id) FROM matches
        WHERE match_date > (SELECT max(created_at) FROM matches) - INTERVAL 7 DAYS) AS recent_matches,
       (SELECT count(DISTINCT team_id) + max(CASE WHEN team_id IS NULL THEN 1 ELSE 0 END) FROM (
          SELECT home_team_id AS team_id FROM matches WHERE status = 'FINISHED'
          UNION ALL SELECT away_team_id FROM matches WHERE status = 'FINISHED')) AS teams_computed"""

WINNER_GOAL_MISMATCH = """
WITH f AS (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED'),
e AS (SELECT *, CASE WHEN home_goals > away_goals THEN 'HOME_TEAM'
                     WHEN home_goals < away_goals THEN 'AWAY_TEAM'
                     WHEN home_goals = away_goals THEN 'DRAW' END AS expected_winner FROM f)
SELECT id, home_goals, away_goals, winner, expected_winner FROM e
WHERE winner IS DISTINCT FROM expected_winner"""

STANDINGS_ARITHMETIC_CHECK = """
WITH s AS (SELECT DISTINCT * FROM standings)
SELECT sync_id, competition_id, team_id, position,
       won + draw + lost <> played_games AS bad_games,
       goals_for - goals_against <> goal_difference AS bad_difference,
       3 * won + draw <> points AS bad_points
FROM s WHERE won + draw + lost <> played_games OR goals_for - goals_against <> goal_difference
          OR 3 * won + draw <> points"""

STANDINGS_RECONCILIATION = """
WITH s AS (SELECT DISTINCT * FROM standings
           WHERE (competition_id, sync_id) IN (SELECT competition_id, max(sync_id) FROM standings
                                              GROUP BY competition_id)),
f AS (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED'),
g AS (SELECT competition_id, home_team_id AS team_id, winner, 'HOME_TEAM' AS own FROM f
      UNION ALL SELECT competition_id, away_team_id, winner, 'AWAY_TEAM' FROM f),
r AS (SELECT competition_id, team_id, count(*) AS games,
             count(*) FILTER (WHERE winner = own) AS wins,
             count(*) FILTER (WHERE winner = 'DRAW') AS draws,
             count(*) FILTER (WHERE winner IN ('HOME_TEAM', 'AWAY_TEAM') AND winner <> own) AS losses
      FROM g WHERE team_id IS NOT NULL GROUP BY ALL)
SELECT s.competition_id, s.team_id, s.played_games, s.won, s.draw, s.lost, s.points,
       coalesce(r.games, 0) AS games, coalesce(r.wins, 0) AS wins, coalesce(r.draws, 0) AS draws,
       coalesce(r.losses, 0) AS losses,
       3 * coalesce(r.wins, 0) + coalesce(r.draws, 0) AS computed_points,
       coalesce(s.played_games = coalesce(r.games, 0) AND s.won = coalesce(r.wins, 0)
                AND s.draw = coalesce(r.draws, 0) AND s.lost = coalesce(r.losses, 0)
                AND s.points = 3 * coalesce(r.wins, 0) + coalesce(r.draws, 0), false) AS matches_ok
FROM s LEFT JOIN r ON s.competition_id = r.competition_id AND s.team_id = r.team_id"""
