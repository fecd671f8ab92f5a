"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Parameters take the jobs' defaults: ``as_of`` is the latest ``created_at`` of
the stored matches, the league table opens on the first competition by name
that has standings, and a competition name defaults to the first listed.
"""

from matchday.plans.teams_sql import TEAM_STATS

OVERVIEW_COUNTS = """
SELECT (SELECT count(DISTINCT id) FROM matches) AS total_matches,
       (SELECT count(DISTINCT id) FROM teams) AS teams_tracked,
       (SELECT count(DISTINCT id) FROM competitions) AS competitions,
       (SELECT CAST(coalesce(sum(home_goals + away_goals), 0) AS BIGINT)
        FROM (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED')) AS goals_recorded"""

TOTAL_GOALS = """
SELECT CAST(coalesce(sum(home_goals + away_goals), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED')"""

GOALS_BY_MATCHDAY = """
SELECT matchday, CAST(sum(home_goals + away_goals) AS BIGINT) AS total_goals,
       count(*) AS num_matches
FROM (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED' AND matchday IS NOT NULL)
GROUP BY matchday"""

COMPETITION_LIST = """
SELECT id, name, CAST(row_number() OVER (ORDER BY name COLLATE "binary" ASC NULLS LAST, id)
                      AS INTEGER) AS name_order
FROM (SELECT DISTINCT id, name FROM competitions)"""

COMPETITION_BY_NAME = """
WITH first AS (SELECT name FROM competitions ORDER BY name COLLATE "binary" ASC NULLS LAST, id LIMIT 1)
SELECT min(id) AS id FROM competitions WHERE name = (SELECT name FROM first)
HAVING min(id) IS NOT NULL"""

_DEFAULT_COMPETITION = """
chosen AS (
  SELECT id FROM (SELECT DISTINCT id, name FROM competitions)
  WHERE id IN (SELECT competition_id FROM standings)
  ORDER BY name COLLATE "binary" ASC NULLS LAST, id LIMIT 1)"""

_LEAGUE_SELECT = """
SELECT s.sync_id, s.team_id, s.position AS pos, t.name AS team, s.played_games AS p,
       s.won AS w, s.draw AS d, s.lost AS l, s.goals_for AS gf, s.goals_against AS ga,
       s.goal_difference AS gd, s.points AS pts,
       CAST(row_number() OVER (ORDER BY s.position NULLS LAST, s.team_id, s.sync_id) AS INTEGER)
         AS row_order
FROM s JOIN (SELECT DISTINCT id, name FROM teams) t ON s.team_id = t.id"""

LEAGUE_TABLE = "WITH " + _DEFAULT_COMPETITION + """,
s AS (SELECT * FROM standings WHERE competition_id = (SELECT id FROM chosen))""" + _LEAGUE_SELECT

LEAGUE_TABLE_LATEST = "WITH " + _DEFAULT_COMPETITION + """,
c AS (SELECT * FROM standings WHERE competition_id = (SELECT id FROM chosen)),
s AS (SELECT * FROM c WHERE sync_id = (SELECT max(sync_id) FROM c))""" + _LEAGUE_SELECT

_ANALYSIS = "ts AS (" + TEAM_STATS + """),
a AS (SELECT ts.team_id, t.name AS team, games_played, wins, draws, goals_scored, goals_conceded,
             clean_sheets, win_rate, goals_per_game
      FROM ts JOIN (SELECT DISTINCT id, name FROM teams) t ON ts.team_id = t.id)"""

TEAM_ANALYSIS = "WITH " + _ANALYSIS + " SELECT * FROM a"

TEAM_RANKING = "WITH " + _ANALYSIS + """
SELECT CAST(row_number() OVER (ORDER BY win_rate DESC NULLS FIRST, team_id) AS INTEGER) AS rank, *
FROM a"""

TOP_TEAMS = "WITH " + _ANALYSIS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY win_rate DESC NULLS FIRST, team_id) AS INTEGER) AS rank, *
  FROM a) WHERE rank <= 10"""

MATCH_RESULTS_ENRICHED = """
WITH m AS (SELECT DISTINCT * FROM matches), t AS (SELECT DISTINCT id, name FROM teams),
c AS (SELECT DISTINCT id, name FROM competitions)
SELECT m.id, c.name AS competition_name, h.name AS home_team, a.name AS away_team, m.match_date,
       m.matchday, m.status, m.home_goals, m.away_goals, m.winner
FROM m LEFT JOIN c ON m.competition_id = c.id LEFT JOIN t h ON m.home_team_id = h.id
LEFT JOIN t a ON m.away_team_id = a.id"""

UPCOMING_FIXTURES = """
WITH p AS (SELECT max(created_at) AS as_of FROM matches),
m AS (SELECT DISTINCT * FROM matches WHERE status IN ('SCHEDULED', 'TIMED')
      AND match_date >= (SELECT as_of FROM p) AND match_date < (SELECT as_of FROM p) + INTERVAL 7 DAYS),
t AS (SELECT DISTINCT id, name FROM teams)
SELECT m.id, m.competition_id, m.match_date, h.name AS home_team, a.name AS away_team,
       CAST(row_number() OVER (ORDER BY m.match_date, m.id) AS INTEGER) AS fixture_order
FROM m LEFT JOIN t h ON m.home_team_id = h.id LEFT JOIN t a ON m.away_team_id = a.id"""

GOAL_DISTRIBUTION = """
WITH f AS (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED'
           AND home_goals IS NOT NULL AND away_goals IS NOT NULL)
SELECT home_goals, away_goals, count(*) AS n_matches,
       count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY home_goals, away_goals"""

COMPETITION_SUMMARY = """
WITH m AS (SELECT DISTINCT * FROM matches),
s AS (
  SELECT competition_id, count(*) AS matches,
         count(*) FILTER (WHERE status = 'FINISHED') AS finished,
         count(*) FILTER (WHERE status = 'FINISHED' AND home_goals IS NOT NULL
                          AND away_goals IS NOT NULL) AS scored_matches,
         CAST(coalesce(sum(home_goals + away_goals) FILTER (WHERE status = 'FINISHED'), 0) AS BIGINT)
           AS goals,
         count(*) FILTER (WHERE status = 'FINISHED' AND winner = 'HOME_TEAM') AS home_wins,
         count(*) FILTER (WHERE status = 'FINISHED' AND winner = 'DRAW') AS draws,
         count(*) FILTER (WHERE status = 'FINISHED' AND winner = 'AWAY_TEAM') AS away_wins
  FROM m GROUP BY competition_id)
SELECT competition_id, matches, finished, scored_matches, goals,
       CASE WHEN scored_matches > 0 THEN goals / scored_matches END AS goals_per_game,
       home_wins, draws, away_wins
FROM s"""
