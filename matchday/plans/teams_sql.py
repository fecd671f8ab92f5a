"""Reference SQL (DuckDB dialect) stating what the team jobs return.

Each constant is a self-contained query over views named after the stored
tables.  The tests run it next to the Spark job and compare the results.
Rounding is spelled out with floor(), because DuckDB's round() rounds
binary doubles while Spark rounds half-up on the decimal value.
"""

FINISHED = "f AS (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED')"

TEAM_GAMES_CTE = FINISHED + """,
g AS (
  SELECT id AS match_id, competition_id, 'HOME' AS side, home_team_id AS team_id, match_date,
         home_goals AS scored, away_goals AS conceded, winner,
         CAST(winner = 'HOME_TEAM' AS INTEGER) AS win, CAST(winner = 'DRAW' AS INTEGER) AS draw,
         CASE WHEN winner = 'HOME_TEAM' THEN 'W' WHEN winner = 'DRAW' THEN 'D' ELSE 'L' END AS result
  FROM f
  UNION ALL
  SELECT id, competition_id, 'AWAY', away_team_id, match_date, away_goals, home_goals, winner,
         CAST(winner = 'AWAY_TEAM' AS INTEGER), CAST(winner = 'DRAW' AS INTEGER),
         CASE WHEN winner = 'AWAY_TEAM' THEN 'W' WHEN winner = 'DRAW' THEN 'D' ELSE 'L' END
  FROM f)"""

FINISHED_MATCHES = "WITH " + FINISHED + " SELECT * FROM f"

TEAM_GAMES = "WITH " + TEAM_GAMES_CTE + """
SELECT match_id, side, team_id, match_date, scored, conceded, win, draw, result FROM g"""


def _stats(keys: str) -> str:
    return "WITH " + TEAM_GAMES_CTE + f""",
s AS (
  SELECT {keys}, count(*) AS gp, sum(win) AS wins, sum(draw) AS draws,
         sum(scored) AS gs, sum(conceded) AS gc, count(*) FILTER (WHERE conceded = 0) AS cs
  FROM g GROUP BY {keys})
SELECT {keys}, CAST(gp AS BIGINT) AS games_played, CAST(wins AS BIGINT) AS wins,
       CAST(draws AS BIGINT) AS draws, CAST(gs AS BIGINT) AS goals_scored,
       CAST(gc AS BIGINT) AS goals_conceded, CAST(cs AS BIGINT) AS clean_sheets,
       floor((2 * wins * 1000 + gp) / (2 * gp)) / 1000 AS win_rate,
       floor((2 * gs * 100 + gp) / (2 * gp)) / 100 AS goals_per_game
FROM s"""


TEAM_STATS = _stats("team_id")
TEAM_STATS_BY_COMPETITION = _stats("competition_id, team_id")

RECENCY = "match_date DESC NULLS LAST, match_id DESC, CASE side WHEN 'HOME' THEN 0 ELSE 1 END"
CHRONO = "match_date ASC NULLS FIRST, match_id ASC, CASE side WHEN 'HOME' THEN 0 ELSE 1 END"

TEAM_FORM = "WITH " + TEAM_GAMES_CTE + f""",
r AS (SELECT team_id, result, row_number() OVER (PARTITION BY team_id ORDER BY {RECENCY}) AS rn
      FROM g)
SELECT team_id, list(result ORDER BY rn) AS last_5_form FROM r WHERE rn <= 5 GROUP BY team_id"""

ROLLING_FORM = "WITH " + TEAM_GAMES_CTE + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY {RECENCY}) AS rn FROM g)
SELECT a.team_id, a.match_id, a.side, a.match_date, a.result,
       list(b.result ORDER BY b.rn) AS form
FROM r a JOIN r b ON a.team_id IS NOT DISTINCT FROM b.team_id AND b.rn BETWEEN a.rn AND a.rn + 4
GROUP BY a.team_id, a.match_id, a.side, a.match_date, a.result"""

HOME_AWAY_SPLIT = "WITH " + TEAM_GAMES_CTE + """
SELECT team_id, side, count(*) AS games,
       count(*) FILTER (WHERE result = 'W') AS wins,
       count(*) FILTER (WHERE result = 'D') AS draws,
       count(*) FILTER (WHERE winner IN ('HOME_TEAM', 'AWAY_TEAM') AND result = 'L') AS losses,
       CAST(coalesce(sum(scored), 0) AS BIGINT) AS goals_scored,
       CAST(coalesce(sum(conceded), 0) AS BIGINT) AS goals_conceded
FROM g WHERE team_id IS NOT NULL GROUP BY team_id, side"""

HEAD_TO_HEAD = "WITH " + FINISHED + """,
p AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         home_team_id < away_team_id AS a_home, winner, home_goals, away_goals
  FROM f WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
         AND home_team_id <> away_team_id)
SELECT team_a, team_b, count(*) AS games,
  count(*) FILTER (WHERE winner = CASE WHEN a_home THEN 'HOME_TEAM' ELSE 'AWAY_TEAM' END) AS team_a_wins,
  count(*) FILTER (WHERE winner = CASE WHEN a_home THEN 'AWAY_TEAM' ELSE 'HOME_TEAM' END) AS team_b_wins,
  count(*) FILTER (WHERE winner = 'DRAW') AS draws,
  CAST(coalesce(sum(CASE WHEN home_goals IS NOT NULL AND away_goals IS NOT NULL THEN
       CASE WHEN a_home THEN home_goals ELSE away_goals END END), 0) AS BIGINT) AS team_a_goals,
  CAST(coalesce(sum(CASE WHEN home_goals IS NOT NULL AND away_goals IS NOT NULL THEN
       CASE WHEN a_home THEN away_goals ELSE home_goals END END), 0) AS BIGINT) AS team_b_goals
FROM p GROUP BY team_a, team_b"""

# Streaks as islands: consecutive rows of one kind share pos - rank-within-kind.
LONGEST_STREAKS = "WITH " + TEAM_GAMES_CTE + f""",
o AS (SELECT team_id, result,
             row_number() OVER (PARTITION BY team_id ORDER BY {CHRONO}) AS pos
      FROM g WHERE team_id IS NOT NULL AND match_date IS NOT NULL),
w AS (SELECT team_id, pos - row_number() OVER (PARTITION BY team_id ORDER BY pos) AS isl
      FROM o WHERE result = 'W'),
u AS (SELECT team_id, pos - row_number() OVER (PARTITION BY team_id ORDER BY pos) AS isl
      FROM o WHERE result IN ('W', 'D')),
wl AS (SELECT team_id, max(n) AS n FROM (SELECT team_id, count(*) AS n FROM w GROUP BY team_id, isl)
       GROUP BY team_id),
ul AS (SELECT team_id, max(n) AS n FROM (SELECT team_id, count(*) AS n FROM u GROUP BY team_id, isl)
       GROUP BY team_id),
t AS (SELECT DISTINCT team_id FROM o)
SELECT t.team_id, CAST(coalesce(wl.n, 0) AS BIGINT) AS longest_win_streak,
       CAST(coalesce(ul.n, 0) AS BIGINT) AS longest_unbeaten_streak
FROM t LEFT JOIN wl USING (team_id) LEFT JOIN ul USING (team_id)"""

CURRENT_STREAK = "WITH " + TEAM_GAMES_CTE + f""",
o AS (SELECT team_id, result, row_number() OVER (PARTITION BY team_id ORDER BY {RECENCY}) AS pos
      FROM g WHERE team_id IS NOT NULL),
l AS (SELECT team_id, result AS latest_result FROM o WHERE pos = 1),
b AS (SELECT o.team_id, min(o.pos) AS first_break FROM o JOIN l USING (team_id)
      WHERE o.result <> l.latest_result GROUP BY o.team_id),
n AS (SELECT team_id, count(*) AS n FROM o GROUP BY team_id)
SELECT l.team_id, l.latest_result, CAST(coalesce(b.first_break - 1, n.n) AS BIGINT) AS streak_length
FROM l JOIN n USING (team_id) LEFT JOIN b USING (team_id)"""

COMPUTED_LEAGUE_TABLE = "WITH " + TEAM_GAMES_CTE + """,
t AS (
  SELECT competition_id, team_id, count(*) AS played,
         count(*) FILTER (WHERE result = 'W') AS won,
         count(*) FILTER (WHERE result = 'D') AS drawn,
         count(*) FILTER (WHERE result = 'L' AND winner IN ('HOME_TEAM', 'AWAY_TEAM')) AS lost,
         CAST(coalesce(sum(scored), 0) AS BIGINT) AS goals_for,
         CAST(coalesce(sum(conceded), 0) AS BIGINT) AS goals_against
  FROM g WHERE team_id IS NOT NULL GROUP BY competition_id, team_id)
SELECT competition_id, team_id,
       CAST(row_number() OVER (PARTITION BY competition_id ORDER BY 3 * won + drawn DESC,
            goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS position,
       played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, 3 * won + drawn AS points
FROM t"""

ROLLING_GOAL_AVERAGE = "WITH " + TEAM_GAMES_CTE + f"""
SELECT team_id, match_id, side,
       avg(scored) OVER (PARTITION BY team_id ORDER BY {CHRONO}
                         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_scored_last5
FROM g WHERE team_id IS NOT NULL"""

TOP_SCORING_TEAMS = "WITH " + TEAM_GAMES_CTE + """,
t AS (SELECT competition_id, team_id, CAST(coalesce(sum(scored), 0) AS BIGINT) AS goals
      FROM g WHERE team_id IS NOT NULL GROUP BY competition_id, team_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition_id ORDER BY goals DESC, team_id)
                     AS INTEGER) AS rank FROM t)
SELECT competition_id, rank, team_id, goals FROM r WHERE rank <= 3"""

_TEAM_MATCH = """tm AS (
  SELECT DISTINCT team_id, id AS match_id, match_date FROM (
    SELECT home_team_id AS team_id, id, match_date FROM m
    UNION ALL SELECT away_team_id, id, match_date FROM m)
  WHERE team_id IS NOT NULL AND match_date IS NOT NULL)"""

REST_DAYS = "WITH m AS (SELECT DISTINCT * FROM matches WHERE status = 'FINISHED'), " + _TEAM_MATCH + """
SELECT team_id, match_id, match_date,
       (epoch_us(match_date)
        - epoch_us(lag(match_date) OVER (PARTITION BY team_id ORDER BY match_date, match_id)))
         / 86400000000.0 AS rest_days
FROM tm"""

FIXTURE_CONGESTION = "WITH m AS (SELECT DISTINCT * FROM matches WHERE status <> 'CANCELLED'), " \
    + _TEAM_MATCH + """
SELECT a.team_id, a.match_id, a.match_date, count(DISTINCT b.match_id) AS matches_7d
FROM tm a JOIN tm b ON a.team_id = b.team_id
  AND b.match_date > a.match_date - INTERVAL 7 DAYS AND b.match_date <= a.match_date
GROUP BY a.team_id, a.match_id, a.match_date"""
