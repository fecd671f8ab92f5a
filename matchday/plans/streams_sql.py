"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from matchday.plans.events_sql import BACKFILL_LIVE_EVENTS, DECODED, EVENT_REJECTS, LATEST_EVENTS
from matchday.plans.loading_sql import UPSERT_MATCHES

INGEST_LIVE_EVENTS = BACKFILL_LIVE_EVENTS
LIVE_FEED = LATEST_EVENTS

LIVE_EVENT_COUNTS = f"""WITH {DECODED}
SELECT match_id, event_type, count(*) AS n FROM e GROUP BY match_id, event_type"""

WITH_PAYLOAD = DECODED.replace("SELECT topic_partition, record_offset, broker_time,",
                               "SELECT topic_partition, record_offset, broker_time, payload,")

LIVE_SCORES = f"""WITH {WITH_PAYLOAD}
SELECT match_id, team, count(DISTINCT payload) AS goals FROM e
WHERE event_type = 'GOAL' AND match_id IS NOT NULL AND team IS NOT NULL GROUP BY match_id, team"""

EVENT_COUNTS_PER_WINDOW = f"""WITH {DECODED}
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS n
FROM e WHERE event_time IS NOT NULL GROUP BY ALL"""

SCORES = f"""{WITH_PAYLOAD},
sided AS (SELECT match_id, payload, event_type = 'GOAL' AS goal, coalesce(team = home_team, false) AS h,
                 coalesce(team = away_team, false) AS a FROM e WHERE match_id IS NOT NULL),
scores AS (SELECT match_id, count(DISTINCT payload) FILTER (WHERE goal AND h AND NOT a) AS live_home,
                  count(DISTINCT payload) FILTER (WHERE goal AND a AND NOT h) AS live_away,
                  count(DISTINCT payload) FILTER (WHERE goal AND a = h) AS unassigned
           FROM sided GROUP BY match_id)"""

LIVE_SCORE_CHECK = f"""WITH {SCORES}, final AS ({UPSERT_MATCHES})
SELECT s.*, home_goals, away_goals, live_home = home_goals AND live_away = away_goals AS agrees
FROM scores s JOIN final f ON f.id = s.match_id
WHERE f.status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL"""

LIVE_LEAGUE_TABLE = f"""WITH {SCORES}, m AS (SELECT DISTINCT * FROM matches),
games AS (
  SELECT competition_id, home_team_id, away_team_id, home_goals, away_goals, winner, 0 AS live
  FROM m WHERE status = 'FINISHED'
  UNION ALL
  SELECT competition_id, home_team_id, away_team_id, live_home, live_away,
         CASE WHEN live_home > live_away THEN 'HOME_TEAM' WHEN live_home < live_away THEN 'AWAY_TEAM'
              ELSE 'DRAW' END, 1
  FROM m JOIN scores ON match_id = id WHERE status <> 'FINISHED' AND home_team_id <> away_team_id),
sides AS (
  SELECT competition_id, home_team_id AS team_id, home_goals AS f, away_goals AS a, winner = 'HOME_TEAM' AS won,
         winner = 'DRAW' AS drawn, live FROM games
  UNION ALL
  SELECT competition_id, away_team_id, away_goals, home_goals, winner = 'AWAY_TEAM', winner = 'DRAW', live FROM games),
t AS (SELECT competition_id, team_id, count(*) AS played,
             3 * count(*) FILTER (WHERE won) + count(*) FILTER (WHERE drawn) AS points,
             CAST(coalesce(sum(f), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(a), 0) AS BIGINT) AS goals_against,
             CAST(sum(live) AS BIGINT) AS live_matches
      FROM sides WHERE team_id IS NOT NULL GROUP BY ALL)
SELECT competition_id, team_id,
       row_number() OVER (PARTITION BY competition_id ORDER BY points DESC, goals_for - goals_against DESC,
                          goals_for DESC, team_id) AS position,
       played, points, goals_for, goals_against, live_matches FROM t"""

EXPORT_LIVE_EVENTS = f"""WITH good AS ({BACKFILL_LIVE_EVENTS}), bad AS ({EVENT_REJECTS}),
r AS (SELECT topic_partition, record_offset, 1 AS good FROM good
      UNION ALL SELECT topic_partition, record_offset, 0 FROM bad)
SELECT topic_partition, CAST(sum(good) AS BIGINT) AS stored, CAST(sum(1 - good) AS BIGINT) AS rejected,
       max(record_offset) + 1 AS next_offset
FROM r GROUP BY topic_partition"""
