"""Reference SQL (DuckDB dialect) stating what the event jobs return."""

KEYS = "['match_id', 'home_team', 'away_team', 'event_type', 'team', 'minute', 'timestamp']"

CLASSIFIED = f"""v AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS vj FROM event_messages),
o AS (
  SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS obj FROM v),
c AS (
  SELECT * EXCLUDE (vj, obj),
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN obj IS NULL THEN 'invalid_json'
         ELSE (SELECT 'missing_key:' || k FROM unnest({KEYS}) WITH ORDINALITY AS u(k, i)
               WHERE NOT list_contains(json_keys(obj), k) ORDER BY i LIMIT 1)
    END AS reason
  FROM o)"""

DECODED = CLASSIFIED + """,
e AS (
  SELECT topic_partition, record_offset, broker_time,
    TRY_CAST(json_extract_string(payload, '$.match_id') AS BIGINT) AS match_id,
    json_extract_string(payload, '$.home_team') AS home_team,
    json_extract_string(payload, '$.away_team') AS away_team,
    json_extract_string(payload, '$.event_type') AS event_type,
    json_extract_string(payload, '$.team') AS team,
    TRY_CAST(json_extract_string(payload, '$.minute') AS INTEGER) AS minute,
    TRY_CAST(regexp_replace(json_extract_string(payload, '$.timestamp'),
             '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP) AS event_time
  FROM c WHERE reason IS NULL)"""

LIVE = ("topic_partition, record_offset, match_id, home_team, away_team, event_type, team, "
        "minute, event_time")

BACKFILL_LIVE_EVENTS = f"WITH {DECODED} SELECT {LIVE} FROM e"

EVENT_REJECTS = f"""WITH {CLASSIFIED}
SELECT topic_partition, record_offset, broker_time, payload, reason FROM c WHERE reason IS NOT NULL"""

LATEST_EVENTS = f"""WITH {DECODED}
SELECT CAST(row_number() OVER (ORDER BY broker_time DESC, topic_partition DESC, record_offset DESC)
            AS INTEGER) AS arrival_rank, {LIVE}
FROM e ORDER BY broker_time DESC, topic_partition DESC, record_offset DESC LIMIT 50"""

EVENT_TYPE_DISTRIBUTION = f"""WITH {DECODED},
l AS (SELECT * FROM e ORDER BY broker_time DESC, topic_partition DESC, record_offset DESC LIMIT 50)
SELECT event_type, count(*) AS n, count(*) / (SELECT count(*) FROM l) AS share
FROM l GROUP BY event_type"""

DUPLICATE_EVENTS = """
SELECT arg_min(topic_partition, (broker_time, topic_partition, record_offset)) AS first_partition,
       arg_min(record_offset, (broker_time, topic_partition, record_offset)) AS first_offset,
       count(*) AS copies
FROM event_messages WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) >= 2"""

LATE_EVENTS = f"""WITH {DECODED},
t AS (SELECT *, max(event_time) OVER (ORDER BY broker_time, topic_partition, record_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw
      FROM e WHERE event_time IS NOT NULL)
SELECT topic_partition, record_offset, event_time,
       CAST(floor((epoch_us(hw) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM t WHERE event_time < hw - INTERVAL 5 MINUTES"""

MATCH_EVENT_SUMMARY = f"""WITH {DECODED}
SELECT match_id, count(*) AS n_events,
  count(*) FILTER (WHERE event_type = 'GOAL') AS goals,
  count(*) FILTER (WHERE event_type = 'YELLOW_CARD') AS yellow_cards,
  count(*) FILTER (WHERE event_type = 'RED_CARD') AS red_cards,
  count(*) FILTER (WHERE event_type = 'SUBSTITUTION') AS substitutions,
  count(*) FILTER (WHERE event_type = 'VAR_REVIEW') AS var_reviews,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  count(DISTINCT team) AS distinct_teams
FROM e GROUP BY match_id"""

CARDS_PER_TEAM = f"""WITH {DECODED}
SELECT team, count(*) FILTER (WHERE event_type = 'YELLOW_CARD') AS yellow_cards,
       count(*) FILTER (WHERE event_type = 'RED_CARD') AS red_cards
FROM e WHERE team IS NOT NULL GROUP BY team
HAVING count(*) FILTER (WHERE event_type IN ('YELLOW_CARD', 'RED_CARD')) > 0"""

EVENT_TEAM_MISMATCH = f"""WITH {DECODED}
SELECT topic_partition, record_offset, match_id, home_team, away_team, team FROM e
WHERE team IS NOT NULL AND home_team IS DISTINCT FROM team AND away_team IS DISTINCT FROM team"""

EVENT_MINUTE_BUCKETS = f"""WITH {DECODED}
SELECT event_type, CAST(least(ceil(minute / 15), 7) AS INTEGER) AS bucket, count(*) AS n
FROM e WHERE minute >= 1 GROUP BY ALL"""

# Exact counts; the job's estimates must stay within 5% of them.
EXACT_DISTINCT_EVENT_MATCHES = f"""WITH {DECODED}
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT match_id) AS matches_est
FROM e WHERE event_time IS NOT NULL AND match_id IS NOT NULL GROUP BY ALL"""

# Exact minutes sorted per type, to check the approximate quantiles' ranks.
EVENT_MINUTES = f"""WITH {DECODED}
SELECT event_type, list(minute ORDER BY minute) AS minutes FROM e WHERE minute IS NOT NULL
GROUP BY event_type"""

EXACT_TEAM_COUNTS = f"""WITH {DECODED}
SELECT team, count(*) AS n FROM e WHERE team IS NOT NULL GROUP BY team"""
