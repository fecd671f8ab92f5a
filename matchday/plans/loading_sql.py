"""Reference SQL (DuckDB dialect) stating what the loading jobs return.

``load_time`` takes the jobs' default, the latest ``fetched_at`` of the
landed documents.  Load order: stored rows, then sync_id, the tracked codes
in the order CL, PL, PD, BL1, SA, and array position.
"""

TRACKED = "('CL', 'PL', 'PD', 'BL1', 'SA')"
CODE_RANK = ("CASE code WHEN 'CL' THEN 0 WHEN 'PL' THEN 1 WHEN 'PD' THEN 2 WHEN 'BL1' THEN 3 "
             "WHEN 'SA' THEN 4 END")
TRACKED_NAME = ("CASE code WHEN 'CL' THEN 'Champions League' WHEN 'PL' THEN 'Premier League' "
                "WHEN 'PD' THEN 'La Liga' WHEN 'BL1' THEN 'Bundesliga' WHEN 'SA' THEN 'Serie A' END")
ZONELESS = "TRY_CAST(regexp_replace({}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP)"

# Tracked documents, one per (sync_id, code, endpoint); b is the body when it
# is a JSON object, NULL otherwise.
DOCS = f"""docs AS (
  SELECT sync_id, code, endpoint, {CODE_RANK} AS code_rank,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS b
  FROM (SELECT DISTINCT sync_id, code, endpoint,
               CASE WHEN json_valid(body) THEN body END AS vj
        FROM api_payloads WHERE code IN {TRACKED}))"""

LOAD_TIME = "lt AS (SELECT max(fetched_at) AS load_time FROM api_payloads)"


def _items(endpoint: str, list_name: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT d.sync_id, d.code, d.code_rank, CAST(u.pos - 1 AS INTEGER) AS position, u.item
  FROM docs d, unnest(json_extract(d.b, '$.{list_name}[*]')) WITH ORDINALITY AS u(item, pos)
  WHERE d.endpoint = '{endpoint}' AND json_type(d.b, '$.{list_name}') = 'ARRAY')"""


TEAM_FIELDS = """TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
         json_extract_string(item, '$.name') AS name,
         json_extract_string(item, '$.shortName') AS short_name,
         json_extract_string(item, '$.tla') AS tla,
         json_extract_string(item, '$.crest') AS crest_url"""

MATCH_FIELDS = f"""TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(item, '$.homeTeam.id') AS BIGINT) AS home_team_id,
         TRY_CAST(json_extract_string(item, '$.awayTeam.id') AS BIGINT) AS away_team_id,
         TRY_CAST(json_extract_string(item, '$.matchday') AS INTEGER) AS matchday,
         json_extract_string(item, '$.status') AS status,
         {ZONELESS.format("json_extract_string(item, '$.utcDate')")} AS match_date,
         TRY_CAST(json_extract_string(item, '$.score.fullTime.home') AS INTEGER) AS home_goals,
         TRY_CAST(json_extract_string(item, '$.score.fullTime.away') AS INTEGER) AS away_goals,
         json_extract_string(item, '$.score.winner') AS winner"""

FLATTEN_TEAMS = f"""WITH {DOCS}, {_items('teams', 'teams', 'ti')}
SELECT sync_id, code, position, {TEAM_FIELDS} FROM ti"""

FLATTEN_MATCHES = f"""WITH {DOCS}, {_items('matches', 'matches', 'mi')}
SELECT sync_id, code, position, {MATCH_FIELDS} FROM mi"""

ENTRY_FIELDS = [("position", "position"), ("playedGames", "played_games"), ("won", "won"),
                ("draw", "draw"), ("lost", "lost"), ("goalsFor", "goals_for"),
                ("goalsAgainst", "goals_against"), ("goalDifference", "goal_difference"),
                ("points", "points")]
ENTRY_COLUMNS = ",\n         ".join(
    f"TRY_CAST(json_extract_string(entry, '$.{src}') AS INTEGER) AS {dst}"
    for src, dst in ENTRY_FIELDS)

ENTRIES = f"""entries AS (
  SELECT d.sync_id, d.code, d.code_rank, CAST(s.spos - 1 AS INTEGER) AS stage_position,
         CAST(e.epos - 1 AS INTEGER) AS entry_position,
         json_extract_string(s.stage, '$.group') AS group_name,
         TRY_CAST(left(coalesce(json_extract_string(d.b, '$.season.startDate'), '2024'), 4)
                  AS INTEGER) AS season_year,
         TRY_CAST(json_extract_string(entry, '$.team.id') AS BIGINT) AS team_id,
         {ENTRY_COLUMNS}
  FROM docs d, unnest(json_extract(d.b, '$.standings[*]')) WITH ORDINALITY AS s(stage, spos),
       unnest(json_extract(s.stage, '$.table[*]')) WITH ORDINALITY AS e(entry, epos)
  WHERE d.endpoint = 'standings' AND json_extract_string(s.stage, '$.type') = 'TOTAL')"""

FLATTEN_STANDINGS = f"""WITH {DOCS}, {ENTRIES}
SELECT sync_id, code, stage_position, entry_position, group_name, season_year, team_id,
       position, played_games, won, draw, lost, goals_for, goals_against, goal_difference, points
FROM entries"""

ACCEPTED_COMPETITIONS = """comps AS (
  SELECT sync_id, code, code_rank,
         TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) AS competition_id,
         json_extract_string(b, '$.area.name') AS country
  FROM docs WHERE endpoint = 'competition' AND b IS NOT NULL
    AND TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) IS NOT NULL)"""

UPSERT_COMPETITIONS = f"""WITH {DOCS}, {LOAD_TIME}, {ACCEPTED_COMPETITIONS},
s AS (
  SELECT id, name, code, country, created_at, 0 AS origin, 0 AS sync_id, 0 AS code_rank
  FROM (SELECT DISTINCT * FROM competitions)
  UNION ALL
  SELECT competition_id, {TRACKED_NAME}, code, country, (SELECT load_time FROM lt), 1, sync_id,
         code_rank
  FROM comps),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY origin, sync_id, code_rank) AS f,
             row_number() OVER (PARTITION BY id ORDER BY origin DESC, sync_id DESC,
                                code_rank DESC) AS l
      FROM s)
SELECT a.id, b.name, a.code, b.country, a.created_at
FROM r a JOIN r b ON a.id = b.id AND a.f = 1 AND b.l = 1"""

ACCEPTED_TEAMS = f"""{_items('teams', 'teams', 'ti')},
tf AS (SELECT sync_id, code, code_rank, position, {TEAM_FIELDS} FROM ti),
tok AS (SELECT * FROM tf WHERE id IS NOT NULL AND name IS NOT NULL AND length(name) <= 150
        AND coalesce(length(short_name), 0) <= 50 AND coalesce(length(tla), 0) <= 10)"""

MERGED_TEAMS = f"""{ACCEPTED_TEAMS},
ts AS (
  SELECT id, name, short_name, tla, crest_url, created_at, 0 AS origin, 0 AS sync_id,
         0 AS code_rank, 0 AS position
  FROM (SELECT DISTINCT * FROM teams)
  UNION ALL
  SELECT id, name, short_name, tla, crest_url, (SELECT load_time FROM lt), 1, sync_id, code_rank,
         position
  FROM tok),
tr AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY origin, sync_id, code_rank, position)
                   AS f,
              row_number() OVER (PARTITION BY id ORDER BY origin DESC, sync_id DESC,
                                 code_rank DESC, position DESC) AS l
       FROM ts),
merged_teams AS (
  SELECT a.id, b.name, a.short_name, b.tla, a.crest_url, a.created_at
  FROM tr a JOIN tr b ON a.id = b.id AND a.f = 1 AND b.l = 1)"""

UPSERT_TEAMS = f"""WITH {DOCS}, {LOAD_TIME}, {MERGED_TEAMS}
SELECT * FROM merged_teams"""

MATCH_ITEMS = f"""{ACCEPTED_COMPETITIONS}, {_items('matches', 'matches', 'mi')},
mf AS (
  SELECT mi.sync_id, mi.code, mi.code_rank, mi.position, c.competition_id,
         list_contains(json_keys(mi.item), 'homeTeam')
           AND list_contains(json_keys(mi.item), 'awayTeam') AS has_sides,
         {MATCH_FIELDS}
  FROM mi JOIN comps c ON mi.sync_id = c.sync_id AND mi.code = c.code),
mr AS (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
                 WHEN NOT coalesce(has_sides, false) THEN 'missing_team_key'
                 WHEN (home_team_id IS NOT NULL
                       AND home_team_id NOT IN (SELECT id FROM merged_teams))
                   OR (away_team_id IS NOT NULL
                       AND away_team_id NOT IN (SELECT id FROM merged_teams))
                   THEN 'unknown_team' END AS item_rule
  FROM mf)"""

UPSERT_MATCHES = f"""WITH {DOCS}, {LOAD_TIME}, {MERGED_TEAMS}, {MATCH_ITEMS},
ms AS (
  SELECT id, competition_id, home_team_id, away_team_id, matchday, status, match_date,
         home_goals, away_goals, winner, created_at, 0 AS origin, 0 AS sync_id, 0 AS code_rank,
         0 AS position
  FROM (SELECT DISTINCT * FROM matches)
  UNION ALL
  SELECT id, competition_id, home_team_id, away_team_id, matchday, status, match_date,
         home_goals, away_goals, winner, (SELECT load_time FROM lt), 1, sync_id, code_rank, position
  FROM mr WHERE item_rule IS NULL),
mrk AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY origin, sync_id, code_rank,
                                     position) AS f,
               row_number() OVER (PARTITION BY id ORDER BY origin DESC, sync_id DESC,
                                  code_rank DESC, position DESC) AS l
        FROM ms)
SELECT a.id, a.competition_id, a.home_team_id, a.away_team_id, a.matchday, b.status,
       a.match_date, b.home_goals, b.away_goals, b.winner, a.created_at
FROM mrk a JOIN mrk b ON a.id = b.id AND a.f = 1 AND b.l = 1"""

STANDINGS_DOCS = f"""{ENTRIES},
sd AS (
  SELECT d.sync_id, d.code, c.competition_id,
         CASE WHEN d.b IS NULL THEN 'invalid_json'
              WHEN json_type(d.b, '$.standings') IS DISTINCT FROM 'ARRAY' THEN 'missing_list'
              WHEN c.competition_id IS NULL THEN 'no_competition'
              WHEN EXISTS (SELECT 1 FROM entries e WHERE e.sync_id = d.sync_id AND e.code = d.code
                           AND (e.team_id IS NULL OR e.position IS NULL
                                OR e.played_games IS NULL OR e.won IS NULL OR e.draw IS NULL
                                OR e.lost IS NULL OR e.goals_for IS NULL
                                OR e.goals_against IS NULL OR e.goal_difference IS NULL
                                OR e.points IS NULL)) THEN 'missing_field' END AS doc_rule
  FROM docs d LEFT JOIN comps c ON d.sync_id = c.sync_id AND d.code = c.code
  WHERE d.endpoint = 'standings')"""

APPEND_STANDINGS = f"""WITH {DOCS}, {LOAD_TIME}, {ACCEPTED_COMPETITIONS}, {STANDINGS_DOCS},
new_rows AS (
  SELECT e.sync_id, sd.competition_id, e.team_id, e.season_year, e.position, e.played_games,
         e.won, e.draw, e.lost, e.goals_for, e.goals_against, e.goal_difference, e.points,
         (SELECT load_time FROM lt) AS updated_at
  FROM entries e JOIN sd ON e.sync_id = sd.sync_id AND e.code = sd.code
  WHERE sd.doc_rule IS NULL)
SELECT * FROM standings WHERE sync_id NOT IN (SELECT sync_id FROM new_rows)
UNION ALL SELECT * FROM new_rows"""

PAYLOAD_REJECTS = f"""WITH {DOCS}, {LOAD_TIME}, {MERGED_TEAMS}, {MATCH_ITEMS}, {STANDINGS_DOCS},
doc_rules AS (
  SELECT sync_id, code, endpoint,
         CASE WHEN b IS NULL THEN 'invalid_json'
              WHEN endpoint = 'competition'
                   AND TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) IS NULL THEN 'missing_id'
              WHEN endpoint = 'teams' AND json_type(b, '$.teams') IS DISTINCT FROM 'ARRAY'
                THEN 'missing_list'
              WHEN endpoint = 'matches' AND json_type(b, '$.matches') IS DISTINCT FROM 'ARRAY'
                THEN 'missing_list'
              WHEN endpoint = 'matches' AND (sync_id, code) NOT IN (SELECT sync_id, code FROM comps)
                THEN 'no_competition' END AS rule
  FROM docs WHERE endpoint <> 'standings'
  UNION ALL SELECT sync_id, code, 'standings', doc_rule FROM sd),
team_rules AS (
  SELECT sync_id, code, position, id,
         CASE WHEN id IS NULL THEN 'missing_id' WHEN name IS NULL THEN 'null_name'
              WHEN length(name) > 150 OR length(short_name) > 50 OR length(tla) > 10
                THEN 'too_long' END AS rule
  FROM tf),
accepted AS (SELECT sync_id, code, endpoint FROM doc_rules WHERE rule IS NULL)
SELECT sync_id, code, endpoint, CAST(NULL AS INTEGER) AS item_position,
       CAST(NULL AS BIGINT) AS item_id, rule
FROM doc_rules WHERE rule IS NOT NULL
UNION ALL
SELECT t.sync_id, t.code, 'teams', t.position, t.id, t.rule FROM team_rules t
JOIN accepted a ON a.sync_id = t.sync_id AND a.code = t.code AND a.endpoint = 'teams'
WHERE t.rule IS NOT NULL
UNION ALL
SELECT m.sync_id, m.code, 'matches', m.position, m.id, m.item_rule FROM mr m
JOIN accepted a ON a.sync_id = m.sync_id AND a.code = m.code AND a.endpoint = 'matches'
WHERE m.item_rule IS NOT NULL"""

TEAM_NAME_HISTORY = f"""WITH {DOCS}, {_items('teams', 'teams', 'ti')},
t AS (SELECT sync_id, {TEAM_FIELDS} FROM ti),
n AS (SELECT id AS team_id, name, min(sync_id) AS first_sync_id, max(sync_id) AS last_sync_id
      FROM t WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY team_id) AS n_names FROM n"""

POSITION_CHANGES = """
WITH s AS (SELECT DISTINCT * FROM standings),
g AS (SELECT competition_id, team_id, sync_id, min(position) AS position FROM s
      GROUP BY ALL HAVING count(*) = 1),
p AS (SELECT *, lag(position) OVER (PARTITION BY competition_id, team_id ORDER BY sync_id)
               AS prev_position FROM g)
SELECT competition_id, team_id, sync_id, position, prev_position,
       prev_position - position AS change FROM p"""

_SIGHTINGS = f"""{_items('matches', 'matches', 'mi')},
seen AS (SELECT sync_id, code_rank, position, {MATCH_FIELDS} FROM mi),
known AS (
  SELECT id, 0 AS origin, 0 AS sync_id, 0 AS code_rank, 0 AS position, {{col}} AS value
  FROM (SELECT DISTINCT * FROM matches)
  UNION ALL
  SELECT id, 1, sync_id, code_rank, position, {{col}} FROM seen WHERE id IS NOT NULL)"""

RESCHEDULED_MATCHES = f"""WITH {DOCS}, {_SIGHTINGS.format(col='match_date')},
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY origin, sync_id, code_rank, position)
                  AS f,
             row_number() OVER (PARTITION BY id, origin ORDER BY sync_id DESC, code_rank DESC,
                                position DESC) AS l
      FROM known WHERE value IS NOT NULL)
SELECT id, max(value) FILTER (WHERE f = 1) AS first_date,
       max(value) FILTER (WHERE origin = 1 AND l = 1) AS last_date,
       count(DISTINCT value) AS distinct_dates
FROM k GROUP BY id HAVING count(DISTINCT value) >= 2"""

MATCH_STATUS_TRANSITIONS = f"""WITH {DOCS}, {_SIGHTINGS.format(col='status')},
steps AS (SELECT lag(value) OVER w AS from_status, value AS to_status,
                 row_number() OVER w AS n
          FROM known WINDOW w AS (PARTITION BY id ORDER BY origin, sync_id, code_rank, position))
SELECT from_status, to_status, count(*) AS n FROM steps
WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

SYNC_COMPETITIONS = f"""WITH {DOCS}, {LOAD_TIME}, {MERGED_TEAMS}, {MATCH_ITEMS}, {STANDINGS_DOCS},
doc_rules AS (
  SELECT sync_id, code, endpoint,
         CASE WHEN b IS NULL THEN 'invalid_json'
              WHEN endpoint = 'competition'
                   AND TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) IS NULL THEN 'missing_id'
              WHEN endpoint = 'teams' AND json_type(b, '$.teams') IS DISTINCT FROM 'ARRAY'
                THEN 'missing_list'
              WHEN endpoint = 'matches' AND json_type(b, '$.matches') IS DISTINCT FROM 'ARRAY'
                THEN 'missing_list'
              WHEN endpoint = 'matches' AND (sync_id, code) NOT IN (SELECT sync_id, code FROM comps)
                THEN 'no_competition' END AS rule,
         CASE endpoint WHEN 'competition' THEN 1
                       WHEN 'teams' THEN json_array_length(b, '$.teams')
                       WHEN 'matches' THEN json_array_length(b, '$.matches') END AS n_items
  FROM docs WHERE endpoint <> 'standings'
  UNION ALL
  SELECT sd.sync_id, sd.code, 'standings', sd.doc_rule,
         (SELECT count(*) FROM entries e WHERE e.sync_id = sd.sync_id AND e.code = sd.code)
  FROM sd),
team_bad AS (
  SELECT sync_id, code, count(*) AS n FROM tf
  WHERE id IS NULL OR name IS NULL OR length(name) > 150 OR length(short_name) > 50
     OR length(tla) > 10 GROUP BY ALL),
match_bad AS (SELECT sync_id, code, count(*) AS n FROM mr WHERE item_rule IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT s.sync_id, c.code, e.endpoint
  FROM (SELECT DISTINCT sync_id FROM api_payloads) s,
       (SELECT unnest(['CL', 'PL', 'PD', 'BL1', 'SA']) AS code) c,
       (SELECT unnest(['competition', 'teams', 'matches', 'standings']) AS endpoint) e)
SELECT g.sync_id, g.code, g.endpoint,
       CASE WHEN r.sync_id IS NULL THEN 'missing' WHEN r.rule IS NOT NULL THEN 'rejected'
            ELSE 'loaded' END AS status,
       CAST(CASE WHEN r.sync_id IS NOT NULL AND r.rule IS NULL THEN coalesce(r.n_items, 0)
                 ELSE 0 END AS BIGINT) AS items,
       CAST(CASE WHEN r.sync_id IS NOT NULL AND r.rule IS NULL THEN
                 coalesce(CASE g.endpoint WHEN 'teams' THEN tb.n WHEN 'matches' THEN mb.n END, 0)
                 ELSE 0 END AS BIGINT) AS rejected_items
FROM grid g
LEFT JOIN doc_rules r ON r.sync_id = g.sync_id AND r.code = g.code AND r.endpoint = g.endpoint
LEFT JOIN team_bad tb ON tb.sync_id = g.sync_id AND tb.code = g.code
LEFT JOIN match_bad mb ON mb.sync_id = g.sync_id AND mb.code = g.code"""

MATCH_HISTORY = f"""WITH {DOCS}, {LOAD_TIME}, {MERGED_TEAMS}, {MATCH_ITEMS},
states AS (
  SELECT DISTINCT id, CAST(NULL AS BIGINT) AS sync_id, status, home_goals, away_goals, winner FROM matches
  UNION ALL
  SELECT id, sync_id, status, home_goals, away_goals, winner FROM mr WHERE item_rule IS NULL
  QUALIFY row_number() OVER (PARTITION BY id, sync_id ORDER BY code_rank DESC, position DESC) = 1),
versions AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY sync_id NULLS FIRST)
  QUALIFY row_number() OVER w = 1
       OR (status, home_goals, away_goals, winner) IS DISTINCT FROM
          (lag(status) OVER w, lag(home_goals) OVER w, lag(away_goals) OVER w, lag(winner) OVER w))
SELECT id AS match_id, row_number() OVER w AS version, status, home_goals, away_goals, winner,
       sync_id AS from_sync_id, lead(sync_id) OVER w AS to_sync_id
FROM versions WINDOW w AS (PARTITION BY id ORDER BY sync_id NULLS FIRST)"""


def _actions(table: str, merged: str) -> str:
    columns = f"(SELECT DISTINCT * FROM {table})"
    return f"""SELECT '{table}' AS table_name, n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM (({merged}) EXCEPT SELECT * FROM {columns}) n LEFT JOIN {columns} o ON n.id = o.id"""


EXPORT_BASE_TABLES = f"""{_actions('competitions', UPSERT_COMPETITIONS)}
UNION ALL {_actions('teams', UPSERT_TEAMS)}
UNION ALL {_actions('matches', UPSERT_MATCHES)}
UNION ALL SELECT DISTINCT 'standings', sync_id, CASE WHEN sync_id IN (SELECT sync_id FROM standings) THEN 'update' ELSE 'insert' END
FROM (SELECT sync_id FROM (({APPEND_STANDINGS}) EXCEPT SELECT * FROM standings))"""
