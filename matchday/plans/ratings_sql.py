"""Reference SQL (DuckDB dialect) for the team graph jobs that SQL can state exactly."""

# Every team reaches every team of its component; the component is named by
# its smallest team id.
TEAM_COMPONENTS = """
WITH RECURSIVE
e AS (SELECT DISTINCT home_team_id AS a, away_team_id AS b FROM matches
      WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
      UNION SELECT DISTINCT away_team_id, home_team_id FROM matches
      WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL),
v AS (SELECT DISTINCT x FROM (SELECT home_team_id AS x FROM matches
                              UNION ALL SELECT away_team_id FROM matches) WHERE x IS NOT NULL),
r(node, root) AS (SELECT x, x FROM v UNION SELECT e.b, r.root FROM r JOIN e ON r.node = e.a),
c AS (SELECT node AS team_id, min(root) AS component_id FROM r GROUP BY node)
SELECT team_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c"""
