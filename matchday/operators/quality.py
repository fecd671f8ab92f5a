"""Data-quality checks: declared constraints, references, gate and consistency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.outcomes import expected_winner
from matchday.operators.matches import finished_matches


class QualityGateError(ValueError):
    """Raised when the refresh produced no team statistics."""


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking keys, required names or declared lengths, one row per finding.

    ``tables`` maps competitions, teams and matches to their stored rows.
    Identical copies of a row give one finding; a key in several rows gives
    one ``duplicate_key`` finding.
    """
    findings = []
    for name, df in tables.items():
        dup = (df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select(F.lit(name).alias("table_name"), F.col("id").alias("key"),
                       F.lit("duplicate_key").alias("rule")))
        findings.append(dup)
        rules: list[Column] = []
        if name in ("competitions", "teams"):
            rules.append(F.when(F.col("name").isNull(), F.lit("null_name")))
        for column, limit in schemas.MAX_LENGTHS.get(name, {}).items():
            rules.append(F.when(F.length(column) > limit, F.lit(f"too_long:{column}")))
        per_row = (df.select(F.col("id").alias("key"), F.explode(F.array(*rules)).alias("rule"))
                   .where(F.col("rule").isNotNull())
                   .select(F.lit(name).alias("table_name"), "key", "rule"))
        findings.append(per_row)
    return reduce(DataFrame.unionByName, findings).distinct()


REFERENCES = [
    ("matches", "competition_id", "competitions"),
    ("matches", "home_team_id", "teams"),
    ("matches", "away_team_id", "teams"),
    ("standings", "competition_id", "competitions"),
    ("standings", "team_id", "teams"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values with no parent row, with the child rows holding them.

    Child values are counted first (a partial aggregate), so the anti-join
    against the parent keys moves one row per distinct value.
    """
    parts = []
    for child, column, parent in REFERENCES:
        counts = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n_rows")))
        parents = tables[parent].select(F.col("id").alias("key")).distinct()
        parts.append(counts.join(parents, "key", "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "key",
            "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def recent_match_count(matches: DataFrame, as_of) -> DataFrame:
    """Distinct matches dated after ``as_of`` minus seven days, future ones included."""
    start = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    recent = matches.where(F.col("match_date") > start - F.expr("INTERVAL 7 DAYS"))
    return recent.agg(F.count_distinct("id").alias("recent_matches"))


def quality_gate(matches: DataFrame, team_stats: DataFrame, as_of) -> DataFrame:
    """Recent matches and teams with statistics in one row (not yet checked)."""
    teams_computed = team_stats.select(F.count(F.lit(1))).scalar()
    return recent_match_count(matches, as_of).select(
        "recent_matches", teams_computed.alias("teams_computed"))


def enforce_gate(row) -> dict:
    """Fail when no team has statistics; zero recent matches does not fail."""
    result = {"recent_matches": row["recent_matches"], "teams_computed": row["teams_computed"]}
    if result["teams_computed"] == 0:
        raise QualityGateError("team statistics are empty: the statistics step produced no rows")
    return result


def winner_goal_mismatch(matches: DataFrame) -> DataFrame:
    """Finished matches whose winner is missing or contradicts the score."""
    f = finished_matches(matches).withColumn(
        "expected_winner", expected_winner(F.col("home_goals"), F.col("away_goals")))
    return (f.where(~F.col("winner").eqNullSafe(F.col("expected_winner")))
            .select("id", "home_goals", "away_goals", "winner", "expected_winner"))


def standings_arithmetic_check(standings: DataFrame) -> DataFrame:
    """Distinct standings rows whose games, goal difference or points do not add up."""
    rows = standings.distinct().select(
        "sync_id", "competition_id", "team_id", "position",
        (F.col("won") + F.col("draw") + F.col("lost") != F.col("played_games")).alias("bad_games"),
        (F.col("goals_for") - F.col("goals_against") != F.col("goal_difference"))
        .alias("bad_difference"),
        (3 * F.col("won") + F.col("draw") != F.col("points")).alias("bad_points"))
    return rows.where(F.col("bad_games") | F.col("bad_difference") | F.col("bad_points"))


def standings_reconciliation(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Latest copied standings against the record computed from finished matches."""
    latest_sync = standings.groupBy("competition_id").agg(F.max("sync_id").alias("sync_id"))
    latest = standings.join(latest_sync, ["competition_id", "sync_id"], "left_semi").distinct()
    f = finished_matches(matches)
    sides = f.select(
        "competition_id", "winner",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit("HOME_TEAM").alias("own")),
            F.struct(F.col("away_team_id").alias("team_id"), F.lit("AWAY_TEAM").alias("own")))))
    sides = sides.where(F.col("team_id").isNotNull())
    decided = F.col("winner").isin("HOME_TEAM", "AWAY_TEAM")
    record = sides.groupBy("competition_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner") == F.col("own"), F.lit(1))).alias("wins"),
        F.count(F.when(F.col("winner") == "DRAW", F.lit(1))).alias("draws"),
        F.count(F.when(decided & (F.col("winner") != F.col("own")), F.lit(1))).alias("losses"))
    j = latest.join(record, ["competition_id", "team_id"], "left")
    zero = F.lit(0).cast("bigint")
    games, wins = F.coalesce("games", zero), F.coalesce("wins", zero)
    draws, losses = F.coalesce("draws", zero), F.coalesce("losses", zero)
    points = 3 * wins + draws
    ok = ((F.col("played_games") == games) & (F.col("won") == wins) & (F.col("draw") == draws)
          & (F.col("lost") == losses) & (F.col("points") == points))
    return j.select("competition_id", "team_id", "played_games", "won", "draw", "lost", "points",
                    games.alias("games"), wins.alias("wins"), draws.alias("draws"),
                    losses.alias("losses"), points.alias("computed_points"),
                    F.coalesce(ok, F.lit(False)).alias("matches_ok"))


def stored_tables(competitions: DataFrame, teams: DataFrame, matches: DataFrame,
                  standings: DataFrame | None = None) -> dict[str, DataFrame]:
    out = {"competitions": competitions, "teams": teams, "matches": matches}
    if standings is not None:
        out["standings"] = standings
    return out

