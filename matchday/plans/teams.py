"""Team statistics, form, streaks and per-team schedule jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import matches as m
from matchday.operators import projection, reports, schedule, teams
from matchday.operators.iterative import StepStore
from matchday.plans.common import overwritten, table
from matchday.plans.refresh import is_warehouse
from matchday.sources.database import replace_table


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.team_games(m.finished_matches(table(spark, tables_dir, "matches"), *m.GAME_COLUMNS))


def finished_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct finished matches as stored."""
    return m.finished_matches(table(spark, tables_dir, "matches"))


def team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finished match from both sides, with goals, outcome flags and result."""
    return _games(spark, tables_dir).select(
        "match_id", "side", "team_id", "match_date", "scored", "conceded", "win", "draw",
        "result")


def known_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team statistics as the refresh has stored them, or computed for a plain folder of tables."""
    if is_warehouse(spark, tables_dir):
        return table(spark, tables_dir, "team_stats_agg")
    return teams.team_stats(_games(spark, tables_dir))


def known_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team form table, as :func:`known_stats`."""
    if is_warehouse(spark, tables_dir):
        return table(spark, tables_dir, "team_form")
    return teams.team_form(_games(spark, tables_dir))


def team_stats(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Overwrite the team statistics table: each team's record over all finished matches."""
    return overwritten(spark, target_dir, team_stats_agg=teams.team_stats(_games(spark, tables_dir)))


def team_stats_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.team_stats_by_competition(_games(spark, tables_dir))


def team_form(spark: SparkSession, tables_dir: str, last_n: int = 5, target_dir: str | None = None) -> DataFrame:
    """Overwrite the team form table: each team's latest ``last_n`` results, newest first."""
    return overwritten(spark, target_dir, team_form=teams.team_form(_games(spark, tables_dir), last_n))


def rolling_form(spark: SparkSession, tables_dir: str, last_n: int = 5) -> DataFrame:
    return teams.rolling_form(_games(spark, tables_dir), last_n)


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.home_away_split(_games(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.head_to_head(m.finished_matches(table(spark, tables_dir, "matches")))


def longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.longest_streaks(_games(spark, tables_dir))


def current_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.current_streak(_games(spark, tables_dir))


def computed_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.computed_league_table(_games(spark, tables_dir))


def rolling_goal_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.rolling_goal_average(_games(spark, tables_dir))


def top_scoring_teams(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return teams.top_scoring_teams(_games(spark, tables_dir), k)


def rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.rest_days(m.finished_matches(table(spark, tables_dir, "matches")))


def fixture_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.fixture_congestion(table(spark, tables_dir, "matches"))


def season_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected final points of every team and its chance to finish first."""
    return projection.season_projection(table(spark, tables_dir, "matches"))


def export_team_tables(spark: SparkSession, tables_dir: str, url: str | None = None,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Replace ``team_stats_agg`` and ``team_form`` in the database at ``url`` and return their rows.

    Without a ``url`` nothing is sent.  The rows are computed once, so that both
    tables describe the same matches.  The database must know text arrays.
    """
    games = _games(spark, tables_dir)
    stats, form = teams.team_stats(games), teams.team_form(games, 5).withColumnRenamed("team_id", "form_team_id")
    rows = stats.join(form, stats.team_id.eqNullSafe(form.form_team_id), "left").select(*stats.columns, "last_5_form")
    if url is not None:
        rows = StepStore(spark, "team-export").put(rows)
        replace_table(rows.drop("last_5_form"), url, "team_stats_agg", properties or {})
        replace_table(rows.select("team_id", "last_5_form"), url, "team_form", properties or {})
    return rows
