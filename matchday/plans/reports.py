"""Dashboard and browsing report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import reports
from matchday.plans.common import default_as_of, table
from matchday.plans.teams import known_stats


def overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overview_counts(table(spark, tables_dir, "matches"),
                                   table(spark, tables_dir, "teams"),
                                   table(spark, tables_dir, "competitions"))


def total_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_goals(table(spark, tables_dir, "matches"))


def goals_by_matchday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.goals_by_matchday(table(spark, tables_dir, "matches"))


def competition_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.competition_list(table(spark, tables_dir, "competitions"))


def competition_by_name(spark: SparkSession, tables_dir: str,
                        name: str | None = None) -> DataFrame:
    """Resolve a competition name to its id.

    Without a name, the first entry of the competition list is used, as the
    selection box of the standings page does.
    """
    comps = table(spark, tables_dir, "competitions")
    if name is None:
        first = reports.competition_list(comps).where(F.col("name_order") == 1)
        return (comps.join(first.select(F.col("name").alias("chosen")),
                           F.col("name") == F.col("chosen"), "left_semi")
                .agg(F.min("id").alias("id")).where(F.col("id").isNotNull()))
    return reports.competition_by_name(comps, name)


def _competition(spark: SparkSession, tables_dir: str, competition_id: int | None):
    if competition_id is not None:
        return competition_id
    return reports.default_league_competition(
        table(spark, tables_dir, "competitions"), table(spark, tables_dir, "standings")).scalar()


def league_table(spark: SparkSession, tables_dir: str,
                 competition_id: int | None = None) -> DataFrame:
    """Copied standings of one competition (default: first by name with a table)."""
    return reports.league_table(table(spark, tables_dir, "standings"),
                                table(spark, tables_dir, "teams"),
                                _competition(spark, tables_dir, competition_id))


def league_table_latest(spark: SparkSession, tables_dir: str,
                        competition_id: int | None = None) -> DataFrame:
    return reports.league_table_latest(table(spark, tables_dir, "standings"),
                                       table(spark, tables_dir, "teams"),
                                       _competition(spark, tables_dir, competition_id))


def team_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_analysis(known_stats(spark, tables_dir), table(spark, tables_dir, "teams"))


def team_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_ranking(team_analysis(spark, tables_dir))


def top_teams(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten best teams by win rate: the flagship dashboard question."""
    return reports.top_teams(team_analysis(spark, tables_dir), n)


def match_results_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.match_results_enriched(table(spark, tables_dir, "matches"),
                                          table(spark, tables_dir, "teams"),
                                          table(spark, tables_dir, "competitions"))


def upcoming_fixtures(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    as_of = default_as_of(spark, tables_dir) if as_of is None else as_of
    return reports.upcoming_fixtures(table(spark, tables_dir, "matches"),
                                     table(spark, tables_dir, "teams"), as_of)


def goal_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.goal_distribution(table(spark, tables_dir, "matches"))


def competition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.competition_summary(table(spark, tables_dir, "matches"))
