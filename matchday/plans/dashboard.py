"""The dashboard's pages after a refresh, and free SQL over the same tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import reports
from matchday.plans import teams
from matchday.plans.common import table
from matchday.plans.refresh import current_table, daily_refresh, is_warehouse
from matchday.session import scratch_path
from matchday.sources.events import live_event_rows

#: What the analysis page shows: each named team's record and latest results.
TEAM_PAGE = """
SELECT t.id AS team_id, t.name, s.games_played, s.win_rate, array_join(f.last_5_form, '') AS form
FROM (SELECT DISTINCT id, name FROM teams) t
JOIN team_stats_agg s ON s.team_id = t.id
JOIN team_form f ON f.team_id = t.id
"""


def _figures(df: DataFrame, page: str, item: Column, metrics: list[str]) -> DataFrame:
    wide = df.select(F.lit(page).alias("page"), item.cast("bigint").alias("item"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["page", "item"], metrics, "metric", "value")


def dashboard_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every figure of the dashboard's batch pages, from a refreshed warehouse alone."""
    matches, clubs, competitions, standings, stats = (
        current_table(spark, warehouse, name)
        for name in ("matches", "teams", "competitions", "standings", "team_stats_agg"))
    overview = reports.overview_counts(matches, clubs, competitions)
    matchdays = reports.goals_by_matchday(matches)
    analysis = reports.team_analysis(stats, clubs)
    known = standings.join(clubs.select(F.col("id").alias("team_id")).distinct(), "team_id", "left_semi")
    tables = known.groupBy("competition_id").agg(F.count(F.lit(1)).alias("rows"))
    return reduce(DataFrame.unionByName, [
        _figures(overview, "overview", F.lit(0), overview.columns),
        _figures(matchdays, "matchdays", F.col("matchday"), ["total_goals", "num_matches"]),
        _figures(analysis, "teams", F.col("team_id"), reports.TEAM_STAT_COLUMNS),
        _figures(tables, "standings", F.col("competition_id"), ["rows"])])


def refresh_dashboard(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the daily refresh, then build the pages from the tables it has written."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    daily_refresh(spark, tables_dir, warehouse)
    return dashboard_pages(spark, warehouse)


def sql_query(spark: SparkSession, tables_dir: str, text: str = TEAM_PAGE, args: dict | None = None) -> DataFrame:
    """Run SQL text over a folder's tables or a refreshed warehouse.

    Views: competitions, teams, matches, standings, team_stats_agg and team_form,
    and live_events where the folder has the event log.  ``args`` fills named
    parameters (``:name``), so that values never become part of the text.
    """
    views = {name: table(spark, tables_dir, name) for name in ("competitions", "teams", "matches", "standings")}
    views |= {"team_stats_agg": teams.known_stats(spark, tables_dir), "team_form": teams.known_form(spark, tables_dir)}
    if not is_warehouse(spark, tables_dir):
        views["live_events"] = live_event_rows(table(spark, tables_dir, "event_messages"))
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
