"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from matchday.plans import reports, reports_sql, teams, teams_sql
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "finished_matches": (teams.finished_matches, teams_sql.FINISHED_MATCHES),
    "team_games": (teams.team_games, teams_sql.TEAM_GAMES),
    "team_stats": (teams.team_stats, teams_sql.TEAM_STATS),
    "team_stats_by_competition": (teams.team_stats_by_competition,
                                  teams_sql.TEAM_STATS_BY_COMPETITION),
    "team_form": (teams.team_form, teams_sql.TEAM_FORM),
    "rolling_form": (teams.rolling_form, teams_sql.ROLLING_FORM),
    "home_away_split": (teams.home_away_split, teams_sql.HOME_AWAY_SPLIT),
    "head_to_head": (teams.head_to_head, teams_sql.HEAD_TO_HEAD),
    "longest_streaks": (teams.longest_streaks, teams_sql.LONGEST_STREAKS),
    "current_streak": (teams.current_streak, teams_sql.CURRENT_STREAK),
    "computed_league_table": (teams.computed_league_table, teams_sql.COMPUTED_LEAGUE_TABLE),
    "rolling_goal_average": (teams.rolling_goal_average, teams_sql.ROLLING_GOAL_AVERAGE),
    "top_scoring_teams": (teams.top_scoring_teams, teams_sql.TOP_SCORING_TEAMS),
    "rest_days": (teams.rest_days, teams_sql.REST_DAYS),
    "fixture_congestion": (teams.fixture_congestion, teams_sql.FIXTURE_CONGESTION),
    "overview_counts": (reports.overview_counts, reports_sql.OVERVIEW_COUNTS),
    "total_goals": (reports.total_goals, reports_sql.TOTAL_GOALS),
    "goals_by_matchday": (reports.goals_by_matchday, reports_sql.GOALS_BY_MATCHDAY),
    "competition_list": (reports.competition_list, reports_sql.COMPETITION_LIST),
    "competition_by_name": (reports.competition_by_name, reports_sql.COMPETITION_BY_NAME),
    "league_table": (reports.league_table, reports_sql.LEAGUE_TABLE),
    "league_table_latest": (reports.league_table_latest, reports_sql.LEAGUE_TABLE_LATEST),
    "team_analysis": (reports.team_analysis, reports_sql.TEAM_ANALYSIS),
    "team_ranking": (reports.team_ranking, reports_sql.TEAM_RANKING),
    "top_teams": (reports.top_teams, reports_sql.TOP_TEAMS),
    "match_results_enriched": (reports.match_results_enriched, reports_sql.MATCH_RESULTS_ENRICHED),
    "upcoming_fixtures": (reports.upcoming_fixtures, reports_sql.UPCOMING_FIXTURES),
    "goal_distribution": (reports.goal_distribution, reports_sql.GOAL_DISTRIBUTION),
    "competition_summary": (reports.competition_summary, reports_sql.COMPETITION_SUMMARY),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duckdb_result(tables_dir, sql), f"{name}@{folder}")


from matchday.plans import events, events_sql

EVENT_CASES = {
    "backfill_live_events": (events.backfill_live_events, events_sql.BACKFILL_LIVE_EVENTS),
    "event_rejects": (events.event_rejects, events_sql.EVENT_REJECTS),
    "latest_events": (events.latest_events, events_sql.LATEST_EVENTS),
    "event_type_distribution": (events.event_type_distribution,
                                events_sql.EVENT_TYPE_DISTRIBUTION),
    "duplicate_events": (events.duplicate_events, events_sql.DUPLICATE_EVENTS),
    "late_events": (events.late_events, events_sql.LATE_EVENTS),
    "match_event_summary": (events.match_event_summary, events_sql.MATCH_EVENT_SUMMARY),
    "cards_per_team": (events.cards_per_team, events_sql.CARDS_PER_TEAM),
    "event_team_mismatch": (events.event_team_mismatch, events_sql.EVENT_TEAM_MISMATCH),
    "event_minute_buckets": (events.event_minute_buckets, events_sql.EVENT_MINUTE_BUCKETS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EVENT_CASES))
def test_event_job_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), folder)
    job, sql = EVENT_CASES[name]
    assert_same_rows(job(spark, tables_dir), duckdb_result(tables_dir, sql), f"{name}@{folder}")


from matchday.plans import loading, loading_sql

LOADING_CASES = {
    "flatten_matches": (loading.flatten_matches, loading_sql.FLATTEN_MATCHES),
    "flatten_teams": (loading.flatten_teams, loading_sql.FLATTEN_TEAMS),
    "flatten_standings": (loading.flatten_standings, loading_sql.FLATTEN_STANDINGS),
    "upsert_competitions": (loading.upsert_competitions, loading_sql.UPSERT_COMPETITIONS),
    "upsert_teams": (loading.upsert_teams, loading_sql.UPSERT_TEAMS),
    "upsert_matches": (loading.upsert_matches, loading_sql.UPSERT_MATCHES),
    "export_base_tables": (loading.export_base_tables, loading_sql.EXPORT_BASE_TABLES),
    "append_standings": (loading.append_standings, loading_sql.APPEND_STANDINGS),
    "payload_rejects": (loading.payload_rejects, loading_sql.PAYLOAD_REJECTS),
    "team_name_history": (loading.team_name_history, loading_sql.TEAM_NAME_HISTORY),
    "position_changes": (loading.position_changes, loading_sql.POSITION_CHANGES),
    "rescheduled_matches": (loading.rescheduled_matches, loading_sql.RESCHEDULED_MATCHES),
    "match_status_transitions": (loading.match_status_transitions,
                                 loading_sql.MATCH_STATUS_TRANSITIONS),
    "match_history": (loading.match_history, loading_sql.MATCH_HISTORY),
    "sync_competitions": (loading.sync_competitions, loading_sql.SYNC_COMPETITIONS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(LOADING_CASES))
def test_loading_job_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), folder)
    job, sql = LOADING_CASES[name]
    assert_same_rows(job(spark, tables_dir), duckdb_result(tables_dir, sql), f"{name}@{folder}")


def test_components_match_reference_sql(spark):
    import os
    from matchday.plans import ratings, ratings_sql
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), "sf0.01")
    assert_same_rows(ratings.team_components(spark, tables_dir),
                     duckdb_result(tables_dir, ratings_sql.TEAM_COMPONENTS), "team_components")
