"""Scores counted from live events, and what they say about matches and tables.

A goal belongs to the home side when its team is the record's home team, to the
away side when it is the away team, and to no side when it is both or neither.
A payload that was sent twice is one goal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.outcomes import AWAY_TEAM, DRAW, HOME_TEAM
from matchday.operators.matches import (
    FINISHED, GAME_COLUMNS, distinct_by_id, finished_matches, team_games,
)
from matchday.operators.teams import league_table_of, league_totals


def match_scores(events: DataFrame) -> DataFrame:
    """Goals so far of every match in the feed: match_id, live_home, live_away, unassigned.

    ``events`` are decoded records with their ``payload``, as a batch or a
    stream.  Records other than goals collapse to one row per match, so that a
    match with very many records reaches the last sum as few rows.
    """
    goal = F.coalesce(F.col("event_type") == F.lit("GOAL"), F.lit(False))
    home = F.coalesce(F.col("team") == F.col("home_team"), F.lit(False))
    away = F.coalesce(F.col("team") == F.col("away_team"), F.lit(False))
    side = F.when(home & ~away, F.lit("home")).when(away & ~home, F.lit("away")).otherwise(F.lit("none"))
    marks = events.where(F.col("match_id").isNotNull()).select(
        "match_id", F.when(goal, side).alias("side"), F.when(goal, F.col("payload")).alias("goal"))
    return marks.dropDuplicates(["match_id", "side", "goal"]).groupBy("match_id").agg(
        F.count_if(F.col("side") == "home").alias("live_home"),
        F.count_if(F.col("side") == "away").alias("live_away"),
        F.count_if(F.col("side") == "none").alias("unassigned"))


def live_score_check(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Live goals next to the final score of finished matches that the feed mentions."""
    final = distinct_by_id(matches.where(
        (F.col("status") == F.lit(FINISHED)) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    ).select(F.col("id").alias("match_id"), "home_goals", "away_goals"), "match_id")
    agrees = (F.col("live_home") == F.col("home_goals")) & (F.col("live_away") == F.col("away_goals"))
    return scores.join(final, "match_id").select(
        "match_id", "live_home", "live_away", "unassigned", "home_goals", "away_goals", agrees.alias("agrees"))


def matches_under_way(matches: DataFrame) -> DataFrame:
    """The matches that can be played now: not finished, between two known teams."""
    return distinct_by_id(matches.where(
        (F.col("status") != F.lit(FINISHED)) & (F.col("home_team_id") != F.col("away_team_id"))))


def live_league_table(finished: DataFrame, under_way: DataFrame, scores: DataFrame) -> DataFrame:
    """League tables in which a match under way counts with its score so far.

    ``finished`` holds the league totals of the finished matches.  They do not
    change during play, so a stream computes them once.
    """
    leader = (F.when(F.col("live_home") > F.col("live_away"), F.lit(HOME_TEAM))
              .when(F.col("live_home") < F.col("live_away"), F.lit(AWAY_TEAM)).otherwise(F.lit(DRAW)))
    live = under_way.join(scores.withColumnRenamed("match_id", "id"), "id").withColumns(
        {"home_goals": F.col("live_home"), "away_goals": F.col("live_away"), "winner": leader})
    playing = league_totals(team_games(live)).withColumn("live_matches", F.col("played"))
    both = finished.withColumn("live_matches", F.lit(0).cast("bigint")).unionByName(playing)
    totals = both.groupBy("competition_id", "team_id").agg(*(F.sum(c).alias(c) for c in both.columns[2:]))
    return league_table_of(totals).select("competition_id", "team_id", "position", "played", "points", "goals_for",
                                          "goals_against", "live_matches")


def finished_totals(matches: DataFrame) -> DataFrame:
    return league_totals(team_games(finished_matches(matches, *GAME_COLUMNS)))
