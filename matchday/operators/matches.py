"""Match-level building blocks: de-duplication, the finished filter, team-games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.outcomes import (
    AWAY_TEAM, HOME_TEAM, draw_flag, result_letter, win_flag,
)

FINISHED = "FINISHED"

#: What :func:`team_games` needs of a match.
GAME_COLUMNS = ["id", "competition_id", "match_date", "winner", "home_team_id", "away_team_id",
                "home_goals", "away_goals"]


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key.  Stored copies of a key are exact, so any copy will do.

    Copies are collapsed before the shuffle by a map-side partial step.
    """
    return df.dropDuplicates([key])


def distinct_matches(matches: DataFrame) -> DataFrame:
    return distinct_by_id(matches)


def finished_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Distinct matches whose status is exactly 'FINISHED' (case-sensitive).

    The status filter sits below the de-duplication so it reaches the scan.
    With ``columns`` (``id`` among them) only these are read, and whole rows
    are compared: as copies are exact, that gives the same rows, and Spark
    then hashes them where strings beside a key would make it sort.
    """
    finished = matches.where(F.col("status") == F.lit(FINISHED))
    return finished.select(*columns).distinct() if columns else distinct_by_id(finished)


def _side(side: str, team: str, scored: str, conceded: str, own: str) -> Column:
    winner = F.col("winner")
    return F.struct(
        F.lit(side).alias("side"),
        F.col(team).alias("team_id"),
        F.col(scored).alias("scored"),
        F.col(conceded).alias("conceded"),
        win_flag(winner, own).alias("win"),
        draw_flag(winner).alias("draw"),
        result_letter(winner, own).alias("result"),
    )


def team_games(finished: DataFrame) -> DataFrame:
    """Restate each match from both sides: two rows per match.

    Columns: match_id, competition_id, match_date, winner, side, team_id,
    scored, conceded, win, draw, result.  Both sides come from one scan
    (``inline`` of a two-element array) instead of a union of two scans.
    """
    return finished.select(
        F.col("id").alias("match_id"), "competition_id", "match_date", "winner",
        F.inline(F.array(
            _side("HOME", "home_team_id", "home_goals", "away_goals", HOME_TEAM),
            _side("AWAY", "away_team_id", "away_goals", "home_goals", AWAY_TEAM),
        )),
    )


def side_rank(side: Column | None = None) -> Column:
    """0 for HOME, 1 for AWAY: orders the two team-games of a team playing itself."""
    side = F.col("side") if side is None else side
    return F.when(side == F.lit("HOME"), F.lit(0)).otherwise(F.lit(1))


def recency_order() -> list[Column]:
    """Newest first: match_date descending with NULLs last, then id descending."""
    return [F.col("match_date").desc_nulls_last(), F.col("match_id").desc(), side_rank().asc()]


def chronological_order() -> list[Column]:
    """Oldest first: match_date ascending with NULLs first, then id, HOME before AWAY."""
    return [F.col("match_date").asc_nulls_first(), F.col("match_id").asc(), side_rank().asc()]
