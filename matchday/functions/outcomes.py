"""Match outcome expressions.

Outcomes always come from the ``winner`` column, never from the goals: a
finished match with a NULL winner counts as played but is neither a win nor a
draw for either side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of matches.winner.
HOME_TEAM = "HOME_TEAM"
AWAY_TEAM = "AWAY_TEAM"
DRAW = "DRAW"


def result_letter(winner: Column, own_side: Column | str) -> Column:
    """'W' when the own side won, 'D' on a draw, otherwise 'L' (NULL included)."""
    side = F.lit(own_side) if isinstance(own_side, str) else own_side
    return (F.when(winner == side, F.lit("W"))
             .when(winner == F.lit(DRAW), F.lit("D"))
             .otherwise(F.lit("L")))


def win_flag(winner: Column, own_side: Column | str) -> Column:
    """1 when the own side won, 0 otherwise, NULL when the winner is unknown."""
    side = F.lit(own_side) if isinstance(own_side, str) else own_side
    return (winner == side).cast("int")


def draw_flag(winner: Column) -> Column:
    """1 on a draw, 0 otherwise, NULL when the winner is unknown."""
    return (winner == F.lit(DRAW)).cast("int")


def expected_winner(home_goals: Column, away_goals: Column) -> Column:
    """The winner the final score implies; NULL unless both goals are known."""
    return (F.when(home_goals > away_goals, F.lit(HOME_TEAM))
             .when(home_goals < away_goals, F.lit(AWAY_TEAM))
             .when(home_goals == away_goals, F.lit(DRAW)))
