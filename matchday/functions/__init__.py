"""Column expressions shared by the operators."""

from matchday.functions.outcomes import (
    AWAY_TEAM, DRAW, HOME_TEAM, draw_flag, expected_winner, result_letter, win_flag,
)
from matchday.functions.parsing import (
    lenient_int, lenient_long, parse_zoneless_timestamp, season_year,
)
