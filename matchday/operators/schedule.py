"""Fixture-calendar measures per team: rest between games and congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.parsing import epoch_micros
from matchday.operators.matches import distinct_matches
from matchday.operators.windows import chunked_lookback

_MICROS_PER_DAY = 86_400 * 1_000_000


def team_match_dates(matches: DataFrame) -> DataFrame:
    """(team_id, match_id, match_date), one row per team and match.

    A team playing itself appears once; NULL team ids and dates are left out.
    """
    both = matches.select(
        F.col("id").alias("match_id"), "match_date",
        F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
    return both.where(F.col("team_id").isNotNull() & F.col("match_date").isNotNull())


def rest_days(finished: DataFrame, chunk: str = "quarter") -> DataFrame:
    """Days (fractional) since each team's previous finished match.

    Chunked per team and kick-off ``chunk`` with the previous game carried
    in, so no team's whole history has to sit in one task.
    """
    tm = team_match_dates(finished)
    micros = epoch_micros(F.col("match_date"))
    order = [(F.col("match_date"), True), (F.col("match_id"), True)]

    def build(spec):
        return [((micros - F.lag(micros).over(spec)) / F.lit(_MICROS_PER_DAY))
                .alias("rest_days")]

    return chunked_lookback(tm, "team_id", order,
                            F.date_trunc(chunk, F.col("match_date").cast("timestamp")), 1,
                            build, ["match_id", "match_date"])


def fixture_congestion(matches: DataFrame) -> DataFrame:
    """Matches each team had in the seven days up to and including each match.

    A range frame over the kick-off time in microseconds: the window
    (match_date - 7 days, match_date] includes other matches at the same time.
    Windows run per team and seven-day bucket of kick-off time; every row is
    also copied once into the following bucket, so each window finds all its
    rows inside one bucket while no partition holds more than two weeks of a
    team's games.
    """
    m = distinct_matches(matches.where(F.col("status") != F.lit("CANCELLED")))
    tm = team_match_dates(m)
    micros = epoch_micros(F.col("match_date"))
    week = 7 * _MICROS_PER_DAY
    bucket = F.floor(micros / F.lit(week))
    own = tm.withColumn("_bucket", bucket).withColumn("_halo", F.lit(False))
    carried = tm.withColumn("_bucket", bucket + 1).withColumn("_halo", F.lit(True))
    w = (Window.partitionBy("team_id", "_bucket").orderBy(micros)
               .rangeBetween(-(week - 1), 0))
    return (own.unionByName(carried)
            .select("team_id", "match_id", "match_date", "_halo",
                    F.count(F.lit(1)).over(w).alias("matches_7d"))
            .where(~F.col("_halo")).drop("_halo"))
