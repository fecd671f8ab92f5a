"""Projection of final points from the fixtures still to play."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.outcomes import AWAY_TEAM, DRAW, HOME_TEAM
from matchday.operators.matches import FINISHED

RESULTS = [HOME_TEAM, DRAW, AWAY_TEAM]
TEAM = ["competition_id", "team_id"]

#: Chance, per competition, that leaving out hopeless teams changes who comes first.
NEGLIGIBLE = 0.001

#: Fixtures of a team that are played together; teams with more are split.
SLICE = 1_000

GAINED = "competition_id bigint, team_id bigint, gained binary"
LEADING = "competition_id bigint, team_id bigint, season int, final int"


def _shares(played: DataFrame, name: str, *keys: str) -> DataFrame:
    """Shares of home wins, draws and away wins per key, as an array."""
    return played.groupBy(*keys).agg(F.array(*[
        F.avg((F.col("winner") == F.lit(result)).cast("double")) for result in RESULTS]).alias(name))


def _sides(matches: DataFrame, home: Column, away: Column) -> DataFrame:
    """Two rows per match: its teams with the points that ``home`` and ``away`` give them."""
    return matches.select("id", "competition_id", "chances", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("at_home"), home.alias("points")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("at_home"), away.alias("points")))))


def season_projection(matches: DataFrame, simulations: int = 2500) -> DataFrame:
    """Per competition and team: points so far, mean final points and the chance to finish first.

    A fixture's chances are the mean of the result shares of the home team at
    home and of the away team away; a team without such matches takes those of
    the competition.  Mean points are exact.  The chance to finish first comes
    from ``simulations`` seasons (standard error 0.01 with 2,500) and adds up to
    1 per competition; level teams share it.  Both teams of a fixture see the
    same drawn result, as it is a hash of match and season.

    A team with very many fixtures is played in parts, by several tasks.  Only
    teams that can still matter are simulated: by Hoeffding's inequality
    the others finish first with a chance below ``NEGLIGIBLE`` taken together.
    """
    m = matches.where(F.col("home_team_id") != F.col("away_team_id")).select(
        "id", "competition_id", "home_team_id", "away_team_id", "status", "winner").distinct()
    played = m.where((F.col("status") == F.lit(FINISHED)) & F.col("winner").isin(RESULTS))
    thirds = F.array(*[F.lit(1 / 3)] * 3)
    fixtures = (m.where(F.col("status").isin("SCHEDULED", "TIMED"))
                .join(_shares(played, "home_shares", "competition_id", "home_team_id"),
                      ["competition_id", "home_team_id"], "left")
                .join(_shares(played, "away_shares", "competition_id", "away_team_id"),
                      ["competition_id", "away_team_id"], "left")
                .join(_shares(played, "all_shares", "competition_id"), "competition_id", "left")
                .withColumn("chances", F.zip_with(
                    F.coalesce("home_shares", "all_shares", thirds), F.coalesce("away_shares", "all_shares", thirds),
                    lambda a, b: (a + b) / 2)))

    p = F.col("chances")
    won = F.when(F.col("winner") == F.lit(DRAW), F.lit(1.0))
    so_far = _sides(played.withColumn("chances", F.lit(None).cast("array<double>")),
                    won.when(F.col("winner") == F.lit(HOME_TEAM), F.lit(3.0)).otherwise(F.lit(0.0)),
                    won.when(F.col("winner") == F.lit(AWAY_TEAM), F.lit(3.0)).otherwise(F.lit(0.0)))
    to_play = _sides(fixtures, 3 * p[0] + p[1], 3 * p[2] + p[1])
    ahead = p.isNotNull()
    totals = so_far.unionByName(to_play).groupBy(*TEAM).agg(
        F.coalesce(F.sum(F.when(~ahead, F.col("points"))), F.lit(0)).cast("bigint").alias("points"),
        F.count_if(ahead).alias("remaining"), F.sum("points").alias("expected_points"))

    first = _first_places(_contenders(totals), to_play, simulations)
    return totals.join(first, TEAM, "left").select(
        *TEAM, "points", "remaining", "expected_points", F.coalesce("p_first", F.lit(0.0)).alias("p_first"))


def _contenders(totals: DataFrame) -> DataFrame:
    """Teams whose likely best total reaches the likely worst total of some other team."""
    def reach(chance: Column) -> Column:
        return F.sqrt(4.5 * F.col("remaining") * -F.log(chance))

    teams = totals.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("n_teams"),
        F.max(F.greatest(F.col("points"), F.col("expected_points") - reach(F.lit(NEGLIGIBLE / 2)))).alias("bar"))
    best = F.least(F.col("points") + 3 * F.col("remaining"),
                   F.col("expected_points") + reach(NEGLIGIBLE / 2 / F.col("n_teams")))
    # The margin keeps a team whose certain total was rounded below the bar.
    return totals.join(teams, "competition_id").where(best >= F.col("bar") - 1e-6).select(*TEAM, "points", "remaining")


def _draws(fixture: int, seasons: np.ndarray) -> np.ndarray:
    """A number below 2**52 for every season: the last bits of its XXH64 (four bytes), with the fixture's as seed."""
    p1, p2, p3, p5 = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5
    x = seasons * np.uint64(p1)
    x ^= np.uint64((fixture + p5 + 4) % (1 << 64))
    high = x >> np.uint64(41)
    x <<= np.uint64(23)
    x |= high
    x *= np.uint64(p2)
    x += np.uint64(p3)
    for shift, factor in ((33, p2), (29, p3), (32, 1)):
        x ^= np.right_shift(x, np.uint64(shift), out=high)
        if factor > 1:
            x *= np.uint64(factor)
    x &= np.uint64((1 << 52) - 1)
    return x


def _played(simulations: int):
    """Points that a slice of a team's fixtures gives in every season, as 32-bit numbers; slices come in order."""
    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seasons = np.arange(1, simulations + 1, dtype=np.uint64)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (competition_id, team_id, _), fixtures in groupby(rows, key=itemgetter(0, 1, 2)):
            gained = np.zeros(simulations, np.int32)
            for *_, fixture, at_home, upto_home, upto_draw in fixtures:
                drawn = _draws(fixture, seasons)
                home, not_away = ((drawn < np.uint64(math.ceil(upto * (1 << 52)))).view(np.int8)
                                  for upto in (upto_home, upto_draw))
                gained += 2 * home + not_away if at_home else 3 - 2 * not_away - home
            yield pa.RecordBatch.from_arrays(
                [pa.array([competition_id]), pa.array([team_id]), pa.array([gained.tobytes()])],
                names=["competition_id", "team_id", "gained"])
    return play


def _leading(simulations: int):
    """Final points in the seasons in which no team of the competition that came before has more.

    Teams come in order.  The other seasons cannot be won, and leaving them out
    here keeps the rows from growing with the number of teams.
    """
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)))
        competition = most = None
        for (competition_id, team_id), parts in groupby(rows, key=itemgetter(0, 1)):
            final = np.zeros(simulations, np.int32)
            for _, _, points, gained in parts:
                if gained.is_valid:
                    final += np.frombuffer(gained.as_buffer(), np.int32)
            final += points
            if competition_id != competition:
                competition, most = competition_id, final
            led = np.flatnonzero(final >= most)
            most = np.maximum(most, final)
            if len(led):
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(len(led), key, np.int64)) for key in (competition_id, team_id)),
                     pa.array(led, pa.int32()), pa.array(final[led])],
                    names=["competition_id", "team_id", "season", "final"])
    return lead


def _leading_seasons(contenders: DataFrame, to_play: DataFrame, simulations: int) -> DataFrame:
    """Final points of the contenders in the seasons that they may have won; all winners are among them."""
    n = int(contenders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixture, p = F.xxhash64("id"), F.col("chances")
    part = F.pmod(fixture, F.floor(F.col("remaining") / SLICE) + 1).alias("part")
    gained = (to_play.join(contenders.select(*TEAM, "remaining"), TEAM)
              .select(*TEAM, part, fixture.alias("fixture"), "at_home", p[0].alias("upto_home"), (p[0] + p[1]).alias("upto_draw"))
              .repartition(n, *TEAM, "part").sortWithinPartitions(*TEAM, "part").mapInArrow(_played(simulations), GAINED))
    return (contenders.select(*TEAM, "points").join(gained, TEAM, "left")
            .repartition(n, *TEAM).sortWithinPartitions(*TEAM).mapInArrow(_leading(simulations), LEADING))


def _first_places(contenders: DataFrame, to_play: DataFrame, simulations: int) -> DataFrame:
    """Share of simulated seasons that each contender finishes first."""
    season = Window.partitionBy("competition_id", "season")
    leaders = (_leading_seasons(contenders, to_play, simulations)
               .withColumn("top", F.max("final").over(season)).where(F.col("final") == F.col("top")))
    return (leaders.withColumn("share", 1 / F.count(F.lit(1)).over(season))
            .groupBy(*TEAM).agg((F.sum("share") / simulations).alias("p_first")))
