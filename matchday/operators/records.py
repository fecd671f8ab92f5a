"""Running team records: what the team tables need of every match, kept current from changes.

A record holds a team's sums and its latest results.  A changed match is taken
out as it was and put in as it is, so a load costs as much as it changes, not
as much as was ever played.

More results are kept than the form table shows.  A correction can take some
of them away; a team that is left with too few has its list read from the
matches again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.matches import GAME_COLUMNS, finished_matches, team_games
from matchday.operators.teams import with_rates

#: Results kept for each team, and how many of them must be there.
KEPT, NEEDED = 12, 5

#: What every team-game adds to its team's record.
SUMS = {
    "games_played": lambda: F.lit(1),
    "known_winners": lambda: F.col("win").isNotNull().cast("int"),
    "wins": lambda: F.coalesce("win", F.lit(0)),
    "draws": lambda: F.coalesce("draw", F.lit(0)),
    "known_scored": lambda: F.col("scored").isNotNull().cast("int"),
    "goals_scored": lambda: F.coalesce("scored", F.lit(0)),
    "known_conceded": lambda: F.col("conceded").isNotNull().cast("int"),
    "goals_conceded": lambda: F.coalesce("conceded", F.lit(0)),
    "clean_sheets": lambda: F.coalesce((F.col("conceded") == 0).cast("int"), F.lit(0)),
}

#: Fields in the order of recency: the greater struct is the later game.
RESULT = T.StructType([T.StructField("match_date", T.TimestampNTZType()), T.StructField("match_id", T.LongType()),
                       T.StructField("side", T.StringType()), T.StructField("result", T.StringType())])
RECORDS = T.StructType([T.StructField("team_id", T.LongType()), *(T.StructField(name, T.LongType()) for name in SUMS),
                        T.StructField("latest", T.ArrayType(RESULT))])


def _totals(games: DataFrame, sign: Column) -> DataFrame:
    return games.groupBy("team_id").agg(*(F.sum(sign * value()).alias(name) for name, value in SUMS.items()))


def _latest(results: DataFrame) -> DataFrame:
    """The latest results of each team as one list, newest first; ``results`` holds team_id and game."""
    newest = Window.partitionBy("team_id").orderBy(F.desc("game"))
    return (results.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= KEPT)
            .groupBy("team_id").agg(F.sort_array(F.collect_list("game"), asc=False).alias("latest")))


def _results(games: DataFrame) -> DataFrame:
    return games.select("team_id", F.struct(*RESULT.names).alias("game"))


def _beside(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``team_id``, which may be null."""
    right = right.withColumnRenamed("team_id", "_team")
    return left.join(right, F.col("team_id").eqNullSafe(F.col("_team")), how).drop("_team")


def team_records(matches: DataFrame) -> DataFrame:
    """The records of all teams with a finished match."""
    games = team_games(finished_matches(matches, *GAME_COLUMNS))
    return _beside(_totals(games, F.lit(1)), _latest(_results(games)), "inner").select(RECORDS.names)


def record_changes(records: DataFrame, match_changes: DataFrame, matches: DataFrame) -> DataFrame:
    """How changed matches change the records: ``old`` and ``new``, null where a team has none.

    ``match_changes`` holds the ``old`` and ``new`` row of every changed match,
    and ``matches`` all of them as they are now.
    """
    def games(version: str, sign: int) -> DataFrame:
        rows = match_changes.where(F.col(version).isNotNull()).select(f"{version}.*")
        return team_games(finished_matches(rows, *GAME_COLUMNS)).withColumn("sign", F.lit(sign))

    gone, come = games("old", -1), games("new", 1)
    difference = _totals(gone.unionByName(come), F.col("sign"))
    before = _beside(records, difference.select("team_id"), "left_semi")

    # A list that does not hold all of a team's games says nothing about those before its last one.
    floor = F.when(F.size("latest") < F.col("games_played"), F.element_at("latest", -1))
    floors = before.select("team_id", floor.alias("floor"))
    same_game = ((F.col("team_id").eqNullSafe(F.col("_team"))) & (F.col("game.match_id") == F.col("_match"))
                 & (F.col("game.side") == F.col("_side")))
    left = before.select("team_id", F.explode("latest").alias("game")).join(
        gone.select(F.col("team_id").alias("_team"), F.col("match_id").alias("_match"), F.col("side").alias("_side")),
        same_game, "left_anti")
    added = _beside(_results(come), floors, "left").where(
        F.col("floor").isNull() | (F.col("game") > F.col("floor"))).drop("floor")
    latest = _latest(left.unionByName(added))

    old = before.select("team_id", F.struct(*RECORDS.names).alias("old"))
    now = _beside(_beside(difference, old, "left"), latest, "left").select(
        "team_id", "old", *((F.col(name) + F.coalesce(F.col("old")[name], F.lit(0))).alias(name) for name in SUMS),
        F.coalesce("latest", F.array().cast(T.ArrayType(RESULT))).alias("latest"))
    short = F.size("latest") < F.least(F.lit(NEEDED), F.col("games_played"))
    again = _beside(_results(team_games(finished_matches(matches, *GAME_COLUMNS))),
                    now.where(short).select("team_id"), "left_semi")
    now = _beside(now, _latest(again).withColumnRenamed("latest", "read_again"), "left").withColumn(
        "latest", F.coalesce("read_again", "latest"))
    new = F.when(F.col("games_played") > 0, F.struct(*RECORDS.names))
    return now.select("old", new.alias("new")).where(~F.col("new").eqNullSafe(F.col("old")))


def stats_of(records: DataFrame) -> DataFrame:
    """The team statistics table; sums without any known value are null."""
    def known(name: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(name)).alias(name)

    return with_rates(records.select(
        "team_id", "games_played", known("wins", "known_winners"), known("draws", "known_winners"),
        known("goals_scored", "known_scored"), known("goals_conceded", "known_conceded"), "clean_sheets"))


def form_of(records: DataFrame) -> DataFrame:
    """The team form table: the latest five results, newest first."""
    return records.select("team_id", F.slice("latest", 1, NEEDED)["result"].alias("last_5_form"))
