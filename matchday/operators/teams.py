"""Team statistics, form and streaks over team-games.

All functions take the output of :func:`matchday.operators.matches.team_games`
(or the finished matches) and return one DataFrame.  Aggregations group on
the team key with partial (map-side) aggregation; ordered per-team logic uses
window functions partitioned by team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.matches import chronological_order, recency_order, side_rank
from matchday.operators.windows import chunked_lookback


def _record_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("games_played"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("draw").cast("bigint").alias("draws"),
        F.sum("scored").cast("bigint").alias("goals_scored"),
        F.sum("conceded").cast("bigint").alias("goals_conceded"),
        F.count(F.when(F.col("conceded") == 0, F.lit(1))).alias("clean_sheets"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    # Spark's round is half-up on the decimal value: 23/40 -> 0.58.
    return (df.withColumn("win_rate", F.round(F.col("wins") / F.col("games_played"), 3))
              .withColumn("goals_per_game",
                          F.round(F.col("goals_scored") / F.col("games_played"), 2)))


def team_stats(games: DataFrame) -> DataFrame:
    """Per-team record over all finished matches (the team statistics table).

    Sums of outcome flags stay NULL when every winner is NULL; a NULL team id
    forms its own row.
    """
    return with_rates(games.groupBy("team_id").agg(*_record_aggs()))


def team_stats_by_competition(games: DataFrame) -> DataFrame:
    return with_rates(games.groupBy("competition_id", "team_id").agg(*_record_aggs()))


def team_form(games: DataFrame, last_n: int = 5) -> DataFrame:
    """Each team's latest ``last_n`` results, newest first (the team form table).

    The ``row_number() <= n`` filter plans as a WindowGroupLimit, which also
    runs before the shuffle, so a team with a huge number of games sends at
    most ``last_n`` rows per input partition.
    """
    if last_n < 1:
        raise ValueError("last_n must be at least 1")
    w = Window.partitionBy("team_id").orderBy(*recency_order())
    latest = (games.select("team_id", "match_date", "match_id", "side", "result")
                   .withColumn("rn", F.row_number().over(w))
                   .where(F.col("rn") <= last_n))
    return latest.groupBy("team_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "result"))),
                    lambda s: s["result"]).alias("last_5_form"))


def rolling_form(games: DataFrame, last_n: int = 5, chunk: str = "quarter") -> DataFrame:
    """For each team-game, its result followed by the team's earlier results.

    Windows run per team and ``chunk`` of kick-off time with the previous
    ``last_n - 1`` games carried in (see :mod:`matchday.operators.windows`),
    so a team with a huge number of games does not land in one task.
    """
    if last_n < 1:
        raise ValueError("last_n must be at least 1")
    # Forward in time: the exact reverse of the recency order.
    order = [(F.col("match_date"), True), (F.col("match_id"), True), (side_rank(), False)]

    def build(spec):
        w = spec.rowsBetween(-(last_n - 1), Window.currentRow)
        return [F.reverse(F.collect_list("result").over(w)).alias("form")]

    return chunked_lookback(
        games, "team_id", order, F.date_trunc(chunk, F.col("match_date").cast("timestamp")),
        last_n - 1, build, ["match_id", "side", "match_date", "result"]
    ).select("team_id", "match_id", "side", "match_date", "result", "form")


def longest_streaks(games: DataFrame, chunk: str = "quarter") -> DataFrame:
    """Longest run of wins and of unbeaten games per team, in date order.

    The run length at a row is its position minus the position of the latest
    row at or before it that breaks the run.  Positions and latest breaks are
    prefix quantities over a team's whole history, so they are built from a
    small table of per-(team, ``chunk``) counts and last-break offsets
    (prefix sums and maxima over chunks), joined back to the rows, plus a
    running maximum inside each chunk.  No window spans a whole team.
    """
    g = (games.where(F.col("team_id").isNotNull() & F.col("match_date").isNotNull())
         .select("team_id", "match_id", "side", "match_date", "result")
         .withColumn("_chunk", F.date_trunc(chunk, F.col("match_date").cast("timestamp"))))
    inside = Window.partitionBy("team_id", "_chunk").orderBy(*chronological_order())
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("_off", F.row_number().over(inside))
    g = (g.withColumn("_nw", F.max(F.when(F.col("result") != "W", F.col("_off"))).over(upto))
          .withColumn("_ls", F.max(F.when(F.col("result") == "L", F.col("_off"))).over(upto)))
    chunks = g.groupBy("team_id", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_nw").alias("_chunk_nw"),
        F.max("_ls").alias("_chunk_ls"))
    earlier = (Window.partitionBy("team_id").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    chunks = chunks.select(
        "team_id", "_chunk", "_before",
        F.max(F.col("_before") + F.col("_chunk_nw")).over(earlier).alias("_prev_nw"),
        F.max(F.col("_before") + F.col("_chunk_ls")).over(earlier).alias("_prev_ls"))
    j = g.join(chunks, ["team_id", "_chunk"])
    pos = F.col("_before") + F.col("_off")
    last_nw = F.greatest(F.coalesce("_prev_nw", F.lit(0)),
                         F.coalesce(F.col("_before") + F.col("_nw"), F.lit(0)))
    last_ls = F.greatest(F.coalesce("_prev_ls", F.lit(0)),
                         F.coalesce(F.col("_before") + F.col("_ls"), F.lit(0)))
    return j.groupBy("team_id").agg(
        F.max(pos - last_nw).cast("bigint").alias("longest_win_streak"),
        F.max(pos - last_ls).cast("bigint").alias("longest_unbeaten_streak"))


def current_streak(games: DataFrame) -> DataFrame:
    """Result of each team's latest game and how many latest games share it.

    Uses only aggregations: the latest result is a ``max_by`` over a recency
    key, the newest game with another result is a ``max`` of that key, and
    the streak counts the games newer than it.  A team with very many games
    is combined map-side and split by adaptive skew-join handling, instead of
    being sorted in one task.
    """
    g = games.where(F.col("team_id").isNotNull())
    # Larger key = more recent: dated before undated, then date, id, HOME first.
    key = F.struct(F.col("match_date").isNotNull().alias("dated"), F.col("match_date"),
                   F.col("match_id"), (1 - side_rank()).alias("home_first"))
    keyed = g.select("team_id", "result", key.alias("_key"))
    latest = keyed.groupBy("team_id").agg(F.max_by("result", "_key").alias("latest_result"))
    breaks = (keyed.join(latest, "team_id")
              .groupBy("team_id", "latest_result")
              .agg(F.max(F.when(F.col("result") != F.col("latest_result"), F.col("_key")))
                   .alias("_break")))
    return (keyed.join(breaks, "team_id")
            .groupBy("team_id", "latest_result")
            .agg(F.count(F.when(F.col("_break").isNull() | (F.col("_key") > F.col("_break")),
                                F.lit(1))).alias("streak_length")))


def home_away_split(games: DataFrame) -> DataFrame:
    """Per team and side: games, wins, draws, losses and goals."""
    g = games.where(F.col("team_id").isNotNull())
    other_won = (F.col("win") == 0) & (F.col("draw") == 0)
    return g.groupBy("team_id", "side").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("win") == 1, F.lit(1))).alias("wins"),
        F.count(F.when(F.col("draw") == 1, F.lit(1))).alias("draws"),
        F.count(F.when(other_won & F.col("winner").isin("HOME_TEAM", "AWAY_TEAM"), F.lit(1)))
         .alias("losses"),
        F.coalesce(F.sum("scored"), F.lit(0)).cast("bigint").alias("goals_scored"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("bigint").alias("goals_conceded"))


def league_totals(games: DataFrame) -> DataFrame:
    """What the games add up to for each team of a competition; totals of several sets of games can be added."""
    g = games.where(F.col("team_id").isNotNull())
    other_won = (F.col("win") == 0) & F.col("winner").isin("HOME_TEAM", "AWAY_TEAM")
    return g.groupBy("competition_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("win") == 1, F.lit(1))).alias("won"),
        F.count(F.when(F.col("draw") == 1, F.lit(1))).alias("drawn"),
        F.count(F.when(other_won, F.lit(1))).alias("lost"),
        F.coalesce(F.sum("scored"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("bigint").alias("goals_against"))


def league_table_of(totals: DataFrame) -> DataFrame:
    """Rank the teams of each competition by their totals; further columns stay at the end."""
    added = totals.columns[8:]
    table = (totals.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
                   .withColumn("points", 3 * F.col("won") + F.col("drawn")))
    w = Window.partitionBy("competition_id").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("team_id").asc())
    return table.select(
        "competition_id", "team_id", F.row_number().over(w).alias("position"),
        "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference",
        "points", *added)


def computed_league_table(games: DataFrame) -> DataFrame:
    """League table per competition computed from finished matches."""
    return league_table_of(league_totals(games))


def rolling_goal_average(games: DataFrame, chunk: str = "quarter") -> DataFrame:
    """Mean goals scored over each team-game and its four predecessors.

    Chunked per team and kick-off ``chunk`` with a four-game halo, as in
    :func:`rolling_form`.
    """
    g = games.where(F.col("team_id").isNotNull())
    order = [(F.col("match_date"), True), (F.col("match_id"), True), (side_rank(), True)]

    def build(spec):
        return [F.avg("scored").over(spec.rowsBetween(-4, Window.currentRow))
                .alias("avg_scored_last5")]

    return chunked_lookback(
        g, "team_id", order, F.date_trunc(chunk, F.col("match_date").cast("timestamp")), 4,
        build, ["match_id", "side", "match_date", "scored"]
    ).select("team_id", "match_id", "side", "avg_scored_last5")


def top_scoring_teams(games: DataFrame, k: int = 3) -> DataFrame:
    """Per competition, the ``k`` teams with the most goals scored."""
    goals = (games.where(F.col("team_id").isNotNull())
                  .groupBy("competition_id", "team_id")
                  .agg(F.coalesce(F.sum("scored"), F.lit(0)).cast("bigint").alias("goals")))
    w = Window.partitionBy("competition_id").orderBy(F.col("goals").desc(), F.col("team_id"))
    return (goals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("competition_id", "rank", "team_id", "goals"))
