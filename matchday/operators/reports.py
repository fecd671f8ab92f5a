"""Dashboard and browsing reports over matches, teams, competitions, standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.ordering import with_global_row_number
from matchday.operators.matches import distinct_by_id, distinct_matches, finished_matches

TEAM_STAT_COLUMNS = ["games_played", "wins", "draws", "goals_scored", "goals_conceded",
                     "clean_sheets", "win_rate", "goals_per_game"]


def _scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate as a scalar subquery (planned as its own job)."""
    return df.select(expr).scalar()


def overview_counts(matches: DataFrame, teams: DataFrame, competitions: DataFrame) -> DataFrame:
    """Headline totals; empty tables give zeros."""
    spark = matches.sparkSession
    finished = finished_matches(matches)
    return spark.range(1).select(
        _scalar(matches, F.count_distinct("id")).cast("bigint").alias("total_matches"),
        _scalar(teams, F.count_distinct("id")).cast("bigint").alias("teams_tracked"),
        _scalar(competitions, F.count_distinct("id")).cast("bigint").alias("competitions"),
        _scalar(finished, F.coalesce(F.sum(F.col("home_goals") + F.col("away_goals")),
                                     F.lit(0))).cast("bigint").alias("goals_recorded"))


def total_goals(matches: DataFrame) -> DataFrame:
    """Goals over finished matches; a match with either score NULL adds nothing."""
    return finished_matches(matches).agg(
        F.coalesce(F.sum(F.col("home_goals") + F.col("away_goals")), F.lit(0))
         .cast("bigint").alias("total"))


def goals_by_matchday(matches: DataFrame) -> DataFrame:
    """Goals and finished matches per matchday, pooled across competitions.

    ``sum(h + a)`` rather than ``sum(h) + sum(a)``: a match missing either score
    adds no goals, and a matchday with no fully scored match stays NULL.
    """
    return (finished_matches(matches).where(F.col("matchday").isNotNull())
            .groupBy("matchday")
            .agg(F.sum(F.col("home_goals") + F.col("away_goals")).cast("bigint")
                  .alias("total_goals"),
                 F.count(F.lit(1)).alias("num_matches")))


def competition_list(competitions: DataFrame) -> DataFrame:
    """Competitions by name in code-point order (NULL names last), then id."""
    comps = distinct_by_id(competitions).select("id", "name")
    order = [F.col("name").asc_nulls_last(), F.col("id").asc()]
    return with_global_row_number(comps, "name", order, "name_order")


def competition_by_name(competitions: DataFrame, name: str) -> DataFrame:
    """The smallest id whose name equals ``name`` exactly; no row if none."""
    return (competitions.where(F.col("name") == F.lit(name))
            .agg(F.min("id").alias("id")).where(F.col("id").isNotNull()))


def _league_rows(standings: DataFrame, teams: DataFrame) -> DataFrame:
    names = distinct_by_id(teams).select(F.col("id").alias("team_id"), F.col("name").alias("team"))
    rows = standings.join(names, "team_id", "inner").select(
        "sync_id", "team_id", F.col("position").alias("pos"), "team",
        F.col("played_games").alias("p"), F.col("won").alias("w"), F.col("draw").alias("d"),
        F.col("lost").alias("l"), F.col("goals_for").alias("gf"),
        F.col("goals_against").alias("ga"), F.col("goal_difference").alias("gd"),
        F.col("points").alias("pts"))
    return with_global_row_number(
        rows, "pos", [F.col("pos").asc_nulls_last(), F.col("team_id"), F.col("sync_id")], "row_order")


def league_table(standings: DataFrame, teams: DataFrame, competition_id: int) -> DataFrame:
    """One competition's copied standings, every stored copy of every sync."""
    return _league_rows(standings.where(F.col("competition_id") == F.lit(competition_id)), teams)


def league_table_latest(standings: DataFrame, teams: DataFrame, competition_id: int) -> DataFrame:
    """As :func:`league_table`, restricted to the competition's newest sync."""
    comp = standings.where(F.col("competition_id") == F.lit(competition_id))
    newest = comp.select(F.max("sync_id")).scalar()
    return _league_rows(comp.where(F.col("sync_id") == newest), teams)


def default_league_competition(competitions: DataFrame, standings: DataFrame) -> DataFrame:
    """The competition a standings page opens on: first by name among those with a table."""
    with_table = standings.select(F.col("competition_id").alias("id")).distinct()
    comps = distinct_by_id(competitions).join(with_table, "id", "left_semi")
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("id"))
    return comps.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("id")


def team_analysis(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Team statistics with the stored team name; unknown and NULL ids drop out."""
    names = distinct_by_id(teams).select(F.col("id").alias("team_id"), F.col("name").alias("team"))
    return stats.join(names, "team_id", "inner").select("team_id", "team", *TEAM_STAT_COLUMNS)


def team_ranking(analysis: DataFrame) -> DataFrame:
    """Teams by win rate descending, NULL rates first, then team id."""
    order = [F.col("win_rate").desc_nulls_first(), F.col("team_id").asc()]
    ranked = with_global_row_number(analysis, "win_rate", order, "rank")
    return ranked.select("rank", "team_id", "team", *TEAM_STAT_COLUMNS)


def top_teams(analysis: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the ranking (a global top-k, no minimum games)."""
    top = analysis.orderBy(F.col("win_rate").desc_nulls_first(), F.col("team_id")).limit(n)
    w = Window.orderBy(F.col("win_rate").desc_nulls_first(), F.col("team_id"))
    return top.select(F.row_number().over(w).alias("rank"), "team_id", "team",
                      *TEAM_STAT_COLUMNS)


def match_results_enriched(matches: DataFrame, teams: DataFrame,
                           competitions: DataFrame) -> DataFrame:
    """Every match with competition and team names attached."""
    names = distinct_by_id(teams).select("id", "name")
    comps = distinct_by_id(competitions).select(F.col("id").alias("competition_id"),
                                                F.col("name").alias("competition_name"))
    home = names.select(F.col("id").alias("home_team_id"), F.col("name").alias("home_team"))
    away = names.select(F.col("id").alias("away_team_id"), F.col("name").alias("away_team"))
    m = distinct_matches(matches)
    return (m.join(comps, "competition_id", "left")
             .join(home, "home_team_id", "left")
             .join(away, "away_team_id", "left")
             .select("id", "competition_name", "home_team", "away_team", "match_date",
                     "matchday", "status", "home_goals", "away_goals", "winner"))


def upcoming_fixtures(matches: DataFrame, teams: DataFrame, as_of) -> DataFrame:
    """Scheduled or timed matches with as_of <= match_date < as_of + 7 days."""
    start = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    end = start + F.expr("INTERVAL 7 DAYS")
    m = distinct_matches(matches.where(F.col("status").isin("SCHEDULED", "TIMED")
                                       & (F.col("match_date") >= start)
                                       & (F.col("match_date") < end)))
    names = distinct_by_id(teams).select("id", "name")
    home = names.select(F.col("id").alias("home_team_id"), F.col("name").alias("home_team"))
    away = names.select(F.col("id").alias("away_team_id"), F.col("name").alias("away_team"))
    rows = (m.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
             .select("id", "competition_id", "match_date", "home_team", "away_team"))
    return with_global_row_number(rows, "match_date", [F.col("match_date"), F.col("id")], "fixture_order")


def goal_distribution(matches: DataFrame) -> DataFrame:
    """Frequency of each final score among finished, fully scored matches."""
    scored = finished_matches(matches).where(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    total = scored.select(F.count(F.lit(1))).scalar()
    return (scored.groupBy("home_goals", "away_goals")
            .agg(F.count(F.lit(1)).alias("n_matches"))
            .withColumn("share", F.col("n_matches") / total))


def competition_summary(matches: DataFrame) -> DataFrame:
    """Per competition: matches, finished, goals, goals per game and result split."""
    m = distinct_matches(matches)
    fin = F.col("status") == F.lit("FINISHED")
    both = fin & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    out = m.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(fin, F.lit(1))).alias("finished"),
        F.count(F.when(both, F.lit(1))).alias("scored_matches"),
        F.coalesce(F.sum(F.when(both, F.col("home_goals") + F.col("away_goals"))), F.lit(0))
         .cast("bigint").alias("goals"),
        F.count(F.when(fin & (F.col("winner") == "HOME_TEAM"), F.lit(1))).alias("home_wins"),
        F.count(F.when(fin & (F.col("winner") == "DRAW"), F.lit(1))).alias("draws"),
        F.count(F.when(fin & (F.col("winner") == "AWAY_TEAM"), F.lit(1))).alias("away_wins"))
    return out.select(
        "competition_id", "matches", "finished", "scored_matches", "goals",
        F.when(F.col("scored_matches") > 0, F.col("goals") / F.col("scored_matches"))
         .alias("goals_per_game"),
        "home_wins", "draws", "away_wins")


def head_to_head(finished: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, the smaller id as team_a."""
    f = finished.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                       & (F.col("home_team_id") != F.col("away_team_id")))
    a_home = F.col("home_team_id") < F.col("away_team_id")
    a_side = F.when(a_home, F.lit("HOME_TEAM")).otherwise(F.lit("AWAY_TEAM"))
    b_side = F.when(a_home, F.lit("AWAY_TEAM")).otherwise(F.lit("HOME_TEAM"))
    both = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    return (f.select(
                F.least("home_team_id", "away_team_id").alias("team_a"),
                F.greatest("home_team_id", "away_team_id").alias("team_b"),
                (F.col("winner") == a_side).alias("a_won"),
                (F.col("winner") == b_side).alias("b_won"),
                (F.col("winner") == F.lit("DRAW")).alias("drew"),
                F.when(both, F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")))
                 .alias("a_goals"),
                F.when(both, F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")))
                 .alias("b_goals"))
             .groupBy("team_a", "team_b")
             .agg(F.count(F.lit(1)).alias("games"),
                  F.count(F.when(F.col("a_won"), F.lit(1))).alias("team_a_wins"),
                  F.count(F.when(F.col("b_won"), F.lit(1))).alias("team_b_wins"),
                  F.count(F.when(F.col("drew"), F.lit(1))).alias("draws"),
                  F.coalesce(F.sum("a_goals"), F.lit(0)).cast("bigint").alias("team_a_goals"),
                  F.coalesce(F.sum("b_goals"), F.lit(0)).cast("bigint").alias("team_b_goals")))
