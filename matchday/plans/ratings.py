"""Team rating and graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.ordering import with_global_row_number
from matchday.operators import graph
from matchday.operators.matches import finished_matches
from matchday.plans.common import table


def team_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of teams connected by matches of any status."""
    vertices, edges = graph.undirected_edges(table(spark, tables_dir, "matches"))
    return graph.connected_components(vertices, edges)


def team_strength_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the loser-to-winner graph, ranked (ties by team id)."""
    scores = graph.pagerank(finished_matches(table(spark, tables_dir, "matches")))
    ranked = with_global_row_number(scores, "score", [F.col("score").desc(), F.col("team_id")],
                                    "strength_rank")
    return ranked.select("team_id", "score", "strength_rank")


def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo rating of every team after all used finished matches."""
    finished = finished_matches(table(spark, tables_dir, "matches"))
    used = finished.where(F.col("winner").isin("HOME_TEAM", "DRAW", "AWAY_TEAM")
                          & F.col("match_date").isNotNull())
    vertices, edges = graph.undirected_edges(used)
    components = graph.connected_components(vertices, edges)
    return graph.elo_ratings(finished, components)


