"""Team graphs from matches: connected components, PageRank strength, Elo.

Components and PageRank iterate DataFrame joins and aggregations; each
iteration's result is written below the shared checkpoint folder and read
back (:class:`~matchday.operators.iterative.StepStore`), so plans stay small.  Elo is order-dependent by definition, so matches are replayed in
date order, but only within a connected component: teams of different
components never meet, so components are replayed in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.iterative import StepStore

def undirected_edges(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices(id), edges(src, dst) in both directions, distinct, no self-loops)."""
    pairs = matches.select(F.col("home_team_id").alias("a"), F.col("away_team_id").alias("b"))
    vertices = (pairs.select(F.explode(F.array("a", "b")).alias("id"))
                .where(F.col("id").isNotNull()).distinct())
    linked = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()
                         & (F.col("a") != F.col("b")))
    edges = (linked.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
             .distinct())
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return vertices, both


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a vertex at the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.where(F.col("dst") > F.col("src")).join(lowest, "src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a vertex and its smaller neighbours at the smallest of them; needs src > dst."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (edges.join(lowest, "src").where(F.col("dst") != F.col("low"))
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.unionByName(lowest.withColumnRenamed("low", "dst")).distinct()


def component_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): every vertex with the smallest id in its component.

    ``edges(src, dst)`` may list an edge in either or both directions.
    Alternates the large-star and small-star steps, which turn every component
    into a star around its smallest vertex in a number of rounds that grows
    with the logarithm of its size, not with its diameter.  It ends when a
    round leaves the edges unchanged.  Smallest neighbours come from grouped
    minima joined back to the edges, so a vertex with very many neighbours is
    never gathered in one task.
    """
    store = StepStore(vertices.sparkSession, "components")

    def state(df: DataFrame):
        return df.select(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()

    stars = store.put(edges.where(F.col("src") != F.col("dst"))
                      .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                      .distinct())
    before, after = None, state(stars)
    while after[0] and before != after:
        stars = store.put(_small_star(_large_star(stars)))
        before, after = after, state(stars)
    return (vertices.join(stars.select(F.col("src").alias("id"), F.col("dst").alias("label")), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every team with the smallest id in its component, and the component's size."""
    labels = component_labels(vertices, edges)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(size, "label")
            .select(F.col("id").alias("team_id"), F.col("label").alias("component_id"),
                    "component_size"))


def result_edges(finished: DataFrame) -> DataFrame:
    """Weighted edges loser -> winner (1) and both ways for a draw (0.5)."""
    f = finished.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                       & (F.col("home_team_id") != F.col("away_team_id")))
    h, a = F.col("home_team_id"), F.col("away_team_id")
    arcs = F.when(F.col("winner") == "HOME_TEAM",
                  F.array(F.struct(a.alias("src"), h.alias("dst"), F.lit(1.0).alias("w")))) \
        .when(F.col("winner") == "AWAY_TEAM",
              F.array(F.struct(h.alias("src"), a.alias("dst"), F.lit(1.0).alias("w")))) \
        .when(F.col("winner") == "DRAW",
              F.array(F.struct(h.alias("src"), a.alias("dst"), F.lit(0.5).alias("w")),
                      F.struct(a.alias("src"), h.alias("dst"), F.lit(0.5).alias("w")))) \
        .otherwise(F.array().cast("array<struct<src:bigint,dst:bigint,w:double>>"))
    return f.select(F.inline(arcs)).groupBy("src", "dst").agg(F.sum("w").alias("w"))


def pagerank(finished: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             steps_per_pass: int = 20) -> DataFrame:
    """Stationary score of a random walk from losers to winners.

    s(v) = (1 - d) / N + d * (sum_u s(u) w(u, v) / out(u) + dangling / N),
    where dangling is the score held by teams with no out-weight.

    With dangling mass spread uniformly, s is proportional to the solution
    of x = 1 / N + d * P^T x (P the transition matrix, zero rows for teams
    without out-weight): s = x / sum(x).  Iterating on x needs no global sum
    per step, so ``steps_per_pass`` steps are chained in one plan (each a
    shuffle join of the edge list with the current vector and a grouped
    sum), then materialised below the checkpoint folder; one small job per
    pass gives the relative L1 change of the last step, and iteration stops
    below ``tolerance``.

    A wrong total fades by the damping factor per step only, all else by how
    fast results mix the teams.  So x starts with the total it has when no
    team dangles, and every pass ends by scaling x to satisfy the summed
    equation, sum(x) = 1 + d * (x of teams with out-weight).  Adaptive execution is paused while iterating: its
    per-stage re-planning costs more than it saves on these many small,
    evenly sized shuffles.
    """
    spark = finished.sparkSession
    store = StepStore(spark, "pagerank")
    f = finished.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                       & (F.col("home_team_id") != F.col("away_team_id")))
    vertices = store.put(f.select(F.explode(F.array("home_team_id", "away_team_id"))
                                  .alias("id")).distinct(), pin=True)
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id").alias("team_id"), F.lit(0.0).alias("score"))
    edges = result_edges(f)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    transitions = store.put(edges.join(out, "src")
                            .select("src", "dst", (F.col("w") / F.col("out")).alias("p")),
                            pin=True)

    def step(x: DataFrame) -> DataFrame:
        flow = (transitions.join(x.select(F.col("id").alias("src"), "x"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("p") * F.col("x")).alias("inflow")))
        return vertices.join(flow, "id", "left").select(
            "id", (F.lit(1.0 / n) + damping * F.coalesce("inflow", F.lit(0.0))).alias("x"))

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        x = store.put(vertices.select("id", F.lit(1.0 / n / (1.0 - damping)).alias("x")))
        # Each step shrinks the error at least by the damping factor, so this ends.
        total = 1.0
        while True:
            current = x
            for _ in range(steps_per_pass - 1):
                current = step(current)
            last = step(current).join(current.select("id", F.col("x").alias("prev")), "id")
            x_full = store.put(last)
            total, before, change = x_full.select(F.sum("x"), F.sum("prev"),
                                                  F.sum(F.abs(F.col("x") - F.col("prev")))).first()
            x = x_full.select("id", "x")
            if change / total < tolerance:
                break
            # The last step gave total = 1 + d * (before without dangling teams).
            x = x.withColumn("x", F.col("x") / F.lit(1.0 + before - total))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return x.select(F.col("id").alias("team_id"), (F.col("x") / F.lit(total)).alias("score"))


ELO_SCHEMA = T.StructType([T.StructField("team_id", T.LongType()),
                          T.StructField("rating", T.DoubleType()),
                          T.StructField("games", T.LongType())])


def _replay(k_factor: float, start: float):
    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["match_date", "id"], kind="mergesort")
        teams, idx = np.unique(np.concatenate([pdf["home_team_id"].to_numpy(),
                                               pdf["away_team_id"].to_numpy()]),
                               return_inverse=True)
        m = len(pdf)
        home, away = idx[:m], idx[m:]
        score = pdf["score"].to_numpy(dtype=float)
        rating = np.full(len(teams), start)
        games = np.zeros(len(teams), dtype=np.int64)
        for i in range(m):
            h, a = home[i], away[i]
            expected = 1.0 / (1.0 + 10.0 ** ((rating[a] - rating[h]) / 400.0))
            change = k_factor * (score[i] - expected)
            rating[h] += change
            rating[a] -= change
            games[h] += 1
            games[a] += 1
        return pd.DataFrame({"team_id": teams.astype("int64"), "rating": rating, "games": games})
    return replay


def elo_ratings(finished: DataFrame, components: DataFrame, k_factor: float = 20.0,
                start: float = 1500.0) -> DataFrame:
    """Elo ratings after replaying each component's matches by date, then id."""
    used = finished.where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id")) & F.col("match_date").isNotNull()
        & F.col("winner").isin("HOME_TEAM", "DRAW", "AWAY_TEAM"))
    used = used.select(
        "id", "match_date", "home_team_id", "away_team_id",
        F.when(F.col("winner") == "HOME_TEAM", 1.0).when(F.col("winner") == "DRAW", 0.5)
         .otherwise(0.0).alias("score"))
    comp = components.select(F.col("team_id").alias("home_team_id"), "component_id")
    keyed = used.join(comp, "home_team_id")
    return keyed.groupBy("component_id").applyInPandas(_replay(k_factor, start), ELO_SCHEMA)
