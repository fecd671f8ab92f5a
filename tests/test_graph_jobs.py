"""Graph jobs against brute-force computations over the same matches."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from matchday.operators import graph
from matchday.plans import ratings
from matchday.sources.tables import read_table
from tests.conftest import data_root


def _matches(spark, folder):
    return read_table(spark, os.path.join(data_root(), folder), "matches").toPandas() \
        .drop_duplicates("id")


def test_components_equal_union_find(spark):
    folder = "sf0.001"
    got = {r["team_id"]: (r["component_id"], r["component_size"])
           for r in ratings.team_components(spark, os.path.join(data_root(), folder)).collect()}
    m = _matches(spark, folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for h, a in zip(m.home_team_id, m.away_team_id):
        for t in (h, a):
            if pd.notna(t):
                find(int(t))
        if pd.notna(h) and pd.notna(a):
            rh, ra = find(int(h)), find(int(a))
            if rh != ra:
                parent[max(rh, ra)] = min(rh, ra)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    assert got == want


def _used(m):
    f = m[(m.status == "FINISHED") & m.home_team_id.notna() & m.away_team_id.notna()]
    return f[f.home_team_id != f.away_team_id]


def test_pagerank_equals_dense_solution(spark):
    folder = "sf0.001"
    got = {r["team_id"]: r["score"]
           for r in ratings.team_strength_rank(spark, os.path.join(data_root(), folder)).collect()}
    f = _used(_matches(spark, folder))
    teams = sorted(set(f.home_team_id.astype(int)) | set(f.away_team_id.astype(int)))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for h, a, winner in zip(f.home_team_id.astype(int), f.away_team_id.astype(int), f.winner):
        if winner == "HOME_TEAM":
            w[idx[a], idx[h]] += 1
        elif winner == "AWAY_TEAM":
            w[idx[h], idx[a]] += 1
        elif winner == "DRAW":
            w[idx[h], idx[a]] += 0.5
            w[idx[a], idx[h]] += 0.5
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (s[out > 0] / out[out > 0]) @ w[out > 0]
        s = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
    assert set(got) == set(teams)
    for t in teams:
        assert abs(got[t] - s[idx[t]]) < 1e-9


def test_elo_equals_sequential_replay(spark):
    folder = "sf0.001"
    got = {r["team_id"]: (r["rating"], r["games"])
           for r in ratings.elo_ratings(spark, os.path.join(data_root(), folder)).collect()}
    f = _used(_matches(spark, folder))
    f = f[f.match_date.notna() & f.winner.isin(["HOME_TEAM", "DRAW", "AWAY_TEAM"])]
    f = f.sort_values(["match_date", "id"])
    rating, games = {}, {}
    for h, a, winner in zip(f.home_team_id.astype(int), f.away_team_id.astype(int), f.winner):
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = {"HOME_TEAM": 1.0, "DRAW": 0.5, "AWAY_TEAM": 0.0}[winner]
        rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        games[h], games[a] = games.get(h, 0) + 1, games.get(a, 0) + 1
    assert set(got) == set(rating)
    for t in rating:
        assert abs(got[t][0] - rating[t]) < 1e-9 and got[t][1] == games[t]


def test_strength_of_well_mixed_teams_takes_few_passes(spark, monkeypatch):
    # Made-up results: twelve teams that all meet; the smaller id wins unless the ids add up to a multiple of three.
    ids = spark.range(12)
    games = ids.select(F.col("id").alias("home_team_id")).crossJoin(ids.select(F.col("id").alias("away_team_id"))).where(
        "home_team_id < away_team_id").withColumn("winner", F.expr(
            "if((home_team_id + away_team_id) % 3 = 0, 'AWAY_TEAM', 'HOME_TEAM')"))
    written, put = [], graph.StepStore.put
    monkeypatch.setattr(graph.StepStore, "put", lambda *args, **kwargs: written.append(1) or put(*args, **kwargs))
    scores = graph.pagerank(games)
    assert abs(scores.agg(F.sum("score")).first()[0] - 1) < 1e-9
    assert len(written) <= 3 + 3  # teams, transitions and start, then the passes; without scaling there are seven
