"""Projected seasons equal a full enumeration of the results still possible."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import projection
from matchday.operators.projection import season_projection

RESULTS = ["HOME_TEAM", "DRAW", "AWAY_TEAM"]

# Made up: (competition, home, away, status, winner).
MATCHES = [
    (1, 1, 2, "FINISHED", "HOME_TEAM"), (1, 2, 3, "FINISHED", "DRAW"), (1, 3, 1, "FINISHED", "AWAY_TEAM"),
    (1, 1, 3, "FINISHED", "DRAW"), (1, 2, 1, "FINISHED", "HOME_TEAM"), (1, 3, 2, "FINISHED", None),
    (1, 1, 2, "SCHEDULED", None), (1, 2, 3, "TIMED", None), (1, 3, 1, "TIMED", None), (1, 4, 1, "SCHEDULED", None),
    (1, 2, 4, "TIMED", None), (1, 2, 2, "TIMED", None), (1, None, 3, "TIMED", None), (1, 5, 1, "POSTPONED", None),
    (2, 7, 8, "SCHEDULED", None),  # nothing played yet
    (3, 9, 10, "FINISHED", "DRAW"),  # nothing left
]


def _enumerated() -> dict:
    out = {}
    for competition in {m[0] for m in MATCHES}:
        ms = [m for m in MATCHES if m[0] == competition and m[1] and m[2] and m[1] != m[2]]
        played = [m for m in ms if m[3] == "FINISHED" and m[4]]
        left = [m for m in ms if m[3] in ("SCHEDULED", "TIMED")]

        def shares(some):
            some = some or played
            return [sum(m[4] == r for m in some) / len(some) if some else 1 / 3 for r in RESULTS]

        chances = [[(a + b) / 2 for a, b in zip(shares([m for m in played if m[1] == f[1]]),
                                                shares([m for m in played if m[2] == f[2]]))] for f in left]
        teams = {t for m in played + left for t in m[1:3]}

        def add(points, match, result):
            points[match[1]] += {"HOME_TEAM": 3, "DRAW": 1}.get(result, 0)
            points[match[2]] += {"AWAY_TEAM": 3, "DRAW": 1}.get(result, 0)

        now = defaultdict(int)
        for m in played:
            add(now, m, m[4])
        mean, first = defaultdict(float), defaultdict(float)
        for season in product(range(3), repeat=len(left)):
            p, final = 1.0, defaultdict(int, now)
            for f, chance, r in zip(left, chances, season):
                p *= chance[r]
                add(final, f, RESULTS[r])
            best = [t for t in teams if final[t] == max(final[u] for u in teams)]
            for t in teams:
                mean[t] += p * final[t]
                first[t] += p / len(best) * (t in best)
        for t in teams:
            out[competition, t] = (now[t], sum(t in f[1:3] for f in left), mean[t], first[t])
    return out


def test_projection_equals_enumeration(spark):
    rows = [(i, c, h, a, None, s, None, None, None, w, None) for i, (c, h, a, s, w) in enumerate(MATCHES)]
    got = season_projection(spark.createDataFrame(rows + rows[6:8], schemas.MATCHES)).collect()
    want = _enumerated()
    assert {(r.competition_id, r.team_id) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        points, remaining, mean, first = want[r.competition_id, r.team_id]
        assert (r.points, r.remaining) == (points, remaining)
        assert abs(r.expected_points - mean) < 1e-9 and abs(r.p_first - first) < 0.05
    for c in (1, 2, 3):
        assert abs(sum(r.p_first for r in got if r.competition_id == c) - 1) < 1e-6


def test_no_matches(spark):
    assert season_projection(spark.createDataFrame([], schemas.MATCHES)).count() == 0


def test_seasons_that_a_team_cannot_win_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(projection, "SLICE", 5)  # every team's fixtures are played in parts
    # Made up: each of thirty teams meets all others at home and away.
    fixtures = spark.range(900).select(
        "id", F.lit(1).cast("bigint").alias("competition_id"), (F.col("id") % 30).alias("home_team_id"),
        F.floor(F.col("id") / 30).alias("away_team_id"), F.array(F.lit(0.5), F.lit(0.3), F.lit(0.2)).alias("chances"))
    to_play = projection._sides(fixtures.where("home_team_id != away_team_id"), F.lit(0.0), F.lit(0.0))
    contenders = spark.range(30).selectExpr("1L competition_id", "id team_id", "id % 4 points", "58L remaining")
    got = projection._leading_seasons(contenders, to_play, 50).collect()

    drawn = F.pmod(F.xxhash64("id", "season"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    gained = F.when(drawn < 0.5, F.when(F.col("at_home"), 3).otherwise(0)).when(drawn < 0.8, 1).otherwise(
        F.when(F.col("at_home"), 0).otherwise(3))
    finals = (to_play.withColumn("season", F.explode(F.sequence(F.lit(1), F.lit(50)))).groupBy("team_id", "season")
              .agg((F.sum(gained) + F.first(F.col("team_id") % 4)).alias("final")).collect())
    want = {(r.season - 1, r.team_id): r.final for r in finals}
    best = {season: max(p for (s, _), p in want.items() if s == season) for season in range(50)}
    assert all(want[r.season, r.team_id] == r.final for r in got)
    assert {k for k, p in want.items() if p == best[k[0]]} <= {(r.season, r.team_id) for r in got}
    assert len(got) < len(want)
