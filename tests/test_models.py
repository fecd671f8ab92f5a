"""Outcome and attack/defence models: valid probabilities, held-out quality, fitted sums."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchday.operators import models
from matchday.operators.matches import finished_matches
from matchday.operators.models import LABELS
from matchday.sources.tables import read_table
from tests.conftest import data_root


def test_outcome_model_beats_base_rates(spark):
    matches = read_table(spark, os.path.join(data_root(), "sf0.01"), "matches")
    predictions, report = models.fit_outcome_model(matches)
    row = report.first()
    assert row["n_holdout"] > 0
    assert row["holdout_log_loss"] < row["base_rate_log_loss"]
    upcoming = (matches.where(F.col("status").isin("SCHEDULED", "TIMED"))
                .select("id").distinct().count())
    assert predictions.count() == upcoming
    bad = predictions.where(
        (F.abs(F.col("p_home") + F.col("p_draw") + F.col("p_away") - 1) > 1e-9)
        | (F.least("p_home", "p_draw", "p_away") < 0)
        | (F.greatest("p_home", "p_draw", "p_away") > 1)).count()
    assert bad == 0


def test_outcome_examples_are_joined_once(spark):
    # Made-up season: five teams, one match a day.
    result = F.element_at(F.array(*map(F.lit, LABELS)), (F.col("id") % 3 + 1).cast("int"))
    matches = spark.range(60).select(
        "id", F.when(F.col("id") < 50, "FINISHED").otherwise("TIMED").alias("status"),
        F.date_add(F.lit("2024-08-01").cast("date"), F.col("id").cast("int")).cast("timestamp_ntz").alias("match_date"),
        (F.col("id") % 5).alias("home_team_id"), ((F.col("id") + 1) % 5).alias("away_team_id"),
        F.lit(1).alias("home_goals"), F.lit(1).alias("away_goals"), F.when(F.col("id") < 50, result).alias("winner"))
    predictions, report = models.fit_outcome_model(matches)
    assert report.first()["n_train"] + report.first()["n_holdout"] == 50
    assert predictions.count() == 10
    plan = predictions._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_features_use_only_earlier_matches(spark):
    matches = read_table(spark, os.path.join(data_root(), "sf0.001"), "matches")
    feats = {r["id"]: r for r in models.prior_form_features(matches).collect()}
    m = matches.toPandas().drop_duplicates("id").dropna(subset=["match_date"])
    sides = [(r.home_team_id, r.id, r.match_date, "h") for r in m.itertuples()] + \
            [(r.away_team_id, r.id, r.match_date, "a") for r in m.itertuples()]
    first = {}
    for team, mid, date, side in sides:
        if team == team and team is not None and (team not in first or date < first[team][1]):
            first[team] = (mid, date, side)
    checked = 0
    for mid, date, side in first.values():
        # A team's earliest match has no earlier games of that team.
        assert feats[mid][f"{side}_games"] == 0
        checked += 1
    assert checked > 0


def test_attack_defence_fitted_sums(spark):
    matches = read_table(spark, os.path.join(data_root(), "sf0.01"), "matches")
    finished = finished_matches(matches)
    params = models.attack_defence(finished)
    used = finished.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                          & (F.col("home_team_id") != F.col("away_team_id"))
                          & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    xg = models.expected_goals(params, used.select("home_team_id", "away_team_id",
                                                   "home_goals", "away_goals"))
    got = xg.agg(F.sum("expected_home_goals"), F.sum("home_goals"),
                 F.sum("expected_away_goals"), F.sum("away_goals")).first()
    # At the maximum-likelihood fit expected goals add up to the observed ones.
    assert abs(got[0] - got[1]) / got[1] < 1e-3
    assert abs((got[0] + got[2]) - (got[1] + got[3])) / (got[1] + got[3]) < 1e-3
    assert abs(params.agg(F.avg("attack")).first()[0] - 1) < 1e-9


def test_expected_goals_for_fixtures(spark):
    from matchday.plans import models as model_jobs
    tables_dir = os.path.join(data_root(), "sf0.001")
    xg = model_jobs.expected_goals_fixtures(spark, tables_dir)
    rows = xg.collect()
    assert rows
    assert all(r["expected_home_goals"] >= 0 and r["expected_away_goals"] >= 0 for r in rows)
    assert len({r["id"] for r in rows}) == len(rows)
