"""Model jobs: outcome probabilities and attack/defence strengths."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import models
from matchday.operators.matches import distinct_matches, finished_matches
from matchday.plans.common import table

log = logging.getLogger(__name__)


def match_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-win, draw and away-win probabilities for every upcoming fixture.

    The held-out log loss and the base-rate log loss are logged; the same
    figures are returned by :func:`match_outcome_evaluation`.
    """
    predictions, report = models.fit_outcome_model(table(spark, tables_dir, "matches"))
    row = report.first()
    log.info("outcome model: held-out log loss %.4f vs base rate %.4f (%d train, %d held out)",
             row["holdout_log_loss"], row["base_rate_log_loss"], row["n_train"],
             row["n_holdout"])
    return predictions


def match_outcome_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out log loss of the outcome model next to the base-rate log loss."""
    return models.fit_outcome_model(table(spark, tables_dir, "matches"))[1]


def team_attack_defence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack and defence strength per team and the home factor."""
    return models.attack_defence(finished_matches(table(spark, tables_dir, "matches")))


def expected_goals_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected home and away goals of every scheduled or timed fixture.

    Fixtures whose teams have no fitted strengths (no scored finished match,
    or a NULL team) are left out.
    """
    matches = table(spark, tables_dir, "matches")
    params = models.attack_defence(finished_matches(matches))
    fixtures = (distinct_matches(matches)
                .where(F.col("status").isin("SCHEDULED", "TIMED"))
                .select("id", "competition_id", "match_date", "home_team_id", "away_team_id"))
    return models.expected_goals(params, fixtures).select(
        "id", "competition_id", "match_date", "home_team_id", "away_team_id",
        "expected_home_goals", "expected_away_goals")
