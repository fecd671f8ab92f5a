"""Statistical models of match results.

* Outcome model: multinomial logistic regression (Spark ML) on form features
  that use only matches dated before the match being described.
* Attack/defence model: a multiplicative Poisson model of goals
  (goals ~ Poisson(attack[team] * defence[opponent] * home^is_home)) fitted by
  alternating closed-form updates, each a join and a grouped sum.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.matches import distinct_matches
from matchday.functions.parsing import epoch_micros
from matchday.operators.iterative import StepStore

LABELS = {"HOME_TEAM": 0, "DRAW": 1, "AWAY_TEAM": 2}
FEATURES = ["h_games", "h_ppg", "h_gf", "h_ga", "h_recent_ppg",
            "a_games", "a_ppg", "a_gf", "a_ga", "a_recent_ppg", "ppg_diff", "gd_diff"]


def _store(df: DataFrame, name: str) -> StepStore:
    return StepStore(df.sparkSession, name)


def prior_form_features(matches: DataFrame, recent_days: int = 60) -> DataFrame:
    """Per match, each side's record over finished matches on earlier days.

    Every match (finished or not) is restated from both sides and summed per
    (team, day) first; cumulative and recent ``recent_days`` totals are
    windows over that small table (one row per team and day, so no window
    holds a team's raw games), joined back on (team, day).  A match only sees
    games of strictly earlier days, never itself or anything later.
    """
    m = distinct_matches(matches.where(F.col("match_date").isNotNull()).select(
        "id", "status", "match_date", "home_team_id", "away_team_id", "home_goals", "away_goals", "winner"))
    done = (F.col("status") == "FINISHED") & F.col("winner").isin(*LABELS)
    both = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()

    def side(team, own, gf, ga, prefix):
        return F.struct(
            F.lit(prefix).alias("prefix"), F.col(team).alias("team_id"),
            F.when(done, 1).otherwise(0).alias("g"),
            F.when(done, F.when(F.col("winner") == own, 3)
                   .when(F.col("winner") == "DRAW", 1).otherwise(0)).otherwise(0).alias("pts"),
            F.when(done & both, F.col(gf)).otherwise(0).alias("gf"),
            F.when(done & both, F.col(ga)).otherwise(0).alias("ga"),
            F.when(done & both, 1).otherwise(0).alias("scored"))

    rows = m.select("id", F.inline(F.array(
        side("home_team_id", "HOME_TEAM", "home_goals", "away_goals", "h"),
        side("away_team_id", "AWAY_TEAM", "away_goals", "home_goals", "a"))),
        F.datediff(F.to_date("match_date"), F.lit("1970-01-01").cast("date")).alias("day"))
    rows = rows.where(F.col("team_id").isNotNull())
    sums = ["g", "pts", "gf", "ga", "scored"]
    daily = rows.groupBy("team_id", "day").agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy("team_id").orderBy("day").rangeBetween(Window.unboundedPreceding,
                                                                       -1)
    recent = Window.partitionBy("team_id").orderBy("day").rangeBetween(-recent_days, -1)
    daily = daily.select(
        "team_id", "day", *[F.sum(c).over(before).alias(f"c_{c}") for c in sums],
        F.sum("g").over(recent).alias("r_g"), F.sum("pts").over(recent).alias("r_pts"))
    j = rows.select("id", "prefix", "team_id", "day").join(daily, ["team_id", "day"])
    games = F.coalesce(F.col("c_g"), F.lit(0))
    feats = j.select(
        "id", "prefix", games.alias("games"),
        F.coalesce(F.try_divide(F.col("c_pts"), F.col("c_g")), F.lit(1.3)).alias("ppg"),
        F.coalesce(F.try_divide(F.col("c_gf"), F.col("c_scored")), F.lit(1.3)).alias("gf"),
        F.coalesce(F.try_divide(F.col("c_ga"), F.col("c_scored")), F.lit(1.3)).alias("ga"),
        F.coalesce(F.try_divide(F.col("r_pts"), F.col("r_g")), F.lit(1.3)).alias("recent_ppg"))
    wide = feats.groupBy("id").agg(*[F.max(F.when(F.col("prefix") == p, F.col(c))).alias(f"{p}_{c}")
                                     for p in ("h", "a") for c in ("games", "ppg", "gf", "ga", "recent_ppg")])
    wide = wide.select("id", *[F.coalesce(F.col(f"{p}_{c}"), F.lit(0.0 if c == "games" else 1.3))
                               .cast("double").alias(f"{p}_{c}")
                               for p in ("h", "a")
                               for c in ("games", "ppg", "gf", "ga", "recent_ppg")])
    return (wide.withColumn("ppg_diff", F.col("h_ppg") - F.col("a_ppg"))
                .withColumn("gd_diff", (F.col("h_gf") - F.col("h_ga"))
                            - (F.col("a_gf") - F.col("a_ga"))))


def _log_loss(scored: DataFrame, prob_cols: list[str]) -> DataFrame:
    p = (F.when(F.col("label") == 0, F.col(prob_cols[0]))
          .when(F.col("label") == 1, F.col(prob_cols[1])).otherwise(F.col(prob_cols[2])))
    return scored.select((-F.log(F.greatest(p, F.lit(1e-15)))).alias("loss"))


REG_GRID = (0.003, 0.03, 0.3, 3.0, 30.0)


def choose_regularisation(labelled: DataFrame, make_model, share: float = 0.1) -> float:
    """Pick the regularisation with the lowest log loss on the latest ``share`` of ``labelled``.

    Intercepts are not penalised, so a strong penalty falls back to the base
    rates: when the features carry no signal the choice does not overfit.
    """
    micros = epoch_micros(F.col("match_date"))
    cutoff = labelled.select(F.percentile_approx(micros, 1.0 - share, 10_000)).first()[0]
    fit_part, check_part = labelled.where(micros <= cutoff), labelled.where(micros > cutoff)
    if cutoff is None or check_part.limit(1).count() == 0:
        return REG_GRID[-1]
    best, best_loss = REG_GRID[-1], math.inf
    probs = vector_to_array("probability")
    for reg in REG_GRID:
        scored = make_model(reg).fit(fit_part).transform(check_part).select(
            "label", probs[0].alias("p0"), probs[1].alias("p1"), probs[2].alias("p2"))
        loss = _log_loss(scored, ["p0", "p1", "p2"]).agg(F.avg("loss")).first()[0]
        if loss is not None and loss < best_loss:
            best, best_loss = reg, loss
    return best


def fit_outcome_model(matches: DataFrame, holdout_share: float = 0.1):
    """Fit on finished matches and score the upcoming ones.

    Returns (predictions, report): predictions has id, p_home, p_draw, p_away
    for every SCHEDULED or TIMED match; report is one row with the held-out
    log loss of a model trained without the latest ``holdout_share`` of
    finished matches, the log loss of constant base rates on the same
    matches, and the sizes.
    """
    label = F.when((F.col("status") == "FINISHED") & F.col("match_date").isNotNull(),
                   F.when(F.col("winner") == "HOME_TEAM", 0.0).when(F.col("winner") == "DRAW", 1.0)
                    .when(F.col("winner") == "AWAY_TEAM", 2.0))
    m = distinct_matches(matches.select("id", "status", "match_date", "winner")).select(
        "id", "match_date", label.alias("label"), F.col("status").isin("SCHEDULED", "TIMED").alias("upcoming"))
    # Every fit reads its examples several times, so they are joined once and written.
    examples = _store(matches, "outcome-examples").put(
        m.where("upcoming or label is not null").join(prior_form_features(matches), "id", "left"), pin=True)
    labelled = examples.where(F.col("label").isNotNull() & F.col("h_games").isNotNull())
    micros = epoch_micros(F.col("match_date"))
    cutoff = labelled.select(F.percentile_approx(micros, 1.0 - holdout_share, 10_000)).first()[0]
    train, held = labelled.where(micros <= cutoff), labelled.where(micros > cutoff)

    def make_model(reg: float):
        return Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(family="multinomial", regParam=reg, maxIter=100)])

    reg = choose_regularisation(train, make_model)
    evaluation = make_model(reg).fit(train)
    probs = vector_to_array("probability")
    held_scored = evaluation.transform(held).select(
        "label", probs[0].alias("p0"), probs[1].alias("p1"), probs[2].alias("p2"))
    rates = train.groupBy("label").count().collect()
    n_train = sum(r["count"] for r in rates)
    base = {int(r["label"]): r["count"] / n_train for r in rates}
    base_scored = held.select("label", *[F.lit(base.get(k, 1e-15)).alias(f"p{k}")
                                         for k in range(3)])
    model_loss = _log_loss(held_scored, ["p0", "p1", "p2"]).agg(F.avg("loss")).first()[0]
    base_loss = _log_loss(base_scored, ["p0", "p1", "p2"]).agg(F.avg("loss")).first()[0]
    n_held = held.count()
    spark = matches.sparkSession
    report = spark.createDataFrame(
        [(float(model_loss or math.nan), float(base_loss or math.nan), n_train, n_held, reg)],
        "holdout_log_loss double, base_rate_log_loss double, n_train bigint, n_holdout bigint, "
        "reg_param double")

    final = make_model(reg).fit(labelled)
    upcoming = examples.where("upcoming").select("id", *FEATURES).na.fill(0.0)
    scored = final.transform(upcoming).select("id", vector_to_array("probability").alias("p"))
    predictions = scored.select(
        "id", F.col("p")[0].alias("p_home"), F.col("p")[1].alias("p_draw"),
        F.col("p")[2].alias("p_away"))
    return predictions, report


def attack_defence(finished: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Attack and defence strengths per team and a shared home factor.

    Expected goals of team i at home against j: attack_i * defence_j * home;
    away: attack_j * defence_i.  Maximum-likelihood fixed point of the
    Poisson model by simultaneous updates: attack_i = goals scored by i / sum
    over its games of the opponent's defence (times the home factor when at
    home); defence_j = goals conceded by j / sum of the opponents' attack
    (times the home factor when the opponent was at home); home = home goals
    / expected home goals at home factor 1.  Attack and defence are updated
    in turn (each update raises the likelihood); each is a join of the
    per-team parameters with the team-games and one grouped sum, materialised.  A one-row
    aggregate gives the new home factor and the log-likelihood.  The fit ends
    when a round raises the likelihood by less than ``tolerance`` per goal,
    which it must at some point, as the likelihood only rises and has a
    maximum.  (Single strengths are no measure: those of a team that never
    scored, or of clubs that hardly meet the others, creep on without
    changing expected goals.)  Attacks are scaled to mean 1 at the end (the
    model is unchanged by attack * c, defence / c).
    """
    spark = finished.sparkSession
    f = finished.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                       & (F.col("home_team_id") != F.col("away_team_id"))
                       & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    store = _store(finished, "attack-defence")
    games = store.put(pin=True, df=f.select(F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opp_id"),
                 F.lit(1).alias("home"), F.col("home_goals").alias("goals")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opp_id"),
                 F.lit(0).alias("home"), F.col("away_goals").alias("goals"))))))
    conceded = games.groupBy(F.col("opp_id").alias("team_id")).agg(
        F.sum("goals").cast("double").alias("conceded"))
    params = store.put(games.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("goals").cast("double").alias("scored"))
        .join(conceded, "team_id").select("*", F.lit(1.0).alias("attack"),
                                          F.lit(1.0).alias("defence")))
    n_teams = params.count()
    if n_teams == 0:
        return params.select("team_id", "games", "attack", "defence",
                             F.lit(None).cast("double").alias("home_advantage"))
    home_goals, all_goals = (float(n or 0) for n in games.agg(
        F.sum(F.when(F.col("home") == 1, F.col("goals"))), F.sum("goals")).first())
    home, likelihood = 1.0, -math.inf

    def opponents(cols: list[str]) -> DataFrame:
        return params.select(F.col("team_id").alias("opp_id"), *cols)

    at_home = F.col("home") == 1
    while True:
        # Attack from the current defences.
        g = games.join(opponents([F.col("defence").alias("opp_def")]), "opp_id")
        att_den = g.groupBy("team_id").agg(
            F.sum(F.col("opp_def") * F.when(at_home, F.lit(home)).otherwise(F.lit(1.0)))
             .alias("att_den"))
        params = store.put(params.join(att_den, "team_id").select(
            "team_id", "games", "scored", "conceded",
            "defence",
            F.coalesce(F.try_divide(F.col("scored"), F.col("att_den")), F.lit(0.0))
             .alias("attack")))
        # Defence from the new attacks; the home factor from both.
        g = games.join(opponents([F.col("attack").alias("opp_att"),
                                  F.col("defence").alias("opp_def")]), "opp_id")
        sums = g.groupBy("team_id").agg(
            F.sum(F.col("opp_att") * F.when(at_home, F.lit(1.0)).otherwise(F.lit(home)))
             .alias("def_den"),
            F.sum(F.when(at_home, F.col("opp_def")).otherwise(F.lit(0.0))).alias("home_den"))
        params = store.put(params.join(sums, "team_id").select(
            "team_id", "games", "scored", "conceded", "attack",
            F.coalesce(F.try_divide(F.col("conceded"), F.col("def_den")), F.lit(0.0))
             .alias("defence"),
            (F.col("attack") * F.col("home_den")).alias("home_part")))
        # Expected goals add up to the observed ones here, so their sum is a constant of the likelihood.
        def log_part(goals: str, strength: str) -> Column:
            return F.sum(F.when(F.col(goals) > 0, F.col(goals) * F.log(strength)).otherwise(F.lit(0.0)))

        expected_home, strengths = params.select(
            F.sum("home_part"), log_part("scored", "attack") + log_part("conceded", "defence")).first()
        before, likelihood = likelihood, strengths + (home_goals * math.log(home) if home_goals else 0.0)
        home = home_goals / expected_home if expected_home else 1.0
        params = params.drop("home_part")
        if likelihood - before <= tolerance * all_goals:
            break
    mean_attack = params.agg(F.avg("attack")).first()[0] or 1.0
    return params.select("team_id", "games",
                         (F.col("attack") / F.lit(mean_attack)).alias("attack"),
                         (F.col("defence") * F.lit(mean_attack)).alias("defence"),
                         F.lit(home).alias("home_advantage"))


def expected_goals(params: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Expected goals for (home_team_id, away_team_id) pairings under a fitted model."""
    a = params.select(F.col("team_id").alias("home_team_id"), F.col("attack").alias("h_att"),
                      F.col("defence").alias("h_def"), "home_advantage")
    b = params.select(F.col("team_id").alias("away_team_id"), F.col("attack").alias("a_att"),
                      F.col("defence").alias("a_def"))
    return (fixtures.join(a, "home_team_id").join(b, "away_team_id")
            .withColumn("expected_home_goals",
                        F.col("h_att") * F.col("a_def") * F.col("home_advantage"))
            .withColumn("expected_away_goals", F.col("a_att") * F.col("h_def"))
            .drop("h_att", "h_def", "a_att", "a_def", "home_advantage"))
