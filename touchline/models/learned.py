"""A third matchup predictor that combines the trained outcome and goal models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.football import AWAY_WIN, DRAW, HOME_WIN
from touchline.models.formula import PROBABILITIES
from touchline.models.goals import GoalModel
from touchline.models.outcomes import OutcomeModel
from touchline.models.predictors import OK, verdict
from touchline.operators.keyed import join_home_and_away

_CHECKS = ("same_team", "unknown_home", "unknown_away")


def answer(
    matchups: DataFrame, outcome_model: OutcomeModel, goal_model: GoalModel
) -> DataFrame:
    """Return every matchup with its verdict and both models' forecasts (null if rejected).

    A team is known only if both models were trained on it. Their factor tables are joined
    first, so the home and away teams each need only one lookup.
    """
    factors = F.struct("attack", "defence")
    teams = outcome_model.factors.select("team", factors.alias("outcomes")).join(
        goal_model.factors.select("team", factors.alias("goals")), "team"
    )
    all_factors = F.struct("outcomes", "goals")
    home = F.col("home")
    away = F.col("away")
    forecasts = (
        join_home_and_away(
            matchups, materialize(teams), {"home": all_factors}, {"away": all_factors}
        )
        .withColumn("verdict", verdict(_CHECKS, home, away))
        .withColumn("home", F.when(F.col("verdict") == OK, home))
        .select(
            "*",
            *outcome_model.probabilities(home["outcomes"], away["outcomes"]),
            *goal_model.goals(home["goals"], away["goals"]),
        )
    )
    max_prob = F.greatest(*PROBABILITIES)
    tie_order = {HOME_WIN: "p_home", AWAY_WIN: "p_away", DRAW: "p_draw"}
    outcome = F.coalesce(
        *(F.when(F.col(p) == max_prob, result) for result, p in tie_order.items())
    )
    return forecasts.select(
        *matchups.columns,
        "verdict",
        outcome.alias("outcome"),
        *PROBABILITIES,
        "xg_home",
        "xg_away",
    )
