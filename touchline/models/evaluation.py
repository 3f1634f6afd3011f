"""Backtesting, calibration, comparison and grid search for the formula-based predictors."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.football import RESULTS, choose_by_result, match_result
from touchline.functions.numbers import round_float
from touchline.functions.times import timestamp_ntz_literal
from touchline.models import profiles
from touchline.models.formula import LIVE, PROBABILITIES
from touchline.models.predictors import REFUSED, Predictor
from touchline.operators.keyed import union_by_name

# Default train/test cutoff: models train on earlier matches and are evaluated on the rest.
HOLDOUT_START = date(2025, 1, 15)
WEIGHT_GRID = {
    "win_weight": (0.35, 0.55, 0.75),
    "goal_weight": (0.15, 0.35, 0.55),
    "home_bonus": (0.0, 0.05, 0.1),
}
CALIBRATION_BUCKETS = 10

# Prevents floating-point error from pushing a boundary probability into the bucket below.
_EDGE_TOLERANCE = 1e-6


def split_by_date(matches: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split matches into a training set (before `cutoff`) and a test set (on or after it)."""
    kickoff = F.col("match_date")
    cutoff_ts = timestamp_ntz_literal(cutoff)
    return matches.filter(kickoff < cutoff_ts), matches.filter(kickoff >= cutoff_ts)


def log_loss() -> Column:
    """Return the mean negative log probability assigned to the actual result."""
    return F.avg(-F.log(choose_by_result(*map(F.col, PROBABILITIES)))).alias("log_loss")


def backtest(clean_matches: DataFrame) -> DataFrame:
    """Return the live predictor's correct count and log loss per league.

    Each prediction uses only earlier matches.
    """
    return (
        LIVE.forecast(profiles.prematch_profiles(clean_matches))
        .groupBy("league_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("outcome") == match_result()).alias("correct"),
            log_loss(),
        )
    )


def compute_calibration(clean_matches: DataFrame, predictor: Predictor) -> DataFrame:
    """Return the mean predicted probability and observed rate per outcome and 0.1-wide bucket."""
    forecasts = (
        F.struct(F.lit(result).alias("outcome"), F.col(probability).alias("p"))
        for result, probability in zip(RESULTS, PROBABILITIES)
    )
    bucket = F.floor(F.col("p") * CALIBRATION_BUCKETS + _EDGE_TOLERANCE).cast("int")
    return (
        predictor.predict(clean_matches)
        .select(match_result().alias("actual"), F.inline(F.array(*forecasts)))
        .groupBy("outcome", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg("p").alias("mean_probability"),
            F.avg((F.col("outcome") == F.col("actual")).cast("int")).alias(
                "observed_rate"
            ),
        )
    )


def add_verdicts(requests: DataFrame, predictors: Mapping[str, Predictor]) -> DataFrame:
    """Add a `<name>_verdict` column for each predictor and drop the team columns."""
    for name, predictor in predictors.items():
        verdict = F.col("verdict").alias(f"{name}_verdict")
        requests = predictor.look_up(requests).select(*requests.columns, verdict)
    return requests.drop("home_team", "away_team")


def compare_predictors(
    requests: DataFrame, live: Predictor, rated: Predictor
) -> DataFrame:
    """Count requests per pair of predicted outcomes and summarise the gap in rounded `p_home`."""
    for name, predictor in (("live", live), ("rated", rated)):
        requests = predictor.answer(requests).select(
            *requests.columns,
            F.coalesce("outcome", F.lit(REFUSED)).alias(f"{name}_outcome"),
            round_float(F.col("p_home"), 3).alias(f"{name}_p_home"),
        )
    return (
        requests.withColumn("gap", F.abs(F.col("live_p_home") - F.col("rated_p_home")))
        .groupBy("live_outcome", "rated_outcome")
        .agg(
            F.count("*").alias("requests"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def grid_search_weights(
    clean_matches: DataFrame,
    cutoff: date,
    grid: Mapping[str, Sequence[float]] = WEIGHT_GRID,
) -> DataFrame:
    """Return the log loss of each weight combination in `grid` on matches from `cutoff` onwards.

    Profiles are looked up once per match, and all combinations are scored in a single pass.
    """
    train_df, test_df = split_by_date(clean_matches, cutoff)
    team_profiles = materialize(profiles.build_team_profiles(train_df))
    features = profiles.attach_profiles(test_df, team_profiles).fillna(
        profiles.VENUE_DEFAULTS
    )
    # A null placeholder row adds no loss but keeps every combination if the test set is empty.
    trials = union_by_name([features, clean_matches.sparkSession.range(1).select()])
    for weight, values in grid.items():
        trials = trials.withColumn(weight, F.explode(F.lit(list(values))))
    formula = dataclasses.replace(LIVE, **{weight: F.col(weight) for weight in grid})
    return formula.forecast(trials).groupBy(*grid).agg(log_loss())
