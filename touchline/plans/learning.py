"""Entry points for training models and computing ratings from match results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline import tables
from touchline.execution import run_concurrently
from touchline.functions.football import match_result
from touchline.models import curve, elo, learned, predictors, strength, styles
from touchline.models.evaluation import HOLDOUT_START, split_by_date
from touchline.models.formula import PROBABILITIES
from touchline.models.goals import GoalModel
from touchline.models.outcomes import OutcomeModel
from touchline.operators import components
from touchline.plans._inputs import read_clean_matches, read_contests
from touchline.sources.inputs import read_table
from touchline.sources.warehouse import Warehouse


def learn_outcome_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Train and save a win/draw/loss model, and predict matches on or after `cutoff`."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    train_df, test_df = split_by_date(read_clean_matches(spark, data_dir), cutoff)
    OutcomeModel.fit(train_df).save(warehouse)
    predictions = OutcomeModel.load(warehouse).predict(test_df)
    return predictions.select(
        "match_id", match_result().alias("actual"), *PROBABILITIES
    )


def learn_goal_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Train and save an expected-goals model, and predict matches on or after `cutoff`."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    train_df, test_df = split_by_date(read_clean_matches(spark, data_dir), cutoff)
    GoalModel.fit(train_df).save(warehouse)
    predictions = GoalModel.load(warehouse).predict(test_df)
    return predictions.select(
        "match_id", "home_goals", "away_goals", "xg_home", "xg_away"
    )


def predict_learned(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each requested matchup with the outcome and goal models saved in the warehouse.

    A missing model is first trained on the clean matches before `cutoff`. Requests for teams not
    seen in training are rejected, with the reason in `verdict`.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)

    def load_or_train(
        model_cls: type[OutcomeModel] | type[GoalModel],
    ) -> OutcomeModel | GoalModel:
        if not model_cls.is_saved(warehouse):
            model_cls.fit(
                split_by_date(read_clean_matches(spark, data_dir), cutoff)[0]
            ).save(warehouse)
        return model_cls.load(warehouse)

    models = run_concurrently(
        spark, lambda: load_or_train(OutcomeModel), lambda: load_or_train(GoalModel)
    )
    requests = predictors.deduplicate_requests(
        read_table(spark, data_dir, tables.MATCHUPS)
    )
    return learned.answer(requests, *models)


def learn_probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing curve of home win probability against the rated score difference.

    The formula is discontinuous at two thresholds; this curve reflects the observed results.
    """
    rated_predictor = predictors.build_rated_predictor(
        read_table(spark, data_dir, tables.TEAM_RATINGS)
    )
    return curve.fit_probability_curve(
        read_clean_matches(spark, data_dir), rated_predictor
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, count: int = styles.NUM_STYLE_CLUSTERS
) -> DataFrame:
    """Group teams into `count` clusters by their mean goals for and against at each venue."""
    return styles.cluster_team_styles(read_clean_matches(spark, data_dir), count)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating as of the latest week of results, favouring recent form."""
    return elo.compute_elo_ratings(read_contests(spark, data_dir))


def adjusted_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted strength using a Bradley-Terry model.

    A team of strength s has an expected score of s / (s + o) against an opponent of strength o.
    """
    return strength.compute_team_strengths(read_contests(spark, data_dir))


def comparable_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to its connected component in the opponent graph.

    No matches link separate components, so their ratings are not comparable.
    """
    return components.find_connected_teams(read_clean_matches(spark, data_dir))
