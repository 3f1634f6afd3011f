"""Entry points for the live and rated predictors: features, predictions and evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables
from touchline.models import evaluation, predictors, profiles
from touchline.models.formula import format_forecasts
from touchline.models.predictors import Predictor
from touchline.plans._inputs import read_clean_matches, staged_matches
from touchline.sources.inputs import read_table
from touchline.sources.warehouse import Warehouse


def venue_stats(
    spark: SparkSession, data_dir: str, min_played: int = profiles.MIN_PLAYED
) -> DataFrame:
    """Compute win rate and mean goals per team and venue with at least `min_played` matches."""
    return profiles.venue_stats(staged_matches(spark, data_dir), min_played)


def team_profile(
    spark: SparkSession,
    data_dir: str,
    min_played: int = profiles.MIN_PLAYED,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Compute the live formula's four features for each team.

    Values are imputed for venues with too few matches and, if `zero_is_missing` is set, for zeros.
    """
    rules = profiles.ProfileRules(min_played, zero_is_missing)
    return profiles.build_team_profiles(staged_matches(spark, data_dir), rules=rules)


def eligible_teams(
    spark: SparkSession, data_dir: str, min_played: int = profiles.MIN_PLAYED
) -> DataFrame:
    """Return the teams eligible for the live predictor, numbered in name order."""
    rules = profiles.ProfileRules(min_played)
    return profiles.eligible_teams(staged_matches(spark, data_dir), rules)


def refresh_team_ratings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite `team_ratings`, replacing manual ratings with statistics from match results.

    A venue with too few clean matches keeps its manual values. No new teams are added.
    """
    ratings = read_table(spark, data_dir, tables.TEAM_RATINGS)
    refreshed = profiles.refresh_ratings(ratings, read_clean_matches(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).replace(
        tables.REFRESHED_RATINGS, refreshed
    )


def validate_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against both predictors without generating predictions.

    Each verdict is 'ok', 'missing_name', 'same_team', 'unknown_home' or 'unknown_away'.
    """
    predictors_by_name = {
        "live": _build_live_predictor(spark, data_dir),
        "rated": _build_rated_predictor(spark, data_dir),
    }
    return evaluation.add_verdicts(_read_requests(spark, data_dir), predictors_by_name)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live formula's four features for each request.

    No requests are rejected: a team without a profile is flagged and gets neutral defaults.
    """
    return predictors.features_with_defaults(
        _read_requests(spark, data_dir), _build_live_predictor(spark, data_dir)
    )


def predict_live(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_played: int = profiles.MIN_PLAYED,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Predict the requested matchups from the staged matches.

    All results are written to `live_answers`, including rejected requests with their reason.
    """
    rules = profiles.ProfileRules(min_played, zero_is_missing)
    live_predictor = predictors.build_live_predictor(
        staged_matches(spark, data_dir), rules
    )
    predictions = format_forecasts(
        live_predictor.answer(_read_requests(spark, data_dir))
    )
    predictions = predictions.withColumn(
        "profiled_teams", live_predictor.teams.agg(F.count("*")).scalar()
    )
    return _filter_accepted(
        Warehouse.at(spark, warehouse_dir).replace(tables.LIVE_ANSWERS, predictions)
    )


def predict_rated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the requested matchups from the manually maintained ratings.

    All results are written to `rated_answers`, including rejected requests with their reason.
    """
    predictions = format_forecasts(
        _build_rated_predictor(spark, data_dir).answer(_read_requests(spark, data_dir))
    )
    return _filter_accepted(
        Warehouse.at(spark, warehouse_dir).replace(tables.RATED_ANSWERS, predictions)
    )


def predict_match(
    spark: SparkSession, data_dir: str, home: str, away: str, rated: bool = False
) -> DataFrame:
    """Predict a single matchup, and return its verdict, report fields and JSON document."""
    matchup = spark.range(1).select(
        F.lit(home).alias("home_team"), F.lit(away).alias("away_team")
    )
    prediction = format_forecasts(
        (_build_rated_predictor if rated else _build_live_predictor)(
            spark, data_dir
        ).answer(matchup)
    )
    fields = F.struct(
        *predictors.report_fields(),
        F.to_json(predictors.prediction_document()).alias("json"),
    )
    report = F.when(F.col("verdict") == predictors.OK, fields).alias("report")
    return prediction.select("verdict", report).select("verdict", "report.*")


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the rated predictions as human-readable text, such as 'Alder wins' and '66.9%'."""
    predictions = format_forecasts(
        _build_rated_predictor(spark, data_dir).predict(_read_requests(spark, data_dir))
    )
    return predictions.select("request_id", *predictors.report_fields())


def prediction_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the rated predictions to `prediction_documents` as JSON, and return the JSON text."""
    predictions = format_forecasts(
        _build_rated_predictor(spark, data_dir).predict(_read_requests(spark, data_dir))
    )
    documents = predictions.withColumn("document", predictors.prediction_document())
    written_df = Warehouse.at(spark, warehouse_dir).replace(
        tables.PREDICTION_DOCUMENTS, documents
    )
    return written_df.withColumn("document", F.to_json("document"))


def predict_all_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of live predictions for every possible fixture in each league.

    Each league uses only its own matches. A league with n eligible teams yields n * (n - 1) rows.
    """
    return predictors.predict_league_matchups(staged_matches(spark, data_dir))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's season total: points won plus expected points from unplayed matches."""
    return predictors.project_season(staged_matches(spark, data_dir))


def prematch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' point-in-time live predictor features at each clean match's kick-off.

    Features exclude the match's own result and later ones, avoiding leakage in training or testing.
    """
    return profiles.prematch_profiles(read_clean_matches(spark, data_dir)).select(
        "match_id",
        F.col("home_played").alias("home_history"),
        F.col("away_played").alias("away_history"),
        *profiles.VENUE_DEFAULTS,
    )


def predictor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live predictor, and return correct predictions and log loss per league."""
    return evaluation.backtest(read_clean_matches(spark, data_dir))


def predictor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of the rated predictor's probabilities.

    Returns one row per outcome and 10% probability bin, with the predicted and observed rates.
    """
    return evaluation.compute_calibration(
        read_clean_matches(spark, data_dir), _build_rated_predictor(spark, data_dir)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by each combination of live and rated prediction, including rejections.

    Frequent disagreement suggests that the manual ratings have drifted from the results.
    """
    requests = _read_requests(spark, data_dir)
    return evaluation.compare_predictors(
        requests,
        _build_live_predictor(spark, data_dir),
        _build_rated_predictor(spark, data_dir),
    )


def tune_predictor_weights(
    spark: SparkSession, data_dir: str, cutoff: date = evaluation.HOLDOUT_START
) -> DataFrame:
    """Grid search the live predictor's weights by log loss on matches on or after `cutoff`."""
    return evaluation.grid_search_weights(read_clean_matches(spark, data_dir), cutoff)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictors.deduplicate_requests(read_table(spark, data_dir, tables.MATCHUPS))


def _build_live_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    return predictors.build_live_predictor(staged_matches(spark, data_dir))


def _build_rated_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    return predictors.build_rated_predictor(
        read_table(spark, data_dir, tables.TEAM_RATINGS)
    )


def _filter_accepted(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("verdict") == predictors.OK).drop("verdict")
