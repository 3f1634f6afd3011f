"""Calibrate home win probability as a non-decreasing function of a predictor's score gap."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.models.predictors import Predictor

GAP_STEPS = 1000


def fit_probability_curve(clean_matches: DataFrame, predictor: Predictor) -> DataFrame:
    """Return the match count, home wins and isotonic fit `p_home` per score gap in thousandths.

    Weighting each gap's win rate by its match count is equivalent to fitting on individual matches,
    but the training set size depends on the rating range rather than the data volume.
    """
    gap = F.floor(predictor.formula.gap() * GAP_STEPS + 0.5)
    counts = (
        predictor.accepted(clean_matches)
        .groupBy(gap.alias("gap"))
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
        )
    )
    training_data = materialize(counts).withColumns(
        {
            "features": F.col("gap").cast("double"),
            "label": F.col("home_wins") / F.col("matches"),
        }
    )
    estimator = IsotonicRegression(weightCol="matches", predictionCol="p_home")
    return (
        estimator.fit(training_data).transform(training_data).drop("features", "label")
    )
