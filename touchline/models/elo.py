"""Elo ratings, updated weekly across all leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize, make_materializer
from touchline.functions.football import home_result_score
from touchline.operators.keyed import join_home_and_away, union_by_name
from touchline.tables import Table

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 60.0
RATING_SCALE = 400.0
WEEKLY_K_FACTOR = 20.0

_RATINGS = Table(
    "elo_ratings", {"team": "string", "matches": "bigint", "rating": "double"}
)


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Return each team's final Elo rating and match count.

    Each weekly update (Monday to Sunday) is proportional to the team's mean residual: actual
    minus expected score. Weeks run sequentially, with each week's matches rated as one batch.
    Matches are partitioned by week so each iteration reads only its own partition, and the
    ratings stay in a DataFrame throughout.
    """
    match_date = F.col("match_date").cast("date")
    week = (F.unix_date(match_date) - F.weekday(match_date)).alias("week")
    results = matches.select(
        week, "home_team", "away_team", home_result_score().alias("home_score")
    )
    results = materialize(results.hint("rebalance", "week"), "week")
    weeks = results.agg(F.sort_array(F.collect_set("week"))).first()[0]

    home, away = (F.coalesce(side, F.lit(INITIAL_RATING)) for side in ("home", "away"))
    expected_score = 1 / (
        1 + F.pow(10.0, (away - home - HOME_ADVANTAGE) / RATING_SCALE)
    )
    residual = F.col("home_score") - expected_score
    stacked_residuals = F.stack(F.lit(2), "home_team", residual, "away_team", -residual)
    rating_delta = F.coalesce(WEEKLY_K_FACTOR * F.avg("surprise"), F.lit(0.0))
    match_count = F.sum(F.coalesce("matches", F.lit(1))).alias("matches")
    rating = (F.coalesce(F.max("rating"), F.lit(INITIAL_RATING)) + rating_delta).alias(
        "rating"
    )

    ratings = _RATINGS.empty(matches.sparkSession)
    save = make_materializer(keep=1)
    for week_start in weeks:
        week_results = results.filter(F.col("week") == week_start)
        joined = join_home_and_away(
            week_results, ratings, {"home": "rating"}, {"away": "rating"}
        )
        residuals = joined.select(stacked_residuals.alias("team", "surprise"))
        ratings = save(
            union_by_name([ratings, residuals]).groupBy("team").agg(match_count, rating)
        )
    return ratings
