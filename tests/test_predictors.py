import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import build_dataframe, match, generate_random_season
from tests.support import assert_matches_sql, collect_sorted_rows
from touchline import tables
from touchline.models import profiles
from touchline.models.formula import (
    LIVE,
    PROBABILITIES,
    RATED_FORMULA,
    format_forecasts,
)
from touchline.plans import predictions, sql

REQUESTED_AT = datetime(2025, 3, 1)

# Hand-calculated cases mapping features (hw, hg, hh, aw, ag, ah) to the formatted prediction.
WORKED_CASES = {
    "live": {
        (0.6, 2.0, 0, 0.2, 1.0, 0): (0.739, 0.213, 0.048, "home_win", 1.7, 1.2),
        (1.0, 4.0, 0, 0.2, 1.0, 0): (0.748, 0.206, 0.047, "home_win", 3.1, 1.7),
        (0.2, 1.0, 0, 0.4, 1.0, 0): (0.375, 0.320, 0.305, "home_win", 1.0, 1.0),
        (0.2, 1.0, 0, 0.6, 2.0, 0): (0.145, 0.220, 0.635, "away_win", 1.2, 1.7),
    },
    "rated": {
        (0.6, 2.0, 4, 0.4, 1.5, 5): (0.669, 0.220, 0.111, "home_win", 1.8, 1.6),
        (0.2, 1.0, 0, 0.54, 1.0, 0): (0.335, 0.320, 0.345, "away_win", 1.0, 1.0),
        (0.2, 1.0, 0, 0.6, 2.0, 5): (0.136, 0.220, 0.644, "away_win", 1.2, 1.7),
    },
}


@pytest.fixture
def two_teams(data):
    """Seed Alder and Birch for both predictors, plus requests of which only request 1 is valid."""
    data.add(tables.RAW_MATCHES, [match(n, "Alder", "Birch", 2, 1) for n in range(5)])
    ratings = [("Alder", 2.0, 9.0, 0.6, 0.9, 4), ("Birch", 9.0, 1.5, 0.9, 0.4, 5)]
    data.add(tables.TEAM_RATINGS, ratings)
    pairs = [("Alder", "Birch"), ("Alder", None), ("Alder", "Alder")]
    pairs += [("Oak", "Oak"), ("Alder", "birch")]
    data.add(
        tables.MATCHUPS,
        [(n, REQUESTED_AT, *pair) for n, pair in enumerate(pairs, 1)] * 2,
    )
    return data


@pytest.mark.parametrize(
    ("name", "formula"), [("live", LIVE), ("rated", RATED_FORMULA)]
)
def test_all_formula_branches_match_expected_predictions(spark, name, formula):
    cases = WORKED_CASES[name]
    features_df = build_dataframe(
        spark, "hw double, hg double, hh int, aw double, ag double, ah int", cases
    )
    forecasts_df = format_forecasts(formula.forecast(features_df))
    rows = collect_sorted_rows(
        forecasts_df,
        *features_df.columns,
        *PROBABILITIES,
        "outcome",
        "xg_home",
        "xg_away"
    )
    assert {row[:6]: row[6:] for row in rows} == cases


def test_profiles_require_five_matches_at_one_venue_and_replace_zeros_with_defaults(
    spark,
):
    rows = [match(n, "Winless", "Visitor", 0, 1) for n in range(5)]
    rows += [match(10 + n, "Four", "Four", 1, 1) for n in range(4)]
    rows += [match(20 + n, None, None, 1, 1) for n in range(5)]
    matches_df = build_dataframe(spark, tables.RAW_MATCHES, rows)
    assert collect_sorted_rows(profiles.build_team_profiles(matches_df)) == [
        ("Visitor", 0.33, 1.0, 1.0, 1.0),
        ("Winless", 0.33, 1.0, 0.25, 1.0),
    ]
    zeros_preserved_df = profiles.build_team_profiles(
        matches_df, rules=profiles.ProfileRules(zero_is_missing=False)
    )
    assert collect_sorted_rows(zeros_preserved_df)[1] == (
        "Winless",
        0.0,
        0.0,
        0.25,
        1.0,
    )


def test_predictors_apply_validation_rules_in_different_orders(
    spark, two_teams, warehouse
):
    expected_verdicts = [
        (1, "ok", "ok"),
        (2, "missing_name", "missing_name"),
        (3, "same_team", "same_team"),
        (4, "same_team", "unknown_home"),
        (5, "unknown_away", "unknown_away"),
    ]
    assert (
        collect_sorted_rows(predictions.validate_matchups(spark, two_teams))
        == expected_verdicts
    )
    jobs = [
        (1, predictions.predict_live, tables.LIVE_ANSWERS),
        (2, predictions.predict_rated, tables.RATED_ANSWERS),
    ]
    for verdict_index, job, table in jobs:
        assert collect_sorted_rows(
            job(spark, two_teams, warehouse.root), "request_id"
        ) == [(1,)]
        rejected_df = warehouse.read(table).filter("outcome IS NULL")
        expected_reasons = [
            (row[0], row[verdict_index]) for row in expected_verdicts[1:]
        ]
        assert (
            collect_sorted_rows(rejected_df, "request_id", "verdict")
            == expected_reasons
        )


def test_prediction_report_and_json_formats(spark, two_teams, warehouse):
    headline = (1, "Alder vs Birch", "Home Win", "Alder wins")
    assert collect_sorted_rows(predictions.prediction_report(spark, two_teams)) == [
        (*headline, "66.9%", "66.9%", "22.0%", "11.1%", "Alder 1.8 — 1.6 Birch")
    ]
    expected_json = (
        '{"outcome":"home_win","confidence":0.669,'
        '"probabilities":{"home_win":0.669,"draw":0.22,"away_win":0.111},'
        '"expected_goals":{"home":1.8,"away":1.6}}'
    )
    assert collect_sorted_rows(
        predictions.prediction_json(spark, two_teams, warehouse.root)
    ) == [(1, expected_json)]
    written_json = "".join(
        path.read_text("utf-8") for path in Path(warehouse.root).rglob("*.json")
    )
    assert json.loads(written_json) == {
        "request_id": 1,
        "document": json.loads(expected_json),
    }


def test_predict_match_returns_only_verdict_for_rejected_matchup(spark, two_teams):
    (prediction,) = collect_sorted_rows(
        predictions.predict_match(spark, two_teams, "Alder", "Oak", rated=True)
    )
    assert prediction[0] == "unknown_away" and set(prediction[1:]) == {None}


def test_prematch_profiles_across_blocks_and_equal_kickoffs(spark, data, tiny_blocks):
    data.add(tables.RAW_MATCHES, generate_random_season(400, teams=6, days=12))
    profiles_df = predictions.prematch_profiles(spark, data)
    assert_matches_sql(profiles_df, sql.get_statement("prematch_profiles"), data)


def test_weight_tuning_returns_null_losses_without_holdout_matches(spark, two_teams):
    losses = collect_sorted_rows(
        predictions.tune_predictor_weights(spark, two_teams), "log_loss"
    )
    assert losses == [(None,)] * 27
