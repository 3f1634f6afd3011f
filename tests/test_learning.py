"""Tests for trained models on holdout matches and iterative ratings against reference solvers."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    DataFolder,
    filter_clean_matches,
    build_dataframe,
    match,
    generate_random_season,
)
from tests.support import assert_same_rows, query_duckdb, collect_sorted_rows
from tests.test_reruns import collect_stage_metrics
from touchline import tables
from touchline.models import strength
from touchline.models.goals import GoalModel
from touchline.models.outcomes import OutcomeModel
from touchline.operators import components
from touchline.plans import learning, sql

CUTOFF = datetime(2025, 1, 15)
PROBABILITY_COLUMNS = {"home_win": "p_home", "draw": "p_draw", "away_win": "p_away"}


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def training(sample) -> pd.DataFrame:
    statement = sql.expand_subqueries(
        f"FROM {{{{clean_matches}}}} WHERE match_date < '{CUTOFF}'"
    )
    return query_duckdb(statement, sample).df()


def to_match_results(rows: list[tuple]) -> list[tuple]:
    """Return (home team, away team, home score from 0 to 1, kickoff) for each clean match.

    Matches in which a team plays itself are excluded.
    """
    return [
        (home, away, (np.sign(home_goals - away_goals) + 1) / 2, kickoff)
        for _, _, home, away, home_goals, away_goals, kickoff in filter_clean_matches(
            rows
        )
        if home != away
    ]


def test_outcome_model_outperforms_class_frequency_baseline(spark, sample, training):
    holdout_pdf = learning.learn_outcome_model(spark, sample).toPandas()
    probabilities = holdout_pdf[list(PROBABILITY_COLUMNS.values())].to_numpy()
    assert (
        len(holdout_pdf) > 2000
        and (probabilities > 0).all()
        and np.allclose(probabilities.sum(axis=1), 1)
    )
    labels = holdout_pdf.actual.map(list(PROBABILITY_COLUMNS).index).to_numpy()
    class_priors = np.bincount(
        1 - np.sign(training.home_goals - training.away_goals)
    ) / len(training)
    log_loss = -np.log(probabilities[np.arange(len(holdout_pdf)), labels]).mean()
    assert log_loss <= 0.95 * -np.log(class_priors[labels]).mean()


def test_goal_model_outperforms_mean_baseline(spark, sample, training):
    def compute_poisson_deviance(goals, mean) -> float:
        return np.mean(2 * (goals * np.log(np.maximum(goals, 1) / mean) - goals + mean))

    holdout_pdf = learning.learn_goal_model(spark, sample).toPandas()
    column_pairs = [(f"{side}_goals", f"xg_{side}") for side in ("home", "away")]
    model_deviance = sum(
        compute_poisson_deviance(holdout_pdf[goals_col], holdout_pdf[xg_col])
        for goals_col, xg_col in column_pairs
    )
    baseline_deviance = sum(
        compute_poisson_deviance(holdout_pdf[goals_col], training[goals_col].mean())
        for goals_col, _ in column_pairs
    )
    assert model_deviance <= 0.93 * baseline_deviance


@pytest.mark.parametrize(
    "job", [learning.learn_outcome_model, learning.learn_goal_model]
)
def test_holdout_scores_and_row_order_do_not_change_predictions(
    spark, data, tmp_path, job
):
    rows = [
        *generate_random_season(300, teams=8),
        match(1, "Never", "Seen", 1, 0, days=190),
    ]
    data.add(tables.RAW_MATCHES, rows)
    modified_data = DataFolder(tmp_path / "other")
    modified_rows = [
        (*r[:4], 7, 9, r[6]) if r[6] >= CUTOFF else r
        for r in filter_clean_matches(rows)[::-1]
    ]
    modified_data.add(tables.RAW_MATCHES, modified_rows[:99])
    modified_data.add(tables.RAW_MATCHES, modified_rows[99:])
    original_predictions, modified_predictions = (
        collect_sorted_rows(
            job(spark, folder).drop("actual", "home_goals", "away_goals")
        )
        for folder in (data, modified_data)
    )
    assert (
        original_predictions == modified_predictions and original_predictions[0][0] == 1
    )


def test_models_saved_with_empty_training_set_score_new_requests(
    spark, data, warehouse
):
    data.add(tables.RAW_MATCHES, [match(1, "A", "B", 0, 0, days=190)])
    for model_cls in (OutcomeModel, GoalModel):
        with pytest.raises(FileNotFoundError):
            model_cls.load(warehouse)
    learning.learn_outcome_model(spark, data, warehouse.root)
    learning.learn_goal_model(spark, data, warehouse.root)
    request_df = build_dataframe(spark, tables.MATCHUPS, [(1, CUTOFF, "A", "New")])
    predictions_df = GoalModel.load(warehouse).predict(
        OutcomeModel.load(warehouse).predict(request_df)
    )
    assert predictions_df.first()[4:] == pytest.approx((1 / 3, 1 / 3, 1 / 3, 1, 1))


def test_predict_learned_rejects_unseen_teams_and_trains_only_once(
    spark, data, warehouse
):
    wins = [
        match(n, "A", "B", 3, 0) if n % 2 else match(n, "B", "A", 0, 2)
        for n in range(20)
    ]
    data.add(tables.RAW_MATCHES, [*wins, match(20, "A", "Late", 1, 0, days=190)])
    pairs = ["AB", "BA", ("Late", None), ("Late", "Late"), ("Late", "a"), ("A", "Late")]
    requests = [(request_id, CUTOFF, *pair) for request_id, pair in enumerate(pairs)]
    data.add(tables.MATCHUPS, [*requests, requests[0]])
    predictions = collect_sorted_rows(
        learning.predict_learned(spark, data, warehouse.root)
    )
    assert [row[3:5] for row in predictions[:2]] == [
        ("ok", "home_win"),
        ("ok", "away_win"),
    ]
    reasons = ("missing_name", "same_team", "unknown_home", "unknown_away")
    assert [row[3:] for row in predictions[2:]] == [
        (reason, *[None] * 6) for reason in reasons
    ]

    data.add(tables.RAW_MATCHES, [match(n, "B", "A", 9, 0) for n in range(30, 90)])
    assert (
        collect_sorted_rows(learning.predict_learned(spark, data, warehouse.root))
        == predictions
    )


def test_predict_learned_matches_saved_outcome_and_goal_models(
    spark, sample, warehouse
):
    predictions_df = learning.predict_learned(spark, sample, warehouse.root).where(
        "verdict = 'ok'"
    )
    requests_df = predictions_df.select("request_id", "home_team", "away_team")
    expected_df = GoalModel.load(warehouse).predict(
        OutcomeModel.load(warehouse).predict(requests_df)
    )
    assert_same_rows(
        collect_sorted_rows(predictions_df, *expected_df.columns),
        collect_sorted_rows(expected_df),
    )


def test_style_clusters_are_compact_and_deterministic(spark, sample):
    teams_pdf = (
        learning.team_style_clusters(spark, sample)
        .toPandas()
        .set_index("team")
        .sort_index()
    )
    features = teams_pdf.drop(columns="cluster").to_numpy()
    centroids_pdf = teams_pdf.groupby("cluster").mean()
    squared_distances = ((features[:, None] - centroids_pdf.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids_pdf.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == teams_pdf.cluster).mean() >= 0.97
    inertia = squared_distances[np.arange(len(features)), teams_pdf.cluster].sum()
    assert inertia <= 0.43 * ((features - features.mean(axis=0)) ** 2).sum()
    rerun_clusters = collect_sorted_rows(
        learning.team_style_clusters(spark, sample), "team", "cluster"
    )
    assert dict(rerun_clusters) == teams_pdf.cluster.to_dict()


@pytest.mark.parametrize("teams", [1, 3])
def test_assigns_one_cluster_per_team_when_fewer_teams_than_clusters(
    spark, data, teams
):
    rows = [match(n, f"T{n // 5}", f"T{n // 5}", n // 5, 0) for n in range(5 * teams)]
    data.add(tables.RAW_MATCHES, rows)
    assert collect_sorted_rows(
        learning.team_style_clusters(spark, data), "cluster"
    ) == list(zip(range(teams)))


def test_elo_ratings_match_weekly_reference_implementation(spark, data):
    rows = generate_random_season(300, teams=25, days=40)
    data.add(tables.RAW_MATCHES, rows)
    results_by_week = defaultdict(list)
    for home, away, score, kickoff in to_match_results(rows):
        results_by_week[kickoff.date() - timedelta(kickoff.weekday())].append(
            (home, away, score)
        )
    ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    for week_start in sorted(results_by_week):
        residuals = defaultdict(list)
        for home, away, score in results_by_week[week_start]:
            residual = score - 1 / (
                1 + 10 ** ((ratings[away] - ratings[home] - 60) / 400)
            )
            residuals[home].append(residual)
            residuals[away].append(-residual)
        for team, team_residuals in residuals.items():
            ratings[team] += 20 * float(np.mean(team_residuals))
            match_counts[team] += len(team_residuals)
    expected = [(team, match_counts[team], rating) for team, rating in ratings.items()]
    assert_same_rows(collect_sorted_rows(learning.elo_ratings(spark, data)), expected)


def exact_strengths(results: list[tuple]) -> dict[str, float]:
    """Compute reference Bradley-Terry strengths using Newton's method on the full system."""
    teams = sorted({team for row in results for team in row[:2]})
    design_matrix = np.array(
        [[(t == home) - (t == away) for t in teams] for home, away, *_ in results]
    )
    design_matrix = np.vstack([design_matrix, *[np.eye(len(teams))] * 4])
    scores = np.array([row[2] for row in results] + [0.5] * 4 * len(teams))
    log_strengths = np.zeros(len(teams))
    for _ in range(60):
        win_probs = 1 / (1 + np.exp(-design_matrix @ log_strengths))
        hessian = design_matrix.T * (win_probs * (1 - win_probs)) @ design_matrix
        log_strengths += np.linalg.solve(
            hessian, design_matrix.T @ (scores - win_probs)
        )
    return dict(zip(teams, np.exp(log_strengths)))


@pytest.mark.parametrize(
    "rows",
    [
        generate_random_season(300, teams=25),
        [match(n, f"T{n % 3}", f"T{n % 3 + 1}", 1, 0) for n in range(900)],
        [match(n, "A", f"T{n}", 1, 1) for n in range(9)],
        generate_random_season(60, teams=9)
        + [match(n, "Club 1", "Club 2", n % 4, 1) for n in range(9000)],
    ],
    ids=["season", "one-sided chain", "all drawn", "hot pair"],
)
def test_strengths_are_within_tolerance_of_exact_solution(spark, data, rows):
    data.add(tables.RAW_MATCHES, rows)
    actual = collect_sorted_rows(learning.adjusted_team_strength(spark, data))
    results = to_match_results(rows)
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        exact_strengths(results), rel=0.005
    )
    for team, match_count, score, _ in actual:
        team_scores = [
            s if home == team else 1 - s
            for home, away, s, _ in results
            if team in (home, away)
        ]
        assert (match_count, score) == (len(team_scores), sum(team_scores))


def test_strengths_are_independent_of_partitioning(spark, data, settings):
    # Disable AQE partition coalescing so each partition builds its own blocks and batches.
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    data.add(tables.RAW_MATCHES, rows := generate_random_season(400, teams=60))
    actual = dict(
        collect_sorted_rows(
            learning.adjusted_team_strength(spark, data), "team", "strength"
        )
    )
    assert actual == pytest.approx(exact_strengths(to_match_results(rows)), rel=0.005)


def test_strength_iteration_does_not_shuffle_matches(
    spark, data, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        match(n, f"T{n % 300}", f"T{n // 300}", n % 7, n % 11) for n in range(90_000)
    ]
    data.add(tables.RAW_MATCHES, rows)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())

    def run_iterations(max_iterations: int) -> None:
        monkeypatch.setattr(strength, "MAX_PASSES", max_iterations)
        with pytest.raises(RuntimeError, match="did not settle"):
            learning.adjusted_team_strength(spark, data)

    def measure_shuffle_bytes(action) -> int:
        stages = sum(collect_stage_metrics(spark, action), [])
        return sum(
            {stage.stageId(): stage.shuffleWriteBytes() for stage in stages}.values()
        )

    setup_bytes, total_bytes = map(
        measure_shuffle_bytes, [lambda: run_iterations(0), lambda: run_iterations(1)]
    )
    assert 0 < total_bytes - setup_bytes < len(rows)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("links_at_once", [2, 10_000])
def test_team_groups_match_reference_connected_components(
    spark, data, settings, monkeypatch, links_at_once
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": links_at_once})
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    chain_matches = [match(n, f"chain {n}", f"chain {n + 1}", 0, 0) for n in range(80)]
    non_connecting_matches = [
        match(100, "Alone", "Alone", 1, 0),
        match(101, "chain 0", "Club 1", None, 0),
    ]
    rows = (
        generate_random_season(150, teams=150) + chain_matches + non_connecting_matches
    )
    data.add(tables.RAW_MATCHES, rows)
    groups: dict[str, set[str]] = {}
    for _, _, home, away, *_ in filter_clean_matches(rows):
        merged_group = groups.get(home, {home}) | groups.get(away, {away})
        groups.update(dict.fromkeys(merged_group, merged_group))
    expected = sorted((team, min(group), len(group)) for team, group in groups.items())
    assert collect_sorted_rows(learning.comparable_team_groups(spark, data)) == expected
