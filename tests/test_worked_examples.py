"""Hand-computed expected results for jobs otherwise only compared with their SQL equivalents."""

from datetime import datetime
from math import log

import pytest

from tests.builders import (
    KICKOFF,
    fixture_feed_row,
    api_response_row,
    march_date,
    standings_entry_json,
    fixture_json,
    snapshot_file_row,
    match,
    scorer_json,
    standings_json,
)
from tests.support import assert_same_rows, collect_sorted_rows
from touchline import tables
from touchline.cli import entry_points

# Win rate and average goals: Alder at home 0.8 and 2.0; Birch away 0.25 (no-win fallback) and 1.0.
SCORES = [(2, 0), (2, 1), (2, 1), (1, 1), (3, 2)]
SEASON = [match(n, "Alder", "Birch", *score, days=n) for n, score in enumerate(SCORES)]
# Home, draw and away probabilities for strength gaps of 0.49 and 0.144 (two default profiles).
ALDER_HOME_PROBABILITIES = (0.8 / 1.07, 0.22 / 1.07, 0.05 / 1.07)
DEFAULT_PROBABILITIES = (0.5936, 0.22, 0.1864)
# Rating-based strength gaps: Alder v Birch 0.28, Birch v Alder -0.22, Birch v Cedar 0.08.
RATINGS = [
    ("Alder", 0, 0, 0.4, 0.6, 0),
    ("Birch", 0, 0, 0, 0, 0),
    ("Cedar", 0, 0, 0, 0, 0),
]
PAIRS = [("Alder", "Birch"), ("Birch", "Alder"), ("Birch", "Cedar"), (None, "Alder")]
REQUESTS = [(n, None, *pair) for n, pair in enumerate(PAIRS, 1)] * 2


@pytest.fixture
def expect(spark, data):
    """Return a helper that runs a job on the given input tables and checks its full output."""

    def assert_job_output(
        job_name: str, expected: list[tuple], **input_tables: list
    ) -> None:
        for name, rows in input_tables.items():
            data.add(getattr(tables, name.upper()), rows)
        assert_same_rows(
            collect_sorted_rows(entry_points()[job_name](spark, data)), expected
        )

    return assert_job_output


def archive_row(record_id: int, snapshot_day: int, **values) -> dict:
    return {
        "record_id": record_id,
        "league_id": 1,
        "snapshot_date": march_date(snapshot_day),
        **values,
    }


def test_flattened_feeds(expect):
    fixtures = [None, fixture_json("7", away=None, goals=(None, -1), league=5)]
    groups = standings_json(
        [standings_entry_json("Alder", None)],
        [],
        [standings_entry_json("Birch", 1, rank=2)],
    )
    files = [
        snapshot_file_row(1, "fixtures", 1, fixtures),
        snapshot_file_row(
            2,
            "standings",
            1,
            [groups, standings_json([standings_entry_json("Ignored")])],
        ),
        snapshot_file_row(
            3, "topscorers", 1, [scorer_json(4, None, goals=None), scorer_json(None)]
        ),
    ]
    expected_fixtures = [
        (1, 1, 5, 7, "Alder", None, None, -1, datetime(2025, 3, 1, 15))
    ]
    expect("flatten_fixtures", expected_fixtures, snapshot_files=files)
    team_stats = (1, 1, 0, 0, 2, 0, 2)
    expected_standings = [
        (2, 0, 1, "Alder", 1, *team_stats, None),
        (2, 1, 1, "Birch", 2, *team_stats, 1),
    ]
    expect("flatten_standings", expected_standings)
    expect("flatten_scorers", [(3, 0, 1, 4, None, "Alder", 0, 0, 3)])


def test_dedup_matches(expect):
    older_row = fixture_feed_row(1, 7, 1)
    latest_row = fixture_feed_row(2, 7, 2, goals=None, teams=None)
    feed = [older_row, older_row, latest_row, fixture_feed_row(3, None, 2)]
    expect(
        "dedup_matches",
        [(7, 3, 2, 2, 1, KICKOFF, None, None, None, None)],
        fixture_feed=feed,
    )


def test_team_results(expect):
    matches = [match(1, "A", None, -1, -2), match(2, "A", "B", None, 0, league=None)]
    expected = [(1, True, 1, "A", None, -1, -2, 3), (1, False, 1, None, "A", -2, -1, 0)]
    expected += [
        (2, True, None, "A", "B", None, 0, 0),
        (2, False, None, "B", "A", 0, None, 0),
    ]
    expect("team_results", expected, raw_matches=matches)


def test_scorer_rank(expect):
    sorted_stats = [
        (1, 9, 3, 0),
        (1, 8, 2, 1),
        (1, 5, 2, 0),
        (2, 5, 2, 0),
        (1, 6, 2, 0),
    ]
    scorers = [
        (league_id, player_id, None, "A", *counts, 1)
        for league_id, player_id, *counts in sorted_stats
    ]
    expected = [(*row[:2], pos, *row[2:]) for pos, row in enumerate(scorers, 1)]
    expect("scorer_rank", expected, raw_topscorers=scorers[::-1])


def test_league_dashboard(expect):
    unplayed_match = match(1, "C", "A", None, None, 9)
    null_league_match = match(4, "A", "B", 0, 0, league=None)
    expect(
        "league_dashboard",
        [(1, 3, 3, 2, 2, "B", None, 2), (2, 0, 0, 0, 0, None, 5, None)],
        raw_matches=[
            match(3, "A", "B", 1, 0),
            match(2, "B", "A", 0, 0),
            unplayed_match,
            null_league_match,
        ],
        raw_standings=[(1, "A", None), (1, "a", 1), (1, "B", 1)],
        raw_topscorers=[
            (2, player_id, "", "", 3, min(player_id, 5), 1) for player_id in (4, 5, 6)
        ],
    )


def test_head_to_head_and_scorelines(expect):
    matches = [
        match(1, "a", "B", 2, 1),
        match(2, "B", "a", 2, 1),
        match(3, "B", "B", 1, 2),
    ]
    matches += [
        match(4, "B", "a", 1, 2, league=None),
        match(5, "a", "B", -1, 0, days=9),
    ]
    expect("head_to_head", [("B", "a", 3, 1, 0, 2, 4, 5, 4)], raw_matches=matches)
    frequencies = [
        (1, 2, 1, 2, 2 / 3, 0.5),
        (1, 1, 2, 1, 1 / 3, 0.5),
        (None, 1, 2, 1, 1.0, 0.5),
    ]
    expect("scoreline_frequencies", frequencies)


def test_venue_stats_and_eligible_teams(expect):
    games = [
        ("a", None, 1, -1),
        *[("a", None, 0, 0)] * 15,
        *[("a", None, None, None)] * 16,
    ]
    games += [("Four", "Four", 1, 0)] * 4 + [("Z", "Z", None, None)] * 5
    stats = [
        ("a", True, 32, 0.0313, 0.063, -0.063),
        (None, False, 32, 0.0, -0.063, 0.063),
    ]
    stats += [("Z", is_home, 5, 0.0, None, None) for is_home in (True, False)]
    expect(
        "venue_stats",
        stats,
        raw_matches=[match(n, *game) for n, game in enumerate(games)],
    )
    expect("eligible_teams", [("Z", 1), ("a", 2)])


def test_live_predictions(expect):
    features = [
        (1, True, True, 0.8, 2.0, 0.25, 1.0),
        (2, True, True, 0.33, 1.0, 0.25, 1.0),
    ]
    features += [
        (3, True, False, 0.33, 1.0, 0.3, 1.0),
        (4, False, True, 0.4, 1.2, 0.25, 1.0),
    ]
    expect("matchup_features", features, raw_matches=SEASON, matchups=REQUESTS)
    valid_predictions = [
        ("home_win", *ALDER_HOME_PROBABILITIES),
        ("home_win", *DEFAULT_PROBABILITIES),
    ]
    expect(
        "predict_all_matchups",
        [(1, *pair, *prediction) for pair, prediction in zip(PAIRS, valid_predictions)],
    )
    predictions = [*valid_predictions, *[("refused", None, None, None)] * 2]
    expect(
        "stream_predictions",
        [(n, *prediction) for n, prediction in enumerate(predictions, 1)],
    )


def test_refreshed_ratings_and_model_agreement(expect):
    expected_ratings = [("Alder", 2.0, 0.0, 0.8, 0.6, 0, True, False)]
    expected_ratings += [("Birch", 0.0, 1.0, 0.0, 0.0, 0, False, True)]
    expected_ratings += [("Cedar", 0.0, 0.0, 0.0, 0.0, 0, False, False)]
    expect(
        "refresh_team_ratings",
        expected_ratings,
        raw_matches=SEASON,
        team_ratings=RATINGS,
    )
    agreement = [
        ("home_win", "home_win", 1, 0.03, 0.03),
        ("home_win", "away_win", 1, 0.446, 0.446),
    ]
    agreement += [
        ("refused", rating_outcome, 1, None, None)
        for rating_outcome in ("home_win", "refused")
    ]
    expect("model_agreement", agreement, matchups=REQUESTS)


def test_season_projection(expect):
    unplayed_match = match(8, "Alder", "Cedar", None, None)
    partial_score_match = match(9, "Oak", "Elm", 1, None)
    expected = [(1, "Alder", 13, 1, 13 + 2.62 / 1.07), (1, "Cedar", 0, 1, 0.37 / 1.07)]
    expected += [(1, "Birch", 1, 0, 1.0)]
    expect(
        "season_projection",
        expected,
        raw_matches=[*SEASON, unplayed_match, partial_score_match],
    )


def test_prematch_profiles_and_backtest(expect):
    simultaneous_matches = [match(n, "Alder", "Birch", 0, 1, days=9) for n in (5, 6)]
    profiles = [(n, n, n, 0.33, 1.0, 0.25, 1.0) for n in range(5)]
    profiles += [(n, 5, 5, 0.8, 2.0, 0.25, 1.0) for n in (5, 6)]
    expect("prematch_profiles", profiles, raw_matches=SEASON + simultaneous_matches)
    log_loss = -(4 * log(0.5936) + log(0.22) + 2 * log(0.05 / 1.07)) / 7
    expect("predictor_backtest", [(1, 7, 4, log_loss)])


def test_tuning_evaluates_matches_from_january_15(spark, data):
    data.add(
        tables.RAW_MATCHES,
        [*SEASON, (9, 1, "Alder", "Birch", 1, 0, datetime(2025, 1, 15))],
    )
    tuning_results = entry_points()["tune_predictor_weights"](spark, data)
    loss_by_weights = {row[:3]: row[3] for row in collect_sorted_rows(tuning_results)}
    assert len(loss_by_weights) == 27
    assert loss_by_weights[0.35, 0.15, 0] == pytest.approx(-log(0.6495))
    assert loss_by_weights[0.55, 0.35, 0.1] == pytest.approx(-log(0.8 / 1.07))


def test_calibration_and_probability_curve(expect):
    games = [
        ("Alder", "Birch", 1, 0),
        ("Alder", "Birch", 0, 0),
        ("Birch", "Alder", 0, 1),
    ]
    games += [("Alder", "Alder", 1, 0), ("Alder", "Unrated", 1, 0)]
    buckets = [("home_win", 7, 2, 0.718, 0.5), ("home_win", 1, 1, 0.148, 0.0)]
    buckets += [("away_win", 0, 2, 0.062, 0.0), ("away_win", 6, 1, 0.632, 1.0)]
    buckets += [("draw", 2, 3, 0.22, 1 / 3)]
    matches = [match(n, *game) for n, game in enumerate(games)]
    expect("predictor_calibration", buckets, raw_matches=matches, team_ratings=RATINGS)
    expected_curve = [(-220, 1, 0, 0.0), (80, 1, 1, 2 / 3), (280, 2, 1, 2 / 3)]
    expect(
        "learn_probability_curve",
        expected_curve,
        raw_matches=[match(9, "Birch", "Cedar", 1, 0)],
    )


def test_stale_score_impact(expect):
    staged_matches = [
        match(1, "A", "B", 1, 0),
        match(2, "A", None, None, 0),
        match(3, "A", "B", 1, 0),
    ]
    feed = [fixture_feed_row(1, 1, 2, goals=(1, 1)), fixture_feed_row(2, 1, 1)]
    feed += [fixture_feed_row(3, 2, 1), fixture_feed_row(4, 3, 1)]
    feed += [fixture_feed_row(5, 3, 2, "LIVE", (0, 9))]
    impact = [(1, "A", 2, 3, 4, 1), (1, "B", 1, 0, 1, 1)]
    expect("stale_score_impact", impact, raw_matches=staged_matches, fixture_feed=feed)


def test_standings_entry_checks_and_upsert(expect):
    team_stats = {
        "played": 3,
        "wins": 1,
        "draws": 1,
        "losses": 0,
        "goal_diff": 9,
        "points": 4,
    }
    latest_row = archive_row(
        1, 2, standings=[None, [None, {"team_name": "A", **team_stats}]]
    )
    older_row = archive_row(
        2, 1, standings=[[{"team_name": "A", "team_rank": 1}, {"points": 1}]]
    )
    feed = [latest_row, latest_row, older_row, archive_row(3, 3)]
    existing_rows = [(1, "A", 7), (1, "B", 8)]
    expect(
        "standings_entry_checks",
        [(1, 1, 1, "played", 1, "A", 3, 2)],
        standings_feed=feed,
    )
    upserted_rows = [
        (1, "A", None, 3, 1, 1, 0, None, None, 9, 4, march_date(2)),
        (1, "B", 8, *[None] * 9),
    ]
    expect("stream_standings_upsert", upserted_rows, raw_standings=existing_rows)


def test_stream_scorers_upsert(expect):
    feed = [
        archive_row(
            1, 2, player_id=2, player_name="Late", stats=[{"goals": 5}, {"goals": 9}]
        ),
        archive_row(2, 1, player_id=2, stats=[{"team": "A", "goals": 6, "assists": 1}]),
        archive_row(3, 3, player_id=1, stats=[None, {"goals": 9}]),
    ]
    existing_row = (1, 1, "Ash", "B", 1, 1, 1)
    upserted_rows = [(*existing_row, None), (1, 2, None, "A", 5, 0, 0, march_date(2))]
    expect(
        "stream_scorers_upsert",
        upserted_rows,
        scorer_feed=feed,
        raw_topscorers=[existing_row],
    )


def test_stream_fact_append(expect):
    same_team_overrides = {
        "teams": {"home": "Alder", "away": "Alder"},
        "kickoff": "2025-03-02T00:30+01:00",
    }
    feed = [
        fixture_feed_row(1, 1, 1, landed=9),
        fixture_feed_row(2, 1, 3, goals=(0, 2), **same_team_overrides),
    ]
    feed += [fixture_feed_row(3, 1, 2, goals=(-1, 0)), fixture_feed_row(4, 2, 1)]
    facts = [(1, 20250302, 1, 2141637979, 2141637979, 0, 2)]
    expect("stream_fact_append", facts, fixture_feed=feed, fact_keys=[(2,), (2,)])


def test_stream_fetch_health(expect):
    responses = [([1, None], 200), ([], 200), ("<html>", 200), ([1], 503), (None, None)]
    response_rows = [
        api_response_row(n, "fixtures", 1, *response)
        for n, response in enumerate(responses)
    ]
    response_rows += [
        (9, 1, "fixtures", datetime(2025, 3, 1, 5, 59, 59), 200, '{"response":[1]}')
    ]
    expected = [("fixtures", datetime(2025, 3, 1, 6), 5, 1, 1, 1, 2, 2)]
    expected += [("fixtures", datetime(2025, 3, 1, 5), 1, 0, 0, 1, 0, 1)]
    expect("stream_fetch_health", expected, api_responses=response_rows)
