from datetime import datetime

from tests.builders import fixture_feed_row, march_date
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.plans import data_quality, timelines

LANDED_AT = datetime(2025, 4, 1)


def standings_snapshot_row(
    record_id: int, snapshot_day: int, *groups: dict | None
) -> tuple:
    """Build a standings feed row from groups that map team names to ranks."""
    entries = [
        g and [{"team_name": t, "team_rank": rank} for t, rank in g.items()]
        for g in groups
    ]
    return record_id, 1, march_date(snapshot_day), LANDED_AT, entries


def listing(
    record_id: int, snapshot_day: int, team: str | None, goals: int | None = 0
) -> tuple:
    stats = [{"team": team, "goals": goals}, {"team": "Former", "goals": 99}]
    return record_id, 1, march_date(snapshot_day), LANDED_AT, 7, "Ash", stats


def test_change_log_follows_snapshot_order_not_arrival_order(spark, data, tiny_blocks):
    records = [
        fixture_feed_row(9, 1, 1, "NS", None, landed=20),
        fixture_feed_row(2, 1, 2, "NS", (None, None)),
        fixture_feed_row(3, 1, 3, "FT", (1, 0)),
        fixture_feed_row(4, 1, 3, None, (1, 2)),
        fixture_feed_row(5, None, 1, "NS"),
        fixture_feed_row(6, None, 2, "FT"),
    ]
    data.add(tables.FIXTURE_FEED, records * 2)
    changes = timelines.fixture_change_log(spark, data)
    assert collect_sorted_rows(
        changes, "record_id", "field", "old_value", "new_value"
    ) == [
        (3, "away_goals", None, "0"),
        (3, "home_goals", None, "1"),
        (3, "match_status", "NS", "FT"),
        (4, "away_goals", "0", "2"),
        (4, "match_status", "FT", None),
    ]


def test_standings_version_is_valid_until_values_change(spark, data):
    data.add(
        tables.STANDINGS_FEED,
        [
            standings_snapshot_row(1, 1, {"A": None}),
            standings_snapshot_row(2, 2, {"A": 5}, None, {"A": None}),
            standings_snapshot_row(3, 3, {None: 1}),
            standings_snapshot_row(5, 4, {"A": 2}),
            standings_snapshot_row(4, 4, {"A": 1}),
        ],
    )
    history = timelines.standings_history(spark, data)
    assert collect_sorted_rows(history, "valid_from", "valid_to", "team_rank") == [
        (march_date(1), march_date(4), None),
        (march_date(4), None, 2),
    ]


def test_rank_at_kickoff_uses_snapshots_strictly_before_match_date(spark, data):
    data.add(
        tables.STANDINGS_FEED,
        [
            standings_snapshot_row(1, 1, {"Alder": 2, "Birch": 1}),
            standings_snapshot_row(2, 5, {"Alder": None, "Birch": 3}),
        ],
    )
    played_fixtures = [
        fixture_feed_row(n, n, 9, kickoff=f"{march_date(n)}T23:30:00-06:00")
        for n in (1, 5, 6)
    ]
    data.add(tables.FIXTURE_FEED, played_fixtures)
    assert collect_sorted_rows(timelines.rank_at_kickoff(spark, data)) == [
        (1, 1, march_date(1), None, None, None),
        (5, 1, march_date(5), 2, 1, True),
        (6, 1, march_date(6), 2, 3, False),
    ]


def test_scorer_progress_allows_negative_deltas_and_treats_null_as_zero(spark, data):
    rows = [listing(9, 1, "A", None), listing(2, 3, "A", 9)]
    rows += [listing(3, 3, "A", 4), listing(4, 8, "A", 3)]
    data.add(
        tables.SCORER_FEED, [*rows, (5, 1, march_date(9), LANDED_AT, 7, "Ash", [None])]
    )
    progress = timelines.scorer_progress(spark, data)
    assert collect_sorted_rows(
        progress, "snapshot_date", "previous_date", "goals_gained"
    ) == [
        (march_date(1), None, None),
        (march_date(3), march_date(1), 4),
        (march_date(8), march_date(3), -1),
    ]


def test_club_change_date_is_start_of_last_consecutive_run(spark, data, tiny_blocks):
    club_history = [
        (1, "New"),
        (2, "New"),
        (2, "Old"),
        (2, "New"),
        (3, None),
        (4, "New"),
    ]
    data.add(
        tables.SCORER_FEED,
        [listing(n, *entry) for n, entry in enumerate(club_history)] * 2,
    )
    data.add(tables.RAW_TOPSCORERS, [(1, 7, "Ash", None, 0, 0, 0, LANDED_AT)])
    assert collect_sorted_rows(data_quality.scorer_club_changes(spark, data)) == [
        (1, 7, None, "New", march_date(2))
    ]
