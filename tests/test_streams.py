"""Tests for streaming jobs across multiple batches, mid-batch failures and restarts."""

import json
import os
import random
from datetime import datetime
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    fixture_feed_row,
    standings_entry_json,
    fixture_json,
    build_dataframe,
    match,
    scorer_json,
    standings_json,
)
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.plans import sql, streams
from touchline.streaming import live_tables, overdue, serving
from touchline.tables import Table


class StreamScenario(NamedTuple):
    source: Table
    dies_writing: Table
    in_arrival_order: bool


STREAM_SCENARIOS = {
    "stream_refresh": StreamScenario(tables.SNAPSHOT_FILES, tables.FACT_MATCHES, True),
    "stream_fact_append": StreamScenario(
        tables.FIXTURE_FEED, tables.FACT_MATCHES, True
    ),
    "stream_overdue_results": StreamScenario(
        tables.FIXTURE_FEED, overdue.FEED_CLOCK, True
    ),
    "stream_standings_upsert": StreamScenario(
        tables.STANDINGS_FEED, tables.RAW_STANDINGS, False
    ),
    "stream_scorers_upsert": StreamScenario(
        tables.SCORER_FEED, tables.RAW_TOPSCORERS, False
    ),
    "stream_league_table": StreamScenario(
        tables.FIXTURE_FEED, live_tables.LIVE_TABLES, False
    ),
    "stream_predictions": StreamScenario(
        tables.MATCHUPS, serving.STREAMED_ANSWERS, False
    ),
    "stream_fetch_health": StreamScenario(
        tables.API_RESPONSES, serving.FETCH_HEALTH, False
    ),
}


def test_late_file_adds_matches_without_overwriting_newer_data(
    spark, data, warehouse, tmp_path
):
    partition_dir = tmp_path / "landing" / "league_id=1"
    partition_dir.mkdir(parents=True)

    def land_and_refresh(snapshot_date: str, number: int, away_team: str) -> None:
        records_by_feed = {
            "fixtures": [fixture_json(number, away=away_team), "unavailable"],
            "standings": [
                standings_json([standings_entry_json("Alder", points=number)])
            ],
            "topscorers": [scorer_json(1, team=away_team, goals=number)],
        }
        for feed, records in records_by_feed.items():
            path = partition_dir / f"{feed}_{snapshot_date}.json"
            path.write_text(json.dumps(records, indent=2))
            os.utime(path, (datetime.fromisoformat(snapshot_date).timestamp(),) * 2)
        streams.stream_refresh(spark, data, warehouse.root, str(partition_dir.parent))

    existing_matches = build_dataframe(
        spark, tables.RAW_MATCHES, [match(1, "Oak", "Alder", 0, 0, league=None)]
    )
    warehouse.create(tables.RAW_MATCHES, existing_matches)
    land_and_refresh("2025-03-08", 8, "Birch")
    land_and_refresh("2025-01-02", 2, "Cedar")

    def read_rows(table: Table, *columns: str) -> list[tuple]:
        return collect_sorted_rows(warehouse.read(table), *columns)

    assert read_rows(tables.FACT_MATCHES, "match_id") == [(1,), (2,), (8,)]
    assert read_rows(tables.DIM_TEAMS, "team_name") == [
        ("Alder",),
        ("Birch",),
        ("Cedar",),
        ("Oak",),
    ]
    assert read_rows(tables.DIM_LEAGUES) == [(None,), (1,)]
    assert read_rows(tables.RAW_STANDINGS, "league_id", "points") == [(1, 8)]
    assert read_rows(tables.RAW_TOPSCORERS, "team", "goals") == [("Birch", 8)]
    assert (
        len(read_rows(tables.LOAD_LOG)) == 6
        and len(read_rows(tables.REJECTED_RECORDS)) == 2
    )


def test_retracted_result_is_removed_from_league_table(spark, data, warehouse):
    def process_batch(*records: dict) -> list[tuple]:
        data.add(tables.FIXTURE_FEED, records)
        league_table = streams.stream_league_table(spark, data, warehouse.root)
        return collect_sorted_rows(league_table, "league_id", "pos", "team", "pts")

    assert process_batch(fixture_feed_row(1, 1, 2)) == [
        (1, 1, "Alder", 3),
        (1, 2, "Birch", 0),
    ]
    moved_fixture = fixture_feed_row(2, 1, 3, goals=(0, 1), league_id=2)
    assert process_batch(moved_fixture) == [(2, 1, "Birch", 3), (2, 2, "Alder", 0)]
    assert process_batch(fixture_feed_row(3, 1, 4, "PST", None), moved_fixture) == []


def test_overdue_alert_is_raised_then_resolved_by_result(spark, data, warehouse):
    def process_batch(*records: dict) -> list[tuple]:
        data.add(tables.FIXTURE_FEED, records)
        return collect_sorted_rows(
            streams.stream_overdue_results(spark, data, warehouse.root)
        )

    due_at = datetime(2025, 3, 11, 15)
    scheduled_fixtures = [fixture_feed_row(n, n, 1, "NS", None) for n in (1, 2)]
    assert process_batch(*scheduled_fixtures, fixture_feed_row(3, 2, 11)) == []
    stale_record = fixture_feed_row(4, 2, 1, "NS", None, landed=11)
    assert process_batch(stale_record, fixture_feed_row(5, None, 12)) == [
        (1, 1, due_at, None)
    ]
    assert process_batch(fixture_feed_row(6, 1, 13)) == [
        (1, 1, due_at, datetime(2025, 3, 13, 6))
    ]
