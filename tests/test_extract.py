import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import DataFolder, api_response_row, march_date, fixture_json
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.plans import feed_health, ingestion
from touchline.sources import landing
from touchline.sources.warehouse import Warehouse

# Synthetic response bodies covering every known case that yields no records.
INVALID_BODIES = [
    None,
    "",
    "<html>",
    '{"response":[1',
    "{}",
    '{"response":{}}',
    "[[1]]",
    [],
]


@pytest.fixture
def landing_dir(tmp_path) -> str:
    return str(tmp_path / "landing")


def read_landed_snapshots(root_dir: str, feed: str) -> list[dict]:
    files = sorted(
        Path(root_dir).glob(f"snapshots/*/feed={feed}/snapshot_date=*/part-*")
    )
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def test_unwrap_preserves_order_nulls_and_quotes(spark, data):
    records = [{"a": None, "b": "4"}, None, "null", [1.5], {"a": None, "b": "4"}]
    invalid_responses = [
        api_response_row(10 + i, "fixtures", 1, body)
        for i, body in enumerate(INVALID_BODIES)
    ]
    responses = [
        api_response_row(1, "status", 1, records),
        api_response_row(2, "fixtures", 1, records, status=503),
        *invalid_responses,
    ]
    data.add(tables.API_RESPONSES, responses)
    unwrapped = collect_sorted_rows(
        ingestion.response_unwrap(spark, data), "response_id", "pos", "record"
    )
    assert [(i, pos, json.loads(text)) for i, pos, text in unwrapped] == [
        (1, pos, record) for pos, record in enumerate(records)
    ]


def test_uses_latest_response_per_day_even_if_failed(spark, data, landing_dir):
    valid_records = [{"name": "Étoile", "coach": None}, None]
    data.add(
        tables.FALLBACK_FIXTURES, [(2, json.dumps(fixture_json(2))), (1, "not json")]
    )
    data.add(
        tables.API_RESPONSES,
        [
            api_response_row(2, "fixtures", 1, valid_records),
            api_response_row(1, "fixtures", 1, valid_records, status=None, hour=23),
            api_response_row(3, "standings", 1, "<html>"),
            api_response_row(4, "topscorers", 1, []),
            api_response_row(5, "topscorers", 1, valid_records),
            api_response_row(6, "Fixtures", 1, valid_records),
        ],
    )
    assert collect_sorted_rows(
        ingestion.extract_snapshots(spark, data, landing_dir)
    ) == [
        (1, "fixtures", march_date(1), 1, "fallback", 2),
        (1, "standings", march_date(1), 3, "empty", 0),
        (1, "topscorers", march_date(1), 5, "api", 2),
    ]
    assert read_landed_snapshots(landing_dir, "fixtures")[0]["records"] == [
        "not json",
        fixture_json(2),
    ]
    assert read_landed_snapshots(landing_dir, "standings")[0]["records"] == []
    assert (
        read_landed_snapshots(landing_dir, "topscorers")[0]["records"] == valid_records
    )


def test_failed_fixtures_request_without_fallback_lands_empty_snapshot(spark, data):
    data.add(
        tables.API_RESPONSES, [api_response_row(1, "fixtures", 1, None, status=500)]
    )
    assert collect_sorted_rows(
        ingestion.extract_snapshots(spark, data), "origin", "records"
    ) == [("empty", 0)]


def test_fallback_fixtures_are_not_truncated(spark, data):
    data.add(
        tables.API_RESPONSES,
        [
            api_response_row(1, "fixtures", 1, [1]),
            api_response_row(2, "fixtures", 2, None),
        ],
    )
    data.add(tables.FALLBACK_FIXTURES, [(i, "{}") for i in range(10_001)])
    snapshots_df = ingestion.extract_snapshots(spark, data)
    assert collect_sorted_rows(snapshots_df, "origin", "records") == [
        ("api", 1),
        ("fallback", 10_001),
    ]


def test_rerun_replaces_only_reextracted_snapshots(spark, data, tmp_path, landing_dir):
    data.add(
        tables.API_RESPONSES,
        [api_response_row(7 + n, "fixtures", 1, [n], league=n) for n in (1, 2)],
    )
    ingestion.extract_snapshots(spark, data, landing_dir)
    rerun_data = DataFolder(tmp_path / "rerun")
    rerun_data.add(
        tables.API_RESPONSES, [api_response_row(3, "fixtures", 1, [3], hour=1)]
    )
    ingestion.extract_snapshots(spark, rerun_data, landing_dir)

    latest_df = landing.read_latest_snapshots(Warehouse.at(spark, landing_dir))
    assert collect_sorted_rows(latest_df, "league_id", "response_id") == [
        (1, 3),
        (2, 9),
    ]
    assert collect_sorted_rows(
        ingestion.archive_landing(spark, landing_dir), "record"
    ) == [("2",), ("3",)]


def test_standalone_files_are_archived_in_load_order(
    spark, warehouse, landing_dir, tiny_blocks
):
    # The truncated, empty and incorrectly encoded files are synthetic test cases.
    files = {
        "league_id=1/file_id=9/fixtures_2025-03-01.json": '[\n "É",\n null\n]'.encode(),
        "league_id=2/file_id=10/fixtures_2025-03-01.json": b'[{"a": null}]',
        "league_id=1/file_id=1/fixtures_2025-03-02.json": b"[4]",
        "league_id=1/file_id=2/fixtures_a+b 100%.json": b"[5]",
        "league_id=1/file_id=3/standings_2025-03-01.json": b"[6]",
        "league_id=1/file_id=4/standings_2025-03-02.json": b"[6",
        "league_id=1/file_id=5/standings_2025-03-03.json": b"",
        "league_id=1/file_id=6/standings_2025-03-04.json": b'["\xe9"]',
        "league_id=1/file_id=7/standings_2025-03-05.json": b"[]",
        "league_id=1/file_id=8/Fixtures_2025-03-01.json": b"[0]",
        "league_id=1/fixtures_2025-03-01.json.tmp": b"[0]",
    }
    for name, content in files.items():
        Path(landing_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(landing_dir, name).write_bytes(content)

    assert collect_sorted_rows(
        ingestion.archive_landing(spark, landing_dir, warehouse.root)
    ) == [
        (1, 0, "fixtures", march_date(2), 4, "4"),
        (2, 0, "fixtures", None, 5, "5"),
        (3, 0, "standings", march_date(1), 1, "6"),
        (9, 0, "fixtures", march_date(1), 1, '"É"'),
        (9, 1, "fixtures", march_date(1), 2, "null"),
        (10, 0, "fixtures", march_date(1), 3, '{"a": null}'),
    ]
    quarantined = collect_sorted_rows(
        warehouse.read(tables.REJECTED_RECORDS), "file_id", "reason"
    )
    assert quarantined == [(file_id, "unreadable_file") for file_id in (4, 5, 6)]


def test_outages_end_at_next_successful_fetch(spark, data, tiny_blocks):
    payloads = [[], [1], [1], [], [], [], [1], [], []]
    responses = [
        api_response_row(n, "fixtures", n + 1, records)
        for n, records in enumerate(payloads)
    ]
    data.add(
        tables.API_RESPONSES, [*responses, api_response_row(99, "standings", 5, [1])]
    )

    def fetch_time(day: int) -> datetime:
        return datetime(2025, 3, day, 6)

    assert collect_sorted_rows(feed_health.fetch_outages(spark, data)) == [
        (0, 1, "fixtures", fetch_time(1), fetch_time(1), 1, fetch_time(2)),
        (3, 1, "fixtures", fetch_time(4), fetch_time(6), 3, fetch_time(7)),
        (7, 1, "fixtures", fetch_time(8), fetch_time(9), 2, None),
    ]
