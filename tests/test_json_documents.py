"""Tests for lossless JSON parsing at any size and nesting depth. Malformed inputs are synthetic."""

import json
from datetime import datetime

from tests.builders import (
    fixture_feed_row,
    api_response_row,
    fixture_json,
    build_dataframe,
    snapshot_file_row,
)
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.operators.json_arrays import with_elements
from touchline.plans import feed_health, ingestion, streams

DEEPLY_NESTED_JSON = "[" * 50_000 + '{"a": [1, null], "b": {}}' + "]" * 50_000


def elements(spark, bodies, member=None):
    documents_df = build_dataframe(spark, "id int, body string", enumerate(bodies))
    return [
        row.elements
        for row in with_elements(documents_df, member).orderBy("id").collect()
    ]


def test_splits_only_complete_valid_arrays(spark):
    malformed = [
        "",
        "[1,",
        "[1,]",
        "[1] and more",
        "[1],[2]",
        "[1]]",
        "[{'a':1}]",
        "[NaN]",
        "[01]",
    ]
    cases = {
        ' [null, "4" ,{"a": null}]\n': ["null", '"4"', '{"a": null}'],
        '[{"a": 1, "a": [2e400, "b"]}]': ['{"a":[2e400,"b"]}'],
        "[]": [],
        f"[{DEEPLY_NESTED_JSON}, 1]": [DEEPLY_NESTED_JSON, "1"],
        **dict.fromkeys([None, "{}", '"[1]"', DEEPLY_NESTED_JSON[:-1], *malformed]),
    }
    assert elements(spark, cases) == list(cases.values())


def test_duplicate_json_keys_use_last_value(spark):
    bodies = [
        '{"r": [1], "x": {"r": [2]}, "r": [3]}',
        '{"r": [1], "r": 1}',
        '{"r": [1], x: 1}',
    ]
    bodies.append("[1]")
    assert elements(spark, bodies, "r") == [["3"], None, None, None]


def test_landing_and_archiving_preserve_numeric_literals(spark, data, tmp_path):
    numbers = ["1e400", "1234567890" * 4 + "12", "1.10"]
    body = f'{{"response":[{",".join(numbers)}]}}'
    data.add(tables.API_RESPONSES, [api_response_row(1, "fixtures", 1, body)])
    ingestion.extract_snapshots(spark, data, landing_dir := str(tmp_path / "landing"))
    archived_df = ingestion.archive_landing(spark, landing_dir)
    for df in ingestion.response_unwrap(spark, data), archived_df:
        assert collect_sorted_rows(df, "pos", "record") == list(enumerate(numbers))


def test_loads_all_records_from_document_exceeding_variant_size_limit(spark, data):
    records = [
        {**fixture_json(match_id), "notes": "n" * 100_000} for match_id in range(1410)
    ]
    data.add(tables.API_RESPONSES, [api_response_row(1, "fixtures", 1, records)])
    data.add(tables.SNAPSHOT_FILES, [snapshot_file_row(1, "fixtures", 1, records)])
    assert collect_sorted_rows(
        ingestion.extract_snapshots(spark, data), "origin", "records"
    ) == [("api", 1410)]
    assert collect_sorted_rows(
        ingestion.load_staging(spark, data), "readable", "written"
    ) == [(True, 1410)]


def test_loads_duplicate_json_keys_without_changing_session_config(spark, data):
    record = '{"goals": 1, ' + json.dumps(fixture_json(7))[1:]
    data.add(
        tables.SNAPSHOT_FILES,
        [snapshot_file_row(1, "fixtures", 1, f"[{record}, {DEEPLY_NESTED_JSON}]")],
    )
    conf_before = spark.conf.getAll
    assert collect_sorted_rows(
        ingestion.load_staging(spark, data), "rejected", "written"
    ) == [(1, 1)]
    assert spark.conf.getAll == conf_before


def test_field_census_handles_deeply_nested_json(spark, data):
    data.add(
        tables.SNAPSHOT_FILES, [snapshot_file_row(1, "fixtures", 1, DEEPLY_NESTED_JSON)]
    )
    path = "$" + "[]" * 50_000 + ".a[]"
    field_stats_df = feed_health.feed_field_census(spark, data)
    assert collect_sorted_rows(field_stats_df, "json_path", "json_type") == [
        (path, "null"),
        (path, "number"),
    ]


VALID_KICKOFFS = {
    "20250301T150000Z": datetime(2025, 3, 1, 15),
    "20250301T1530-0330": datetime(2025, 3, 1, 15, 30),
    "2025-03-01T15:00:00,5+01:00": datetime(2025, 3, 1, 15, 0, 0, 500_000),
    "2025-03-01T15+01:00": datetime(2025, 3, 1, 15),
    "2025-03-01T15.25": datetime(2025, 3, 1, 15, 15),
    "2025-03-01T15:30,5Z": datetime(2025, 3, 1, 15, 30, 30),
    "2025-W09-6T15:00Z": datetime(2025, 3, 1, 15),
    "2025W011T15": datetime(2024, 12, 30, 15),
    "2020-W53-7T15": datetime(2021, 1, 3, 15),
    "2024-366T15:00": datetime(2024, 12, 31, 15),
    "2025-02-28T24:00": datetime(2025, 3, 1),
    "2016-12-31T23:59:60Z": datetime(2016, 12, 31, 23, 59, 59),
}
INVALID_KICKOFFS = [
    "2025-W53-1T15",
    "2025-366T15",
    "20250230T15",
    "2025-0301T15",
    "2025-03-01T24:01",
]


def test_loads_kickoffs_in_all_iso_8601_formats(spark, data):
    raw_kickoffs = list(enumerate([*VALID_KICKOFFS, *INVALID_KICKOFFS]))
    records = [fixture_json(match_id, kickoff=text) for match_id, text in raw_kickoffs]
    data.add(tables.SNAPSHOT_FILES, [snapshot_file_row(1, "fixtures", 1, records)])
    data.add(
        tables.FIXTURE_FEED,
        [fixture_feed_row(n, n, 1, kickoff=text) for n, text in raw_kickoffs],
    )
    expected = list(enumerate(VALID_KICKOFFS.values()))
    assert (
        collect_sorted_rows(
            ingestion.load_fixtures(spark, data), "match_id", "match_date"
        )
        == expected
    )
    expected_date_ids = [
        (match_id, int(f"{kickoff:%Y%m%d}")) for match_id, kickoff in expected
    ]
    assert (
        collect_sorted_rows(
            streams.stream_fact_append(spark, data), "match_id", "date_id"
        )
        == expected_date_ids
    )
