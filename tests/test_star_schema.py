import json
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    api_response_row,
    standings_entry_json,
    fixture_json,
    build_dataframe,
    snapshot_file_row,
    match,
    scorer_json,
    standings_json,
)
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.jobs.refresh import RefreshJob
from touchline.operators import feeds, quality
from touchline.plans import reports, star_schema
from touchline.plans.ingestion import LOAD_TIME

ALDER = 2141637979
BIRCH = 194916515
CEDAR = 788428916
DOGWOOD = 50081672

TWO_WEEK_SNAPSHOTS = [
    snapshot_file_row(
        1,
        "fixtures",
        1,
        [
            fixture_json(1, "Alder", "Birch", (2, 0), "2024-09-21T00:30:00+01:00"),
            fixture_json(2, "Cedar", "Dogwood", (1, 1), "2024-09-21T17:00:00+01:00"),
            fixture_json(
                3, "Birch", "Cedar", (None, None), "2024-09-28T17:00:00+01:00"
            ),
            fixture_json(4, "Dogwood", "Alder", (0, 3), "2024-09-22T17:00:00+01:00"),
        ],
    ),
    snapshot_file_row(
        2,
        "fixtures",
        8,
        [
            fixture_json(3, "Birch", "Cedar", (2, 1), "2024-09-28T17:00:00+01:00"),
            fixture_json(5, "Alder", "Cedar", (-1, 0), "2024-09-29T15:00:00+01:00"),
            fixture_json(6, "Birch", "Dogwood", (1, 0), None),
            fixture_json(7, "Cedar", "Alder", None, "2024-09-29T19:00:00+01:00"),
        ],
    ),
]
FACTS = [
    (1, 20240921, 1, ALDER, BIRCH, 2, 0),
    (2, 20240921, 1, CEDAR, DOGWOOD, 1, 1),
    (4, 20240922, 1, DOGWOOD, ALDER, 0, 3),
]


@pytest.fixture
def snapshots(spark):
    return feeds.snapshots_from_files(
        build_dataframe(spark, tables.SNAPSHOT_FILES, TWO_WEEK_SNAPSHOTS)
    )


def test_end_to_end_from_snapshot_files_to_reports(spark, data, warehouse):
    data.add(tables.SNAPSHOT_FILES, TWO_WEEK_SNAPSHOTS)
    summary = star_schema.warehouse_refresh(spark, data, warehouse.root)
    assert collect_sorted_rows(summary) == [(6, 0, 0, 3, 4, 2, 1, True)]
    assert collect_sorted_rows(warehouse.read(tables.FACT_MATCHES)) == FACTS
    assert collect_sorted_rows(warehouse.read(tables.DIM_DATES)) == [
        (20240921, date(2024, 9, 21), 2024, 9, 21, 7),
        (20240922, date(2024, 9, 22), 2024, 9, 22, 1),
    ]
    recent_rows = collect_sorted_rows(
        reports.recent_matches(spark, warehouse.root), "pos", "match_id"
    )
    assert [match_id for _, match_id in recent_rows] == [6, 5, 3, 4, 2, 1]
    assert collect_sorted_rows(reports.standings_report(spark, warehouse.root)) == [
        (1, "Alder", "computed", 1, 3, 2, 0, 1, "+4", 6),
        (1, "Birch", "computed", 3, 3, 1, 0, 2, "-1", 3),
        (1, "Cedar", "computed", 2, 3, 1, 1, 1, "+1", 4),
        (1, "Dogwood", "computed", 4, 3, 0, 1, 2, "-4", 1),
    ]


def test_failed_step_is_retried_without_duplicating_rows(
    warehouse, snapshots, fail_writing
):
    fail_writing(tables.LOAD_LOG)
    fail_writing(tables.FACT_MATCHES, times=3)
    RefreshJob(warehouse, LOAD_TIME, retry_delay_seconds=0).from_snapshots(snapshots)
    assert collect_sorted_rows(warehouse.read(tables.FACT_MATCHES)) == FACTS
    assert collect_sorted_rows(
        warehouse.read(tables.LOAD_LOG), "file_id", "written"
    ) == [(1, 4), (2, 2)]
    assert warehouse.read(tables.REJECTED_RECORDS).count() == 1


def test_failure_blocks_downstream_steps_and_restart_resumes(
    warehouse, snapshots, fail_writing
):
    fail_writing(tables.DIM_TEAMS, times=4)
    with pytest.raises(OSError, match="simulated stop"):
        RefreshJob(warehouse, LOAD_TIME, "night", retry_delay_seconds=0).from_snapshots(
            snapshots
        )
    assert warehouse.exists(tables.DIM_DATES) and not warehouse.exists(
        tables.FACT_MATCHES
    )

    RefreshJob(warehouse, LOAD_TIME, "night").from_snapshots(snapshots)
    assert collect_sorted_rows(warehouse.read(tables.FACT_MATCHES)) == FACTS
    assert {
        len(list(table_dir.glob("write=*")))
        for table_dir in Path(warehouse.root).iterdir()
    } == {1}


def test_daily_refresh_is_idempotent(spark, data, warehouse):
    data.add(
        tables.FALLBACK_FIXTURES, [(0, json.dumps(fixture_json(900, league=None)))]
    )
    data.add(
        tables.API_RESPONSES,
        [
            api_response_row(
                1, "fixtures", 1, [fixture_json(1, goals=(9, 9))], league=2
            ),
            api_response_row(
                2, "fixtures", 1, [fixture_json(1, goals=(2, 1)), "unavailable"]
            ),
            api_response_row(3, "fixtures", 2, None, status=None),
            api_response_row(
                4, "standings", 1, [standings_json([standings_entry_json("Alder", 7)])]
            ),
            api_response_row(5, "topscorers", 1, [scorer_json(1, goals=4)]),
        ],
    )
    for _ in range(2):
        totals = star_schema.daily_refresh(spark, data, warehouse.root)
        assert collect_sorted_rows(totals) == [
            (None, 1, 0, 0, 1, 1, 0, 0),
            (1, 1, 1, 1, 1, 3, 7, 4),
        ]
        assert warehouse.read(tables.REJECTED_RECORDS).count() == 1


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        match(1, "B", "A", 0, 0),
        match(1, None, "A", 0, 0),
        match(1, "A", "A", 1, 1),
    ]
    rows += [
        match(None, "A", "B", 1, 1),
        match(2, "A", "B", -1, 1),
        match(3, "A", "B", 0, 0),
    ]
    for input_rows in (rows, rows[::-1]):
        clean_df = quality.deduplicate_and_clean(
            build_dataframe(spark, tables.RAW_MATCHES, input_rows)
        )
        assert collect_sorted_rows(clean_df) == [rows[2], rows[5]]


def test_quality_gate_splits_input_into_clean_and_dropped_matches(
    spark, data, warehouse
):
    status_by_match = {
        match(1, " ", " ", 0, 0, league=None): "clean",
        match(2, "A", None, None, -1): "missing_field",
        match(3, "A", "B", None, -1): "no_score",
        match(4, "A", "B", 2, -1): "negative_score",
    }
    data.add(tables.RAW_MATCHES, status_by_match)
    star_schema.quality_gate(spark, data, warehouse.root)
    clean_row, *dropped_rows = [
        (*row, status) for row, status in status_by_match.items()
    ]
    assert collect_sorted_rows(warehouse.read(tables.CLEAN_MATCHES)) == [clean_row[:-1]]
    assert collect_sorted_rows(warehouse.read(tables.DROPPED_MATCHES)) == dropped_rows


def test_dimensions_are_overwritten_and_existing_facts_are_preserved(
    spark, data, warehouse
):
    existing_fact = (1, 20240101, 5, CEDAR, CEDAR, 7, 7)
    warehouse.create(
        tables.FACT_MATCHES,
        build_dataframe(spark, tables.FACT_MATCHES, [existing_fact]),
    )
    warehouse.create(
        tables.DIM_TEAMS, build_dataframe(spark, tables.DIM_TEAMS, [("Gone", 1)])
    )
    data.add(
        tables.RAW_MATCHES,
        [match(n, "Alder", "Birch", 1, 0, league=None) for n in (1, 2)],
    )
    facts = star_schema.build_star_schema(spark, data, warehouse.root)
    assert collect_sorted_rows(facts) == [
        existing_fact,
        (2, 20240901, None, ALDER, BIRCH, 1, 0),
    ]
    assert collect_sorted_rows(warehouse.read(tables.DIM_TEAMS)) == [
        ("Alder", ALDER),
        ("Birch", BIRCH),
    ]
    assert collect_sorted_rows(warehouse.read(tables.DIM_LEAGUES)) == [(None,)]


def test_corrupt_fact_file_fails_load_instead_of_duplicating_rows(
    spark, data, warehouse
):
    data.add(tables.RAW_MATCHES, [match(n, "Alder", "Birch", 1, 0) for n in (1, 2)])
    data.add(tables.FACT_KEYS, [(1,), (1,), (99,)])
    load_facts = star_schema.incremental_fact_load
    assert collect_sorted_rows(load_facts(spark, data, warehouse.root), "match_id") == [
        (2,)
    ]
    assert load_facts(spark, data, warehouse.root).isEmpty()

    # Simulate a corrupt Parquet file.
    (write_dir,) = Path(warehouse.path("fact_matches")).glob("write=00000001-add-*")
    (write_dir / "bad.parquet").write_bytes(b"no parquet")
    with pytest.raises(Exception, match="bad.parquet"):
        load_facts(spark, data, warehouse.root)
