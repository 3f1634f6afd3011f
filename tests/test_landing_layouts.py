"""Tests for every job that reads a landing folder, across folder layouts and reruns."""

import json

import pytest

from tests.builders import (
    DataFolder,
    api_response_row,
    standings_entry_json,
    fixture_json,
    build_dataframe,
    scorer_json,
    standings_json,
)
from tests.support import sort_rows, collect_sorted_rows
from tests.test_reruns import collect_stage_metrics
from touchline import tables
from touchline.jobs import backlog
from touchline.jobs.refresh import RefreshJob
from touchline.plans import feed_health, ingestion, reports, star_schema, streams
from touchline.sources.landing import LandingFolder
from touchline.sources.warehouse import Warehouse

SCORERS = [scorer_json(1)]


@pytest.fixture(params=["extracted", "flat", "per league"])
def land(request, spark, tmp_path):
    """Provide a function that writes one day's feeds for league 1 and returns the landing options."""
    folder = tmp_path / "landing"

    def write_feeds(hour: int, **feeds) -> dict:
        if request.param == "extracted":
            source_data = DataFolder(tmp_path / f"calls-{hour}")
            indexed_feeds = enumerate(feeds.items(), 100 - 10 * hour)
            source_data.add(
                tables.API_RESPONSES,
                [
                    api_response_row(n, f, 1, r, hour=hour)
                    for n, (f, r) in indexed_feeds
                ],
            )
            ingestion.extract_snapshots(spark, source_data, str(folder))
        else:
            league_dir = folder if request.param == "flat" else folder / "league_id=1"
            league_dir.mkdir(parents=True, exist_ok=True)
            for feed, records in feeds.items():
                (league_dir / f"{feed}_2025-03-01.json").write_text(
                    records and json.dumps(records)
                )
        return {
            "landing_dir": str(folder),
            "league_id": 1 if request.param == "flat" else None,
        }

    write_feeds.reports_empty_files = request.param != "extracted"
    return write_feeds


def standings_with_points(points: int) -> list:
    return [standings_json([standings_entry_json("Alder", points)])]


@pytest.mark.parametrize(
    "refresh", [star_schema.warehouse_refresh, streams.stream_refresh]
)
def test_refresh_reloads_overwritten_files(spark, data, warehouse, land, refresh):
    def read_rows(table, *columns):
        return collect_sorted_rows(warehouse.read(table), *columns)

    initial_options = land(
        1, fixtures=[fixture_json(1)], standings=standings_with_points(3), topscorers=""
    )
    refresh(spark, data, warehouse.root, **initial_options)
    expected_rejects = [("topscorers", "unreadable_file")] * land.reports_empty_files
    assert read_rows(tables.REJECTED_RECORDS, "feed", "reason") == expected_rejects

    rerun_options = land(
        2,
        fixtures=[fixture_json(2)],
        standings=standings_with_points(6),
        topscorers=SCORERS,
    )
    refresh(spark, data, warehouse.root, **rerun_options)
    assert read_rows(tables.FACT_MATCHES, "match_id") == [(1,), (2,)]
    assert read_rows(tables.RAW_TOPSCORERS, "league_id", "player_id") == [(1, 1)]
    report_df = reports.standings_report(spark, warehouse.root)
    assert collect_sorted_rows(report_df, "league_id", "team", "origin", "pts") == [
        (1, "Alder", "official", 6)
    ]


def test_inspection_jobs_read_current_file_contents(spark, data, warehouse, land):
    # These records are intentionally malformed.
    for hour, (match_id, reason) in enumerate(
        [(None, "null_key"), ("one", "bad_value")]
    ):
        options = land(hour, fixtures=[fixture_json(match_id)])
        rejected_df = ingestion.reject_malformed(spark, data, warehouse.root, **options)
        assert collect_sorted_rows(rejected_df, "pos", "reason") == [(0, reason)]
    options = land(
        2,
        fixtures=[fixture_json(1)],
        standings=standings_with_points(3),
        topscorers=SCORERS,
    )
    assert ingestion.reject_malformed(spark, data, warehouse.root, **options).isEmpty()
    assert warehouse.read(tables.REJECTED_RECORDS).count() == 2

    for flatten in (ingestion.flatten_standings, ingestion.flatten_scorers):
        assert collect_sorted_rows(
            flatten(spark, data, **options), "league_id", "pos"
        ) == [(1, 0)]
    landing_dir = options["landing_dir"]
    assert collect_sorted_rows(
        ingestion.flatten_fixtures(spark, data, landing_dir), "match_id"
    ) == [(1,)]
    assert ingestion.archive_landing(spark, landing_dir).count() == 3
    field_stats = collect_sorted_rows(
        feed_health.feed_field_census(spark, data, landing_dir)
    )
    assert ("fixtures", "$[].fixture.id", "number", 1, 1) in field_stats


def test_standings_without_league_id_raise_error(spark, data, warehouse, tmp_path):
    (tmp_path / "standings_2025-03-01.json").write_text(
        json.dumps(standings_with_points(3))
    )
    for job in (
        ingestion.load_staging,
        star_schema.warehouse_refresh,
        streams.stream_refresh,
    ):
        with pytest.raises(ValueError, match="league_id"):
            job(spark, data, warehouse.root, str(tmp_path))


def test_stream_resumes_failed_batch_and_loads_each_file_once(
    spark, data, tmp_path, fail_writing
):
    landing_dir = tmp_path / "a folder"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    for n in (1, 2, 3):
        (landing_dir / f"fixtures_2025-03-0{n}.json").write_text(
            json.dumps([fixture_json(n)])
        )
    fail_writing(tables.FACT_MATCHES)
    with pytest.raises(OSError, match="simulated stop"):
        streams.stream_refresh(
            spark, data, warehouse_dir, str(landing_dir), files_per_batch=2
        )
    for _ in range(2):
        facts_df = streams.stream_refresh(spark, data, warehouse_dir, str(landing_dir))
        assert collect_sorted_rows(facts_df, "match_id") == [(1,), (2,), (3,)]
    assert (
        collect_sorted_rows(
            Warehouse.at(spark, warehouse_dir).read(tables.LOAD_LOG), "written"
        )
        == [(1,)] * 3
    )


def drop(folder, filename: str, records) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / filename).write_text(
        records if isinstance(records, str) else json.dumps(records)
    )


def test_daily_refresh_loads_backlog_files_unless_superseded(
    spark, data, warehouse, tmp_path
):
    def run_refresh() -> list:
        totals_df = star_schema.daily_refresh(
            spark, data, warehouse.root, str(landing_dir), count_files=True
        )
        columns = (
            "league_id",
            "new_files",
            "caught_up_files",
            "facts",
            "standings_points",
        )
        return collect_sorted_rows(totals_df, *columns)

    landing_dir = tmp_path / "landing"
    drop(landing_dir / "league_id=1", "fixtures_2025-03-01.json", [fixture_json(1)])
    drop(landing_dir / "league_id=1", "fixtures_2025-03-02.json", [fixture_json(9)])
    drop(landing_dir / "league_id=1", "fixtures_2025-03-03.json.tmp", [fixture_json(8)])
    drop(landing_dir / "league_id=2", "fixtures_2025-03-02.json", "")
    responses = [
        api_response_row(1, "fixtures", 2, [fixture_json(2)]),
        api_response_row(2, "standings", 2, standings_with_points(6)),
    ]
    data.add(tables.API_RESPONSES, responses)
    assert run_refresh() == [(1, 2, 1, 2, 6), (2, 0, 1, 0, 0)]

    drop(
        landing_dir / "league_id=1",
        "standings_2025-03-01.json",
        standings_with_points(3),
    )
    assert run_refresh() == [(1, 2, 1, 2, 6)]
    assert run_refresh() == [(1, 2, 0, 2, 6)]
    assert collect_sorted_rows(warehouse.read(tables.FACT_MATCHES), "match_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.REJECTED_RECORDS), "league_id"
    ) == [(2,)]


def test_daily_refresh_loads_backlog_without_api_responses(spark, data, tmp_path):
    drop(
        landing_dir := tmp_path / "landing",
        "fixtures_2025-03-01.json",
        [fixture_json(1)],
    )
    data.add(tables.API_RESPONSES, [])
    totals_df = star_schema.daily_refresh(spark, data, landing_dir=str(landing_dir))
    assert collect_sorted_rows(totals_df, "league_id", "facts") == [(1, 1)]


@pytest.mark.parametrize("stops_at", [backlog.BATCH_FILES, backlog.LOADED_FILES])
def test_daily_refresh_recovers_from_failure_after_landing(
    spark, data, warehouse, tmp_path, fail_writing, stops_at
):
    landing_dir = tmp_path / "landing"
    drop(landing_dir, "fixtures_2025-03-01.json", [fixture_json(1)])
    drop(landing_dir, "fixtures_2025-03-02.json", [fixture_json(9)])
    responses_df = build_dataframe(
        spark,
        tables.API_RESPONSES,
        [api_response_row(1, "fixtures", 2, [fixture_json(2)])],
    )
    fail_writing(stops_at)
    with pytest.raises(OSError, match="simulated stop"):
        failing_job = RefreshJob(warehouse, ingestion.LOAD_TIME, retries=0)
        failing_job.from_responses(
            responses_df, Warehouse.at(spark, str(landing_dir)), league_id=1
        )

    data.add(
        tables.API_RESPONSES, [api_response_row(2, "fixtures", 3, [fixture_json(3)])]
    )
    star_schema.daily_refresh(
        spark, data, warehouse.root, str(landing_dir), league_id=1
    )
    assert collect_sorted_rows(warehouse.read(tables.FACT_MATCHES), "match_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_flat_folders_use_configured_league_regardless_of_name(
    spark, warehouse, tmp_path
):
    def run_refresh(league_by_folder: dict) -> list:
        report_df = star_schema.league_folder_refresh(
            spark, league_by_folder, warehouse.root
        )
        return collect_sorted_rows(
            report_df, "league_id", "team", "origin", "pts", "top_scorer_id"
        )

    first_dir = tmp_path / "z [é] 100%"
    second_dir = tmp_path / "league_id=9"
    drop(
        first_dir,
        "fixtures_2025-03-01.json",
        [fixture_json(1, goals=(2, 0), league=None)],
    )
    drop(first_dir, "standings_2025-03-01.json", standings_with_points(3))
    drop(
        first_dir,
        "topscorers_2025-03-01.json",
        [scorer_json(3), scorer_json(4, assists=1)],
    )
    drop(
        second_dir,
        "fixtures_2025-03-01.json",
        [fixture_json(1), fixture_json(2, league=2)],
    )
    drop(second_dir, "standings_2025-03-01.json", "")
    computed_rows = [("Alder", "computed", 3, None), ("Birch", "computed", 0, None)]
    other_league_rows = [
        (league, *row) for league in (None, 2) for row in computed_rows
    ]
    league_by_folder = {f"{second_dir}/": 2, str(first_dir): 1}
    assert run_refresh(league_by_folder) == sort_rows(
        [*other_league_rows, (1, "Alder", "official", 3, 4)]
    )

    drop(first_dir, "standings_2025-03-01.json", standings_with_points(6))
    assert run_refresh(league_by_folder) == sort_rows(
        [*other_league_rows, (1, "Alder", "official", 6, 4)]
    )
    assert collect_sorted_rows(
        warehouse.read(tables.REJECTED_RECORDS), "league_id", "pos"
    ) == [(2, -1)]
    assert warehouse.read(tables.FACT_MATCHES).count() == 2
    with pytest.raises(ValueError, match="has no league"):
        run_refresh({str(first_dir): None})


def test_packs_small_files_into_few_partitions_without_changing_session_config(
    spark, tmp_path
):
    file_count = 400 * spark.sparkContext.defaultParallelism
    for n in range(file_count):
        drop(tmp_path, f"fixtures_{n}.json", "[]" if n else "")
    conf_before = spark.conf.getAll
    snapshots_df = LandingFolder(spark, str(tmp_path)).snapshots()
    assert snapshots_df.rdd.getNumPartitions() <= file_count / 100
    assert snapshots_df.count() == file_count
    assert spark.conf.getAll == conf_before


def test_file_listing_result_size_has_bounded_overhead_per_path(spark, tmp_path):
    # This many subfolders triggers Spark's distributed file listing.
    for n in range(4000):
        drop(tmp_path / str(n % 40), f"fixtures_{n}.json", "[]")
    stages = sum(
        collect_stage_metrics(spark, lambda: LandingFolder(spark, str(tmp_path))), []
    )
    total_path_length = sum(len(str(path)) for path in tmp_path.rglob("*.json"))
    assert (
        total_path_length
        < sum(stage.resultSize() for stage in stages)
        < total_path_length + 4000 * 140
    )
