"""Tests for repeated, skipped and concurrent daily runs, and the cost of small batches."""

import re
import uuid
from pathlib import Path

import pytest

from tests.builders import (
    DataFolder,
    fixture_feed_row,
    api_response_row,
    standings_entry_json,
    fixture_json,
    build_dataframe,
    snapshot_file_row,
    standings_json,
)
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.execution import run_concurrently
from touchline.operators import feeds, responses
from touchline.plans import ingestion, reports, star_schema
from touchline.sources import landing
from touchline.sources import warehouse as warehouses
from touchline.sources.inputs import read_table
from touchline.sources.warehouse import ConcurrentWriteError, Warehouse
from touchline.streaming import live_tables, loads, overdue
from touchline.tables import DIM_LEAGUES as LEAGUES


def test_latest_response_takes_precedence_despite_lower_id(spark, data, warehouse):
    for response_id, hour, points in [(9, 6, 3), (3, 18, 6)]:
        payload = [standings_json([standings_entry_json("Alder", points)])]
        data.add(
            tables.API_RESPONSES,
            [api_response_row(response_id, "standings", 1, payload, hour=hour)],
        )
        totals = star_schema.daily_refresh(spark, data, warehouse.root)
        assert collect_sorted_rows(totals, "standings_points") == [(points,)]


def test_landed_but_unloaded_day_is_backfilled_once(spark, warehouse, tmp_path):
    daily_inputs = [DataFolder(tmp_path / f"day-{day}") for day in (1, 2, 3)]
    for day, data in enumerate(daily_inputs, 1):
        data.add(
            tables.API_RESPONSES,
            [api_response_row(day, "fixtures", day, [fixture_json(day)])],
        )
    ingestion.extract_snapshots(
        spark, daily_inputs[0], landing_dir := str(tmp_path / "landing")
    )
    for day in (2, 3):
        totals = star_schema.daily_refresh(
            spark, daily_inputs[day - 1], warehouse.root, landing_dir
        )
        assert collect_sorted_rows(totals, "staged_matches", "facts") == [(day, day)]
        assert warehouse.read(tables.LOAD_LOG).count() == day


def test_only_one_concurrent_writer_commits(spark, warehouse):
    writers = [Warehouse.at(spark, warehouse.root) for _ in range(4)]
    new_dfs = [
        spark.range(5).toDF("league_id").subtract(writer.read(LEAGUES))
        for writer in writers
    ]

    def try_append(writer, df):
        try:
            return writer.append(LEAGUES, df).count()
        except ConcurrentWriteError:
            return 0

    steps = (lambda pair=pair: try_append(*pair) for pair in zip(writers, new_dfs))
    assert sorted(run_concurrently(spark, *steps)) == [0, 0, 0, 5]
    assert warehouse.read(LEAGUES).count() == 5


def test_writer_crash_after_claiming_version_does_not_block_table(spark, warehouse):
    warehouse.append(LEAGUES, spark.range(1).toDF("league_id"))
    next(Path(warehouse.root).rglob("_SUCCESS")).unlink()
    second_df = spark.range(1, 2).toDF("league_id")
    with pytest.raises(ConcurrentWriteError):
        warehouse.append(LEAGUES, second_df)
    warehouse.append(LEAGUES, second_df)
    assert collect_sorted_rows(warehouse.read(LEAGUES)) == [(0,), (1,)]


def test_read_scans_bounded_number_of_writes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "MAX_WRITES", 4)
    for points in range(10):
        entry = {"league_id": points % 2, "team_name": "Alder", "points": points}
        warehouse.append(
            tables.RAW_STANDINGS, build_dataframe(spark, tables.RAW_STANDINGS, [entry])
        )
        assert len(warehouse.writes(tables.RAW_STANDINGS)) < 4
    assert collect_sorted_rows(
        warehouse.read(tables.RAW_STANDINGS), "league_id", "points"
    ) == [(0, 8), (1, 9)]


def collect_stage_metrics(spark, action) -> list:
    """Run an action and return its Spark stage metrics, grouped by job."""
    sc = spark.sparkContext
    job_group = f"measured-{uuid.uuid4().hex}"
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    status_store = sc._jsc.sc().statusStore()
    return [
        [status_store.lastStageAttempt(stage_id) for stage_id in job.stageIds]
        for job in jobs
    ]


def archive_rows(league_ids: range, snapshot_day: int) -> list[dict]:
    """Build 50 rows per league that fit the fixture, standings and scorer feed schemas."""
    return [
        {
            **fixture_feed_row(
                n,
                league_id * 1000 + n,
                snapshot_day,
                "FT" if (n + snapshot_day) % 2 else "NS",
            ),
            "league_id": league_id,
            "teams": {"home": f"Club {n}", "away": "Birch"},
            "player_id": n,
            "stats": [{"goals": snapshot_day}],
            "standings": [[{"team_name": f"Club {n}", "points": snapshot_day}]],
        }
        for league_id in league_ids
        for n in range(50)
    ]


def append_facts(warehouse, fixtures):
    loads.append_final_results(
        warehouse, fixtures, tables.FACT_KEYS.empty(warehouse.spark)
    )


@pytest.mark.parametrize(
    "apply_batch, source",
    [
        (append_facts, tables.FIXTURE_FEED),
        (live_tables.update_tables, tables.FIXTURE_FEED),
        (overdue.update_alerts, tables.FIXTURE_FEED),
        (loads.upsert_standings, tables.STANDINGS_FEED),
        (loads.upsert_scorers, tables.SCORER_FEED),
    ],
)
def test_single_league_batch_avoids_full_scan_and_rewrite(
    spark, data, warehouse, apply_batch, source
):
    data.add(source, archive_rows(range(1000), 20))
    # Use small Parquet pages so that a small table simulates a large one.
    spark.conf.set("parquet.page.row.count.limit", "100")
    try:
        apply_batch(warehouse, read_table(spark, data, source))
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    batch_df = build_dataframe(spark, source, archive_rows(range(500, 501), 21))
    stages = sum(
        collect_stage_metrics(spark, lambda: apply_batch(warehouse, batch_df)), []
    )
    assert 0 < sum(stage.inputRecords() for stage in stages) < 5000
    assert 0 < sum(stage.outputRecords() for stage in stages) < 300


def test_payloads_are_scanned_once_and_shuffled_at_most_once(spark, data, tmp_path):
    def get_physical_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    data.add(tables.SNAPSHOT_FILES, [snapshot_file_row(1, "fixtures", 1, [])])
    data.add(tables.API_RESPONSES, [api_response_row(1, "fixtures", 1, [])])
    snapshots = feeds.snapshots_from_files(
        read_table(spark, data, tables.SNAPSHOT_FILES)
    )
    assert re.findall(
        "FileScan|Exchange", get_physical_plan(feeds.parse(snapshots))
    ) == ["FileScan"]
    assert "StringStartsWith(file_name,fixtures_)" in get_physical_plan(
        feeds.parse(snapshots, [feeds.FIXTURES])
    )
    daily_snapshots = responses.build_daily_snapshots(
        read_table(spark, data, tables.API_RESPONSES)
    )
    assert re.findall("FileScan|Exchange", get_physical_plan(daily_snapshots)) == [
        "Exchange",
        "FileScan",
    ]
    (tmp_path / "fixtures_1.json").write_text("[]")
    landing_plan = get_physical_plan(
        landing.LandingFolder(spark, str(tmp_path)).snapshots()
    )
    assert "content" in re.search("Exchange|FileScan.*", landing_plan)[0]


def test_league_table_runs_at_most_seven_spark_jobs(spark, data_root):
    jobs = collect_stage_metrics(
        spark, lambda: reports.league_table(spark, str(data_root / "sf0.1")).collect()
    )
    assert len(jobs) <= 7
