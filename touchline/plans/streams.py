"""Streaming entry points. Each processes the files added since its last call, then returns.

Call one again with the same `warehouse_dir` to resume, after an interruption or on a schedule.
`files_per_batch` limits the micro-batch size. Files are processed oldest first, so jobs that
depend on arrival order need file modification times to match the order in which rows landed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables
from touchline.functions.file_names import snapshot_date_of
from touchline.jobs import backlog
from touchline.models.predictors import build_live_predictor
from touchline.operators.responses import compute_hourly_health
from touchline.plans._inputs import staged_matches, open_seeded_warehouse
from touchline.sources.inputs import has_table, read_table, stream_table
from touchline.sources.landing import LandingFolder
from touchline.sources.warehouse import Warehouse
from touchline.streaming import live_tables, loads, overdue, serving
from touchline.streaming.runner import run_available_batches, run_streaming_aggregate


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
    league_id: int | None = None,
) -> DataFrame:
    """Incrementally load new and modified files into the star schema and return the fact table.

    The batch refresh rereads every landed file; this parses each version of a file only once.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    if landing_dir:
        folder = LandingFolder(spark, landing_dir, league_id)
        folder.require_leagues()
        backlog.take_in(warehouse, folder, loads.fold_snapshots, files_per_batch)
    else:
        files = stream_table(spark, data_dir, tables.SNAPSHOT_FILES, files_per_batch)
        run_available_batches(files, warehouse, "refresh", loads.fold_files)
    return warehouse.read(tables.FACT_MATCHES)


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each match's first valid full-time record to the fact table and return the table.

    Later corrections are ignored. If `data_dir` has `fact_keys`, those matches were loaded
    elsewhere and are skipped.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    loaded_keys = tables.FACT_KEYS.empty(spark)
    if has_table(spark, data_dir, tables.FACT_KEYS):
        loaded_keys = read_table(spark, data_dir, tables.FACT_KEYS)
    fixtures = stream_table(spark, data_dir, tables.FIXTURE_FEED, files_per_batch)
    run_available_batches(
        fixtures,
        warehouse,
        "facts",
        partial(loads.append_final_results, loaded=loaded_keys),
    )
    return warehouse.read(tables.FACT_MATCHES)


def stream_standings_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert streamed standings into staging; `as_of` is each row's snapshot date.

    The latest snapshot wins regardless of arrival order, so late data cannot overwrite newer rows.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, tables.RAW_STANDINGS
    )
    standings = stream_table(spark, data_dir, tables.STANDINGS_FEED, files_per_batch)
    run_available_batches(standings, warehouse, "standings", loads.upsert_standings)
    return _with_as_of(warehouse.read(tables.RAW_STANDINGS))


def stream_scorers_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert streamed scorer lists into staging; `as_of` is the snapshot date of each row's stats.

    Stats come from the latest snapshot, while a player keeps their earliest name and club.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, tables.RAW_TOPSCORERS
    )
    scorers = stream_table(spark, data_dir, tables.SCORER_FEED, files_per_batch)
    run_available_batches(scorers, warehouse, "scorers", loads.upsert_scorers)
    return _with_as_of(warehouse.read(tables.RAW_TOPSCORERS))


def stream_league_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain league tables from each match's latest record in the fixture stream.

    When a score is corrected or withdrawn, the points it contributed are retracted.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    fixtures = stream_table(spark, data_dir, tables.FIXTURE_FEED, files_per_batch)
    run_available_batches(fixtures, warehouse, "live_tables", live_tables.update_tables)
    return live_tables.read_live_tables(warehouse)


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return one live prediction, or the outcome 'refused', for each streamed request.

    `streamed_answers` also stores the reason for a refusal.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    predictor = build_live_predictor(staged_matches(spark, data_dir))
    requests = stream_table(spark, data_dir, tables.MATCHUPS, files_per_batch)
    run_available_batches(
        requests,
        warehouse,
        "answers",
        partial(serving.answer_requests, predictor=predictor),
    )
    return warehouse.read(serving.STREAMED_ANSWERS).drop("verdict")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count streamed API calls per feed and hour: unanswered, failed, unusable and delivered."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    api_calls = stream_table(spark, data_dir, tables.API_RESPONSES, files_per_batch)
    run_streaming_aggregate(
        compute_hourly_health(api_calls), warehouse, serving.FETCH_HEALTH
    )
    return warehouse.read(serving.FETCH_HEALTH)


def stream_overdue_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return scheduled matches with no result after ten days, and when any late result arrived.

    These matches are missing from every table until someone follows up on them.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    fixtures = stream_table(spark, data_dir, tables.FIXTURE_FEED, files_per_batch)
    run_available_batches(fixtures, warehouse, "overdue_results", overdue.update_alerts)
    return warehouse.read(overdue.OVERDUE_RESULTS)


def _with_as_of(staged: DataFrame) -> DataFrame:
    as_of = snapshot_date_of(F.col("source.file_name"))
    return staged.withColumn("as_of", as_of).drop("fetched_at", *tables.LINEAGE)
