"""Entry points for ingesting API responses and landing files into the staging tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables
from touchline.execution import materialize
from touchline.functions.file_names import snapshot_date_of
from touchline.jobs import extract, staging
from touchline.operators import archives, feeds, responses
from touchline.plans._inputs import (
    read_landed_snapshots,
    read_api_responses,
    read_matches_with_fallback,
    open_seeded_warehouse,
)
from touchline.sources.inputs import has_table, read_table
from touchline.sources.landing import LandingFolder
from touchline.sources.warehouse import Warehouse

# A fixed default keeps library calls deterministic. The CLI passes the current time.
LOAD_TIME = datetime(2025, 7, 1)


def response_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged API responses into one row per record, with its position.

    Failed calls and invalid response bodies produce no rows. Useful for inspecting raw API data.
    """
    return responses.explode_responses(read_api_responses(spark, data_dir))


def extract_snapshots(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Write the latest response per day, league and feed as JSON, and list the snapshots written.

    Loads read from the landing folder, so they can be rerun without using API quota. If `data_dir`
    contains `fallback_fixtures`, they are used when a fixtures call returns no data.
    """
    has_fallback = has_table(spark, data_dir, tables.FALLBACK_FIXTURES)
    snapshots = extract.land_snapshots(
        Warehouse.at(spark, landing_dir),
        read_table(spark, data_dir, tables.API_RESPONSES),
        read_table(spark, data_dir, tables.FALLBACK_FIXTURES) if has_fallback else None,
    )
    record_count = F.col("size").alias("records")
    return snapshots.select(
        "league_id", "feed", "snapshot_date", "response_id", "origin", record_count
    )


def archive_landing(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy all landing records to `record_archive`, numbered in load order.

    Small JSON files are slow to query, so the archive is Parquet, partitioned by feed and date.
    """
    snapshots = LandingFolder(spark, landing_dir).snapshots()
    return staging.archive_records(Warehouse.at(spark, warehouse_dir), snapshots)


def flatten_fixtures(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Flatten valid fixture records into typed columns without merging them."""
    return _flatten_records(
        read_landed_snapshots(spark, data_dir, landing_dir), feeds.FIXTURES
    )


def flatten_standings(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    league_id: int | None = None,
) -> DataFrame:
    """Flatten valid standings records into typed columns without merging them."""
    return _flatten_records(
        read_landed_snapshots(spark, data_dir, landing_dir, league_id), feeds.STANDINGS
    )


def flatten_scorers(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    league_id: int | None = None,
) -> DataFrame:
    """Flatten valid scorer records into typed columns without merging them."""
    return _flatten_records(
        read_landed_snapshots(spark, data_dir, landing_dir, league_id), feeds.TOPSCORERS
    )


def reject_malformed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    league_id: int | None = None,
) -> DataFrame:
    """Quarantine and return the records a load would reject, without loading staging.

    Each invalid record is written to `rejected_records` with its raw JSON. Unreadable files are
    recorded at position -1.
    """
    snapshots = read_landed_snapshots(spark, data_dir, landing_dir, league_id)
    rejected_records = materialize(feeds.get_rejected_records(feeds.parse(snapshots)))
    staging.quarantine(Warehouse.at(spark, warehouse_dir), rejected_records)
    return rejected_records.select("file_id", "pos", "feed", "reason")


def load_fixtures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    scored_only: bool = False,
) -> DataFrame:
    """Insert new matches from the fixture snapshots into staging, and return the staging table.

    The first record for each match is kept. `scored_only` skips records without a score.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, tables.RAW_MATCHES
    )
    snapshots = read_landed_snapshots(spark, data_dir, landing_dir)
    staging.load_snapshots(
        warehouse, snapshots, loaded_at, only=[feeds.FIXTURES], scored_only=scored_only
    )
    return warehouse.read(tables.RAW_MATCHES).drop(*tables.LINEAGE)


def load_standings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    league_id: int | None = None,
) -> DataFrame:
    """Upsert the latest official standings into staging, and return the staging table."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, tables.RAW_STANDINGS
    )
    snapshots = read_landed_snapshots(
        spark, data_dir, landing_dir, league_id, needs_leagues=True
    )
    staging.load_snapshots(warehouse, snapshots, loaded_at, only=[feeds.STANDINGS])
    return warehouse.read(tables.RAW_STANDINGS).drop(*tables.LINEAGE)


def load_scorers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    league_id: int | None = None,
    update_names: bool = False,
    update_clubs: bool = False,
) -> DataFrame:
    """Upsert scorer statistics from the landing files into staging, and return the staging table.

    A player's original name and club are preserved unless `update_names` or `update_clubs` is set.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, tables.RAW_TOPSCORERS
    )
    snapshots = read_landed_snapshots(
        spark, data_dir, landing_dir, league_id, needs_leagues=True
    )
    extra_update_cols = ["player_name"] * update_names + ["team"] * update_clubs
    staging.load_snapshots(
        warehouse,
        snapshots,
        loaded_at,
        only=[feeds.TOPSCORERS],
        also_update=extra_update_cols,
    )
    return warehouse.read(tables.RAW_TOPSCORERS).drop(*tables.LINEAGE)


def load_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    league_id: int | None = None,
) -> DataFrame:
    """Merge the landing files of all feeds into staging, and return this load's `load_log`.

    The log has one row per file with total, rejected and written record counts. A fixture counts
    as written only if its match was new.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables.STAGING)
    snapshots = read_landed_snapshots(
        spark, data_dir, landing_dir, league_id, needs_leagues=True
    )
    return staging.load_snapshots(warehouse, snapshots, loaded_at).drop(
        "file_name", "loaded_at"
    )


def load_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    league_id: int | None = None,
) -> DataFrame:
    """Load all three feeds, and aggregate the load log by feed and snapshot date."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables.STAGING)
    snapshots = read_landed_snapshots(
        spark, data_dir, landing_dir, league_id, needs_leagues=True
    )
    load_log = staging.load_snapshots(warehouse, snapshots, loaded_at)
    return load_log.groupBy(
        "feed", snapshot_date_of(F.col("file_name")).alias("snapshot_date")
    ).agg(
        F.count("*").alias("files"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        *(F.sum(column).alias(column) for column in ("records", "rejected", "written")),
    )


def dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived record for each match, with its occurrence count.

    A match appears in multiple snapshots, so counting archive rows would overcount matches.
    """
    return archives.deduplicate_fixtures(
        read_table(spark, data_dir, tables.FIXTURE_FEED)
    )


def load_finished_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert only new, finished matches into staging, and return the inserted rows.

    Staging is first-write-wins, so a match staged before kick-off would never get a score.
    """
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, tables.RAW_MATCHES
    )
    inserted = staging.load_finished(
        warehouse, read_table(spark, data_dir, tables.FIXTURE_FEED)
    )
    return inserted.drop(*tables.LINEAGE)


def merge_match_corrections(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's final scores into staging, inserting any missing matches.

    Regular loads never update a staged match, so use this to correct scores. Returns all staged
    matches; `action` indicates whether a row was inserted, updated or left unchanged.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    merged = staging.apply_corrections(
        warehouse,
        read_matches_with_fallback(warehouse, data_dir),
        read_table(spark, data_dir, tables.FIXTURE_FEED),
    )
    return merged.drop(*tables.LINEAGE)


def _flatten_records(snapshots: DataFrame, feed: feeds.Feed) -> DataFrame:
    valid_records = feeds.accepted(feeds.parse(snapshots, [feed]), feed)
    value_cols = (column for column in feed.columns if column != "league_id")
    return valid_records.select("file.file_id", "pos", "league_id", *value_cols)
