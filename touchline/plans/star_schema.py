"""Entry points for building the star schema from staging and running end-to-end refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables
from touchline.execution import run_concurrently, materialize
from touchline.jobs.refresh import RefreshJob
from touchline.jobs.repairs import widen_team_keys
from touchline.jobs.staging import ORDER_BY_DATE_AND_LEAGUE
from touchline.jobs.star import build_star, has_wide_keys, summarize
from touchline.operators import quality, scorers, standings, star, summaries
from touchline.plans._inputs import (
    read_clean_matches,
    read_landed_snapshots,
    staged_matches,
    open_seeded_warehouse,
)
from touchline.plans.ingestion import LOAD_TIME
from touchline.sources.database import Database
from touchline.sources.inputs import has_table, read_table
from touchline.sources.landing import open_league_folders
from touchline.sources.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Label each staged match as clean or with the first data quality check it fails.

    Valid rows are written to `clean_matches` and invalid rows to `dropped_matches`, so no rows are
    silently discarded.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    matches = staged_matches(spark, data_dir)
    checked_df = matches.withColumn("verdict", quality.quality_verdict())
    clean_df, dropped_df = run_concurrently(
        spark,
        lambda: warehouse.replace(tables.CLEAN_MATCHES, quality.filter_clean(matches)),
        lambda: warehouse.replace(
            tables.DROPPED_MATCHES, checked_df.filter(F.col("verdict") != quality.CLEAN)
        ),
    )
    written_df = clean_df.withColumn("verdict", F.lit(quality.CLEAN)).unionByName(
        dropped_df
    )
    return written_df.select("match_id", "league_id", "verdict")


def dim_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the team dimension with each team in the clean matches and its surrogate key.

    The key is a hash of the team name, so existing fact rows still join after a rebuild.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    teams = star.build_team_dimension(
        read_clean_matches(spark, data_dir), has_wide_keys(warehouse)
    )
    return warehouse.replace(tables.DIM_TEAMS, teams)


def dim_leagues(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the league dimension."""
    leagues = star.build_league_dimension(read_clean_matches(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).replace(tables.DIM_LEAGUES, leagues)


def dim_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension with each match date, its key and its calendar attributes."""
    dates = star.build_date_dimension(read_clean_matches(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).replace(tables.DIM_DATES, dates)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    wide_keys: bool = False,
) -> DataFrame:
    """Build the three dimensions and the fact table from staged matches; return the fact table.

    `wide_keys` first migrates the warehouse to 64-bit team keys, as `migrate_team_keys` does.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    matches = staged_matches(spark, data_dir)
    if wide_keys:
        widen_team_keys(warehouse, matches)
    return build_star(warehouse, matches)


def build_star_in_database(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    connections: int = Database.connections,
) -> DataFrame:
    """Build the star schema in a JDBC database from its `raw_matches`; return the fact table."""
    database = Database(spark, url, properties or {}, connections)
    if not database.exists(tables.RAW_MATCHES):
        raise LookupError(f"The database has no table {tables.RAW_MATCHES.name}.")
    # Read once so all four tables use a consistent snapshot, even during concurrent staging loads.
    return build_star(database, materialize(database.read(tables.RAW_MATCHES)))


def incremental_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the clean matches missing from the fact table, and return the appended rows.

    New matches are detected by id rather than date, so late arrivals load without duplicates.
    If `data_dir` contains `fact_keys`, those matches were loaded elsewhere and are also skipped.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    existing_keys = warehouse.read(tables.FACT_MATCHES).select("match_id")
    if has_table(spark, data_dir, tables.FACT_KEYS):
        existing_keys = existing_keys.union(
            read_table(spark, data_dir, tables.FACT_KEYS)
        )
    facts = star.facts(
        read_clean_matches(spark, data_dir), wide_keys=has_wide_keys(warehouse)
    )
    return warehouse.append(
        tables.FACT_MATCHES, star.filter_new_facts(facts, existing_keys)
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    run_id: str | None = None,
    league_id: int | None = None,
    count_files: bool = False,
) -> DataFrame:
    """Run the daily pipeline from API responses to the star schema; return totals per league.

    Also loads unprocessed landing files from earlier runs or a collector, so it catches up
    automatically after a failed run. `count_files` adds the number of snapshots this run landed
    (`new_files`) and the number of backlog snapshots it loaded (`caught_up_files`).
    """
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables.STAGING)
    has_fallback = has_table(spark, data_dir, tables.FALLBACK_FIXTURES)
    files = RefreshJob(warehouse, loaded_at, run_id).from_responses(
        read_table(spark, data_dir, tables.API_RESPONSES),
        Warehouse.at(spark, landing_dir or warehouse.path("landing")),
        read_table(spark, data_dir, tables.FALLBACK_FIXTURES) if has_fallback else None,
        league_id,
    )
    table_dfs = map(warehouse.read, (*tables.STAGING, tables.FACT_MATCHES))
    return summaries.compute_control_totals(*table_dfs, files if count_files else None)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    run_id: str | None = None,
    league_id: int | None = None,
) -> DataFrame:
    """Refresh staging and the star schema from existing landing files; return table row counts."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables.STAGING)
    snapshots = read_landed_snapshots(
        spark, data_dir, landing_dir, league_id, needs_leagues=True
    )
    RefreshJob(warehouse, loaded_at, run_id).from_snapshots(snapshots)
    return summarize(warehouse)


def league_folder_refresh(
    spark: SparkSession,
    folders: dict[str, int | None],
    warehouse_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh a warehouse from flat per-league folders, and return the league standings.

    `folders` maps each folder to its league id, which standings and scorer files do not include.
    The id is optional for fixture-only folders. All files are reread, so changes are picked up.
    Returns the same result as `standings_report`, plus the league's `top_scorer_id` in each row.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    landing_files = open_league_folders(spark, folders)
    landing_files.require_leagues()
    RefreshJob(warehouse, loaded_at, run_id).from_snapshots(
        landing_files.snapshots(), ORDER_BY_DATE_AND_LEAGUE
    )
    matches, official_df, staged_scorers = map(warehouse.read, tables.STAGING)
    top_scorers = scorers.get_top_scorers(staged_scorers, count=1).withColumnRenamed(
        "player_id", "top_scorer_id"
    )
    top_scorers = materialize(top_scorers.select("league_id", "top_scorer_id"))
    return standings.resolve_standings(official_df, matches).join(
        top_scorers, "league_id", "left"
    )


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
    league_id: int | None = None,
) -> DataFrame:
    """Test recovery by stopping a refresh from landing files before the fact load, then resuming.

    The resumed job uses only the warehouse path and run id to recover. Returns the fact table.
    """
    snapshots = read_landed_snapshots(
        spark, data_dir, landing_dir, league_id, needs_leagues=True
    )
    interrupted_job = RefreshJob(Warehouse.at(spark, warehouse_dir), loaded_at)
    interrupted_job.from_snapshots(snapshots, until="dimensions")

    reopened_warehouse = Warehouse.at(spark, interrupted_job.warehouse.root)
    RefreshJob(reopened_warehouse, loaded_at, interrupted_job.run_id).from_snapshots(
        snapshots
    )
    return reopened_warehouse.read(tables.FACT_MATCHES)


def warehouse_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return row counts for the seven warehouse tables, with 0 for any missing table.

    Without `warehouse_dir`, a new warehouse is first built from the staging tables in `data_dir`.
    """
    if warehouse_dir:
        return summarize(Warehouse.at(spark, warehouse_dir))
    warehouse = open_seeded_warehouse(spark, data_dir, None, *tables.STAGING)
    build_star(warehouse, warehouse.read(tables.RAW_MATCHES))
    return summarize(warehouse)
