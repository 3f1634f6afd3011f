"""Input readers shared by the entry points."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline import tables
from touchline.execution import run_concurrently
from touchline.operators import feeds, quality
from touchline.sources.filesystem import Folder
from touchline.sources.inputs import has_table, read_table, ensure_min_parallelism
from touchline.sources.landing import LandingFolder
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table


def staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.RAW_MATCHES).select(*tables.MATCH_COLUMNS)


def read_matches_with_fallback(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read staged matches from the warehouse, falling back to `data_dir` if the table is missing."""
    if warehouse.exists(tables.RAW_MATCHES):
        return warehouse.read(tables.RAW_MATCHES)
    return read_table(warehouse.spark, data_dir, tables.RAW_MATCHES)


def read_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_clean(staged_matches(spark, data_dir))


def read_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_contests(staged_matches(spark, data_dir))


def read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, tables.API_RESPONSES), "response_id"
    )


def read_landed_snapshots(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    league_id: int | None = None,
    needs_leagues: bool = False,
) -> DataFrame:
    """Read snapshots from `landing_dir` if provided, otherwise from the `snapshot_files` table."""
    if landing_dir:
        folder = LandingFolder(spark, landing_dir, league_id)
        if needs_leagues:
            folder.require_leagues()
        return folder.snapshots()
    files = read_table(spark, data_dir, tables.SNAPSHOT_FILES)
    return feeds.snapshots_from_files(ensure_min_parallelism(files, "file_id"))


def open_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *staging_tables: Table,
) -> Warehouse:
    """Open a warehouse and create missing staging tables, seeded from `data_dir` or else empty."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    # Fail fast: a mistyped path would create empty tables that later runs would never seed.
    if data_dir != warehouse_dir and not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"The data folder {data_dir} does not exist.")

    def ensure_table(table: Table) -> None:
        has_seed_data = has_table(spark, data_dir, table)
        warehouse.create(
            table, read_table(spark, data_dir, table) if has_seed_data else None
        )

    run_concurrently(spark, *(partial(ensure_table, table) for table in staging_tables))
    return warehouse
