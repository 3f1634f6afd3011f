"""Entry points for warehouse maintenance: status, compaction, repairs and migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import tables
from touchline.jobs import backlog, repairs, staging
from touchline.jobs.star import summarize
from touchline.operators.repairs import build_key_report
from touchline.plans._inputs import read_matches_with_fallback
from touchline.sources.inputs import read_table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import live_tables, overdue, serving

_APPENDED_TO = (
    *tables.STAGING,
    tables.REJECTED_RECORDS,
    tables.LOAD_LOG,
    *tables.STAR,
    live_tables.MATCH_REVISIONS,
    live_tables.LIVE_TABLES,
    backlog.LOADED_FILES,
    overdue.MATCH_DEADLINES,
    overdue.DEADLINES_BY_DAY,
    overdue.RESULT_TIMES,
    overdue.OVERDUE_RESULTS,
    serving.STREAMED_ANSWERS,
)


def warehouse_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return row counts for the seven warehouse tables without modifying them."""
    return summarize(Warehouse.at(spark, warehouse_dir))


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, min_writes: int = 32
) -> DataFrame:
    """Compact each table with many appends into a single write, and list the superseded folders.

    Jobs compact automatically at 64 writes; running this off-peak saves them that cost. Nothing is
    deleted: the listed folders can be removed once no job is reading them or waiting to resume.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    for table in _APPENDED_TO:
        warehouse.compact(table, min_writes)
    return spark.createDataFrame(
        [(path,) for path in warehouse.superseded()], "folder string"
    )


def repair_fact_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Reconcile the fact table with the final scores in `fixture_feed`, and report the changes.

    Fact loads are append-only, so late scores, corrections and duplicate ids accumulate. This
    corrects staging and rebuilds the star schema from it. Returns each match in the old or new
    fact table with its `action`: removed, added, corrected, deduplicated or kept. Rerun it if
    interrupted.
    """
    warehouse = _open_star_warehouse(spark, warehouse_dir)
    fixture_feed = read_table(spark, data_dir, tables.FIXTURE_FEED)
    staged_matches = read_matches_with_fallback(warehouse, data_dir)
    corrected_matches = staging.apply_corrections(
        warehouse, staged_matches, fixture_feed
    )
    return repairs.rebuild_star_schema(warehouse, corrected_matches)


def migrate_team_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Migrate the star schema to 64-bit team keys, resolving 31-bit key collisions.

    All subsequent loads use the new keys. The migration is idempotent, and rerunning it completes
    an interrupted run. Returns each team's old and new key, with its fact count.
    """
    warehouse = _open_star_warehouse(spark, warehouse_dir)
    repairs.widen_team_keys(warehouse, read_matches_with_fallback(warehouse, data_dir))
    source_tables = (tables.DIM_TEAMS, tables.TEAM_KEY_CHANGES, tables.FACT_MATCHES)
    return build_key_report(*map(warehouse.read, source_tables))


def _open_star_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    warehouse = Warehouse.at(spark, warehouse_dir)
    if not warehouse.exists(tables.FACT_MATCHES):
        raise FileNotFoundError(f"The warehouse {warehouse_dir} has no fact table.")
    return warehouse
