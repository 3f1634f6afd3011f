"""Reconstruct the history that staging overwrites, using the feed archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import tables
from touchline.operators import archives, history, scorers
from touchline.sources.inputs import read_table
from touchline.sources.warehouse import Warehouse


def fixture_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match field changed by a snapshot, with the old and new values.

    Shows when a kick-off was rescheduled, or when a score was first reported or corrected.
    """
    return history.detect_fixture_changes(_read_fixture_records(spark, data_dir))


def standings_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each team's rank, games and points as SCD Type 2 rows (`valid_from`, `valid_to`).

    Staging holds only the latest standings; this table supports point-in-time queries.
    """
    versions = history.build_standings_history(_read_standings_entries(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).replace(
        tables.STANDINGS_HISTORY, versions
    )


def rank_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished match with both teams' official ranks before the match date.

    `upset` is true where the lower-ranked team won.
    """
    entries = _read_standings_entries(spark, data_dir)
    return history.get_ranks_at_kickoff(_read_fixture_records(spark, data_dir), entries)


def scorer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each scorer's stats between consecutive snapshot dates.

    The feed provides only season totals, so these deltas show when the goals were scored.
    """
    scorer_feed = read_table(spark, data_dir, tables.SCORER_FEED)
    return scorers.compute_snapshot_deltas(archives.get_scorer_records(scorer_feed))


def _read_fixture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.get_fixture_records(
        read_table(spark, data_dir, tables.FIXTURE_FEED)
    )


def _read_standings_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.get_standings_entries(
        read_table(spark, data_dir, tables.STANDINGS_FEED)
    )
