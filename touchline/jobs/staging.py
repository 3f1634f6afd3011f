"""Load snapshots and archives into the three staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import run_concurrently, materialize
from touchline.functions.times import timestamp_ntz_literal
from touchline.operators import archives, feeds, merges, quality
from touchline.operators.feeds import Feed
from touchline.operators.keyed import (
    prune_by_key_ranges,
    union_by_name,
    filter_new_keys,
)
from touchline.sources.warehouse import Warehouse
from touchline.tables import (
    LOAD_LOG,
    RAW_MATCHES,
    RAW_STANDINGS,
    RAW_TOPSCORERS,
    RECORD_ARCHIVE,
    REJECTED_RECORDS,
    Table,
)

# File sort orders, which determine the first record of a match and the first name of a player.
ORDER_BY_NAME = ("file_name", "file_id")
ORDER_BY_DATE_AND_LEAGUE = ("file_name", "league_id")
ORDER_BY_ARRIVAL = ("landed_at", "file_id")

# Corrections write an extra `action` column, which readers of the staging table ignore.
_CORRECTED_MATCHES = Table(RAW_MATCHES.name, {**RAW_MATCHES.types, "action": "string"})


def load_snapshots(
    warehouse: Warehouse,
    snapshots: DataFrame,
    loaded_at: datetime,
    order: Sequence[str] = ORDER_BY_NAME,
    only: Sequence[Feed] = feeds.FEEDS,
    scored_only: bool = False,
    also_update: Sequence[str] = (),
) -> DataFrame:
    """Merge snapshots into staging, quarantine invalid records and return the per-file load log.

    Each file is read once, and a bad record does not affect the others. New matches are inserted,
    standings are overwritten, and scorer counts are updated. Reloading leaves values unchanged.
    A match always keeps its first record; `scored_only` skips records without a score.
    An existing scorer's `player_name` and `team` are updated only if listed in `also_update`.
    """
    spark = warehouse.spark
    if warehouse.finished(LOAD_LOG):
        return warehouse.written(LOAD_LOG)

    parsed = materialize(feeds.parse(snapshots, only), "feed")

    def load_feed(feed: Feed) -> DataFrame:
        """Load a feed's accepted records and return the source file of each one written."""
        records = feeds.accepted(parsed, feed).withColumns(
            {
                "turn": F.struct(*(f"file.{column}" for column in order), "pos"),
                "fetched_at": timestamp_ntz_literal(loaded_at),
            }
        )
        if feed is feeds.FIXTURES:
            eligible = records.filter(quality.has_score()) if scored_only else records
            records = _insert_matches(warehouse, eligible)
        elif feed is feeds.STANDINGS:
            upsert_standings(warehouse, records)
        else:
            upsert_scorers(warehouse, records, ["turn"], also_update)
        return records.select("source.file_name", "source.file_id")

    _, *written = run_concurrently(
        spark,
        lambda: quarantine(warehouse, feeds.get_rejected_records(parsed)),
        *(partial(load_feed, feed) for feed in only),
    )
    written_counts = (
        union_by_name(written)
        .groupBy("file_name", "file_id")
        .agg(F.count("*").alias("written"))
    )
    load_log = feeds.count_records_per_file(parsed).join(
        written_counts, ["file_name", "file_id"], "left"
    )
    load_log = load_log.fillna(0, "written").withColumn(
        "loaded_at", timestamp_ntz_literal(loaded_at)
    )
    return warehouse.append(LOAD_LOG, load_log)


def quarantine(warehouse: Warehouse, rejects: DataFrame) -> None:
    """Append rejected records not yet in quarantine. A rewritten file may contain new ones."""
    existing = prune_by_key_ranges(warehouse.read(REJECTED_RECORDS), rejects, "file_id")
    new_rejects = filter_new_keys(
        rejects, existing, ["file_name", "file_id", "pos", "record"]
    )
    warehouse.append(REJECTED_RECORDS, new_rejects.hint("rebalance"))


def upsert_standings(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert standings that are newer than the team's existing row. Other leagues are unchanged."""
    existing = prune_by_key_ranges(warehouse.read(RAW_STANDINGS), updates, "league_id")
    warehouse.append(RAW_STANDINGS, merges.upsert_standings(existing, updates))


def upsert_scorers(
    warehouse: Warehouse,
    updates: DataFrame,
    order_by: Sequence[str],
    also_update: Sequence[str] = (),
) -> None:
    """Upsert scorers into staging. See `merges.upsert_scorers` for the merge rules."""
    existing = prune_by_key_ranges(warehouse.read(RAW_TOPSCORERS), updates, "league_id")
    warehouse.append(
        RAW_TOPSCORERS, merges.upsert_scorers(existing, updates, order_by, also_update)
    )


def archive_records(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Write every landed record to the archive in load order; quarantine unreadable files."""
    records, unreadable = feeds.index_in_load_order(snapshots)
    archived, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(RECORD_ARCHIVE, records),
        lambda: quarantine(warehouse, unreadable),
    )
    return archived


def load_finished(warehouse: Warehouse, fixture_feed: DataFrame) -> DataFrame:
    """Stage the first finished record of each new match and return the inserted rows."""
    finished = archives.get_fixture_records(fixture_feed).filter(archives.is_finished())
    new_matches = merges.get_new_matches(
        warehouse.read(RAW_MATCHES), finished, archives.SNAPSHOT_ORDER
    )
    return warehouse.append(
        RAW_MATCHES, archives.with_lineage(new_matches, feeds.FIXTURES.name)
    )


def apply_corrections(
    warehouse: Warehouse, staged: DataFrame, fixture_feed: DataFrame
) -> DataFrame:
    """Write `staged` with the archive's final scores, and return it with each row's `action`."""
    final_records = archives.with_lineage(
        archives.get_final_records(fixture_feed), feeds.FIXTURES.name
    )
    return warehouse.replace(
        _CORRECTED_MATCHES, merges.correct_matches(staged, final_records)
    )


def _insert_matches(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    existing = prune_by_key_ranges(warehouse.read(RAW_MATCHES), records, "match_id")
    return warehouse.append(
        RAW_MATCHES, merges.get_new_matches(existing, records, ["turn"])
    )
