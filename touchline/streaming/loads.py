"""Micro-batch handlers that load staging and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize, scratch_scope
from touchline.functions.json_values import MAX_NAME_LENGTH
from touchline.functions.times import utc_now
from touchline.jobs import staging
from touchline.jobs.star import extend_star, has_wide_keys
from touchline.operators import archives, feeds, quality, star
from touchline.operators.keyed import first_per_key, prune_by_key_ranges
from touchline.sources.inputs import ensure_min_parallelism
from touchline.sources.warehouse import Warehouse
from touchline.tables import FACT_MATCHES, RAW_MATCHES, Table

# High-water mark: the last write of staged matches loaded into the star schema.
STAR_PROGRESS = Table("star_progress", {"staged_write": "bigint"})


def fold_files(run: Warehouse, files: DataFrame) -> None:
    """Load a batch of `snapshot_files` rows into staging and the star schema."""
    fold_snapshots(
        run, feeds.snapshots_from_files(ensure_min_parallelism(files, "file_id"))
    )


def fold_snapshots(run: Warehouse, snapshots: DataFrame) -> None:
    """Stage snapshots, then load all matches staged since the last batch into the star schema."""
    with scratch_scope():
        staging.load_snapshots(run, snapshots, utc_now(), staging.ORDER_BY_ARRIVAL)
    (high_water_mark,) = run.read(STAR_PROGRESS).first() or (0,)
    writes = run.writes(RAW_MATCHES)
    staged = run.read_writes(
        RAW_MATCHES, [number for number in writes if number > high_water_mark]
    )
    # This step is idempotent, so a replay can rerun it and pick up rows staged by other jobs.
    extend_star(run.for_run(None), quality.filter_clean(staged))
    run.replace(
        STAR_PROGRESS,
        run.spark.range(1).select(F.lit(max(writes)).alias("staged_write")),
    )


def append_final_results(
    warehouse: Warehouse, fixtures: DataFrame, loaded: DataFrame
) -> None:
    """Append each match's first valid final result, unless already in the fact table or `loaded`."""
    existing_ids = loaded.select("match_id").union(
        warehouse.read(FACT_MATCHES).select("match_id")
    )
    results = quality.filter_clean(
        archives.get_fixture_records(fixtures).filter(archives.is_full_time())
    )
    order = archives.ARRIVAL_ORDER
    facts = star.facts(results, *order, wide_keys=has_wide_keys(warehouse))
    deduped = materialize(first_per_key(facts, ["match_id"], order))
    warehouse.append(
        FACT_MATCHES,
        star.filter_new_facts(
            deduped, prune_by_key_ranges(existing_ids, deduped, "match_id")
        ),
    )


def upsert_standings(warehouse: Warehouse, standings_feed: DataFrame) -> None:
    """Upsert each team's latest entry, by snapshot order rather than arrival order."""
    entries = archives.get_standings_entries(standings_feed)
    entries = _with_load_metadata(
        entries.filter(F.length("team_name") <= MAX_NAME_LENGTH), feeds.STANDINGS
    )
    staging.upsert_standings(warehouse, entries)


def upsert_scorers(warehouse: Warehouse, scorer_feed: DataFrame) -> None:
    """Upsert each player's stats from the latest snapshot, and name and club from the earliest."""
    records = _with_load_metadata(
        archives.get_scorer_records(scorer_feed), feeds.TOPSCORERS
    )
    staging.upsert_scorers(
        warehouse, records.withColumn("named_by", F.col("source")), ["named_by"]
    )


def _with_load_metadata(records: DataFrame, feed: feeds.Feed) -> DataFrame:
    return archives.with_lineage(records, feed.name).withColumnRenamed(
        "landed_at", "fetched_at"
    )
