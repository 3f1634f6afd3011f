"""Alerts for scheduled matches whose final result does not arrive in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import run_concurrently, materialize
from touchline.functions.times import timestamp_ntz_literal
from touchline.operators import archives
from touchline.operators.keyed import first_per_key, prune_by_key_ranges, union_by_name
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table

GRACE_DAYS = 10

_DEADLINE_TYPES = {
    "match_id": "bigint",
    "league_id": "bigint",
    "due_at": "timestamp_ntz",
}
_RESULT_TYPES = {"match_id": "bigint", "result_at": "timestamp_ntz"}

# One row per match in each table, from its first scheduled record and first result respectively.
MATCH_DEADLINES = Table("match_deadlines", _DEADLINE_TYPES, sorted_by="match_id")
RESULT_TIMES = Table("result_times", _RESULT_TYPES, sorted_by="match_id")
# A copy of the deadlines, sorted by due date for range scans.
DEADLINES_BY_DAY = Table(
    "deadlines_by_day", {**_DEADLINE_TYPES, "due_day": "date"}, sorted_by="due_day"
)
FEED_CLOCK = Table("fixture_feed_clock", {"landed_at": "timestamp_ntz"})
OVERDUE_RESULTS = Table(
    "overdue_results",
    {**_DEADLINE_TYPES, **_RESULT_TYPES},
    sorted_by="match_id",
    key=("match_id",),
)


def update_alerts(
    warehouse: Warehouse, fixtures: DataFrame, grace_days: int = GRACE_DAYS
) -> None:
    """Create alerts for newly overdue matches and update existing alerts with late results.

    Batches must arrive in landing order. The current time is the latest `landed_at` seen, not the
    system clock, so a backfill raises the same alerts as the live stream did. Only matches with
    a new deadline or result, and those whose deadline expires during the batch, are checked.
    """
    records = archives.get_fixture_records(fixtures)
    is_scheduled = (F.col("match_status") == archives.NOT_STARTED) & F.isnotnull(
        "match_date"
    )
    due_at = F.col("match_date") + F.make_dt_interval(days=F.lit(grace_days))
    scheduled = records.filter(is_scheduled).withColumn("due_at", due_at)
    finished = records.filter(archives.is_finished()).withColumn(
        "result_at", F.col("landed_at")
    )
    clock = warehouse.read(FEED_CLOCK).withColumn("before", F.col("landed_at"))
    bounds = union_by_name([clock, fixtures.select("landed_at")]).agg(
        F.max("before"), F.max("landed_at")
    )
    new_deadlines, new_results, (previous_time, current_time) = run_concurrently(
        warehouse.spark,
        lambda: _append_first_seen(warehouse, MATCH_DEADLINES, scheduled),
        lambda: _append_first_seen(warehouse, RESULT_TIMES, finished),
        bounds.first,
    )
    if current_time is None:
        return

    candidates = new_deadlines
    current_time = timestamp_ntz_literal(current_time)
    if previous_time is not None:
        expired = _read_deadlines_between(
            warehouse, timestamp_ntz_literal(previous_time), current_time
        )
        pruned = prune_by_key_ranges(
            warehouse.read(MATCH_DEADLINES), new_results, "match_id"
        )
        resolved = pruned.join(new_results, "match_id", "left_semi")
        candidates = materialize(
            union_by_name([new_deadlines, expired, resolved]).distinct()
        )
    results = prune_by_key_ranges(warehouse.read(RESULT_TIMES), candidates, "match_id")
    is_overdue = F.col("due_at") < F.coalesce("result_at", current_time)
    alerts = candidates.join(results, "match_id", "left").filter(is_overdue)
    deadlines_by_day = new_deadlines.withColumn("due_day", F.col("due_at").cast("date"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(OVERDUE_RESULTS, alerts),
        lambda: warehouse.append(DEADLINES_BY_DAY, deadlines_by_day),
    )
    # Advance the feed clock last, so that a replay checks the same deadlines.
    warehouse.replace(
        FEED_CLOCK, warehouse.spark.range(1).select(current_time.alias("landed_at"))
    )


def _read_deadlines_between(
    warehouse: Warehouse, start: Column, end: Column
) -> DataFrame:
    """Read deadlines in a range. Spark pushes date filters down to Parquet, but not timestamp_ntz."""
    in_date_range = F.col("due_day").between(start.cast("date"), end.cast("date"))
    deadlines = warehouse.read(DEADLINES_BY_DAY).filter(in_date_range).drop("due_day")
    return deadlines.filter(F.col("due_at").between(start, end))


def _append_first_seen(
    warehouse: Warehouse, table: Table, records: DataFrame
) -> DataFrame:
    existing = prune_by_key_ranges(warehouse.read(table), records, "match_id")
    deduped = first_per_key(records, ["match_id"], archives.ARRIVAL_ORDER)
    return warehouse.append(table, deduped.join(existing, "match_id", "left_anti"))
