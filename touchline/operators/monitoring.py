"""Freshness, coverage and usage metrics for the feeds and the predictor."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.times import seconds_between

COVERAGE_DAYS = 28
POPULAR_SHARE = 0.001

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Frequency sketches are merged in two stages, so no task receives one from every partition.
_SKETCH_MERGE_GROUPS = 256


def compute_freshness(deliveries: DataFrame) -> DataFrame:
    """Compute the latest snapshot, longest gap and late record count per feed and league."""
    group_keys = ["feed", "league_id"]
    day = F.col("snapshot_date")
    is_late = F.col("landed_at").cast("date") > day
    records = deliveries.select(
        *group_keys, day, "record_id", is_late.alias("is_late")
    ).distinct()
    daily_counts = records.groupBy(*group_keys, day).agg(
        F.count("*").alias("records"), F.count_if("is_late").alias("late_records")
    )
    # One row per day, so the date range bounds this window however large a league is.
    gap_days = F.datediff(
        day, F.lag(day).over(Window.partitionBy(*group_keys).orderBy(day))
    )
    league_stats = materialize(
        daily_counts.withColumn("gap", gap_days)
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("snapshot_days"),
            F.max(day).alias("last_snapshot"),
            F.max("gap").alias("longest_gap"),
            F.sum("late_records").alias("late_records"),
        )
    )
    latest_per_feed = league_stats.groupBy("feed").agg(
        F.max("last_snapshot").alias("newest")
    )
    return league_stats.join(F.broadcast(latest_per_feed), "feed").select(
        *group_keys,
        "records",
        "snapshot_days",
        "last_snapshot",
        "longest_gap",
        F.datediff("newest", "last_snapshot").alias("days_behind"),
        "late_records",
    )


def estimate_landing_delays(deliveries: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from snapshot date to landing, per feed and month."""
    delay = seconds_between(F.col("snapshot_date"), F.col("landed_at"))
    quantiles = F.percentile_approx(
        delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return deliveries.groupBy(
        "feed", F.trunc("snapshot_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("deliveries"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def estimate_rolling_coverage(
    fixtures: DataFrame, days: int = COVERAGE_DAYS
) -> DataFrame:
    """Estimate distinct matches and teams over the trailing `days` days for each snapshot date.

    The archive is read once into one HyperLogLog sketch per day; windows are unions of those.
    """
    sketch_columns = ("match_id", "home_team", "away_team")
    # Hash the values first, because the sketch ignores empty strings.
    hashes = {
        column: F.when(F.isnotnull(column), F.xxhash64(column))
        for column in sketch_columns
    }
    daily_sketches = fixtures.groupBy(F.col("snapshot_date").alias("day")).agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(value, _HLL_LOG_REGISTERS).alias(c)
            for c, value in hashes.items()
        ),
    )
    window_ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    windows = (
        daily_sketches.withColumn("snapshot_date", window_ends)
        .groupBy("snapshot_date")
        .agg(
            F.max("day").alias("last_day"),
            F.sum("rows").alias("window_rows"),
            *(F.hll_union_agg(column).alias(column) for column in sketch_columns),
        )
    )
    return windows.filter(F.col("last_day") == F.col("snapshot_date")).select(
        "snapshot_date",
        "window_rows",
        _estimate_distinct_count(F.col("match_id")).alias("matches"),
        _estimate_distinct_count(F.hll_union("home_team", "away_team")).alias("teams"),
    )


def find_popular_matchups(
    requests: DataFrame, min_share: float = POPULAR_SHARE
) -> DataFrame:
    """Return every matchup with at least `min_share` of all requests, and none below half of that.

    A fixed-size frequent-items sketch finds them in one pass, and only sketches are shuffled.
    With n tracked items, the error is under 3/n of the total: here a quarter of `min_share`.
    """
    max_items_tracked = math.ceil(12 / min_share)
    matchup = F.to_json(F.struct("home_team", "away_team"))
    sketch = F.call_function(
        "approx_top_k_accumulate", matchup, F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    # At most 2/min_share matchups can reach half of `min_share`, so this k includes them all.
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(math.ceil(2 / min_share))
    )
    estimates = (
        requests.filter(F.col("home_team") != F.col("away_team"))
        .withColumn(
            "merger", F.spark_partition_id().bitwiseAND(_SKETCH_MERGE_GROUPS - 1)
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Merging zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("leaders"), F.sum("rows").alias("total"))
        .select(F.inline("leaders").alias("matchup", "requests"), "total")
    )
    return (
        estimates.filter(F.col("requests") >= F.col("total") * (0.75 * min_share))
        .withColumn(
            "matchup", F.from_json("matchup", "home_team string, away_team string")
        )
        .select("matchup.*", "requests", "total")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Self-union the sketch so the estimate depends only on its registers, not on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
