"""Skew-resistant deduplication and lookups by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Batch keys are grouped into blocks of 256 ids and pushed down as at most `_MAX_RANGES` ranges.
_BLOCK_BITS = 8
_MAX_BLOCKS = 4096
_MAX_RANGES = 32


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    Spark plans this as a partial WindowGroupLimit before the shuffle: each task emits at
    most `limit` rows per key, so a hot key never overloads a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def filter_new_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing`, using a null-safe anti join."""
    existing_keys = existing.select(
        *(F.col(key).alias(f"_stored_{key}") for key in keys)
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys]
    return df.join(existing_keys, join_conditions, "left_anti")


def prune_by_key_ranges(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the existing rows whose integer `key` is in `batch`.

    The batch's keys are summarized as a few ranges, which are pushed down to the scan. If the
    table is sorted by the key, Parquet statistics let a small batch skip most of a long history.
    A batch whose keys are too scattered to benefit falls back to a full scan.
    """
    if not existing.inputFiles():
        return existing
    blocks = batch.groupBy(F.shiftright(key, _BLOCK_BITS)).agg(F.min(key), F.max(key))
    block_ranges = [
        (low, high) for _, low, high in blocks.limit(_MAX_BLOCKS + 1).collect()
    ]
    if len(block_ranges) > _MAX_BLOCKS:
        return existing
    bounds = sorted(
        bound
        for block_range in block_ranges
        for bound in block_range
        if bound is not None
    )
    widest_gaps = sorted(
        zip(bounds[1::2], bounds[2::2]), key=lambda gap: gap[0] - gap[1]
    )[: _MAX_RANGES - 1]
    bounds = sorted(
        [*bounds[:1], *(bound for gap in widest_gaps for bound in gap), *bounds[-1:]]
    )
    predicates = [
        f"{key} BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return existing.filter(
        " OR ".join([*predicates, f"{key} IS NULL AND {(None, None) in block_ranges}"])
    )


def join_home_and_away(
    matches: DataFrame,
    teams: DataFrame,
    home_columns: dict[str, Column | str],
    away_columns: dict[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Left join `teams` to both the home and away team of each match.

    `home_columns` and `away_columns` map output column names to their sources. `teams` has one row
    per `team` within `by`, and an unmatched team gets nulls. Pass a stored or materialized table:
    Spark then broadcasts it only if its actual size allows, and otherwise splits skewed
    partitions, which it cannot do directly after an aggregation.
    """
    for side, columns in (("home_team", home_columns), ("away_team", away_columns)):
        lookup_columns = [
            (F.col(source) if isinstance(source, str) else source).alias(name)
            for name, source in columns.items()
        ]
        lookup = teams.select(*by, F.col("team").alias(side), *lookup_columns)
        matches = matches.join(lookup, [*by, side], "left")
    return matches
