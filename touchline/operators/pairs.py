"""Tiled self-joins within groups, for the two jobs whose output is itself a list of row pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize

TILE_ROWS = 500


def ordered_pairs_per_group(
    df: DataFrame, by: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all ordered pairs of distinct rows in each group, as the structs `one` and `other`."""
    pairs = unordered_pairs_per_group(df, by, tile_rows=tile_rows)
    both_orders = F.stack(F.lit(2), "one", "other", "other", "one")
    return pairs.select(*by, both_orders.alias("one", "other"))


def unordered_pairs_per_group(
    df: DataFrame,
    by: Sequence[str],
    is_right_only: Column | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each pair of distinct rows in a group once, as `one` and `other`.

    Rows matching `is_right_only` appear only as `other`, so they never pair with each other.
    A group is hashed into buckets of about `tile_rows` rows, and each pair of buckets forms a tile
    with its own join key. This spreads a large group over the cluster, so no task holds all of it.
    The keys in `by` must not be null.
    """
    is_right_only = F.lit(False) if is_right_only is None else is_right_only
    group_sizes = df.groupBy(*by).count().filter(F.col("count") > 1)
    bucket_counts = materialize(
        group_sizes.select(*by, F.ceil(F.col("count") / tile_rows).alias("_hands"))
    )
    row = F.struct(*(column for column in df.columns if column not in by))
    with_bucket_counts = df.join(bucket_counts, list(by))
    bucket = F.pmod(F.xxhash64(row), F.col("_hands"))
    last_bucket = F.col("_hands") - 1

    def explode_buckets(max_bucket: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), max_bucket))

    left = with_bucket_counts.filter(~is_right_only).select(
        *by,
        row.alias("one"),
        bucket.alias("_across"),
        explode_buckets(last_bucket).alias("_down"),
    )
    right = with_bucket_counts.select(
        *by,
        row.alias("other"),
        is_right_only.alias("_is_guest"),
        explode_buckets(F.when(is_right_only, last_bucket).otherwise(bucket)).alias(
            "_across"
        ),
        bucket.alias("_down"),
    )
    join_keys = [*by, "_across", "_down"]
    # AQE does not coalesce an explicit partition count, however small the input is before the join.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(num_partitions, *join_keys).join(right, join_keys)
    is_unique_pair = F.col("_is_guest") | (F.col("_across") != F.col("_down"))
    return pairs.filter(is_unique_pair | (F.col("one") < F.col("other"))).select(
        *by, "one", "other"
    )
