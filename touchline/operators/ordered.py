"""Row numbers, running totals and lagged values over groups of any size.

A plain window sorts each group in one task, which fails when a league, a team or the whole
table is one large group. This module splits such groups into blocks of consecutive rows. Each
block is an ordinary window partition, and a table with one row per block supplies the aggregate
of the preceding blocks. Smaller groups are not split, and the rows are shuffled once either way.

Block boundaries come from a sample of the sort keys. They affect only the partitioning, never
the result. Finding them scans the keys twice, so pass a stored or materialized table.

Every `order_by` is ascending with nulls first; negate a number to sort it descending.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MIN_BLOCK_ROWS = 32
# Bounds the sample, the list of boundaries and the broadcast table of block aggregates.
MAX_BLOCKS = 4096
WHOLE_UP_TO_BLOCKS = 4

# Blocks are hash partitioned, which is balanced only if each partition gets many.
_BLOCKS_PER_PARTITION = 16
_SAMPLES_PER_BLOCK = 8
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Order = Sequence[Column | str]


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Order,
    name: str,
    total: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1, as a bigint. `order_by` must be unique within a group.

    Passing the `total` row count saves a scan.
    """
    blocks = _Blocks(rows, by, order_by, total)
    numbered = blocks.rows.withColumn(
        name, F.row_number().over(blocks.window()).cast("bigint")
    )
    if blocks.cuts:
        numbered = blocks.carry_into(numbered, {"_earlier": F.count("*")}, F.sum)
        numbered = numbered.withColumn(
            name, F.col(name) + F.coalesce("_earlier", F.lit(0))
        )
    return numbered.select(*rows.columns, name)


def with_prior_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Order,
    amounts: dict[str, Column],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add a column per entry in `amounts` with its running total over the group's preceding rows.

    Amounts must be non-null. Rows that tie on `order_by` are excluded from each other's totals. If
    `rows` only adds columns to a `stored` table, pass that table to sample the boundaries from it.
    """
    blocks = _Blocks(rows, by, order_by, stored=stored)
    # All rows in an odd-numbered block tie, so a hot sort key can be salted across many tasks.
    salt = F.when(F.col("_block").bitwiseAND(1) == 1, F.hash(*rows.columns))
    running_window = blocks.window("_salt").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ties_window = blocks.window("_salt").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    with_totals = blocks.rows.withColumn("_salt", salt).withColumns(
        {
            name: F.sum(v).over(running_window) - F.sum(v).over(ties_window)
            for name, v in amounts.items()
        }
    )
    if blocks.cuts:
        block_sums = {
            f"_earlier_{name}": F.sum(amount) for name, amount in amounts.items()
        }
        with_totals = blocks.carry_into(with_totals, block_sums, F.sum).withColumns(
            {
                name: F.col(name) + F.coalesce(f"_earlier_{name}", F.lit(0))
                for name in amounts
            }
        )
    return with_totals.select(*rows.columns, *amounts)


def with_previous(
    rows: DataFrame, by: Sequence[str], order_by: Order, value: str, name: str
) -> DataFrame:
    """Add the lag of the non-null `value` column as `name`; null on each group's first row.

    Rows that tie on `order_by` must be exact duplicates, and are deduplicated.
    """
    blocks = _Blocks(rows, by, order_by)
    window = blocks.window()
    tie_conditions = (
        field.eqNullSafe(F.lag(field).over(window)) for field in blocks.order
    )
    lagged = (
        blocks.without_floods()
        .withColumns(
            {name: F.lag(value).over(window), "_is_copy": reduce(and_, tie_conditions)}
        )
        .filter(F.isnull(name) | ~F.col("_is_copy"))
    )
    if blocks.cuts:
        lagged = blocks.carry_into(
            lagged, {"_earlier": F.max_by(value, "_key")}, F.last
        )
        lagged = lagged.withColumn(name, F.coalesce(name, "_earlier"))
    return lagged.select(*rows.columns, name)


class _Blocks:
    """Assigns each row a sort `_key`, prefixed with a hash of its group, and a `_block` id.

    `_block` is 0 in an unsplit group. In a split group it increases with the sort order, and rows
    whose key equals a boundary get their own odd-numbered block.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order_by: Order,
        total: int | None = None,
        stored: DataFrame | None = None,
    ):
        self._by = by
        self.order = [
            F.col(column) if isinstance(column, str) else column for column in order_by
        ]
        key = F.struct(
            F.xxhash64(F.lit(0), *by).alias("group"),
            *(field.alias(f"order_{i}") for i, field in enumerate(self.order)),
        )
        self._key_type = rows.select(key).dtypes[0][1]
        key = key.cast(self._key_type).alias("_key")
        stored = rows if stored is None else stored
        self.cuts = _find_block_boundaries(
            stored.select(key), stored.count() if total is None else total
        )
        keyed = rows.withColumn("_key", key)
        self.rows = (
            self._with_block(keyed)
            if self.cuts
            else keyed.withColumn("_block", F.lit(0))
        )

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window over each block. Omits `_key` to avoid shuffling it too."""
        return Window.partitionBy(*self._by, "_block", *extra_keys).orderBy(*self.order)

    def carry_into(
        self,
        rows: DataFrame,
        aggregates: dict[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add each per-block aggregate, combined over the group's preceding blocks."""
        preceding_blocks = Window.partitionBy("_group").orderBy("_block")
        preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
        # Structs compare equal on null fields, which makes this join key null-safe.
        group_key = F.struct("_is_cut", *self._by)
        prefix_aggregates = (
            self.rows.filter("_is_cut")
            .groupBy(group_key.alias("_group"), "_block")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .coalesce(1)
            .withColumns(
                {name: combine(name).over(preceding_blocks) for name in aggregates}
            )
        )
        with_group_key = rows.withColumn("_group", group_key)
        return with_group_key.join(
            F.broadcast(prefix_aggregates), ["_group", "_block"], "left"
        )

    def without_floods(self) -> DataFrame:
        """Deduplicate rows with hot keys, which span multiple blocks, before the shuffle."""
        hot_keys = [
            boundary
            for boundary, repeats in groupby(self.cuts)
            if len(list(repeats)) > 1
        ]
        if not hot_keys:
            return self.rows
        is_hot_key = F.array_contains(self._literal(hot_keys), F.col("_key"))
        return self.rows.filter(~is_hot_key).unionByName(
            self.rows.filter(is_hot_key).distinct()
        )

    def _with_block(self, keyed: DataFrame) -> DataFrame:
        """Assign `_block` by binary search over the boundaries, unrolled to one step per level."""
        key, position = F.col("_key"), F.col("_passed")
        split_groups = ", ".join(
            sorted({f"{boundary['group']}L" for boundary in self.cuts})
        )
        rows = keyed.withColumn("_is_cut", F.expr(f"_key.group IN ({split_groups})"))
        rows = rows.withColumns(
            {"_passed": F.when(F.col("_is_cut"), 0), "_on_cut": F.lit(False)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            rows = rows.withColumn("_cut", F.get(midpoints, position)).withColumns(
                {
                    "_passed": position * 2
                    + F.when(F.col("_cut") <= key, 1).otherwise(0),
                    "_on_cut": F.col("_on_cut") | F.col("_cut").eqNullSafe(key),
                }
            )
        block_id = F.coalesce(
            position * 2 + F.when(F.col("_on_cut"), 1).otherwise(2), F.lit(0)
        )
        return rows.withColumn("_block", block_id).drop("_passed", "_cut", "_on_cut")

    def _literal(self, keys: list[dict]) -> Column:
        return F.from_json(
            F.lit(json.dumps(keys)), f"array<{self._key_type}>", _EXACT_TIMES
        )


def _find_block_boundaries(keys: DataFrame, total: int) -> list[dict]:
    """Return sorted keys that split large groups into blocks smaller than a shuffle partition."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = max(
        MIN_BLOCK_ROWS, total / min(num_partitions * _BLOCKS_PER_PARTITION, MAX_BLOCKS)
    )
    if total <= block_rows * WHOLE_UP_TO_BLOCKS:
        return []
    step = min(_SAMPLES_PER_BLOCK, int(block_rows))
    # The limit, twice the maximum expected size, lets Spark sort the sample without a shuffle.
    sample_df = (
        keys.sample(step / block_rows, seed=0)
        .orderBy("_key")
        .limit(2 * step * MAX_BLOCKS)
    )
    sampled_keys = [
        json.loads(key)
        for (key,) in sample_df.select(F.to_json("_key", _EXACT_TIMES)).collect()
    ]
    groups = (
        list(members) for _, members in groupby(sampled_keys, itemgetter("group"))
    )
    large_groups = (
        members for members in groups if len(members) > step * WHOLE_UP_TO_BLOCKS
    )
    return [boundary for members in large_groups for boundary in members[step::step]]
