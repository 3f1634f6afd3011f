"""Merge strategies for loading incoming records into each staging table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import first_per_key, last_per_key, union_by_name
from touchline.tables import RAW_MATCHES, RAW_STANDINGS, SCORER_COUNTS

# Nulls sort first, so any record supersedes an imported row. A reloaded file may have been
# rewritten, so it also supersedes the rows from its previous load.
_RECENCY_ORDER = (
    "source.file_name",
    "source.called_at",
    "source.file_id",
    "is_incoming",
    "source.pos",
)


def get_new_matches(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first record by `order_by` of each match not in `existing` (first write wins)."""
    first_records = first_per_key(incoming, ["match_id"], order_by)
    return first_records.join(existing.select("match_id"), "match_id", "left_anti")


def upsert_standings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert each team's latest entry, overwriting all values even with nulls (last write wins).

    Returns only the rows to insert or update.
    """
    combined = _union_with_incoming(existing, incoming).select(
        *RAW_STANDINGS.columns, "is_incoming"
    )
    return (
        last_per_key(combined, RAW_STANDINGS.key, _RECENCY_ORDER)
        .filter("is_incoming")
        .drop("is_incoming")
    )


def upsert_scorers(
    existing: DataFrame,
    incoming: DataFrame,
    order_by: Sequence[str],
    also_update: Sequence[str] = (),
) -> DataFrame:
    """Return each incoming player with their latest counts and their first name and club on record.

    `also_update` lists which of `player_name` and `team` come from the latest record instead.
    `order_by` determines the first record. An existing row sorts before every incoming row if it
    lacks those columns or has nulls in them.
    """
    preserved_columns = (
        column
        for column in ("player_name", "team", "named_by")
        if column not in also_update
    )
    updated_columns = (*SCORER_COUNTS, *also_update, "fetched_at", "source")
    by_player = _union_with_incoming(existing, incoming).groupBy(
        "league_id", "player_id"
    )
    merged = by_player.agg(
        F.min_by(F.struct(*preserved_columns), F.struct(*order_by)).alias("first"),
        F.max_by(F.struct(*updated_columns), F.struct(*_RECENCY_ORDER)).alias("last"),
        F.max("is_incoming").alias("is_incoming"),
    )
    return merged.filter("is_incoming").select(
        "league_id", "player_id", "first.*", "last.*"
    )


def correct_matches(existing: DataFrame, final_results: DataFrame) -> DataFrame:
    """Apply final scores to staging and insert missing matches, labeling each row's `action`."""
    values = F.struct(
        *(column for column in RAW_MATCHES.columns if column != "match_id")
    )
    joined = existing.select("match_id", values.alias("old")).join(
        final_results.select("match_id", values.alias("new")), "match_id", "full"
    )
    old, new = F.col("old"), F.col("new")
    same_score = old["home_goals"].eqNullSafe(new["home_goals"])
    same_score &= old["away_goals"].eqNullSafe(new["away_goals"])
    is_unchanged = new.isNull() | same_score
    corrected = old
    for column in ("home_goals", "away_goals", "source"):
        corrected = corrected.withField(column, new[column])
    row = F.when(old.isNull(), new).when(is_unchanged, old).otherwise(corrected)
    action = (
        F.when(old.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select("match_id", row.alias("row"), action.alias("action"))
    return merged.select("match_id", "row.*", "action")


def _union_with_incoming(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return union_by_name([existing, incoming.withColumn("is_incoming", F.lit(True))])
