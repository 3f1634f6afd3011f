"""Data quality checks between staging and everything that needs a valid match result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.operators.keyed import first_per_key
from touchline.tables import MATCH_COLUMNS

CLEAN = "clean"


def has_teams() -> Column:
    return F.isnotnull("home_team") & F.isnotnull("away_team")


def has_required_fields() -> Column:
    """Check that the match has an id, both team names and a date. The league may be null."""
    return F.isnotnull("match_id") & has_teams() & F.isnotnull("match_date")


def has_score() -> Column:
    return F.isnotnull("home_goals") & F.isnotnull("away_goals")


def has_valid_score() -> Column:
    return (F.col("home_goals") >= 0) & (F.col("away_goals") >= 0)


def quality_verdict() -> Column:
    """Return 'clean', or the rejection reason for the first check a match fails."""
    return (
        F.when(~has_required_fields(), "missing_field")
        .when(~has_score(), "no_score")
        .when(~has_valid_score(), "negative_score")
        .otherwise(CLEAN)
    )


def is_clean() -> Column:
    """Return the `quality_verdict` checks as a predicate that can be pushed down to the scan."""
    return has_required_fields() & has_valid_score()


def filter_clean(matches: DataFrame) -> DataFrame:
    """Keep matches with an id, both team names, a date and a non-negative score."""
    return matches.filter(is_clean())


def filter_contests(matches: DataFrame) -> DataFrame:
    """Keep clean matches between two different teams."""
    return filter_clean(matches).filter(F.col("home_team") != F.col("away_team"))


def deduplicate_and_clean(matches: DataFrame) -> DataFrame:
    """Deduplicate a stored table by match id, then keep the clean matches."""
    return filter_clean(
        deduplicate_by_id(matches.select(*MATCH_COLUMNS).dropna(subset="match_id"))
    )


def deduplicate_by_id(matches: DataFrame) -> DataFrame:
    """Keep the first row per match id, ordering by the other columns for a deterministic result.

    Duplicates are rare, so they are detected from the ids alone and only those rows are sorted.
    """
    duplicate_ids = (
        matches.groupBy("match_id")
        .count()
        .filter(F.col("count") > 1)
        .select("match_id")
    )
    duplicate_ids = materialize(duplicate_ids)
    if duplicate_ids.isEmpty():
        return matches
    order_by = [
        F.asc_nulls_last(column) for column in matches.columns if column != "match_id"
    ]
    deduplicated = first_per_key(
        matches.join(duplicate_ids, "match_id", "left_semi"), ["match_id"], order_by
    )
    return matches.join(duplicate_ids, "match_id", "left_anti").unionByName(
        deduplicated
    )
