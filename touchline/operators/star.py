"""Build the star schema's dimension and fact tables from clean matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import team_key
from touchline.functions.times import calendar_parts, date_key
from touchline.tables import DIM_DATES, DIM_LEAGUES, DIM_TEAMS, Table


def get_team_names(matches: DataFrame) -> DataFrame:
    """Return the distinct home and away team names."""
    names = F.explode(F.array("home_team", "away_team"))
    return matches.select(names.alias("team_name")).distinct()


def build_team_dimension(clean_df: DataFrame, wide_keys: bool = False) -> DataFrame:
    return get_team_names(clean_df).withColumn(
        "team_id", team_key(F.col("team_name"), wide_keys)
    )


def build_league_dimension(clean_df: DataFrame) -> DataFrame:
    """Return the distinct league ids, including null."""
    return clean_df.select("league_id").distinct()


def build_date_dimension(clean_df: DataFrame) -> DataFrame:
    """Return the distinct match dates with their calendar attributes."""
    days = clean_df.select(
        F.col("match_date").cast("date").alias("pure_date")
    ).distinct()
    day = F.col("pure_date")
    return days.select(date_key(day).alias("date_id"), day, *calendar_parts(day))


def build_dimensions(
    clean_df: DataFrame, wide_keys: bool = False
) -> list[tuple[Table, DataFrame]]:
    return [
        (DIM_TEAMS, build_team_dimension(clean_df, wide_keys)),
        (DIM_LEAGUES, build_league_dimension(clean_df)),
        (DIM_DATES, build_date_dimension(clean_df)),
    ]


def facts(
    clean_df: DataFrame, *passthrough_cols: str, wide_keys: bool = False
) -> DataFrame:
    """Build one fact row per match. Keys are derived from the row, so no dimension join is needed."""
    return clean_df.select(
        "match_id",
        date_key(F.col("match_date")).alias("date_id"),
        "league_id",
        team_key(F.col("home_team"), wide_keys).alias("home_team_id"),
        team_key(F.col("away_team"), wide_keys).alias("away_team_id"),
        "home_goals",
        "away_goals",
        *passthrough_cols,
    )


def filter_new_facts(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return facts whose `match_id` is not in `loaded`, which may contain duplicate ids."""
    return candidates.join(
        loaded.select("match_id").distinct(), "match_id", "left_anti"
    )
