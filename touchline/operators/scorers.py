"""Scorer rankings, changes in totals between snapshots, and club changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.operators.archives import SNAPSHOT_ORDER
from touchline.operators.keyed import top_per_key
from touchline.operators.ordered import number_rows, with_previous
from touchline.operators.results import team_results
from touchline.tables import SCORER_COUNTS

TOP_SCORERS = 10

_PLAYER_KEY = ["league_id", "player_id"]
_RANKING_COLUMNS = [*_PLAYER_KEY, "pos", "player_name", "team", *SCORER_COUNTS]


def ranking_order() -> list[Column]:
    """Return ascending sort keys that rank by most goals, most assists, then lowest player id."""
    return [
        -F.col("goals").cast("bigint"),
        -F.col("assists").cast("bigint"),
        F.col("player_id"),
    ]


def get_top_scorers(
    scorers: DataFrame, count: int = TOP_SCORERS, by: Sequence[str] = ("league_id",)
) -> DataFrame:
    """Return the top `count` scorers per league, or across all leagues with `by=()`."""
    return top_per_key(
        scorers, by, [*ranking_order(), "league_id"], count, "pos"
    ).select(_RANKING_COLUMNS)


def rank_all_scorers(scorers: DataFrame) -> DataFrame:
    """Rank scorers across all leagues. A player listed in two leagues is ranked twice."""
    return number_rows(scorers, [], [*ranking_order(), "league_id"], "pos").select(
        _RANKING_COLUMNS
    )


def compute_goal_share(scorers: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Compute each scorer's goals per game and share of their team's goals in that league."""
    by_team = team_results(clean_df, "league_id").groupBy("league_id", "team")
    team_goals = materialize(by_team.agg(F.sum("gf").alias("team_goals")))
    return scorers.join(team_goals, ["league_id", "team"], "left").select(
        *_PLAYER_KEY,
        "team",
        "goals",
        "team_goals",
        F.try_divide("goals", "team_goals").alias("goal_share"),
        F.try_divide("goals", "appearances").alias("goals_per_game"),
    )


def compute_snapshot_deltas(records: DataFrame) -> DataFrame:
    """Compute each player's change in goals and assists since the previous snapshot date."""
    metrics = ("goals", "assists")
    daily = records.groupBy(*_PLAYER_KEY, "snapshot_date").agg(
        *(F.max_by(metric, "record_id").alias(metric) for metric in metrics)
    )
    # Window partitions are bounded to one row per day, however many records a player has.
    player_window = Window.partitionBy(*_PLAYER_KEY).orderBy("snapshot_date")
    return daily.withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(player_window),
            **{
                f"{c}_gained": F.col(c).cast("bigint") - F.lag(c).over(player_window)
                for c in metrics
            },
        }
    )


def detect_club_changes(scorers: DataFrame, records: DataFrame) -> DataFrame:
    """Find scorers whose latest club in the feed differs from staging, with the change date."""
    team_history = records.filter(F.isnotnull("team")).select(
        *_PLAYER_KEY, *SNAPSHOT_ORDER, "team"
    )
    lagged = with_previous(
        team_history, _PLAYER_KEY, SNAPSHOT_ORDER, "team", "previous_team"
    )
    latest_changes = (
        lagged.filter(~F.col("team").eqNullSafe(F.col("previous_team")))
        .groupBy(*_PLAYER_KEY)
        .agg(F.max(F.struct(*SNAPSHOT_ORDER, "team")).alias("move"))
    )
    joined = scorers.join(latest_changes, _PLAYER_KEY).select(
        *_PLAYER_KEY,
        F.col("team").alias("staged_team"),
        F.col("move.team").alias("current_team"),
        F.col("move.snapshot_date").alias("since"),
    )
    return joined.filter(~F.col("staged_team").eqNullSafe(F.col("current_team")))
