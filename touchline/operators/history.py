"""Change detection between snapshots, and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.football import choose_by_result
from touchline.operators.archives import SNAPSHOT_ORDER, is_full_time
from touchline.operators.keyed import last_per_key
from touchline.operators.ordered import with_previous
from touchline.operators.quality import filter_clean

_TRACKED_COLUMNS = (
    "kickoff",
    "match_status",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
)
_TEAM_KEY = ["league_id", "team_name"]


def detect_fixture_changes(records: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive fixture records of a match."""
    states = records.select(
        "match_id", *SNAPSHOT_ORDER, F.struct(*_TRACKED_COLUMNS).alias("new")
    )
    transitions = with_previous(states, ["match_id"], SNAPSHOT_ORDER, "new", "old")

    def diff_field(field: str) -> Column:
        old, new = (F.col(state)[field] for state in ("old", "new"))
        values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return F.when(
            ~old.eqNullSafe(new), F.struct(F.lit(field).alias("field"), *values)
        )

    return (
        transitions.filter(F.col("old") != F.col("new"))
        .select(
            "match_id",
            *SNAPSHOT_ORDER,
            F.inline(F.array(*map(diff_field, _TRACKED_COLUMNS))),
        )
        .filter(F.isnotnull("field"))
        .select(
            "record_id", "field", "match_id", "snapshot_date", "old_value", "new_value"
        )
    )


def build_standings_history(
    standings: DataFrame,
    tracked_columns: tuple[str, ...] = ("team_rank", "played", "points"),
) -> DataFrame:
    """Build an SCD Type 2 history of each team's `tracked_columns`. `valid_to` is exclusive."""
    daily = last_per_key(standings, [*_TEAM_KEY, "snapshot_date"], ["record_id", "pos"])
    # One row per day, so the date range bounds this window however often a team is listed.
    window = Window.partitionBy(*_TEAM_KEY).orderBy("snapshot_date")
    values = F.struct(*tracked_columns)
    changes = daily.withColumn("is_new", ~values.eqNullSafe(F.lag(values).over(window)))
    return changes.filter("is_new").select(
        *_TEAM_KEY,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(window).alias("valid_to"),
        *tracked_columns,
    )


def get_ranks_at_kickoff(records: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each finished match with both teams' official ranks before the match day.

    The as-of lookup is an equi-join on the team to each rank's validity period. Periods never
    overlap, so a match joins at most one per side, and Spark can split skewed team partitions.
    """
    finished = last_per_key(
        filter_clean(records.filter(is_full_time())), ["match_id"], SNAPSHOT_ORDER
    )
    matches = finished.withColumn("match_day", F.col("match_date").cast("date"))
    ranks = materialize(
        build_standings_history(standings.dropna(subset="team_rank"), ("team_rank",))
    )
    match_day = F.col("match_day")
    for side in ("home", "away"):
        periods = ranks.withColumnsRenamed(
            {"league_id": "ranked_in", "team_rank": f"{side}_rank"}
        )
        join_conditions = [
            F.col("league_id") == F.col("ranked_in"),
            F.col(f"{side}_team") == F.col("team_name"),
            F.col("valid_from") < match_day,
            F.isnull("valid_to") | (match_day <= F.col("valid_to")),
        ]
        matches = matches.join(periods, join_conditions, "left").select(
            *matches.columns, f"{side}_rank"
        )
    home = F.col("home_rank")
    away = F.col("away_rank")
    is_upset = F.when(
        home.isNotNull() & away.isNotNull(),
        choose_by_result(home > away, False, away > home),
    )
    return matches.select(
        "match_id", "league_id", match_day, home, away, is_upset.alias("upset")
    )
