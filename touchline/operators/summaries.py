"""Summary metrics and goal statistics per league."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.football import AWAY_WIN, DRAW, HOME_WIN, RESULTS, match_result
from touchline.functions.times import calendar_parts, date_text
from touchline.operators.keyed import union_by_name, top_per_key
from touchline.operators.quality import filter_clean as clean_matches
from touchline.operators.quality import is_clean
from touchline.operators.results import team_results
from touchline.operators.scorers import ranking_order
from touchline.tables import FACT_MATCHES

RECENT_MATCHES = 20

_GRAINS = {
    "league_month": ("league_id", "year", "month"),
    "league": ("league_id",),
    "month": ("year", "month"),
    "weekday": ("weekday",),
    "total": (),
}


def recent_matches(
    matches: DataFrame, count: int = RECENT_MATCHES, by: Sequence[str] = ("league_id",)
) -> DataFrame:
    """Return the latest matches per league, or overall with `by=()`. Null dates sort first."""
    latest = top_per_key(
        matches, by, [F.desc_nulls_first("match_date"), "match_id"], count, "pos"
    )
    return latest.select(
        "match_id",
        "league_id",
        "pos",
        date_text(F.col("match_date")).alias("match_day"),
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        match_result().alias("result"),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each table's row count and whether the fact table is populated."""
    counts = union_by_name(
        df.agg(F.count("*").alias(name)) for name, df in tables.items()
    )
    summary = counts.agg(*(F.max(name).alias(name) for name in tables))
    return summary.withColumn("gold_layer_built", F.col(FACT_MATCHES.name) > 0)


def compute_control_totals(
    matches: DataFrame,
    standings: DataFrame,
    scorers: DataFrame,
    facts: DataFrame,
    files: DataFrame | None = None,
) -> DataFrame:
    """Compute control totals for staging, facts and a run's `files` per league id, including null."""
    one = F.lit(1)
    sources = [
        matches.select("league_id", one.alias("staged_matches")),
        standings.select("league_id", one.alias("staged_standings"), "points"),
        scorers.select("league_id", one.alias("staged_scorers"), "goals"),
        facts.select("league_id", one.alias("facts"), _goals().alias("fact_goals")),
    ]
    count_cols = ("staged_matches", "staged_standings", "staged_scorers", "facts")
    sum_cols = ("fact_goals", "standings_points", "scorer_goals")
    if files is not None:
        is_new = F.col("is_new").cast("int")
        file_flags = {"new_files": is_new, "caught_up_files": 1 - is_new}
        sources.append(files.withColumns(file_flags))
        count_cols = (*file_flags, *count_cols)
    combined = union_by_name(sources).withColumnsRenamed(
        {"points": "standings_points", "goals": "scorer_goals"}
    )
    return combined.groupBy("league_id").agg(*map(_sum_or_zero, count_cols + sum_cols))


def league_dashboard(
    matches: DataFrame, standings: DataFrame, scorers: DataFrame
) -> DataFrame:
    """Return each league's counts, leader, top scorer and latest match.

    Per-source aggregates are unioned to avoid joins.
    """
    teams = team_results(clean_matches(matches), "league_id").select(
        "league_id", "team"
    )
    recency_key = F.when(is_clean(), F.struct("match_date", F.bitwise_not("match_id")))
    rank_key = F.when(F.isnotnull("team_rank"), F.struct("team_rank", "team_name"))
    aggregates = [
        matches.groupBy("league_id").agg(
            F.count("*").alias("fixtures"),
            F.count_if(is_clean()).alias("facts"),
            F.max_by("match_id", recency_key).alias("latest_match_id"),
        ),
        teams.groupBy("league_id").agg(F.count_distinct("team").alias("teams")),
        standings.groupBy("league_id").agg(
            F.count("*").alias("standings_teams"),
            F.min_by("team_name", rank_key).alias("leader"),
        ),
        scorers.groupBy("league_id").agg(
            F.min_by("player_id", F.struct(*ranking_order())).alias("top_scorer_id")
        ),
    ]
    return (
        union_by_name(aggregates)
        .filter(F.isnotnull("league_id"))
        .groupBy("league_id")
        .agg(
            *map(_sum_or_zero, ("fixtures", "standings_teams", "facts", "teams")),
            *(
                F.max(name).alias(name)
                for name in ("leader", "top_scorer_id", "latest_match_id")
            ),
        )
    )


def build_goals_rollup(clean_df: DataFrame) -> DataFrame:
    """Aggregate results and goals by league-month, league, month, weekday and grand total."""
    results = {"home_wins": HOME_WIN, "draws": DRAW, "away_wins": AWAY_WIN}
    dimensions = ["league_id", "year", "month", "weekday"]
    with_calendar = clean_df.select("*", *calendar_parts(F.col("match_date")))
    # Pre-aggregate because grouping sets replicate each input row once per set.
    pre_aggregated = with_calendar.groupBy(*dimensions).agg(
        F.count("*").alias("matches"),
        *(
            F.count_if(match_result() == result).alias(name)
            for name, result in results.items()
        ),
        F.sum(_goals()).alias("goals"),
    )

    def get_grouping_id(cols: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, dim in enumerate(reversed(dimensions)) if dim not in cols
        )

    grain = F.coalesce(
        *(
            F.when(F.grouping_id() == get_grouping_id(cols), name)
            for name, cols in _GRAINS.items()
        )
    )
    measures = ["matches", *results, "goals"]
    totals = pre_aggregated.groupingSets(
        [list(cols) for cols in _GRAINS.values()], *dimensions
    ).agg(
        grain.alias("grain"), *(F.sum(measure).alias(measure) for measure in measures)
    )
    goals_per_match = (F.col("goals") / F.col("matches")).alias("goals_per_match")
    return totals.select("grain", *dimensions, *measures, goals_per_match)


def compute_home_advantage(clean_df: DataFrame) -> DataFrame:
    """Compute each league's result rates and mean home goal margin with its standard error."""
    margin = F.col("home_goals") - F.col("away_goals")
    match_count = F.count("*")
    return clean_df.groupBy("league_id").agg(
        match_count.alias("matches"),
        *(
            (F.count_if(match_result() == r) / match_count).alias(f"{r}_rate")
            for r in RESULTS
        ),
        F.avg(margin).alias("mean_margin"),
        (F.stddev_samp(margin) / F.sqrt(match_count)).alias("margin_error"),
    )


def scoreline_frequencies(clean_df: DataFrame) -> DataFrame:
    """Count matches per league and scoreline, with the scoreline's league and overall shares."""
    score_cols = ["home_goals", "away_goals"]
    match_count = F.col("matches")
    counts = materialize(
        clean_df.groupBy("league_id", *score_cols).agg(F.count("*").alias("matches"))
    )
    overall = materialize(
        counts.groupBy(*score_cols).agg(F.sum(match_count).alias("overall"))
    )
    # Window partitions are bounded to one row per scoreline, however many matches a league has.
    league_total = F.sum(match_count).over(Window.partitionBy("league_id"))
    return counts.join(overall, score_cols).select(
        "league_id",
        *score_cols,
        match_count,
        (match_count / league_total).alias("league_share"),
        (F.col("overall") / overall.agg(F.sum("overall")).scalar()).alias(
            "overall_share"
        ),
    )


def _goals() -> Column:
    return F.col("home_goals").cast("bigint") + F.col("away_goals")


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)
