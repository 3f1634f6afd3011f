"""League standings, computed from matches or supplied by the provider."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.football import DRAW_POINTS, WIN_POINTS
from touchline.functions.numbers import signed_text
from touchline.operators.keyed import filter_new_keys
from touchline.operators.ordered import number_rows
from touchline.operators.results import team_results

BY_LEAGUE = ("league_id",)
TOTALS = ("p", "w", "d", "l", "goal_diff", "pts")


def compute_team_totals(matches: DataFrame, by: Sequence[str] = BY_LEAGUE) -> DataFrame:
    """Aggregate matches played, wins, draws, losses, goal difference and points per team.

    Every row counts as played, so a match without a score is a loss for both teams. Pass clean
    matches to exclude those rows.
    """
    points = F.col("pts")
    return (
        team_results(matches, *by)
        .groupBy(*by, "team")
        .agg(
            F.count("*").alias("p"),
            F.count_if(points == WIN_POINTS).alias("w"),
            F.count_if(points == DRAW_POINTS).alias("d"),
            F.count_if(points == 0).alias("l"),
            (F.sum("gf") - F.sum("ga")).alias("goal_diff"),
            F.sum(points).alias("pts"),
        )
    )


def ranking_order() -> list[Column]:
    """Return ascending sort keys: most points, best goal difference (nulls first), name (nulls last)."""
    return [-F.col("pts"), -F.col("goal_diff"), F.isnull("team"), F.col("team")]


def rank_teams(totals: DataFrame, by: Sequence[str] = BY_LEAGUE) -> DataFrame:
    """Add each team's rank within its group as `pos`, best team first."""
    observation = Observation()
    materialized = materialize(totals.observe(observation, F.count("*").alias("rows")))
    return number_rows(
        materialized, by, ranking_order(), "pos", total=observation.get["rows"]
    )


def compute_standings(matches: DataFrame, by: Sequence[str] = BY_LEAGUE) -> DataFrame:
    """Compute standings from matches per league, or across all leagues with `by=()`."""
    gd = signed_text(F.col("goal_diff")).alias("gd")
    ranked = rank_teams(compute_team_totals(matches, by), by)
    return ranked.select(*by, "team", "pos", "p", "w", "d", "l", gd, "pts")


def get_official_standings(standings: DataFrame) -> DataFrame:
    """Map the provider's standings to the `compute_standings` schema, preserving their ranks."""
    column_mapping = {
        "pos": "team_rank",
        "p": "played",
        "w": "wins",
        "d": "draws",
        "l": "losses",
    }
    return standings.select(
        "league_id",
        F.col("team_name").alias("team"),
        *(
            F.col(source).cast("bigint").alias(name)
            for name, source in column_mapping.items()
        ),
        signed_text(F.col("goal_diff")).alias("gd"),
        F.col("points").cast("bigint").alias("pts"),
    )


def resolve_standings(
    standings: DataFrame, matches: DataFrame, by: Sequence[str] = BY_LEAGUE
) -> DataFrame:
    """Return each league's official standings, falling back to computed standings if it has none.

    Sources are never mixed within a league. With `by=()`, one source is chosen for all leagues.
    """
    if by:
        fallback_matches = filter_new_keys(
            matches, materialize(standings.select(*by).distinct()), by
        )
    else:
        fallback_matches = matches if standings.isEmpty() else matches.limit(0)
    official = get_official_standings(standings).withColumn("origin", F.lit("official"))
    computed = compute_standings(fallback_matches, by).withColumn(
        "origin", F.lit("computed")
    )
    columns = [*by, "team", "origin", "pos", "p", "w", "d", "l", "gd", "pts"]
    return official.select(columns).union(computed.select(columns))


def compute_month_end_standings(clean_df: DataFrame) -> DataFrame:
    """Compute each league's standings at the end of every month in which it had a match."""
    month = F.col("month_start")
    league_matches = clean_df.filter(F.isnotnull("league_id"))
    with_month = league_matches.withColumn(
        "month_start", F.trunc(F.col("match_date").cast("date"), "month")
    )
    monthly = materialize(
        compute_team_totals(with_month, ["league_id", "month_start"]).drop(
            "w", "d", "l"
        )
    )
    league_months = materialize(
        monthly.groupBy("league_id").agg(F.collect_set(month).alias("months"))
    )

    # Window partitions are bounded to one row per month, however many matches a team plays.
    team_window = Window.partitionBy("league_id", "team").orderBy(month)
    running_totals = monthly.withColumns(
        {
            **{
                metric: F.sum(metric).over(team_window)
                for metric in ("p", "pts", "goal_diff")
            },
            "next_played": F.lead(month).over(team_window),
        }
    )
    # Forward-fill a team's totals through the league's months in which the team has no matches.
    effective_months = F.filter(
        "months",
        lambda m: (m >= month) & F.coalesce(m < F.col("next_played"), F.lit(True)),
    )
    month_end_totals = running_totals.join(league_months, "league_id").select(
        "league_id",
        F.explode(effective_months).alias("month_start"),
        "team",
        "p",
        "pts",
        "goal_diff",
    )
    ranked = rank_teams(month_end_totals, ["league_id", "month_start"])
    return ranked.withColumnsRenamed({"p": "played", "pts": "points"}).select(
        "league_id", "month_start", "team", "pos", "played", "points", "goal_diff"
    )
