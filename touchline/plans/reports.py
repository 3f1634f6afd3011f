"""Entry points for reports: standings, leaderboards and match statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import tables
from touchline.execution import run_concurrently
from touchline.operators import results, scorers, standings, summaries
from touchline.operators.keyed import union_by_name
from touchline.plans._inputs import read_clean_matches, read_contests, staged_matches
from touchline.sources.inputs import read_table
from touchline.sources.warehouse import Warehouse


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged match into one row per team, with goals for, goals against and points.

    This long format lets any team statistic be computed with a simple GROUP BY.
    """
    results_df = results.team_results(
        staged_matches(spark, data_dir), "match_id", "league_id"
    )
    return results_df.select(
        "match_id", "is_home", "league_id", "team", "opponent", "gf", "ga", "pts"
    )


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's results across all competitions."""
    return standings.compute_team_totals(staged_matches(spark, data_dir), by=())


def league_table(
    spark: SparkSession, data_dir: str, all_leagues: bool = False
) -> DataFrame:
    """Rank each league's teams by points and goal difference from the staged matches.

    Staging is read unfiltered, so a match without a score counts as played and lost by both teams.
    """
    return standings.compute_standings(
        staged_matches(spark, data_dir), _grouping_keys(all_leagues)
    )


def official_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's official standings with their original ranks."""
    return standings.get_official_standings(
        read_table(spark, data_dir, tables.RAW_STANDINGS)
    )


def standings_report(
    spark: SparkSession, data_dir: str, all_leagues: bool = False
) -> DataFrame:
    """Return each league's standings, with `origin` marking them as official or computed.

    Official standings take precedence as they reflect deductions and matches missing from staging.
    """
    official_df = read_table(spark, data_dir, tables.RAW_STANDINGS)
    return standings.resolve_standings(
        official_df, staged_matches(spark, data_dir), _grouping_keys(all_leagues)
    )


def month_end_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's cumulative month-end standings from the clean matches.

    Successive months show how team positions changed over the season.
    """
    return standings.compute_month_end_standings(read_clean_matches(spark, data_dir))


def recent_matches(
    spark: SparkSession,
    data_dir: str,
    count: int = summaries.RECENT_MATCHES,
    all_leagues: bool = False,
) -> DataFrame:
    """Return each league's latest `count` staged matches, played or not, with null dates first."""
    return summaries.recent_matches(
        staged_matches(spark, data_dir), count, _grouping_keys(all_leagues)
    )


def top_scorers(
    spark: SparkSession,
    data_dir: str,
    count: int = scorers.TOP_SCORERS,
    all_leagues: bool = False,
) -> DataFrame:
    """Return each league's top `count` scorers, ranked by goals and then assists."""
    staged_scorers = read_table(spark, data_dir, tables.RAW_TOPSCORERS)
    return scorers.get_top_scorers(staged_scorers, count, _grouping_keys(all_leagues))


def publish_overall_reports(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Publish the recent matches, combined standings and top scorers across all leagues.

    Writes the JSON tables `matches`, `table` and `scorers` to `reports_dir`, replacing each one
    atomically. Returns the published rows, with `report` identifying each row's source report.
    """
    report_store = Warehouse.at(spark, reports_dir)

    def publish(
        table: tables.Table, build_report: Callable[..., DataFrame]
    ) -> DataFrame:
        published_df = report_store.replace(
            table, build_report(spark, data_dir, all_leagues=True)
        )
        return published_df.select(F.lit(table.name).alias("report"), "*")

    published_reports = run_concurrently(
        spark,
        lambda: publish(tables.MATCHES_REPORT, recent_matches),
        lambda: publish(tables.TABLE_REPORT, league_table),
        lambda: publish(tables.SCORERS_REPORT, top_scorers),
    )
    return union_by_name(published_reports)


def scorer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staged scorers across leagues by goals and then assists, in descending order."""
    return scorers.rank_all_scorers(read_table(spark, data_dir, tables.RAW_TOPSCORERS))


def scorer_goal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's goals per game and share of the club's goals in that league.

    A high share indicates reliance on one player; a share above 1 indicates inconsistent sources.
    """
    staged_scorers = read_table(spark, data_dir, tables.RAW_TOPSCORERS)
    return scorers.compute_goal_share(
        staged_scorers, read_clean_matches(spark, data_dir)
    )


def league_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard summary with one row per league.

    Each row has the league's counts, official leader, top scorer and latest clean match.
    """
    return summaries.league_dashboard(
        *(read_table(spark, data_dir, t) for t in tables.STAGING)
    )


def team_form(
    spark: SparkSession, data_dir: str, count: int = results.FORM_MATCHES
) -> DataFrame:
    """Return each team's last `count` results across competitions as a string, such as 'WWDLW'."""
    return results.compute_recent_form(read_contests(spark, data_dir), count)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return results.compute_streaks(read_contests(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wins, draws and goals over all matches between each pair of opponents."""
    return results.head_to_head(read_contests(spark, data_dir))


def goals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and goals by league and month, league, month and weekday, and overall.

    `grain` identifies each row's aggregation level, so one table serves every level of a report.
    """
    return summaries.build_goals_rollup(read_clean_matches(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each league's home advantage using outcome rates and mean goal difference.

    The predictors apply the same home bonus to every league; this shows where that is inaccurate.
    """
    return summaries.compute_home_advantage(read_clean_matches(spark, data_dir))


def scoreline_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each final score's relative frequency, both per league and overall."""
    return summaries.scoreline_frequencies(read_clean_matches(spark, data_dir))


def _grouping_keys(all_leagues: bool) -> tuple[str, ...]:
    return () if all_leagues else standings.BY_LEAGUE
