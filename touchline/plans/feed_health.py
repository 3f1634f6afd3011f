"""Monitoring for provider feeds and prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import tables
from touchline.operators import archives, census, monitoring, responses
from touchline.plans._inputs import read_landed_snapshots, read_api_responses
from touchline.sources.inputs import read_table

_ARCHIVES = {
    "fixtures": tables.FIXTURE_FEED,
    "standings": tables.STANDINGS_FEED,
    "topscorers": tables.SCORER_FEED,
}


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed calls per league and feed, with start, end and recovery times.

    A null `recovered_at` means the outage is ongoing.
    """
    return responses.find_outages(read_api_responses(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest snapshot, lag in days, longest gap and late records per feed and league.

    This identifies leagues that have stopped updating while the rest of the feed is active.
    """
    return monitoring.compute_freshness(_read_deliveries(spark, data_dir))


def feed_field_census(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Count the values in the landed files by feed, JSON path and type.

    A new path, or a new type at an existing path, is an early sign of schema drift from the
    provider.
    """
    return census.profile_json_fields(
        read_landed_snapshots(spark, data_dir, landing_dir)
    )


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, days: int = monitoring.COVERAGE_DAYS
) -> DataFrame:
    """Estimate distinct matches and teams over the trailing `days` days for each snapshot date.

    A drop indicates lost coverage even when row counts look normal.
    """
    fixtures = archives.flatten_fixtures(
        read_table(spark, data_dir, tables.FIXTURE_FEED)
    )
    return monitoring.estimate_rolling_coverage(fixtures, days)


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 landing delay in seconds per feed and month."""
    return monitoring.estimate_landing_delays(_read_deliveries(spark, data_dir))


def approx_popular_matchups(
    spark: SparkSession, data_dir: str, share: float = monitoring.POPULAR_SHARE
) -> DataFrame:
    """Find team pairs that account for at least `share` of all requests, as caching candidates."""
    return monitoring.find_popular_matchups(
        read_table(spark, data_dir, tables.MATCHUPS), share
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.get_deliveries(
        {feed: read_table(spark, data_dir, table) for feed, table in _ARCHIVES.items()}
    )
