"""Flattened views of the three feed archives, which store parsed records from past snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.file_names import snapshot_file_name
from touchline.functions.times import kickoff_time
from touchline.operators.keyed import last_per_key, union_by_name
from touchline.operators.quality import has_score, has_valid_score
from touchline.tables import SCORER_COUNTS

# The provider's status codes.
NOT_STARTED, FULL_TIME = "NS", "FT"

# Sort keys for provider snapshot order and ingestion order.
SNAPSHOT_ORDER = ("snapshot_date", "record_id")
ARRIVAL_ORDER = ("landed_at", "record_id")

_DELIVERY_COLUMNS = ("record_id", "league_id", "snapshot_date", "landed_at")


def is_full_time() -> Column:
    return F.col("match_status") == FULL_TIME


def is_finished() -> Column:
    """Check that a fixture record is at full time and has both goal counts, even if negative."""
    return is_full_time() & has_score()


def flatten_fixtures(fixture_feed: DataFrame) -> DataFrame:
    """Flatten all fixture records to expose the staged match columns."""
    return fixture_feed.select(
        *_DELIVERY_COLUMNS,
        "match_id",
        "match_status",
        "kickoff",
        F.col("teams.home").alias("home_team"),
        F.col("teams.away").alias("away_team"),
        F.col("goals.home").alias("home_goals"),
        F.col("goals.away").alias("away_goals"),
        kickoff_time(F.col("kickoff")).alias("match_date"),
    )


def get_fixture_records(fixture_feed: DataFrame) -> DataFrame:
    """Return flattened fixture records with a non-null `match_id`."""
    return flatten_fixtures(fixture_feed.filter(F.isnotnull("match_id")))


def get_final_records(fixture_feed: DataFrame) -> DataFrame:
    """Return each match's corrected result: its latest full-time record with a valid score."""
    results = get_fixture_records(fixture_feed).filter(
        is_full_time() & has_valid_score()
    )
    return last_per_key(results, ["match_id"], SNAPSHOT_ORDER)


def deduplicate_fixtures(fixture_feed: DataFrame) -> DataFrame:
    """Return each match's latest record as is, with its row count and distinct record count."""
    output_cols = [
        "league_id",
        "kickoff",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    ]
    records = get_fixture_records(fixture_feed)
    # A distinct count takes two shuffles, so run it on the ID columns only.
    counts = records.groupBy("match_id").agg(
        F.count("*").alias("copies"), F.count_distinct("record_id").alias("records")
    )
    latest = last_per_key(records, ["match_id"], SNAPSHOT_ORDER)
    return counts.join(latest.select("match_id", "record_id", *output_cols), "match_id")


def get_standings_entries(standings_feed: DataFrame) -> DataFrame:
    """Return entries with a non-null team name; `pos` is the index across a record's groups."""
    entries = F.posexplode(F.flatten(F.array_compact("standings"))).alias(
        "pos", "entry"
    )
    flattened = standings_feed.select(*_DELIVERY_COLUMNS, entries).select(
        *_DELIVERY_COLUMNS, "pos", "entry.*"
    )
    return flattened.filter(F.isnotnull("team_name"))


def get_scorer_records(scorer_feed: DataFrame) -> DataFrame:
    """Return each player's totals at their current (first listed) club, filling null counts with 0."""
    current_stats = F.get("stats", 0)
    return scorer_feed.filter(
        F.isnotnull("player_id") & current_stats.isNotNull()
    ).select(
        *_DELIVERY_COLUMNS,
        "player_id",
        "player_name",
        current_stats["team"].alias("team"),
        *(
            F.coalesce(current_stats[stat], F.lit(0)).alias(stat)
            for stat in SCORER_COUNTS
        ),
    )


def with_lineage(records: DataFrame, feed: str) -> DataFrame:
    """Add the `source` lineage struct for staging, comparable with that of file-loaded records."""
    source = F.struct(
        snapshot_file_name(feed, F.col("snapshot_date")).alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("called_at"),
        F.col("record_id").alias("file_id"),
        (F.col("pos") if "pos" in records.columns else F.lit(0)).alias("pos"),
    )
    return records.withColumn("source", source)


def get_deliveries(archives: dict[str, DataFrame]) -> DataFrame:
    """Return the snapshot date and landing time of every archive row, tagged with its feed name."""
    return union_by_name(
        archive.select(F.lit(feed).alias("feed"), *_DELIVERY_COLUMNS)
        for feed, archive in archives.items()
    )
