"""Build and parse snapshot file names: `<feed>_<yyyy-MM-dd>.json`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_NAMES = ("fixtures", "standings", "topscorers")


def snapshot_file_name(feed: Column | str, snapshot_date: Column) -> Column:
    return F.concat(
        F.lit(feed), F.lit("_"), snapshot_date.cast("string"), F.lit(".json")
    )


def feed_of(file_name: Column) -> Column:
    """Extract the feed from a file name (case-sensitive), or null if it is not recognized."""
    is_snapshot = file_name.rlike(rf"(?s)\A({'|'.join(FEED_NAMES)})_.*\.json\z")
    return F.when(is_snapshot, F.substring_index(file_name, "_", 1))


def snapshot_date_of(file_name: Column) -> Column:
    """Extract the date from a file name, or null if it is not exactly a valid yyyy-MM-dd date."""
    return F.regexp_extract(
        file_name, r"\A[^_]*_(\d{4}-\d\d-\d\d)\.json\z", 1
    ).try_cast("date")
