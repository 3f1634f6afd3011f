"""Field mappings, parsing and record validation for the three JSON feeds.

These operators take *snapshots*: one row per landed file, with its `file_id`, `league_id`,
`file_name` and `feed`, its text in `body`, and the provider request time in `called_at`,
if known.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.binding import evaluate_once
from touchline.functions.file_names import feed_of, snapshot_date_of, snapshot_file_name
from touchline.functions.json_values import (
    to_json_array,
    as_id,
    as_name,
    as_number,
    as_time,
    json_member,
    json_text,
)
from touchline.operators.json_arrays import with_elements
from touchline.operators.ordered import with_prior_totals

UNREADABLE_FILE = "unreadable_file"
WHOLE_FILE_POS = -1


@dataclass(frozen=True)
class Field:
    """A required JSON path with its target column, parser and default for null values."""

    column: str
    path: str
    read: Callable[[Column], Column]
    if_null: int | None = None


@dataclass(frozen=True)
class Feed:
    """A feed's fields (key first) and a function that extracts records from a file's elements."""

    name: str
    fields: tuple[Field, ...]
    records: Callable[[Column], Column] = lambda elements: elements

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


def _flatten_standings_groups(elements: Column) -> Column:
    """Flatten the first element's standings groups; return null unless every group is an array."""
    first = F.try_parse_json(F.get(elements, 0))
    groups = F.try_variant_get(first, "$.league.standings", "array<array<variant>>")
    entries = F.transform(F.flatten(groups), json_text)
    return F.when(F.array_size(elements) == 0, elements).otherwise(entries)


# JSON paths use the provider's exact spelling.
FIXTURES = Feed(
    "fixtures",
    (
        Field("match_id", "fixture.id", as_id),
        Field("league_id", "league.id", as_id),
        Field("home_team", "teams.home.name", as_name),
        Field("away_team", "teams.away.name", as_name),
        Field("home_goals", "goals.home", as_number),
        Field("away_goals", "goals.away", as_number),
        Field("match_date", "fixture.date", as_time),
    ),
)
STANDINGS = Feed(
    "standings",
    (
        Field("team_name", "team.name", as_name),
        Field("team_rank", "rank", as_number),
        Field("played", "all.played", as_number),
        Field("wins", "all.win", as_number),
        Field("draws", "all.draw", as_number),
        Field("losses", "all.lose", as_number),
        Field("goals_for", "all.goals.for", as_number),
        Field("goals_against", "all.goals.against", as_number),
        Field("goal_diff", "goalsDiff", as_number),
        Field("points", "points", as_number),
    ),
    _flatten_standings_groups,
)
TOPSCORERS = Feed(
    "topscorers",
    (
        Field("player_id", "player.id", as_id),
        Field("player_name", "player.name", as_name),
        Field("team", "statistics[0].team.name", as_name),
        Field("goals", "statistics[0].goals.total", as_number, if_null=0),
        Field("assists", "statistics[0].goals.assists", as_number, if_null=0),
        Field("appearances", "statistics[0].games.appearences", as_number, if_null=0),
    ),
)
FEEDS = (FIXTURES, STANDINGS, TOPSCORERS)


def snapshots_from_files(files: DataFrame) -> DataFrame:
    """Build snapshots from a table of landed files, skipping files that match no feed."""
    feed_files = files.withColumn("feed", feed_of(F.col("file_name"))).dropna(
        subset="feed"
    )
    return feed_files.withColumn("called_at", F.lit(None).cast("timestamp_ntz"))


def snapshots_from_extracts(extracts: DataFrame) -> DataFrame:
    """Build snapshots from the extract step's output, using `response_id` as the file ID."""
    return extracts.select(
        F.col("response_id").alias("file_id"),
        "league_id",
        snapshot_file_name(F.col("feed"), F.col("snapshot_date")).alias("file_name"),
        "feed",
        "called_at",
        F.col("called_at").alias("landed_at"),
        F.col("records").alias("body"),
    )


def parse(snapshots: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse and validate every record of the given feeds in a single scan, without a shuffle.

    Each row has its `feed`, a `file` struct, its `pos` in that file, and its values in a struct
    named after the feed. Rejected records have a `reason`, the offending `path` and their JSON in
    `record`. To account for every file, an unreadable file produces one rejected row at
    position -1, and a file with no records produces one row with a null `pos`.
    """

    def validate_feed(feed: Feed) -> Column:
        is_record = (F.col("file.feed") == feed.name) & F.isnotnull("pos")
        return F.when(is_record, _validate_record(feed, F.try_parse_json("record")))

    records = _explode_records(snapshots, feeds).withColumns(
        {f.name: validate_feed(f) for f in feeds}
    )
    is_unreadable = F.isnotnull("unreadable")
    error = F.coalesce(*(f"{feed.name}.fault" for feed in feeds))
    return records.select(
        "file.feed",
        "file",
        F.when(is_unreadable, WHOLE_FILE_POS).otherwise(F.col("pos")).alias("pos"),
        F.when(is_unreadable, UNREADABLE_FILE)
        .otherwise(F.get(error, 0))
        .alias("reason"),
        F.get(error, 1).alias("path"),
        F.coalesce("unreadable", F.when(error.isNotNull(), F.col("record"))).alias(
            "record"
        ),
        *(F.col(f"{feed.name}.values").alias(feed.name) for feed in feeds),
    )


def accepted(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid records with `source` lineage; use the file's league if the feed has none."""
    feed_records = parsed.filter(F.col("feed") == feed.name)
    valid_records = _filter_without_pushdown(
        feed_records, F.isnull("reason") & F.isnotnull("pos")
    )
    defaults = {
        field.column: field.if_null
        for field in feed.fields
        if field.if_null is not None
    }
    valid_records = valid_records.select("file", "pos", f"{feed.name}.*").fillna(
        defaults
    )
    if "league_id" not in feed.columns:
        valid_records = valid_records.withColumn("league_id", F.col("file.league_id"))
    source = F.struct("file.file_name", "file.called_at", "file.file_id", "pos")
    return valid_records.withColumn("source", source)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected records and files with their location, rejection reason and JSON."""
    return _filter_without_pushdown(parsed, F.isnotnull("reason")).select(
        "file.*", "pos", "reason", "path", "record"
    )


def count_records_per_file(parsed: DataFrame) -> DataFrame:
    """Return each file's `readable` flag and its total and rejected record counts."""
    is_record = F.col("pos") >= 0
    return parsed.groupBy(
        "file.file_id", "file.league_id", "file.file_name", "file.feed"
    ).agg(
        (F.count_if(F.col("pos") == WHOLE_FILE_POS) == 0).alias("readable"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & F.isnotnull("reason")).alias("rejected"),
    )


def index_in_load_order(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all top-level elements as JSON text, numbered per feed, and the unreadable files.

    Files are sorted by name and ID, and a record's sequence number is its file's offset plus
    its position. That single shuffle also clusters the records by feed and date.
    """
    split_files = with_elements(snapshots).withColumnsRenamed(
        {"elements": "records", "body": "record"}
    )
    files = materialize(split_files.withColumn("size", F.array_size("records")))
    offsets = with_prior_totals(
        files.filter(F.col("size") > 0).select(
            "feed", "file_name", "file_id", "size", "records"
        ),
        ["feed"],
        ["file_name", "file_id"],
        {"offset": F.col("size")},
    )
    records = (
        offsets.withColumn("snapshot_date", snapshot_date_of(F.col("file_name")))
        .select("*", F.posexplode("records").alias("pos", "record"))
        .withColumn("load_order", F.col("offset") + F.col("pos") + 1)
        .select("file_id", "pos", "feed", "snapshot_date", "load_order", "record")
    )
    unreadable = files.filter(F.isnull("size")).withColumns(
        {
            "pos": F.lit(WHOLE_FILE_POS),
            "reason": F.lit(UNREADABLE_FILE),
            "path": F.lit(None),
        }
    )
    return records, unreadable.drop("size", "records")


def _explode_records(snapshots: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per record, or per file with none; `unreadable` holds a malformed file's text."""
    # Unlike a filter on `feed`, a file name prefix filter can be pushed down to the scan.
    feed_filter = reduce(
        or_, (F.col("file_name").startswith(f"{feed.name}_") for feed in feeds)
    )
    file = F.struct(*(c for c in snapshots.columns if c != "body"))
    elements = F.col("elements")
    records = (
        F.when(F.col("feed") == feed.name, feed.records(elements)) for feed in feeds
    )
    file_text = F.coalesce("body", to_json_array(elements))
    return (
        with_elements(snapshots.filter(feed_filter))
        .withColumns({"file": file, "records": F.coalesce(*records)})
        .withColumn("unreadable", F.when(F.isnull("records"), file_text))
        .select(
            "file", "unreadable", F.posexplode_outer("records").alias("pos", "record")
        )
    )


def _validate_record(feed: Feed, record: Column) -> Column:
    """Return a struct of typed `values` and `fault`, the reason and path of the first failed check."""

    def extract_fields(parsed: Column) -> Column:
        return F.array(*(json_member(parsed, field.path) for field in feed.fields))

    def validate_fields(raw_values: Column) -> Column:
        raw_by_field = {field: raw_values[i] for i, field in enumerate(feed.fields)}

        def with_first_error(values: Column) -> Column:
            is_null = {f: F.is_variant_null(raw_by_field[f]) for f in raw_by_field}
            key = feed.fields[0]
            checks = [
                *(("missing_path", f, raw_by_field[f].isNull()) for f in feed.fields),
                ("null_key", key, is_null[key]),
                *(
                    ("bad_value", f, values[f.column].isNull() & ~is_null[f])
                    for f in feed.fields
                ),
            ]
            errors = (
                F.when(is_invalid, F.lit([reason, f.path]))
                for reason, f, is_invalid in checks
            )
            return F.struct(values.alias("values"), F.coalesce(*errors).alias("fault"))

        return evaluate_once(
            F.struct(*(f.read(raw_by_field[f]).alias(f.column) for f in feed.fields)),
            with_first_error,
        )

    return evaluate_once(evaluate_once(record, extract_fields), validate_fields)


def _filter_without_pushdown(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while blocking predicate pushdown, which would validate every record twice."""
    pushdown_barrier = F.explode(F.when(condition, F.array(F.lit(True))))
    return parsed.withColumn("_kept", pushdown_barrier).drop("_kept")
