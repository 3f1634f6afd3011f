"""Explicit schemas for every table that is read or written. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types and storage layout.

    For tables that grow incrementally, `sorted_by` is the ID column used for batch lookups. If
    `key` is set, appends act as upserts: new rows replace all earlier rows with the same key.
    """

    name: str
    types: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    sorted_by: str | None = None
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema. Only lineage columns may be missing."""
        missing_lineage = LINEAGE.difference(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({'NULL' if column in missing_lineage else column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets Catalyst optimize away joins and unions with it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


# Lineage columns track which record supplied a staged row's values (`source`) and, for scorers,
# the player name (`named_by`). This stops a late-arriving older snapshot from overwriting a newer
# one. Both are null in externally imported rows.
LINEAGE = frozenset({"source", "named_by"})
RECORD_PLACE = "struct<file_name:string,called_at:timestamp_ntz,file_id:bigint,pos:int>"

STANDINGS_NUMBERS = (
    "team_rank",
    "played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_diff",
    "points",
)
SCORER_COUNTS = ("goals", "assists", "appearances")


def _int_fields(names: tuple[str, ...]) -> str:
    return ",".join(f"{name}:int" for name in names)


# Source data captured from the provider and from users.

API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "league_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)
SNAPSHOT_FILES = Table(
    "snapshot_files",
    {
        "file_id": "bigint",
        "league_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
)
FALLBACK_FIXTURES = Table(
    "fallback_fixtures", {"record_no": "bigint", "body": "string"}
)

_ARCHIVED = {
    "record_id": "bigint",
    "league_id": "bigint",
    "snapshot_date": "date",
    "landed_at": "timestamp_ntz",
}
FIXTURE_FEED = Table(
    "fixture_feed",
    {
        **_ARCHIVED,
        "match_id": "bigint",
        "kickoff": "string",
        "match_status": "string",
        "teams": "struct<home:string,away:string>",
        "goals": "struct<home:int,away:int>",
    },
)
STANDINGS_FEED = Table(
    "standings_feed",
    {
        **_ARCHIVED,
        "standings": f"array<array<struct<team_name:string,{_int_fields(STANDINGS_NUMBERS)}>>>",
    },
)
SCORER_FEED = Table(
    "scorer_feed",
    {
        **_ARCHIVED,
        "player_id": "bigint",
        "player_name": "string",
        "stats": f"array<struct<team:string,{_int_fields(SCORER_COUNTS)}>>",
    },
)
FACT_KEYS = Table("fact_keys", {"match_id": "bigint"})
TEAM_RATINGS = Table(
    "team_ratings",
    {
        "team": "string",
        "home_goals_avg": "double",
        "away_goals_avg": "double",
        "home_win_rate": "double",
        "away_win_rate": "double",
        "head_to_head_wins": "int",
    },
)
MATCHUPS = Table(
    "matchups",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "home_team": "string",
        "away_team": "string",
    },
)

# Landing.

# Each line is a JSON document. It is written as text, since Spark would reformat its numbers.
SNAPSHOTS = Table(
    "snapshots",
    {"line": "string", "feed": "string", "snapshot_date": "date"},
    partition_by=("feed", "snapshot_date"),
    file_format="text",
)
RECORD_ARCHIVE = Table(
    "record_archive",
    {
        "file_id": "bigint",
        "pos": "int",
        "feed": "string",
        "snapshot_date": "date",
        "load_order": "bigint",
        "record": "string",
    },
    partition_by=("feed", "snapshot_date"),
)

# Staging.

_MATCH = {
    "match_id": "bigint",
    "league_id": "bigint",
    "home_team": "string",
    "away_team": "string",
    "home_goals": "int",
    "away_goals": "int",
    "match_date": "timestamp_ntz",
}
MATCH_COLUMNS = tuple(_MATCH)

RAW_MATCHES = Table(
    "raw_matches", {**_MATCH, "source": RECORD_PLACE}, sorted_by="match_id"
)
RAW_STANDINGS = Table(
    "raw_standings",
    {
        "league_id": "bigint",
        "team_name": "string",
        **dict.fromkeys(STANDINGS_NUMBERS, "int"),
        "fetched_at": "timestamp_ntz",
        "source": RECORD_PLACE,
    },
    sorted_by="league_id",
    key=("league_id", "team_name"),
)
RAW_TOPSCORERS = Table(
    "raw_topscorers",
    {
        "league_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "team": "string",
        **dict.fromkeys(SCORER_COUNTS, "int"),
        "fetched_at": "timestamp_ntz",
        "source": RECORD_PLACE,
        "named_by": RECORD_PLACE,
    },
    sorted_by="league_id",
    key=("league_id", "player_id"),
)
STAGING = (RAW_MATCHES, RAW_STANDINGS, RAW_TOPSCORERS)

_FILE = {
    "file_id": "bigint",
    "league_id": "bigint",
    "file_name": "string",
    "feed": "string",
}
REJECTED_RECORDS = Table(
    "rejected_records",
    {**_FILE, "pos": "int", "reason": "string", "path": "string", "record": "string"},
    sorted_by="file_id",
)
LOAD_LOG = Table(
    "load_log",
    {
        **_FILE,
        "readable": "boolean",
        **dict.fromkeys(("records", "rejected", "written"), "bigint"),
        "loaded_at": "timestamp_ntz",
    },
    sorted_by="file_id",
)
CLEAN_MATCHES = Table("clean_matches", _MATCH)
DROPPED_MATCHES = Table("dropped_matches", {**_MATCH, "verdict": "string"})

# Star schema.

DIM_TEAMS = Table(
    "dim_teams", {"team_name": "string", "team_id": "bigint"}, sorted_by="team_id"
)
DIM_LEAGUES = Table("dim_leagues", {"league_id": "bigint"}, sorted_by="league_id")
DIM_DATES = Table(
    "dim_dates",
    {
        "date_id": "int",
        "pure_date": "date",
        **dict.fromkeys(("year", "month", "day", "weekday"), "int"),
    },
    sorted_by="date_id",
)
FACT_MATCHES = Table(
    "fact_matches",
    {
        "match_id": "bigint",
        "date_id": "int",
        "league_id": "bigint",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "home_goals": "int",
        "away_goals": "int",
    },
    sorted_by="match_id",
)
STAR = (FACT_MATCHES, DIM_TEAMS, DIM_DATES, DIM_LEAGUES)

# This table exists only in warehouses with 64-bit team keys.
TEAM_KEY_CHANGES = Table(
    "team_key_changes",
    {
        "team_name": "string",
        "old_team_id": "bigint",
        "team_id": "bigint",
        "was_shared": "boolean",
    },
)

# Serving tables for downstream consumers.

STANDINGS_HISTORY = Table(
    "standings_history",
    {
        "league_id": "bigint",
        "team_name": "string",
        "valid_from": "date",
        "valid_to": "date",
        **dict.fromkeys(("team_rank", "played", "points"), "int"),
    },
)
REFRESHED_RATINGS = Table(
    TEAM_RATINGS.name,
    {**TEAM_RATINGS.types, "home_refreshed": "boolean", "away_refreshed": "boolean"},
)

MATCHES_REPORT = Table(
    "matches",
    {
        "pos": "bigint",
        "league_id": "bigint",
        "match_id": "bigint",
        **dict.fromkeys(("match_day", "home_team", "away_team"), "string"),
        **dict.fromkeys(("home_goals", "away_goals"), "int"),
    },
    file_format="json",
)
TABLE_REPORT = Table(
    "table",
    {
        "pos": "bigint",
        "team": "string",
        **dict.fromkeys(("p", "w", "d", "l"), "bigint"),
        "gd": "string",
        "pts": "bigint",
    },
    file_format="json",
)
SCORERS_REPORT = Table(
    "scorers",
    {
        **dict.fromkeys(("pos", "league_id", "player_id"), "bigint"),
        **dict.fromkeys(("player_name", "team"), "string"),
        **dict.fromkeys(SCORER_COUNTS, "int"),
    },
    file_format="json",
)

_ANSWER = {
    "request_id": "bigint",
    "home_team": "string",
    "away_team": "string",
    "outcome": "string",
    **dict.fromkeys(
        ("confidence", "p_home", "p_draw", "p_away", "xg_home", "xg_away"), "double"
    ),
}
LIVE_ANSWERS = Table(
    "live_answers",
    {**_ANSWER, "profiled_teams": "bigint", "verdict": "string"},
    partition_by=("verdict",),
)
RATED_ANSWERS = Table(
    "rated_answers", {**_ANSWER, "verdict": "string"}, partition_by=("verdict",)
)
PREDICTION_DOCUMENTS = Table(
    "prediction_documents",
    {
        "request_id": "bigint",
        "document": (
            "struct<outcome:string,confidence:double,"
            "probabilities:struct<home_win:double,draw:double,away_win:double>,"
            "expected_goals:struct<home:double,away:double>>"
        ),
    },
    file_format="json",
)
