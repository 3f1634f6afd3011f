"""Builders for test tables and provider payloads. All clubs, players and records are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline import tables
from touchline.tables import Table

SEASON_START = datetime(2024, 9, 1, 15)
KICKOFF = "2025-03-01T15:00:00+01:00"

INPUT_TABLES = (
    tables.API_RESPONSES,
    tables.SNAPSHOT_FILES,
    tables.FALLBACK_FIXTURES,
    tables.FIXTURE_FEED,
    tables.STANDINGS_FEED,
    tables.SCORER_FEED,
    *tables.STAGING,
    tables.FACT_KEYS,
    tables.TEAM_RATINGS,
    tables.MATCHUPS,
)


def build_arrow_table(table_def: Table | str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing values are null."""
    ddl = table_def if isinstance(table_def, str) else table_def.ddl
    fields = [
        field for field in StructType.fromDDL(ddl) if field.name not in tables.LINEAGE
    ]
    schema = to_arrow_schema(StructType(fields))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def build_dataframe(
    spark: SparkSession, table_def: Table | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    table = build_arrow_table(table_def, rows)
    schema = StructType.fromDDL(
        table_def if isinstance(table_def, str) else table_def.ddl
    )
    return spark.createDataFrame(
        table, StructType([schema[name] for name in table.schema.names])
    )


class DataFolder(str):
    """Path to a directory of input tables that supports appending Parquet part files."""

    def __new__(cls, path: Path) -> DataFolder:
        path.mkdir()
        return super().__new__(cls, path)

    def add(self, table: Table, rows: Iterable[tuple | dict] | pa.Table) -> None:
        table_dir = Path(self, f"{table.name}.parquet")
        table_dir.mkdir(exist_ok=True)
        part_index = len(os.listdir(table_dir))
        path = table_dir / f"part-{part_index:03d}.parquet"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else build_arrow_table(table, rows), path
        )
        os.utime(path, (1_700_000_000 + part_index,) * 2)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def match(match_id, home, away, home_goals, away_goals, days=0, league=1) -> tuple:
    """Build a staging match row that kicks off `days` days after the season starts."""
    kickoff = None if days is None else SEASON_START + timedelta(days=days)
    return match_id, league, home, away, home_goals, away_goals, kickoff


def generate_random_season(
    num_matches: int, teams: int, days: int = 200, seed: int = 0
) -> list[tuple]:
    """Generate staging matches with one skewed team, tied kickoffs, nulls and negative goals."""
    rng = random.Random(seed)
    team_names = [f"Club {i}" for i in range(teams)] + ["Étoile", "", None]

    def sample_goals() -> int | None:
        return rng.choices([0, 1, 2, 3, -1, None], [9, 9, 6, 3, 0.5, 1])[0]

    return [
        match(
            2**33 + i,
            "Guests" if rng.random() < 1 / 3 else rng.choice(team_names),
            rng.choice(team_names),
            sample_goals(),
            sample_goals(),
            rng.randrange(days) if rng.random() < 0.98 else None,
            rng.choice([1, 1, 2, None]),
        )
        for i in range(num_matches)
    ]


def filter_clean_matches(matches: list[tuple]) -> list[tuple]:
    return [row for row in matches if None not in row[2:] and min(row[4:6]) >= 0]


def fixture_feed_row(
    record_id,
    match_id,
    snapshot_day,
    status="FT",
    goals=(1, 0),
    landed=None,
    kickoff=KICKOFF,
    **overrides,
) -> dict:
    """Build a fixture feed row. `snapshot_day` and `landed` are days in March 2025."""
    return {
        "record_id": record_id,
        "league_id": 1,
        "snapshot_date": march_date(snapshot_day),
        "landed_at": datetime(2025, 3, landed or snapshot_day, 6),
        "match_id": match_id,
        "kickoff": kickoff,
        "match_status": status,
        "teams": {"home": "Alder", "away": "Birch"},
        "goals": goals and dict(zip(("home", "away"), goals)),
        **overrides,
    }


def fixture_json(
    match_id, home="Alder", away="Birch", goals=(1, 0), kickoff=KICKOFF, league=1
):
    return {
        "fixture": {"id": match_id, "date": kickoff},
        "league": {"id": league},
        "teams": {"home": {"name": home}, "away": {"name": away}},
        "goals": goals and dict(zip(("home", "away"), goals)),
    }


def standings_entry_json(team, points=3, rank=1) -> dict:
    record = {
        "played": 1,
        "win": 1,
        "draw": 0,
        "lose": 0,
        "goals": {"for": 2, "against": 0},
    }
    return {
        "team": {"name": team},
        "rank": rank,
        "all": record,
        "goalsDiff": 2,
        "points": points,
    }


def standings_json(*groups) -> dict:
    return {"league": {"standings": list(groups)}}


def scorer_json(player_id, name="Ash", team="Alder", goals=1, assists=0) -> dict:
    totals = {"total": goals, "assists": assists}
    statistics = {"team": {"name": team}, "goals": totals, "games": {"appearences": 3}}
    return {"player": {"id": player_id, "name": name}, "statistics": [statistics]}


def snapshot_file_row(
    file_id, feed, snapshot_day, content, league=1, landed=None
) -> tuple:
    """Build a `snapshot_files` row. `content` is a raw body or records to serialize as JSON."""
    body = content if isinstance(content, str) else json.dumps(content, indent=2)
    return (
        file_id,
        league,
        f"{feed}_{march_date(snapshot_day)}.json",
        datetime(2025, 3, landed or snapshot_day),
        body,
    )


def api_response_row(
    response_id, feed, fetch_day, records, status=200, hour=6, league=1
) -> tuple:
    """Build an `api_responses` row."""
    body = (
        records
        if isinstance(records, str | None)
        else json.dumps({"response": records})
    )
    return response_id, league, feed, datetime(2025, 3, fetch_day, hour), status, body
