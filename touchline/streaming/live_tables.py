"""Incrementally update league tables from the fixture stream, retracting superseded results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.operators import archives, standings
from touchline.operators.keyed import last_per_key, prune_by_key_ranges, union_by_name
from touchline.operators.ordered import number_rows
from touchline.operators.quality import has_teams, has_valid_score
from touchline.sources.warehouse import Warehouse
from touchline.tables import RAW_MATCHES, Table

_RESULT_COLUMNS = ("league_id", "home_team", "away_team", "home_goals", "away_goals")
_RESULT_TYPE = f"struct<{','.join(f'{name}:{RAW_MATCHES.types[name]}' for name in _RESULT_COLUMNS)}>"

# Change log with one row each time a match gets a newer record, holding the new result and the
# one it replaces. Either is null if its record is not a valid final result.
MATCH_REVISIONS = Table(
    "match_revisions",
    {
        "match_id": "bigint",
        "snapshot_date": "date",
        "record_id": "bigint",
        "result": _RESULT_TYPE,
        "replaced": _RESULT_TYPE,
    },
    sorted_by="match_id",
)
# Each batch writes the full table of every affected league. A team with no results left gets a
# tombstone row with a null `pos`, so that even an empty table replaces the previous version.
LIVE_TABLES = Table(
    "live_tables",
    {
        "league_id": "bigint",
        "team": "string",
        **dict.fromkeys(("pos", *standings.TOTALS), "bigint"),
    },
    sorted_by="league_id",
    key=("league_id",),
)


def read_live_tables(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LIVE_TABLES).filter(F.col("p") > 0)


def update_tables(warehouse: Warehouse, fixtures: DataFrame) -> None:
    """Add the batch's results to the stored totals and subtract the results they replace."""
    revisions = warehouse.append(
        MATCH_REVISIONS, _get_new_revisions(warehouse.read(MATCH_REVISIONS), fixtures)
    )

    def compute_deltas(result_column: str, sign: int) -> DataFrame:
        matches = revisions.filter(F.isnotnull(result_column)).select(
            f"{result_column}.*"
        )
        signed_totals = {total: F.col(total) * sign for total in standings.TOTALS}
        return standings.compute_team_totals(matches).withColumns(signed_totals)

    changes = revisions.select(F.inline(F.array_compact(F.array("result", "replaced"))))
    pruned = prune_by_key_ranges(warehouse.read(LIVE_TABLES), changes, "league_id")
    affected = pruned.join(
        changes, pruned.league_id.eqNullSafe(changes.league_id), "left_semi"
    )
    totals = materialize(
        union_by_name(
            [
                affected.filter(F.col("p") > 0),
                compute_deltas("result", 1),
                compute_deltas("replaced", -1),
            ]
        )
        .groupBy("league_id", "team")
        .agg(*(F.sum(total).alias(total) for total in standings.TOTALS))
    )
    ranked = number_rows(
        totals.filter(F.col("p") > 0), ["league_id"], standings.ranking_order(), "pos"
    )
    warehouse.append(
        LIVE_TABLES, union_by_name([ranked, totals.filter(F.col("p") == 0)])
    )


def _get_new_revisions(revisions: DataFrame, fixtures: DataFrame) -> DataFrame:
    order = archives.SNAPSHOT_ORDER
    is_valid_result = archives.is_full_time() & has_teams() & has_valid_score()
    records = archives.get_fixture_records(fixtures).select(
        "match_id",
        *order,
        F.when(is_valid_result, F.struct(*_RESULT_COLUMNS)).alias("result"),
    )
    latest = materialize(last_per_key(records, ["match_id"], order))
    existing = prune_by_key_ranges(revisions, latest, "match_id").join(
        latest, "match_id", "left_semi"
    )
    previous = last_per_key(existing, ["match_id"], order).select(
        "match_id", F.struct(*order).alias("held"), F.col("result").alias("replaced")
    )
    is_newer = F.isnull("held") | (F.struct(*order) > F.col("held"))
    return latest.join(previous, "match_id", "left").filter(is_newer)
