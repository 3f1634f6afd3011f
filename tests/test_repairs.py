"""Tests for fact table repair and migration to wide team keys, including failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import fixture_feed_row, build_dataframe, match
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.jobs.repairs import KeyCollisionError
from touchline.operators import repairs
from touchline.plans import maintenance, star_schema

# Two synthetic team names that hash to the same 31-bit key.
ONE, OTHER = "Club_0000512", "Club_0156510"
COLLIDING_TEAM_KEY = 1935322871


@pytest.fixture
def built(spark, data, warehouse):
    """Build a star schema with four fact rows and a key collision between two teams."""
    matches = [match(1, ONE, OTHER, 2, 1), match(2, OTHER, "Birch", 4, 0)]
    matches += [match(n, "Alder", "Birch", 1, 0) for n in (3, 4)]
    data.add(tables.RAW_MATCHES, [*matches, match(5, "Elm", "Birch", None, None)])
    return star_schema.build_star_schema(spark, data, warehouse.root)


def facts_with_team_names(warehouse) -> list:
    team_name_by_id = dict(
        collect_sorted_rows(warehouse.read(tables.DIM_TEAMS), "team_id", "team_name")
    )
    facts = collect_sorted_rows(
        warehouse.read(tables.FACT_MATCHES), "match_id", "home_team_id", "away_team_id"
    )
    return [
        (match_id, team_name_by_id[home_id], team_name_by_id[away_id])
        for match_id, home_id, away_id in facts
    ]


def test_repair_recovers_from_failure_and_is_idempotent(
    spark, data, warehouse, built, fail_writing
):
    warehouse.append(tables.FACT_MATCHES, built.filter("match_id IN (2, 3)"))
    warehouse.append(
        tables.FACT_MATCHES, build_dataframe(spark, tables.FACT_MATCHES, [(7,)])
    )
    data.add(
        tables.FIXTURE_FEED,
        [fixture_feed_row(n, n, 1, goals=(0, 3)) for n in (3, 5, 6)],
    )
    fail_writing(tables.FACT_MATCHES)
    with pytest.raises(OSError, match="simulated stop"):
        maintenance.repair_fact_table(spark, data, warehouse.root)
    assert warehouse.read(tables.FACT_MATCHES).count() == 7

    changes_df = maintenance.repair_fact_table(spark, data, warehouse.root)
    assert collect_sorted_rows(
        changes_df, "match_id", "action", "copies", "away_goals"
    ) == [
        (1, "kept", 1, 1),
        (2, "deduplicated", 2, 0),
        (3, "corrected", 2, 3),
        (4, "kept", 1, 0),
        (5, "added", 0, 3),
        (6, "added", 0, 3),
        (7, "removed", 1, None),
    ]
    assert facts_with_team_names(warehouse)[4:] == [
        (5, "Elm", "Birch"),
        (6, "Alder", "Birch"),
    ]
    rerun_df = maintenance.repair_fact_table(spark, data, warehouse.root)
    assert collect_sorted_rows(rerun_df, "action", "copies") == [("kept", 1)] * 6


@pytest.mark.parametrize("stops_at", [tables.DIM_TEAMS, tables.FACT_MATCHES])
def test_migration_resolves_key_collisions_and_is_idempotent(
    spark, data, warehouse, built, fail_writing, stops_at
):
    fail_writing(stops_at)
    with pytest.raises(OSError, match="simulated stop"):
        maintenance.migrate_team_keys(spark, data, warehouse.root)
    teams_df = maintenance.migrate_team_keys(spark, data, warehouse.root)
    colliding_teams = collect_sorted_rows(
        teams_df.filter("was_shared").drop("team_id", "was_shared")
    )
    assert colliding_teams == sorted(
        [(ONE, COLLIDING_TEAM_KEY, 1, 0, 2), (OTHER, COLLIDING_TEAM_KEY, 1, 1, 5)]
    )
    assert facts_with_team_names(warehouse)[:2] == [
        (1, ONE, OTHER),
        (2, OTHER, "Birch"),
    ]

    files_before = set(Path(warehouse.root).rglob("*"))
    assert collect_sorted_rows(
        maintenance.migrate_team_keys(spark, data, warehouse.root)
    ) == collect_sorted_rows(teams_df)
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_unstaged_facts_and_subsequent_loads_use_migrated_keys(
    spark, data, warehouse, built
):
    unstaged_df = built.filter("match_id = 3").withColumn("match_id", F.lit(8))
    warehouse.append(tables.FACT_MATCHES, unstaged_df)
    maintenance.migrate_team_keys(spark, data, warehouse.root)
    data.add(tables.RAW_MATCHES, [match(9, OTHER, ONE, 0, 0)])
    star_schema.incremental_fact_load(spark, data, warehouse.root)
    data.add(tables.RAW_MATCHES, [match(10, ONE, "Fir", 0, 0)])
    star_schema.build_star_schema(spark, data, warehouse.root)
    assert facts_with_team_names(warehouse)[4:] == [
        (8, "Alder", "Birch"),
        (9, OTHER, ONE),
        (10, ONE, "Fir"),
    ]


def test_migration_aborts_before_writing_when_new_keys_collide(
    spark, data, warehouse, built, monkeypatch
):
    monkeypatch.setattr(repairs, "team_key", lambda name, wide: F.length(name))
    files_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(KeyCollisionError, match="would share a key"):
        maintenance.migrate_team_keys(spark, data, warehouse.root)
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_maintenance_jobs_raise_when_fact_table_is_missing(spark, data, warehouse):
    for job in (maintenance.repair_fact_table, maintenance.migrate_team_keys):
        with pytest.raises(FileNotFoundError, match="no fact table"):
            job(spark, data, warehouse.root)
