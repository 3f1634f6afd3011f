"""In-place star schema repairs. Each table is replaced atomically, so a crash cannot corrupt it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.jobs.star import has_wide_keys, replace_dimensions
from touchline.operators import quality, repairs, star
from touchline.sources.warehouse import Warehouse
from touchline.tables import DIM_TEAMS, FACT_MATCHES, MATCH_COLUMNS, TEAM_KEY_CHANGES


class KeyCollisionError(ValueError):
    """Raised before any write when two team names would hash to the same key."""


def rebuild_star_schema(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Rebuild the star schema from the clean `matches` and return a row-level diff of the facts."""
    old_facts = warehouse.read(FACT_MATCHES)
    clean_matches = quality.deduplicate_and_clean(matches)
    replace_dimensions(warehouse, clean_matches)
    new_facts = warehouse.replace(
        FACT_MATCHES, star.facts(clean_matches, wide_keys=has_wide_keys(warehouse))
    )
    return repairs.diff_facts(old_facts, new_facts)


def widen_team_keys(warehouse: Warehouse, matches: DataFrame) -> None:
    """Migrate the team dimension and fact table to 64-bit keys, using the staged `matches`.

    Idempotent: all attempts share one named run, so each table is migrated only once. The key
    mapping is written first, and subsequent loads use the new keys.
    """
    run = warehouse.for_run("wide-team-keys")
    if run.finished(FACT_MATCHES):
        return
    teams = run.read(DIM_TEAMS)
    staged = quality.deduplicate_by_id(matches.select(*MATCH_COLUMNS))
    names = teams.select("team_name").union(star.get_team_names(staged))
    if collision := repairs.find_key_collisions(repairs.with_wide_keys(names)).first():
        raise KeyCollisionError(
            f"{collision.one!r} and {collision.other!r} would share a key."
        )
    key_mapping = run.replace(TEAM_KEY_CHANGES, repairs.build_key_mapping(teams))
    run.replace(DIM_TEAMS, repairs.with_wide_keys(teams))
    run.replace(
        FACT_MATCHES, repairs.rekey_facts(run.read(FACT_MATCHES), staged, key_mapping)
    )
