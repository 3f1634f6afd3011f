"""Data quality checks for stale, duplicate, inconsistent or misspelt records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import tables
from touchline.operators import archives, audits, identity, scorers
from touchline.plans._inputs import read_clean_matches, staged_matches
from touchline.sources.inputs import read_table


def stale_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points discrepancy caused by stale or missing scores in staging.

    This previews the effect of `merge_match_corrections` on matches that are already staged.
    """
    final_records = archives.get_final_records(
        read_table(spark, data_dir, tables.FIXTURE_FEED)
    )
    return audits.stale_score_impact(staged_matches(spark, data_dir), final_records)


def duplicate_fixtures(
    spark: SparkSession, data_dir: str, hours: int = audits.DUPLICATE_WINDOW_HOURS
) -> DataFrame:
    """Find pairs of likely duplicate matches: same league and teams, within `hours` of each other.

    Their ids differ, so loads do not deduplicate them and the match is counted twice.
    """
    return audits.find_duplicate_fixtures(staged_matches(spark, data_dir), hours)


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile match ids between `fact_keys` and staging. An empty result means no mismatches.

    `problem` is 'not_staged', 'not_clean', 'repeated' or 'not_loaded'.
    """
    fact_keys = read_table(spark, data_dir, tables.FACT_KEYS)
    return audits.audit_fact_keys(fact_keys, staged_matches(spark, data_dir))


def team_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct team names that hash to the same surrogate key.

    Joining facts to `dim_teams` on a colliding key conflates the teams and duplicates their matches.
    """
    return audits.find_team_key_collisions(read_clean_matches(spark, data_dir))


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each official standings row with the clean matches played before it was fetched.

    A discrepancy suggests matches missing from staging, a misspelt name or a points deduction.
    """
    official = read_table(spark, data_dir, tables.RAW_STANDINGS)
    return audits.reconcile_standings(official, read_clean_matches(spark, data_dir))


def standings_entry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived standings entries with internally inconsistent games, goal difference or points."""
    return audits.find_inconsistent_entries(
        read_table(spark, data_dir, tables.STANDINGS_FEED)
    )


def scorer_club_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scorers who changed clubs after being staged, with the new club and change date.

    Loads keep a player's first club, so reports still attribute their goals to that club.
    """
    records = archives.get_scorer_records(
        read_table(spark, data_dir, tables.SCORER_FEED)
    )
    return scorers.detect_club_changes(
        read_table(spark, data_dir, tables.RAW_TOPSCORERS), records
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that differ only in case, accents or whitespace, with their canonical form.

    Names are compared exactly everywhere else, so each variant is treated as a separate team.
    """
    return identity.find_name_variants(staged_matches(spark, data_dir))


def team_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every team name variant across all tables to a canonical club.

    Join on the team name to consolidate a club's rows. `link` records how the name was matched.
    """
    source_tables = (*tables.STAGING, tables.TEAM_RATINGS)
    return identity.resolve_identities(
        *(read_table(spark, data_dir, t) for t in source_tables)
    )
