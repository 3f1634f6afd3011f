"""Repairs to existing facts, which regular loads never modify, and audit reports of the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.names import team_key
from touchline.operators.results import team_results
from touchline.tables import FACT_MATCHES


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two fact tables, returning each match's `action` and its values in `after`.

    `copies` counts the match's rows in `before`; `after` has at most one.
    """
    columns = [column for column in FACT_MATCHES.columns if column != "match_id"]
    values = F.struct(*columns)
    new_values = F.col("now")
    before_summary = before.groupBy("match_id").agg(
        F.count("*").alias("copies"),
        F.min(values).alias("least"),
        F.max(values).alias("greatest"),
    )
    joined = before_summary.join(
        after.withColumn("now", values), "match_id", "full"
    ).fillna(0, "copies")
    action = (
        F.when(new_values.isNull(), "removed")
        .when(F.col("copies") == 0, "added")
        .when(
            (F.col("least") != new_values) | (F.col("greatest") != new_values),
            "corrected",
        )
        .when(F.col("copies") > 1, "deduplicated")
        .otherwise("kept")
    )
    return joined.select("match_id", action.alias("action"), "copies", *columns)


def with_wide_keys(teams: DataFrame) -> DataFrame:
    """Return each distinct `team_name` with its 64-bit `team_id`."""
    names = teams.select("team_name").distinct()
    return names.withColumn("team_id", team_key(F.col("team_name"), wide=True))


def find_key_collisions(teams: DataFrame) -> DataFrame:
    """Return each `team_id` shared by multiple names, with two of them as `one` and `other`."""
    example_names = F.min("team_name").alias("one"), F.max("team_name").alias("other")
    return (
        teams.groupBy("team_id")
        .agg(*example_names)
        .filter(F.col("one") != F.col("other"))
    )


def build_key_mapping(teams: DataFrame) -> DataFrame:
    """Map each team's current dimension key to its 64-bit key, flagging old keys that collide."""
    return teams.select(
        "team_name",
        F.col("team_id").alias("old_team_id"),
        team_key(F.col("team_name"), wide=True).alias("team_id"),
        (F.count("*").over(Window.partitionBy("team_id")) > 1).alias("was_shared"),
    )


def rekey_facts(
    facts: DataFrame, matches: DataFrame, key_mapping: DataFrame
) -> DataFrame:
    """Rekey facts with the 64-bit keys of the team names in `matches`, which must be unique by id.

    Only these names can disambiguate teams whose old keys collided. A side with no name is mapped
    by its old key if that key belonged to a single team, and is otherwise left unchanged.
    """
    unambiguous_keys = materialize(
        key_mapping.filter(~F.col("was_shared")).select("old_team_id", "team_id")
    )
    facts = facts.join(
        matches.select("match_id", "home_team", "away_team"), "match_id", "left"
    )
    for side in ("home_team", "away_team"):
        team_name, key = F.col(side), f"{side}_id"
        key_from_name = F.when(team_name.isNotNull(), team_key(team_name, wide=True))
        facts = facts.join(unambiguous_keys.toDF(key, "by_old_key"), key, "left")
        facts = facts.withColumn(
            key, F.coalesce(key_from_name, "by_old_key", key)
        ).drop("by_old_key")
    return facts


def build_key_report(
    teams: DataFrame, key_mapping: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report each team's keys, fact counts and goals. Teams added later have no old key."""
    renamed_facts = facts.withColumnsRenamed(
        {"home_team_id": "home_team", "away_team_id": "away_team"}
    )
    totals = (
        team_results(renamed_facts)
        .groupBy(F.col("team").alias("team_id"))
        .agg(
            F.count_if("is_home").alias("home_facts"),
            F.count_if(~F.col("is_home")).alias("away_facts"),
            F.sum("gf").alias("goals_for"),
        )
    )
    metric_columns = totals.columns[1:]
    return (
        teams.join(key_mapping.drop("team_id"), "team_name", "left")
        .join(totals, "team_id", "left")
        .fillna({"was_shared": False, **dict.fromkeys(metric_columns, 0)})
        .select(*key_mapping.columns, *metric_columns)
    )
