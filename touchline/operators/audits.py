"""Checks that find wrong, missing and contradictory data in the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.football import match_points
from touchline.functions.names import team_key
from touchline.functions.times import seconds_between, timestamp_ntz_literal
from touchline.operators.keyed import union_by_name
from touchline.operators.pairs import unordered_pairs_per_group
from touchline.operators.quality import has_required_fields, is_clean
from touchline.operators.results import team_results

DUPLICATE_WINDOW_HOURS = 48


def stale_score_impact(matches: DataFrame, finals: DataFrame) -> DataFrame:
    """The points each team would gain or lose if staging held the final scores."""
    score = F.struct("home_goals", "away_goals")
    stale = matches.join(finals.select("match_id", score.alias("final")), "match_id")
    sides = team_results(stale.filter(score != F.col("final")), "league_id", "final")
    home = F.col("final.home_goals")
    away = F.col("final.away_goals")
    final = F.when(F.col("is_home"), match_points(home, away)).otherwise(
        match_points(away, home)
    )
    return (
        sides.filter(F.isnotnull("team"))
        .groupBy("league_id", "team")
        .agg(
            F.count("*").alias("stale_matches"),
            F.sum("pts").alias("staged_points"),
            F.sum(final).alias("final_points"),
        )
        .withColumn("points_change", F.col("final_points") - F.col("staged_points"))
    )


def find_duplicate_fixtures(
    matches: DataFrame, hours: int = DUPLICATE_WINDOW_HOURS
) -> DataFrame:
    """The pairs of ids under which the same two teams meet in one league within `hours`.

    Time is cut into slots of that length, and a match is compared only within its own slot and
    the next. So the work follows the number of duplicates, not how often two teams meet.
    """
    kickoff = F.col("match_date")
    slot = F.floor(
        seconds_between(timestamp_ntz_literal(datetime.min), kickoff) / (hours * 3600)
    )
    fixtures = matches.filter(has_required_fields() & F.isnotnull("league_id")).select(
        "match_id",
        "league_id",
        "home_team",
        kickoff,
        F.sort_array(F.array("home_team", "away_team")).alias("teams"),
        slot.alias("slot"),
        F.explode(F.lit([0, 1])).alias("ahead"),
    )
    # A hash keeps the search for shared slots narrow; the pairs found are then compared in full.
    place = F.xxhash64("league_id", "teams", F.col("slot") + F.col("ahead"))
    pairs = unordered_pairs_per_group(
        fixtures.withColumn("place", place), ["place"], F.col("ahead") == 1
    )

    one, other = F.col("one"), F.col("other")
    apart = F.abs(one["match_date"] - other["match_date"])
    return pairs.filter(
        (one["match_id"] != other["match_id"])
        & (one["league_id"] == other["league_id"])
        & (one["teams"] == other["teams"])
        & (one["slot"] == other["slot"] + other["ahead"])
        & (apart <= F.make_dt_interval(hours=F.lit(hours)))
    ).select(
        F.least(one["match_id"], other["match_id"]).alias("match_id"),
        F.greatest(one["match_id"], other["match_id"]).alias("other_match_id"),
        one["league_id"].alias("league_id"),
        (one["home_team"] != other["home_team"]).alias("swapped"),
        apart.cast("bigint").alias("seconds_apart"),
    )


def audit_fact_keys(fact_keys: DataFrame, matches: DataFrame) -> DataFrame:
    """The match ids that are in the fact table wrongly, more than once, or not at all."""
    staged = matches.select(
        "match_id", F.coalesce(is_clean(), F.lit(False)).alias("clean")
    )
    loaded = fact_keys.select("match_id", F.lit(True).alias("loaded"))
    ids = (
        union_by_name([staged, loaded])
        .groupBy("match_id")
        .agg(F.max("clean").alias("clean"), F.count("loaded").alias("copies"))
    )
    clean, copies = F.col("clean"), F.col("copies")
    problem = (
        F.when(clean.isNull(), "not_staged")
        .when(~clean & (copies > 0), "not_clean")
        .when(copies > 1, "repeated")
        .when(clean & (copies == 0), "not_loaded")
    )
    return ids.select("match_id", problem.alias("problem"), copies).dropna(
        subset="problem"
    )


def find_team_key_collisions(clean: DataFrame) -> DataFrame:
    """The teams whose surrogate key another name shares, with the matches affected."""
    names = F.explode(F.array_distinct(F.array("home_team", "away_team")))
    teams = clean.select(names.alias("team_name")).groupBy("team_name").count()
    # The hash spreads distinct names evenly, so this window has no large partition.
    sharers = F.count("*").over(Window.partitionBy("team_id"))
    return (
        teams.withColumn("team_id", team_key(F.col("team_name")))
        .select(
            "team_name",
            "team_id",
            sharers.alias("sharers"),
            F.col("count").alias("matches"),
        )
        .filter(F.col("sharers") > 1)
    )


def reconcile_standings(standings: DataFrame, clean: DataFrame) -> DataFrame:
    """Each official row against the clean matches played before it was fetched."""
    team = ["league_id", "team_name"]
    figures = ("played", "points", "goal_diff")
    sides = team_results(clean, "league_id", "match_date").withColumnRenamed(
        "team", "team_name"
    )
    counted = (
        sides.join(standings.select(*team, "fetched_at"), team)
        .filter(F.col("match_date") < F.col("fetched_at"))
        .select(
            *team,
            F.lit(1).alias("own_played"),
            F.col("pts").alias("own_points"),
            (F.col("gf") - F.col("ga")).alias("own_goal_diff"),
        )
    )
    own = {name: F.coalesce(F.sum(f"own_{name}"), F.lit(0)) for name in figures}
    compared = (
        union_by_name([counted, standings.select(*team, *figures)])
        .groupBy(*team)
        .agg(
            *(own[name].alias(f"own_{name}") for name in figures),
            *((F.max(name) - own[name]).alias(f"{name}_gap") for name in figures),
        )
    )
    gaps = F.array(*(f"{name}_gap" for name in figures))
    return compared.withColumn(
        "verdict",
        F.when(F.col("own_played") == 0, "no_matches")
        .when(F.exists(gaps, lambda gap: gap != 0), "differs")
        .when(F.exists(gaps, lambda gap: gap.isNull()), "incomplete")
        .otherwise("agrees"),
    )


def find_inconsistent_entries(standings_feed: DataFrame) -> DataFrame:
    """One row per standings entry and sum that its own numbers contradict."""

    def number(name: str) -> Column:
        return F.col("entry")[name].cast("bigint")

    expectations = {
        "played": number("wins") + number("draws") + number("losses"),
        "goal_diff": number("goals_for") - number("goals_against"),
        "points": 3 * number("wins") + number("draws"),
    }
    rules = [
        F.struct(
            F.lit(rule).alias("rule"),
            number(rule).alias("stated"),
            value.alias("expected"),
        )
        for rule, value in expectations.items()
    ]
    checks = (
        standings_feed.select(
            "*", F.posexplode("standings").alias("group_no", "entries")
        )
        .select("*", F.posexplode("entries").alias("entry_no", "entry"))
        .select("*", F.inline(F.array(*rules)))
    )
    place = ["record_id", "group_no", "entry_no"]
    # Repeated records are dropped last, when only the few failures are left to shuffle.
    return (
        checks.filter(F.col("stated") != F.col("expected"))
        .select(*place, "rule", "league_id", "entry.team_name", "stated", "expected")
        .distinct()
    )
