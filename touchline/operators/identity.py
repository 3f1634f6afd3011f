"""Entity resolution for team name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.names import (
    folded_name,
    name_skeleton,
    extract_numerals,
    one_edit_blocking_keys,
)
from touchline.operators.keyed import join_home_and_away, union_by_name

# A name counts as a typo only if the canonical name is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 2
# Edits other than doubled letters and dropped strokes can yield real names, so they need
# stricter thresholds.
EDIT_RARITY, MIN_EDITED_LENGTH = 4, 6


def find_name_variants(matches: DataFrame) -> DataFrame:
    """Return names that differ only in case, accents or spacing, with their canonical spelling."""
    name_counts = (
        _explode_teams(matches).dropna().groupBy("team").agg(F.count("*").alias("uses"))
    )
    names = materialize(name_counts.withColumn("folded", folded_name(F.col("team"))))
    name_groups = names.groupBy("folded").agg(
        F.min_by("team", F.struct(-F.col("uses"), "team")).alias("canonical"),
        F.count("*").alias("spellings"),
    )
    variant_groups = materialize(name_groups.filter(F.col("spellings") > 1))
    return names.join(variant_groups, "folded").select(
        "team", "canonical", "uses", "spellings"
    )


def resolve_identities(
    matches: DataFrame, standings: DataFrame, scorers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Map every team name in the four tables to a club.

    Names with the same normalized form are one club (`link` 'folded'). A name is merged into a much
    more frequent one ('typo') if they differ by doubled letters or dropped strokes, or by a single
    insertion, deletion, substitution or transposition. It is not merged if it is rated, has
    different numerals, or has played against that club. A club is named by its rated spelling,
    falling back to the most frequent ('canonical'). Candidates are grouped by blocking key, with
    no pairwise comparison.
    """
    sources = {
        "in_matches": _explode_teams(matches),
        "in_standings": standings.select(F.col("team_name").alias("team")),
        "in_scorers": scorers.select("team"),
        "in_ratings": ratings.select("team"),
    }
    mentions = union_by_name(
        teams.withColumn(source, F.lit(1)) for source, teams in sources.items()
    )
    name_counts = (
        mentions.dropna(subset="team")
        .groupBy("team")
        .agg(
            F.count("*").alias("uses"),
            *(F.count(source).alias(source) for source in sources),
        )
    )
    names = materialize(name_counts.withColumn("folded", folded_name(F.col("team"))))

    is_unrated = F.col("in_ratings") == 0
    name_groups = names.groupBy("folded").agg(
        F.min_by("team", F.struct(is_unrated, -F.col("uses"), "team")).alias(
            "spelling"
        ),
        F.sum("uses").alias("uses"),
        F.sum("in_ratings").alias("in_ratings"),
    )
    name_groups = materialize(name_groups)
    typos = materialize(_find_likely_typos(name_groups))
    typos = typos.join(
        typos.select(F.col("spelling").alias("usual")), "usual", "left_anti"
    )
    spellings = names.join(name_groups.select("folded", "spelling"), "folded")
    clubs = name_groups.join(
        _exclude_opponent_merges(typos, spellings, matches), "spelling", "left"
    ).select(
        "folded",
        F.isnotnull("usual").alias("is_typo"),
        F.coalesce("usual", "spelling").alias("club"),
    )

    link_type = F.when(F.col("team") == F.col("club"), "canonical").when(
        F.col("is_typo"), "typo"
    )
    return names.join(clubs, "folded").select(
        "team",
        F.xxhash64("club").alias("club_id"),
        "club",
        link_type.otherwise("folded").alias("link"),
        *sources,
    )


def _find_likely_typos(name_groups: DataFrame) -> DataFrame:
    """Return each likely typo as `spelling`, with its correction as `usual`."""
    normalized = F.col("folded")
    is_unrated = F.col("in_ratings") == 0
    meets_min_length = F.length(normalized) >= MIN_EDITED_LENGTH
    edit_keys = F.when(meets_min_length, one_edit_blocking_keys(normalized)).otherwise(
        F.array()
    )
    priority = F.struct(
        is_unrated, -F.col("uses"), F.length(normalized), "spelling", "uses"
    )
    annotated = name_groups.withColumns(
        {"numerals": extract_numerals(normalized), "standing": priority}
    )
    blocking_keys = F.posexplode(
        F.array_prepend(edit_keys, name_skeleton(normalized))
    ).alias("place", "key")
    min_ratio = F.when(F.col("place") == 0, TYPO_FREQUENCY_RATIO).otherwise(EDIT_RARITY)
    keyed = annotated.select("*", blocking_keys).withColumn(
        "key", F.xxhash64("key", "numerals")
    )

    best_per_key = keyed.groupBy("key").agg(
        F.min("standing").alias("usual"), F.count("*").alias("forms")
    )
    candidates = keyed.filter(is_unrated).join(
        materialize(best_per_key.filter(F.col("forms") > 1)), "key"
    )
    typos = candidates.filter(F.col("uses") * min_ratio <= F.col("usual.uses"))
    return typos.groupBy("spelling").agg(F.min("usual")["spelling"].alias("usual"))


def _exclude_opponent_merges(
    typos: DataFrame, spellings: DataFrame, matches: DataFrame
) -> DataFrame:
    """Drop typo corrections that would make a club its own opponent."""
    side = F.struct("spelling", F.coalesce("usual", "spelling").alias("club")).alias(
        "side"
    )
    club_lookup = materialize(
        spellings.join(typos, "spelling", "left").select("team", side)
    )
    resolved_matches = join_home_and_away(
        matches, club_lookup, {"home": "side"}, {"away": "side"}
    )
    conflicts = resolved_matches.filter(
        "home.club = away.club AND home.spelling != away.spelling"
    )
    return typos.join(
        conflicts.select(F.inline(F.array("home", "away"))), "spelling", "left_anti"
    )


def _explode_teams(matches: DataFrame) -> DataFrame:
    return matches.select(F.explode(F.array("home_team", "away_team")).alias("team"))
