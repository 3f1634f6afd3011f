"""What the predictors know about a team: its win rate and mean goals at home and away."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.numbers import default_if_zero, rounded_ratio
from touchline.operators.keyed import join_home_and_away
from touchline.operators.ordered import number_rows, with_prior_totals
from touchline.operators.results import team_results

MIN_PLAYED = 5
RATE_PLACES, GOAL_PLACES = 4, 3

# Stand-in values: for a venue with too little data, and for a team with no profile at all.
VENUE_DEFAULTS = {"hw": 0.33, "hg": 1.0, "aw": 0.25, "ag": 1.0}
UNKNOWN_TEAM_DEFAULTS = {"hw": 0.40, "hg": 1.2, "aw": 0.30, "ag": 1.0}

_FEATURES = {"home": ("hw", "hg"), "away": ("aw", "ag")}


@dataclass(frozen=True)
class ProfileRules:
    """When a venue's figures are used instead of the stand-ins.

    By default a true zero is replaced too, so a winless side rates above one with few wins.
    """

    min_played: int = MIN_PLAYED
    zero_is_missing: bool = True

    def features(self, venue: str) -> dict[str, Column]:
        """A venue's win rate and mean goals, from its tallies."""
        played = F.col(f"{venue}_played")
        figures = (
            rounded_ratio(F.col(f"{venue}_wins"), played, RATE_PLACES),
            rounded_ratio(
                F.col(f"{venue}_scored"), F.col(f"{venue}_scores"), GOAL_PLACES
            ),
        )
        features = {}
        for name, figure in zip(_FEATURES[venue], figures):
            usable = F.when(played >= self.min_played, figure)
            stand_in = VENUE_DEFAULTS[name]
            if self.zero_is_missing:
                features[name] = default_if_zero(usable, stand_in)
            else:
                features[name] = F.coalesce(usable, F.lit(stand_in))
        return features

    def is_eligible(self) -> Column:
        return F.greatest("home_played", "away_played") >= self.min_played


DEFAULT_RULES = ProfileRules()


def venue_stats(matches: DataFrame, min_played: int = MIN_PLAYED) -> DataFrame:
    """Win rate and mean goals per team and venue. A match without a score counts as not won."""
    played = F.count("*")
    wins = F.count_if(F.col("gf") > F.col("ga"))
    stats = (
        team_results(matches)
        .groupBy("team", "is_home")
        .agg(
            played.alias("played"),
            rounded_ratio(wins, played, RATE_PLACES).alias("win_rate"),
            rounded_ratio(F.sum("gf"), F.count("gf"), GOAL_PLACES).alias("avg_gf"),
            rounded_ratio(F.sum("ga"), F.count("ga"), GOAL_PLACES).alias("avg_ga"),
        )
    )
    return stats.filter(F.col("played") >= min_played)


def aggregate_venue_totals(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per named team: its points, and per venue its matches, wins, goals and scores."""
    at_venue = {"home": F.col("is_home"), "away": ~F.col("is_home")}
    tallies = [
        F.sum(F.when(is_there, amount).otherwise(0)).alias(name)
        for venue, is_there in at_venue.items()
        for name, amount in _venue_increments(venue, F.col("gf"), F.col("ga")).items()
    ]
    named = team_results(matches, *by).filter(F.isnotnull("team"))
    return named.groupBy(*by, "team").agg(F.sum("pts").alias("points"), *tallies)


def with_profile(tallies: DataFrame, rules: ProfileRules = DEFAULT_RULES) -> DataFrame:
    """Add hw, hg, aw and ag to rows that hold the tallies of both venues."""
    return tallies.withColumns({**rules.features("home"), **rules.features("away")})


def build_team_profiles(
    matches: DataFrame, by: Sequence[str] = (), rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """The profile of each team with enough matches at one venue or the other."""
    eligible = aggregate_venue_totals(matches, by).filter(rules.is_eligible())
    return with_profile(eligible, rules).select(*by, "team", *VENUE_DEFAULTS)


def eligible_teams(
    matches: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """The teams that have a profile, numbered in the order of their names."""
    names = aggregate_venue_totals(matches).filter(rules.is_eligible()).select("team")
    return number_rows(materialize(names), [], ["team"], "pos")


def attach_profiles(
    matchups: DataFrame, profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add hw, hg, aw and ag from stored profiles; null for a team without one."""
    home, away = ({name: name for name in names} for names in _FEATURES.values())
    return join_home_and_away(matchups, profiles, home, away, by)


def prematch_profiles(
    clean: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Each match with its teams' profiles as they stood strictly before its kick-off.

    These are running totals, one pass per venue, so no match is ever joined to its history.
    """
    tallied = clean
    for venue, other in (("home", "away"), ("away", "home")):
        amounts = _venue_increments(
            venue, F.col(f"{venue}_goals"), F.col(f"{other}_goals")
        )
        tallied = with_prior_totals(
            tallied, [f"{venue}_team"], ["match_date"], amounts, stored=clean
        )
    return with_profile(tallied, rules)


def refresh_ratings(
    ratings: DataFrame, clean: DataFrame, min_played: int = MIN_PLAYED
) -> DataFrame:
    """The hand-kept ratings with the season's own figures at each venue that has enough."""
    columns = {}
    for venue in _FEATURES:
        played = F.col(f"{venue}_played")
        enough = F.coalesce(played >= min_played, F.lit(False))
        columns[f"{venue}_refreshed"] = enough
        for rating, tally in (
            (f"{venue}_goals_avg", "scored"),
            (f"{venue}_win_rate", "wins"),
        ):
            observed = F.col(f"{venue}_{tally}") / played
            columns[rating] = F.when(enough, observed).otherwise(F.col(rating))
    tallies = aggregate_venue_totals(clean)
    refreshed = ratings.join(tallies, "team", "left").withColumns(columns)
    return refreshed.drop(*(column for column in tallies.columns if column != "team"))


def _venue_increments(
    venue: str, scored: Column, conceded: Column
) -> dict[str, Column]:
    """What one match adds to a team's tallies at a venue."""
    return {
        f"{venue}_played": F.lit(1),
        f"{venue}_wins": F.when(scored > conceded, 1).otherwise(0),
        f"{venue}_scored": F.coalesce(scored, F.lit(0)),
        f"{venue}_scores": scored.isNotNull().cast("int"),
    }
