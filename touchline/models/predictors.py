"""Batch scoring and output formats for the live and rated predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.football import DRAW_POINTS, HOME_WIN, RESULTS, WIN_POINTS
from touchline.functions.numbers import percent_text
from touchline.models import profiles
from touchline.models.formula import LIVE, PROBABILITIES, RATED_FORMULA, Formula
from touchline.operators.keyed import join_home_and_away, union_by_name
from touchline.operators.pairs import ordered_pairs_per_group
from touchline.operators.quality import has_teams, has_valid_score
from touchline.operators.results import team_results

OK, REFUSED = "ok", "refused"


@dataclass(frozen=True)
class Predictor:
    """A formula with its materialized team lookup table and ordered validation checks."""

    formula: Formula
    teams: DataFrame
    home_inputs: dict[str, str]
    away_inputs: dict[str, str]
    checks: tuple[str, ...]

    @property
    def inputs(self) -> list[str]:
        return [*self.home_inputs, *self.away_inputs]

    def look_up(self, matchups: DataFrame) -> DataFrame:
        """Add the formula's inputs and a `verdict`: 'ok' or the rejection reason."""
        joined = join_home_and_away(
            matchups, self.teams, self.home_inputs, self.away_inputs
        )
        return joined.withColumn(
            "verdict", verdict(self.checks, F.col("hw"), F.col("aw"))
        )

    def accepted(self, matchups: DataFrame) -> DataFrame:
        """Return matchups between two distinct known teams, with the formula's inputs."""
        teams_differ = F.col("home_team") != F.col("away_team")
        return self.look_up(matchups).filter(
            teams_differ & F.isnotnull("hw") & F.isnotnull("aw")
        )

    def predict(self, matchups: DataFrame) -> DataFrame:
        """Return forecasts for valid matchups only."""
        return self.formula.forecast(self.accepted(matchups))

    def answer(self, matchups: DataFrame) -> DataFrame:
        """Return every matchup with its verdict and forecast (null if rejected)."""
        is_ok = F.col("verdict") == OK
        masked_inputs = {name: F.when(is_ok, F.col(name)) for name in self.inputs}
        return self.formula.forecast(self.look_up(matchups).withColumns(masked_inputs))


def verdict(checks: Sequence[str], home_input: Column, away_input: Column) -> Column:
    """Return 'ok', 'missing_name' or the first failed check. A null input means an unknown team."""
    failure_conditions = {
        "same_team": F.col("home_team") == F.col("away_team"),
        "unknown_home": home_input.isNull(),
        "unknown_away": away_input.isNull(),
    }
    reason = F.when(~has_teams(), "missing_name")
    for check in checks:
        reason = reason.when(failure_conditions[check], check)
    return reason.otherwise(OK)


def build_live_predictor(
    matches: DataFrame, rules: profiles.ProfileRules = profiles.DEFAULT_RULES
) -> Predictor:
    """Build a predictor from staged matches, materializing the team profiles once."""
    return Predictor(
        LIVE,
        materialize(profiles.build_team_profiles(matches, rules=rules)),
        home_inputs={"hw": "hw", "hg": "hg"},
        away_inputs={"aw": "aw", "ag": "ag"},
        checks=("same_team", "unknown_home", "unknown_away"),
    )


def build_rated_predictor(ratings: DataFrame) -> Predictor:
    """Build a predictor from manually maintained ratings."""
    return Predictor(
        RATED_FORMULA,
        ratings,
        home_inputs={
            "hw": "home_win_rate",
            "hg": "home_goals_avg",
            "hh": "head_to_head_wins",
        },
        away_inputs={
            "aw": "away_win_rate",
            "ag": "away_goals_avg",
            "ah": "head_to_head_wins",
        },
        checks=("unknown_home", "unknown_away", "same_team"),
    )


def deduplicate_requests(matchups: DataFrame) -> DataFrame:
    """Deduplicate logged requests by request ID and team names."""
    return matchups.select("request_id", "home_team", "away_team").distinct()


def features_with_defaults(requests: DataFrame, live: Predictor) -> DataFrame:
    """Return the live predictor's features for each request, with defaults for unknown teams."""
    known_flags = {"home_known": F.isnotnull("hw"), "away_known": F.isnotnull("aw")}
    features = (
        live.look_up(requests)
        .withColumns(known_flags)
        .fillna(profiles.UNKNOWN_TEAM_DEFAULTS)
    )
    return features.select("request_id", *known_flags, *live.inputs)


def predict_league_matchups(matches: DataFrame) -> DataFrame:
    """Return the live forecast for every ordered pair of eligible teams in each league.

    Team profiles use only matches from that league.
    """
    league_matches = matches.filter(F.isnotnull("league_id"))
    team_profiles = materialize(
        profiles.build_team_profiles(league_matches, ["league_id"])
    )
    features = ordered_pairs_per_group(team_profiles, ["league_id"]).select(
        "league_id",
        F.col("one.team").alias("home_team"),
        F.col("other.team").alias("away_team"),
        *("one.hw", "one.hg", "other.aw", "other.ag"),
    )
    return LIVE.forecast(features).drop(*profiles.VENUE_DEFAULTS)


def project_season(matches: DataFrame) -> DataFrame:
    """Project points per league and team as current plus expected points from unplayed matches."""
    keys = ["league_id"]
    league_matches = matches.filter(F.isnotnull("league_id") & has_teams())
    totals = profiles.aggregate_venue_totals(
        league_matches.filter(has_valid_score()), keys
    )
    teams = materialize(
        profiles.with_profile(totals).select(
            *keys, "team", "points", *profiles.VENUE_DEFAULTS
        )
    )
    unplayed = league_matches.filter(F.isnull("home_goals") & F.isnull("away_goals"))
    features = profiles.attach_profiles(unplayed, teams, keys).fillna(
        profiles.VENUE_DEFAULTS
    )
    p_win = F.when(F.col("is_home"), F.col("p_home")).otherwise(F.col("p_away"))
    expected = team_results(LIVE.forecast(features), *keys, *PROBABILITIES).select(
        *keys,
        "team",
        (WIN_POINTS * p_win + DRAW_POINTS * F.col("p_draw")).alias("expected"),
    )
    points = F.coalesce(F.sum("points"), F.lit(0))
    return (
        union_by_name([teams.select(*keys, "team", "points"), expected])
        .groupBy(*keys, "team")
        .agg(
            points.alias("points"),
            F.count("expected").alias("remaining"),
            (points + F.coalesce(F.sum("expected"), F.lit(0.0))).alias(
                "projected_points"
            ),
        )
    )


def report_fields() -> list[Column]:
    """Return the human-readable report columns for a published prediction."""
    home = F.col("home_team")
    away = F.col("away_team")
    outcome = F.col("outcome")
    home_wins = outcome == HOME_WIN
    prob_cols = {
        "confidence": "confidence",
        "home": "p_home",
        "draw": "p_draw",
        "away": "p_away",
    }
    xg_home, xg_away = (
        F.format_string("%.1f", xg_col) for xg_col in ("xg_home", "xg_away")
    )
    return [
        F.concat(home, F.lit(" vs "), away).alias("matchup"),
        F.when(home_wins, "Home Win").otherwise("Away Win").alias("outcome"),
        F.concat(F.when(home_wins, home).otherwise(away), F.lit(" wins")).alias(
            "headline"
        ),
        *(
            percent_text(F.col(column)).alias(f"{name}_pct")
            for name, column in prob_cols.items()
        ),
        F.concat_ws(" ", home, xg_home, F.lit("—"), xg_away, away).alias("goals_line"),
    ]


def prediction_document() -> Column:
    """Return a published prediction as a nested struct."""
    probabilities = (
        F.col(p).alias(result) for p, result in zip(PROBABILITIES, RESULTS)
    )
    xg_cols = F.col("xg_home").alias("home"), F.col("xg_away").alias("away")
    return F.struct(
        "outcome",
        "confidence",
        F.struct(*probabilities).alias("probabilities"),
        F.struct(*xg_cols).alias("expected_goals"),
    )
