"""The hand-tuned match formula, configured separately for the live and rated predictors.

The inputs are the home team's home win rate `hw` and mean goals `hg`, the away team's away
equivalents `aw` and `ag`, and, if weighted, the head-to-head wins `hh` and `ah`. Thresholds
and rounding are sensitive to floating-point error, so do not reorder the arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.football import AWAY_WIN, HOME_WIN
from touchline.functions.numbers import clamp, round_float

PROBABILITIES = ("p_home", "p_draw", "p_away")

# Formula constants shared by both predictors.
HEAD_TO_HEAD_SCALE = 10.0
WIN_SHARE_BOUNDS = (0.05, 0.80)
AWAY_FAVOURITE_BASE = 0.50
EVEN_HOME_BASE, EVEN_SLOPE = 0.38, 0.50
DRAW_WITH_FAVOURITE, DRAW_WHEN_EVEN = 0.22, 0.32
OWN_GOALS_WEIGHT = 0.70
OTHER_GOALS_WEIGHT = 0.30
OTHER_GOALS_DISCOUNT = 0.85


@dataclass(frozen=True)
class Formula:
    """Weights for scoring each team and score-gap thresholds for choosing the favourite.

    The first three fields accept columns so that a grid search can run in a single pass.
    """

    win_weight: float | Column
    goal_weight: float | Column
    home_bonus: float | Column
    goal_scale: float
    head_to_head_weight: float
    home_favourite_above: float
    away_favourite_below: float
    home_favourite_base: float
    favourite_slope: float

    def gap(self) -> Column:
        """Return the home team's score, including the home bonus, minus the away team's."""
        return (
            self._score("hw", "hg", "hh")
            + self.home_bonus
            - self._score("aw", "ag", "ah")
        )

    def forecast(self, features: DataFrame) -> DataFrame:
        """Add the unrounded probabilities and the predicted `outcome`."""
        gap = F.col("_gap")
        draw = F.col("_draw")
        lead = F.col("_lead")
        favours_home = gap > self.home_favourite_above
        favours_away = gap < self.away_favourite_below
        # The gap sets the favourite's win probability, or the home team's in an even match.
        lead_prob = (
            F.when(favours_home, self.home_favourite_base + gap * self.favourite_slope)
            .when(favours_away, AWAY_FAVOURITE_BASE - gap * self.favourite_slope)
            .otherwise(EVEN_HOME_BASE + gap * EVEN_SLOPE)
        )
        draw_prob = F.when(favours_home | favours_away, DRAW_WITH_FAVOURITE)
        remaining_prob = clamp(1.0 - lead - draw, *WIN_SHARE_BOUNDS)
        home, away = F.col("_home"), F.col("_away")
        # Intermediate columns stop Catalyst from inlining each step wherever it is used.
        return (
            features.withColumn("_gap", self.gap())
            .withColumns(
                {"_lead": lead_prob, "_draw": draw_prob.otherwise(DRAW_WHEN_EVEN)}
            )
            .withColumn("_lead", clamp(lead, *WIN_SHARE_BOUNDS))
            .withColumn("_home", F.when(favours_away, remaining_prob).otherwise(lead))
            .withColumn("_away", F.when(favours_away, lead).otherwise(remaining_prob))
            .withColumn("outcome", predicted_outcome(home, away))
            .withColumns(normalize_probabilities(home, draw, away))
            .drop("_gap", "_lead", "_draw", "_home", "_away")
        )

    def _score(self, win_rate: str, goals: str, head_to_head: str) -> Column:
        score = (
            F.col(win_rate) * self.win_weight
            + F.col(goals) / self.goal_scale * self.goal_weight
        )
        if self.head_to_head_weight:
            score += F.col(head_to_head) / HEAD_TO_HEAD_SCALE * self.head_to_head_weight
        return score


# Parameters for the live and rated predictors.
LIVE = Formula(
    win_weight=0.55,
    goal_weight=0.35,
    home_bonus=0.10,
    goal_scale=4.0,
    head_to_head_weight=0.0,
    home_favourite_above=0.12,
    away_favourite_below=-0.08,
    home_favourite_base=0.50,
    favourite_slope=0.65,
)
RATED_FORMULA = Formula(
    win_weight=0.50,
    goal_weight=0.30,
    home_bonus=0.08,
    goal_scale=5.0,
    head_to_head_weight=0.12,
    home_favourite_above=0.15,
    away_favourite_below=-0.10,
    home_favourite_base=0.55,
    favourite_slope=0.60,
)


def normalize_probabilities(
    home: Column, draw: Column, away: Column
) -> dict[str, Column]:
    """Rescale the probabilities to sum to 1, since clamping can push their total above 1."""
    total = home + draw + away
    return {name: prob / total for name, prob in zip(PROBABILITIES, (home, draw, away))}


def predicted_outcome(home: Column, away: Column) -> Column:
    """Return the more likely win, preferring home on a tie. A draw is never the most likely."""
    return F.when(home >= away, HOME_WIN).when(home < away, AWAY_WIN)


def expected_goals(team_mean: Column, opponent_mean: Column) -> Column:
    """Estimate a team's goals as a weighted sum of its own and its opponent's mean goals."""
    return (
        team_mean * OWN_GOALS_WEIGHT
        + opponent_mean * OTHER_GOALS_WEIGHT * OTHER_GOALS_DISCOUNT
    )


def format_forecasts(forecasts: DataFrame) -> DataFrame:
    """Round probabilities to 3 decimals, and add `confidence` and expected goals (1 decimal)."""
    hg, ag = F.col("hg"), F.col("ag")
    xg_cols = {"xg_home": expected_goals(hg, ag), "xg_away": expected_goals(ag, hg)}
    decimal_places = {**dict.fromkeys(PROBABILITIES, 3), **dict.fromkeys(xg_cols, 1)}
    return (
        forecasts.withColumns(xg_cols)
        .withColumns(
            {name: round_float(F.col(name), n) for name, n in decimal_places.items()}
        )
        .withColumn("confidence", F.greatest(*PROBABILITIES))
    )
