"""Column expressions that derive match results and points from scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN, DRAW, AWAY_WIN = RESULTS = ("home_win", "draw", "away_win")
WIN_POINTS, DRAW_POINTS = 3, 1


def match_points(scored: Column, conceded: Column) -> Column:
    """Return 3 for a win, 1 for a draw, else 0. A missing score counts as a loss for both teams."""
    return (
        F.when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, DRAW_POINTS)
        .otherwise(0)
    )


def choose_by_result(home_win: object, draw: object, away_win: object) -> Column:
    """Select a value by comparing `home_goals` and `away_goals`; null if the score is missing."""
    home = F.col("home_goals")
    away = F.col("away_goals")
    return (
        F.when(home > away, home_win)
        .when(home == away, draw)
        .when(home < away, away_win)
    )


def match_result() -> Column:
    """Return 'home_win', 'draw' or 'away_win', or null if the score is missing."""
    return choose_by_result(*RESULTS)


def home_result_score() -> Column:
    """Return the home team's result for ratings: 1 for a win, 0.5 for a draw, 0 for a loss."""
    return choose_by_result(1.0, 0.5, 0.0)


def result_letter(points: Column) -> Column:
    """Map a team's match points to 'W', 'D' or 'L'."""
    return (
        F.when(points == WIN_POINTS, "W")
        .when(points == DRAW_POINTS, "D")
        .otherwise("L")
    )
