"""Expected goals from fitted attack and defence factors (Maher's Poisson model, 1982)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import run_concurrently, materialize
from touchline.operators.keyed import join_home_and_away
from touchline.operators.results import team_results
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table

# Pseudo-count added to observed and expected goals to shrink each factor towards the average.
PRIOR_GOALS = 12.0
# The first iteration assumes average opponents; the second adjusts for opponent strength.
NUM_ITERATIONS = 2

FACTORS = Table(
    "goal_model_teams", {"team": "string", "attack": "double", "defence": "double"}
)
RATES = Table("goal_model_rates", {"home_rate": "double", "away_rate": "double"})

# Expected goals are summed as integer millionths so the total is independent of row order.
_MILLION = 1e6


@dataclass(frozen=True)
class GoalModel:
    """Model of expected goals as venue rate * team `attack` * opponent `defence`."""

    home_rate: float
    away_rate: float
    factors: DataFrame

    @classmethod
    def average(cls, clean_matches: DataFrame) -> GoalModel:
        """Build a baseline where every team is average. Add-one smoothing keeps rates positive."""
        totals = (
            F.coalesce(F.sum(name), F.lit(0)) for name in ("home_goals", "away_goals")
        )
        rates = clean_matches.agg(
            *((total + 1) / (F.count("*") + 1) for total in totals)
        ).first()
        return cls(*rates, FACTORS.empty(clean_matches.sparkSession))

    @classmethod
    def fit(
        cls, clean_matches: DataFrame, num_iterations: int = NUM_ITERATIONS
    ) -> GoalModel:
        """Iteratively fit each factor as observed goals over an average team's expected goals."""
        model = cls.average(clean_matches)
        for _ in range(num_iterations):
            factors = materialize(compute_team_factors(model.tally(clean_matches)))
            model = cls(model.home_rate, model.away_rate, factors)
        return model

    @staticmethod
    def is_saved(warehouse: Warehouse) -> bool:
        return warehouse.exists(RATES) and warehouse.exists(FACTORS)

    @classmethod
    def load(cls, warehouse: Warehouse) -> GoalModel:
        rates = warehouse.read(RATES).first()
        if rates is None:
            raise FileNotFoundError(f"No goal model is saved in {warehouse.root}")
        return cls(*rates, warehouse.read(FACTORS))

    def save(self, warehouse: Warehouse) -> None:
        rates = warehouse.spark.range(1).select(
            F.lit(self.home_rate), F.lit(self.away_rate)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(FACTORS, self.factors),
            lambda: warehouse.replace(RATES, rates.toDF(*RATES.columns)),
        )

    def predict(self, matchups: DataFrame) -> DataFrame:
        """Add `xg_home` and `xg_away`. Unseen teams are treated as average."""
        home, away = (
            F.struct(
                *(F.col(f"{side}_{name}").alias(name) for name in ("attack", "defence"))
            )
            for side in ("home", "away")
        )
        return self._with_factors(matchups).select(
            *matchups.columns, *self.goals(home, away)
        )

    def goals(self, home: Column, away: Column) -> list[Column]:
        """Return `xg_home` and `xg_away` from each team's struct of `attack` and `defence`."""
        return [
            (self.home_rate * home["attack"] * away["defence"]).alias("xg_home"),
            (self.away_rate * away["attack"] * home["defence"]).alias("xg_away"),
        ]

    def tally(self, clean_matches: DataFrame) -> DataFrame:
        """Sum goals `scored` and `conceded` per team, with an average team's expected totals."""

        def sum_expected(home_xg: Column, away_xg: Column) -> Column:
            goals = F.when(F.col("is_home"), home_xg).otherwise(away_xg)
            return F.sum(F.rint(goals * _MILLION).cast("bigint")) / _MILLION

        home, away = self.home_rate, self.away_rate
        factor_cols = ("home_attack", "home_defence", "away_attack", "away_defence")
        home_attack, home_defence, away_attack, away_defence = map(F.col, factor_cols)
        return (
            team_results(self._with_factors(clean_matches), *factor_cols)
            .groupBy("team")
            .agg(
                F.sum("gf").alias("scored"),
                F.sum("ga").alias("conceded"),
                sum_expected(home * away_defence, away * home_defence).alias(
                    "par_scored"
                ),
                sum_expected(away * away_attack, home * home_attack).alias(
                    "par_conceded"
                ),
            )
        )

    def _with_factors(self, matchups: DataFrame) -> DataFrame:
        home = {"home_attack": "attack", "home_defence": "defence"}
        away = {"away_attack": "attack", "away_defence": "defence"}
        return join_home_and_away(matchups, self.factors, home, away).fillna(
            1.0, [*home, *away]
        )


def shrunk_ratio(observed: Column, expected: Column) -> Column:
    """Return observed over expected goals, shrunk towards 1 more strongly for small samples."""
    return (observed + PRIOR_GOALS) / (expected + PRIOR_GOALS)


def compute_team_factors(team_totals: DataFrame) -> DataFrame:
    return team_totals.select(
        "team",
        shrunk_ratio(F.col("scored"), F.col("par_scored")).alias("attack"),
        shrunk_ratio(F.col("conceded"), F.col("par_conceded")).alias("defence"),
    )
