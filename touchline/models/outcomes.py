"""Win, draw and loss probabilities learned by multinomial logistic regression."""

from __future__ import annotations

import dataclasses

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import run_concurrently, materialize
from touchline.functions.football import RESULTS, choose_by_result
from touchline.models import goals
from touchline.models.formula import PROBABILITIES
from touchline.operators.keyed import join_home_and_away
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table

FACTORS = dataclasses.replace(goals.FACTORS, name="outcome_model_teams")
WEIGHTS = Table("outcome_model_weights", {"weights": "array<array<double>>"})

# Features are binned at this width so the training set stays bounded as the data grows.
_CELL_WIDTH = 0.02
_RIDGE = 1e-4
# Rounding masks nondeterminism from the order in which the optimiser merges partial sums.
_WEIGHT_PLACES = 5


@dataclasses.dataclass(frozen=True)
class OutcomeModel:
    """Softmax regression on each team's *edge*, defined as log(attack * opponent defence).

    `weights` has one row per result: the intercept and the home and away edge coefficients.
    """

    weights: list[list[float]]
    factors: DataFrame

    @classmethod
    def fit(cls, clean_matches: DataFrame) -> OutcomeModel:
        """Fit the model in a fixed number of passes over the matches, regardless of input size."""
        baseline = goals.GoalModel.average(clean_matches)
        team_totals = materialize(baseline.tally(clean_matches))
        train_df = materialize(
            _aggregate_training_cells(clean_matches, team_totals, baseline)
        )
        estimator = LogisticRegression(
            family="multinomial", weightCol="count", regParam=_RIDGE
        )
        model = estimator.fit(train_df.withColumn("features", array_to_vector("edges")))
        weights = [
            [round(float(weight), _WEIGHT_PLACES) for weight in (intercept, *coefs)]
            for intercept, coefs in zip(
                model.interceptVector, model.coefficientMatrix.toArray()
            )
        ]
        return cls(weights, goals.compute_team_factors(team_totals))

    @staticmethod
    def is_saved(warehouse: Warehouse) -> bool:
        return warehouse.exists(WEIGHTS) and warehouse.exists(FACTORS)

    @classmethod
    def load(cls, warehouse: Warehouse) -> OutcomeModel:
        row = warehouse.read(WEIGHTS).first()
        if row is None:
            raise FileNotFoundError(f"No outcome model is saved in {warehouse.root}")
        return cls(row.weights, warehouse.read(FACTORS))

    def save(self, warehouse: Warehouse) -> None:
        weights = warehouse.spark.range(1).select(F.lit(self.weights).alias("weights"))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(FACTORS, self.factors),
            lambda: warehouse.replace(WEIGHTS, weights),
        )

    def predict(self, matchups: DataFrame) -> DataFrame:
        """Add `p_home`, `p_draw` and `p_away`. Unseen teams are treated as average."""
        edges = goals.GoalModel(1.0, 1.0, self.factors).predict(matchups)
        return edges.select(
            *matchups.columns, *self._shares(F.col("xg_home"), F.col("xg_away"))
        )

    def probabilities(self, home: Column, away: Column) -> list[Column]:
        """Return the outcome probabilities from each team's struct of `attack` and `defence`."""
        return self._shares(
            home["attack"] * away["defence"], away["attack"] * home["defence"]
        )

    def _shares(self, home_strength: Column, away_strength: Column) -> list[Column]:
        exp_logits = [
            F.exp(
                intercept
                + home_coef * F.log(home_strength)
                + away_coef * F.log(away_strength)
            )
            for intercept, home_coef, away_coef in self.weights
        ]
        return [
            (x / sum(exp_logits)).alias(name)
            for name, x in zip(PROBABILITIES, exp_logits)
        ]


def _aggregate_training_cells(
    clean_matches: DataFrame, team_totals: DataFrame, baseline: goals.GoalModel
) -> DataFrame:
    """Count matches by result and binned home and away edge.

    Each match's goals are subtracted from its teams' totals (leave-one-out) to prevent target
    leakage, which would make the model overconfident on unseen matches.
    """
    totals = F.struct("scored", "conceded", "par_scored", "par_conceded")

    def compute_binned_edge(side: str, opponent_side: str, rate: float) -> Column:
        team = F.col(side)
        opponent = F.col(opponent_side)
        scored = F.col(f"{side}_goals")
        attack = goals.shrunk_ratio(team["scored"] - scored, team["par_scored"] - rate)
        defence = goals.shrunk_ratio(
            opponent["conceded"] - scored, opponent["par_conceded"] - rate
        )
        return F.rint(F.log(attack * defence) / _CELL_WIDTH) * _CELL_WIDTH

    samples = join_home_and_away(
        clean_matches, team_totals, {"home": totals}, {"away": totals}
    ).select(
        choose_by_result(*range(len(RESULTS))).alias("label"),
        compute_binned_edge("home", "away", baseline.home_rate).alias("home_edge"),
        compute_binned_edge("away", "home", baseline.away_rate).alias("away_edge"),
    )
    # Add one zero-edge pseudo-observation per result so unseen results get a nonzero probability.
    prior = clean_matches.sparkSession.range(len(RESULTS)).select(
        "id", F.lit(0.0), F.lit(0.0)
    )
    bin_counts = samples.union(prior).groupBy("label", "home_edge", "away_edge").count()
    return bin_counts.select(
        "label", F.array("home_edge", "away_edge").alias("edges"), "count"
    )
