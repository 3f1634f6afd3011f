"""Bradley-Terry team strengths, adjusted for the strength of each team's opponents.

All teams are fitted jointly in log-strength space (the `level` column), using Newman's
fixed-point iteration (2023) with Anderson acceleration (1965).

Teams are grouped into blocks and opponent pairs into batches (the `lot` column). Both are bounded
in size and stay in their partitions. Each iteration shuffles only the log-strengths each batch
needs and the partial sums it produces, and materializes one log-strength and one step per team.
Only a few aggregates per iteration are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize, make_materializer
from touchline.functions.football import home_result_score
from touchline.operators.keyed import join_home_and_away, union_by_name
from touchline.operators.results import team_results

# Prior: virtual draws per team against an opponent of strength 1, which make the solution unique.
PRIOR_DRAWS = 4
TOLERANCE = 0.004
MAX_PASSES = 2_000

# Number of iterations retained for Anderson acceleration, stored newest first.
_MEMORY = 8
# The low bits of a team index are its offset within its block; pairs are batched the same way.
_BLOCK_BITS, _LOT_BITS = 14, 16
_MAX_LOTS_PER_PARTITION = 32

_LEVELS = "lot bigint, block bigint, level array<double>"
_PULLS = (
    "block bigint, slot array<int>, up array<double>, down array<double>, loss double"
)
_PASS = (
    "block bigint, matches array<bigint>, level array<double>, step array<double>,"
    " error double, loss double, products array<double>"
)


def compute_team_strengths(
    matches: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each team's match count, score (wins plus half its draws) and strength.

    Scaling all strengths uniformly changes only the prior term of each equation. Once every
    residual is within `tolerance` times the prior's slope, the relative error of each strength
    is therefore at most about `tolerance`. Raises RuntimeError if the solver does not converge.
    """
    teams = materialize(_index_teams(matches))
    if teams.isEmpty():
        return teams.drop("number").withColumn("strength", F.lit(1.0))

    blocks = _solve(
        materialize(_build_partitioned_pairs(matches, teams)), teams, tolerance
    )
    strengths = blocks.select(
        "block", F.posexplode("level").alias("slot", "level")
    ).select(
        (F.shiftleft("block", _BLOCK_BITS) + F.col("slot")).alias("number"),
        F.exp("level").alias("strength"),
    )
    return teams.join(strengths, "number").drop("number")


def _index_teams(matches: DataFrame) -> DataFrame:
    """Index teams in order of their main league, so each batch needs few log-strengths."""
    score = (
        F.count_if(F.col("gf") > F.col("ga"))
        + F.count_if(F.col("gf") == F.col("ga")) / 2
    )
    main_league = F.max_by("league_id", F.struct("matches", "league_id")).alias(
        "main_league"
    )
    return (
        team_results(matches, "league_id")
        .groupBy("team", "league_id")
        .agg(F.count("*").alias("matches"), score.alias("score"))
        .groupBy("team")
        .agg(
            main_league,
            F.sum("matches").alias("matches"),
            F.sum("score").alias("score"),
        )
        .orderBy("main_league", "team")
        .select(
            "team", "matches", "score", F.monotonically_increasing_id().alias("number")
        )
    )


def _build_partitioned_pairs(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Sum both teams' scores per (`low`, `high`) index pair and assign each pair to a batch."""
    low_score = F.when(F.col("home") < F.col("away"), home_result_score()).otherwise(
        1 - home_result_score()
    )
    return (
        join_home_and_away(matches, teams, {"home": "number"}, {"away": "number"})
        .groupBy(
            F.least("home", "away").alias("low"),
            F.greatest("home", "away").alias("high"),
        )
        .agg(F.sum(low_score).alias("low_won"), F.sum(1 - low_score).alias("high_won"))
        .orderBy("low", "high")
        .withColumn("lot", F.shiftright(F.monotonically_increasing_id(), _LOT_BITS))
    )


def _solve(pairs: DataFrame, teams: DataFrame, tolerance: float) -> DataFrame:
    """Run the Anderson-accelerated fixed-point iteration until it converges."""
    block = F.shiftright("number", _BLOCK_BITS).alias("block")
    match_counts = F.sort_array(F.collect_list(F.struct("number", "matches")))[
        "matches"
    ]
    zeros = dict.fromkeys(
        ["level", "step"], F.array_repeat(F.lit(0.0), F.size("matches"))
    )
    initial_state = (
        teams.groupBy(block).agg(match_counts.alias("matches")).withColumns(zeros)
    )
    batch_teams = pairs.select(
        "lot", F.explode(F.array("low", "high")).alias("number")
    ).distinct()
    # Retain the history, plus the current iteration and at most one rejected iteration.
    materialize_state = make_materializer(keep=_MEMORY + 2)

    with _partitioned_cache(pairs) as cache_by_key:
        pair_batches = cache_by_key(pairs, "lot")
        routes = cache_by_key(batch_teams.select("*", block), "block")
        history = [cache_by_key(materialize_state(initial_state), "block")]
        candidate, accepted_loss, products = _Candidate([1.0]), np.inf, np.empty((0, 0))
        for _ in range(MAX_PASSES):
            state = materialize_state(candidate.evaluate(history, pair_batches, routes))
            cached_state = cache_by_key(state, "block")
            metrics = state.agg(*_convergence_metrics()).first()
            if metrics.error <= tolerance:
                return state
            if metrics.loss <= accepted_loss * (1 + 1e-10):
                history.insert(0, cached_state)
                products = np.pad(products, (1, 0))[:_MEMORY, :_MEMORY]
                products[0, :] = products[:, 0] = metrics.products[: len(products)]
                candidate, accepted_loss = (
                    _Candidate(_mixing_weights(products)),
                    metrics.loss,
                )
            else:
                # The loss increased. Restart with half an unaccelerated step, which always converges.
                cached_state.unpersist()
                candidate, accepted_loss, products = (
                    _Candidate([1.0], 0.5),
                    np.inf,
                    products[:1, :1],
                )
            while len(history) > len(products):
                history.pop().unpersist()
    raise RuntimeError(f"The strengths did not settle in {MAX_PASSES} passes.")


@contextmanager
def _partitioned_cache(
    pairs: DataFrame,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that caches DataFrames by key for shuffle-free grouping; unpersist on exit."""
    num_batches = pairs.count() >> _LOT_BITS
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2, min(num_batches, num_cores), num_batches // _MAX_LOTS_PER_PARTITION
    )
    with ExitStack() as stack:

        def cache_by_key(df: DataFrame, key: str) -> DataFrame:
            cached = (
                df.repartition(num_partitions, key).sortWithinPartitions(key).persist()
            )
            stack.callback(cached.unpersist)
            # Spark's planner uses a cached table's partitioning only once the cache is populated.
            cached.write.format("noop").mode("overwrite").save()
            return cached

        yield cache_by_key


def _convergence_metrics() -> list[Column]:
    products = F.array(*(F.sum(F.get("products", age)) for age in range(_MEMORY)))
    return [
        F.max("error").alias("error"),
        F.sum("loss").alias("loss"),
        products.alias("products"),
    ]


@dataclass(frozen=True)
class _Candidate:
    """A weighted sum of previous iterates, each advanced by `reach` times its fixed-point step."""

    weights: list[float]
    reach: float = 1.0

    def evaluate(
        self, history: list[DataFrame], pair_batches: DataFrame, routes: DataFrame
    ) -> DataFrame:
        """Compute each block's log-strengths, next steps, error, loss and step inner products."""
        blocks = union_by_name(
            state.select("block", "matches", "level", "step", F.lit(age).alias("age"))
            for age, state in enumerate(history)
        ).groupBy("block")
        levels = blocks.cogroup(routes.groupBy("block")).applyInArrow(
            lambda states, block_routes: self._send_levels(
                states.sort_by("age"), block_routes
            ),
            _LEVELS,
        )
        partial_sums = (
            pair_batches.groupBy("lot")
            .cogroup(levels.groupBy("lot"))
            .applyInArrow(_compute_block_sums, _PULLS)
        )
        return blocks.cogroup(partial_sums.groupBy("block")).applyInArrow(
            lambda states, sums: self._step(states.sort_by("age"), sums), _PASS
        )

    def _levels(self, states: pa.Table) -> np.ndarray:
        targets = _flatten(states["level"]) + self.reach * _flatten(states["step"])
        return sum(
            w * row for w, row in zip(self.weights, targets.reshape(len(states), -1))
        )

    def _send_levels(self, states: pa.Table, routes: pa.Table) -> pa.Table:
        """Return the log-strengths each batch needs from this block, ordered by team index."""
        batch_ids = routes["lot"].to_numpy()
        team_indices = routes["number"].to_numpy()
        order = np.lexsort((team_indices, batch_ids))
        packed = _pack_by_key(
            "lot",
            batch_ids[order],
            level=self._levels(states)[_slots(team_indices[order])],
        )
        return packed.append_column("block", pa.repeat(states["block"][0], len(packed)))

    def _step(self, states: pa.Table, partial_sums: pa.Table) -> pa.Table:
        level = self._levels(states)
        slot = _flatten(partial_sums["slot"])
        prior_wins = PRIOR_DRAWS / 2
        numerator = np.bincount(
            slot, _flatten(partial_sums["up"])
        ) + prior_wins * _sigmoid(-level)
        denominator = np.bincount(
            slot, _flatten(partial_sums["down"])
        ) + prior_wins * _sigmoid(level)
        step = np.log(numerator / denominator)
        match_counts = _flatten(states["matches"][:1])
        # Teams with more matches need a much tighter fit, so their steps get more weight.
        weighted_step = step * (match_counts + PRIOR_DRAWS)
        steps = np.vstack([step, _flatten(states["step"]).reshape(len(states), -1)])
        prior_loss = prior_wins * (_neg_log_sigmoid(level) + _neg_log_sigmoid(-level))
        row = {
            "block": states["block"][0].as_py(),
            "matches": match_counts,
            "level": level,
            "step": step,
            "error": np.max(
                np.abs(numerator - denominator)
                / (PRIOR_DRAWS * _sigmoid(level) * _sigmoid(-level))
            ),
            "loss": partial_sums["loss"].to_numpy().sum() + prior_loss.sum(),
            "products": (steps * weighted_step).sum(axis=1),
        }
        return pa.Table.from_pylist([row])


def _compute_block_sums(pairs: pa.Table, levels: pa.Table) -> pa.Table:
    """Compute one batch's partial sums per block. Less likely wins get more weight."""
    low_won = pairs["low_won"].to_numpy()
    high_won = pairs["high_won"].to_numpy()
    pair_teams = np.concatenate([pairs["low"].to_numpy(), pairs["high"].to_numpy()])
    team_indices, inverse = np.unique(pair_teams, return_inverse=True)
    low_level, high_level = _flatten(levels.sort_by("block")["level"])[inverse].reshape(
        2, -1
    )
    logits = low_level - high_level
    weighted_wins = [low_won * _sigmoid(-logits), high_won * _sigmoid(logits)]
    packed = _pack_by_key(
        "block",
        team_indices >> _BLOCK_BITS,
        slot=_slots(team_indices),
        up=np.bincount(inverse, np.concatenate(weighted_wins)),
        down=np.bincount(inverse, np.concatenate(weighted_wins[::-1])),
    )
    loss = np.sum(
        low_won * _neg_log_sigmoid(logits) + high_won * _neg_log_sigmoid(-logits)
    )
    return packed.append_column("loss", pa.repeat(loss / len(packed), len(packed)))


def _pack_by_key(name: str, sorted_keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per key, with each column's values collected into a list."""
    keys, starts = np.unique(sorted_keys, return_index=True)
    offsets = pa.array(np.append(starts, len(sorted_keys)), pa.int32())
    lists = {
        column: pa.ListArray.from_arrays(offsets, values)
        for column, values in columns.items()
    }
    return pa.table({name: keys, **lists})


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _slots(team_indices: np.ndarray) -> np.ndarray:
    return (team_indices % 2**_BLOCK_BITS).astype(np.int32)


def _mixing_weights(products: np.ndarray) -> list[float]:
    """Return the Anderson weights, summing to 1, that minimize the norm of the combined step."""
    ridge = np.diag(products.diagonal() * 1e-14 + np.finfo(float).tiny)
    weights = np.linalg.solve(products + ridge, np.ones(len(products)))
    return (weights / weights.sum()).tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, clamped above zero so extreme candidates can still be evaluated."""
    return 1 / (1 + np.exp(np.minimum(-logits, 600.0)))


def _neg_log_sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the negative log-sigmoid without overflow."""
    return np.maximum(-logits, 0.0) + np.log1p(np.exp(-np.abs(logits)))
