"""Mix the sources of a corpus to target weights by systematic sampling (Madow, 1949).

Only DataFrame functions are used. Sizes are measured in words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import WORD_PATTERN, save, text_or_empty
from touchline.operators.ordered import number_rows, with_prior_totals

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame with one row per `source`."""

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18,12)"
_OFFSET_STEPS = 10**12


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [], [F.isnull("source"), "source"], "place")
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, cycle)))[cycle_index]
        ).drop("place")

    return add_weights


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default_weight` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        matches = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*matches, F.lit(float(default_weight)))
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` to include in the mix.

    A total of `budget` times the corpus's word count is allocated to the sources by weight. A
    source's `target` is capped at `max_copies` times its `source_size`, and the excess is
    redistributed. Each document has target / source_size expected copies. These are summed
    cumulatively per source and shifted by one offset derived from `seed`, and a document is sampled
    once per integer that its interval crosses. Documents are sorted by size, so a source misses
    its target by at most its longest document.

    Returns doc_id, source, text_hash, size, source_size, target, copies and taken (copies times
    size). Null is treated as its own source and a null text has size 0. Size ties are broken by
    doc_id, nulls first. Duplicate rows are counted separately and get the same number of copies.
    Sources with no words or zero weight are not sampled. Each source is summed in blocks, never in
    a single task. Texts are never truncated. Other columns are not read; empty input gives an
    empty plan.
    """
    doc_sizes = save(docs.select(*_document_key_columns(), _word_count().alias("size")))
    source_sizes = save(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = save(
        _allocate_source_targets(save(weight_fn(source_sizes)), budget, max_copies)
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    join_condition = F.col("source").eqNullSafe(F.col("target_source"))
    with_targets = doc_sizes.join(
        targets.withColumnRenamed("source", "target_source"), join_condition
    )
    with_totals = with_prior_totals(
        with_targets,
        ["source"],
        ["size", "doc_id", "text_hash"],
        {"before": expected_copies},
    )

    random_offset = (
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    start = F.col("before") + random_offset.cast(_COPIES_TYPE)
    copies = (F.floor(start + expected_copies) - F.floor(start)).cast("int")
    plan = with_totals.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )
    return plan.withColumn("taken", F.col("size") * F.col("copies"))


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weight_fn, budget, max_copies, seed).filter(
        F.col("copies") > 0
    )
    copy_counts = plan.select(
        F.struct("doc_id", "source", "text_hash").alias("key"), "copies"
    )
    keyed_docs = docs.select(
        F.struct(*_document_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    sampled = keyed_docs.join(save(copy_counts.distinct()), "key")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets min(cap, level * weight).

    Sources reach their caps in order of cap / weight. Treating any prefix of that order as capped
    gives a lower bound on the level that uses up the budget, and the correct prefix attains it.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_totals = with_prior_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight],
        {"full": cap, "full_weight": weight},
    )
    uncapped_weight = F.greatest(F.lit(total_weight) - F.col("full_weight"), weight)
    level = prefix_totals.agg(
        F.max((budget * (total_words or 0) - F.col("full")) / uncapped_weight)
    ).first()[0]
    target = F.least(cap, weight * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))
