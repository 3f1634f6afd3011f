"""Test source targets against iterative reallocation, and check systematic sampling guarantees."""

import re
from collections import Counter
from math import ceil, floor

import pytest

from tests.llm.corpora import documents, get_physical_plan
from tests.support import collect_sorted_rows
from touchline.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = cyclic_weights([5, 2, 1])
SOURCES = ["hot"] * 30 + ["Z", "é", "é", "a", "a", "a", None, None, "～", "😀", "😀"]
ROWS = [(i, "w " * (1 + i * 7 % 23), SOURCES[i % len(SOURCES)]) for i in range(820)]
ROWS += [
    (900, None, "blank"),
    (901, "", "a"),
    (None, "w\x0bw", "a"),
    (902, "w\n" * 5000, "hot"),
]


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, [5, 2, 1] * len(sizes))), {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            s: w for s, w in weights.items() if s not in capped
        }


def test_sampled_sizes_match_source_targets(spark, tiny_blocks):
    plan_df = plan_mix(documents(spark, ROWS, SCHEMA), WEIGHTS)
    assert not re.search("Python|Arrow", get_physical_plan(plan_df))
    plan_rows, sizes = plan_df.collect(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    assert len(plan_rows) == len(ROWS)
    for source, target in expected_source_targets(sizes).items():
        source_rows, rate = [
            row for row in plan_rows if row.source == source
        ], target / (sizes[source] or 1)
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert all(floor(rate) <= row.copies <= ceil(rate) <= 3 for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark, settings):
    baseline = collect_sorted_rows(plan_mix(documents(spark, ROWS, SCHEMA), WEIGHTS))
    settings({"spark.sql.shuffle.partitions": "7"})
    shuffled_df = documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    assert collect_sorted_rows(plan_mix(shuffled_df, WEIGHTS)) == baseline
    assert collect_sorted_rows(plan_mix(shuffled_df, WEIGHTS, seed=1)) != baseline


def test_rows_are_upsampled_as_planned(spark):
    source_rows = [
        (1, "w w", None),
        (1, "w w", None),
        (1, "v", None),
        (None, "w", None),
    ]
    docs = documents(spark, [*source_rows, (2, "w w w w w w", "unwanted")], SCHEMA)
    mixed_df = mix_sources(docs, named_weights({None: 1}))
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        documents(spark, source_rows * 2, SCHEMA)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows, SCHEMA), WEIGHTS).collect() == []
