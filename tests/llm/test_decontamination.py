"""Test spaced-seed matching against brute-force alignment of every text and benchmark item."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import documents, get_physical_plan, generate_text, replace_words
from tests.support import sort_rows, collect_sorted_rows
from touchline.llm import decontamination
from touchline.llm.decontamination import (
    SeedConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)

ITEM = generate_text(1, 40)
SHORT_ITEM = generate_text(2, 13)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, None),
    (4, ""),
    (5, "ka"),
    (None, generate_text(3, 11)),
]


def build_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows, "item_id bigint, text string")


def has_overlap(text, item):
    text_tokens, item_tokens = (
        np.array(re.findall(r"\w+", (t or "").lower()), str) for t in (text, item)
    )
    matches = np.pad(text_tokens[:, None] == item_tokens, 13)
    height, width = np.array(matches.shape) - 12
    return (
        sum(
            matches[i : i + height, i : i + width].astype(np.int8) for i in range(13)
        ).max()
        >= 11
    )


@pytest.mark.parametrize("block_tokens", [10**6, 25])
def test_overlaps_match_brute_force(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(decontamination, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(decontamination, "PIECE_TOKENS", 7)
    substitutions = [indices for n in (2, 3) for indices in combinations(range(13), n)]
    texts = [
        f"{generate_text(9, i % 3)} {replace_words(SHORT_ITEM, s)}"
        for i, s in enumerate(substitutions)
    ]
    texts += [replace_words(ITEM, range(0, 40, step)) for step in range(2, 9)]
    texts += [
        " ".join(ITEM.split()[start : start + n])
        for start in range(20)
        for n in (10, 11)
    ]
    texts += [None, "", "ka", ITEM.replace(" ", "!!\n").title(), generate_text(3, 11)]
    texts += [f"{generate_text(4, 50_000)} {ITEM}"]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), build_benchmark_df(spark)
    )
    expected = {
        (i, n)
        for i, text in enumerate(texts)
        for n, item in BENCHMARK_ITEMS
        if has_overlap(text, item)
    }
    assert 100 < len(expected) < 130
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == sort_rows(expected)
    assert not re.search("Python|Arrow|SortMergeJoin", get_physical_plan(overlaps_df))


def test_rows_are_flagged_and_dropped_independently_of_doc_id(spark):
    clean_rows = [(1, "ka lo"), (1, "ka lo"), (None, "ka lo"), (2, None)]
    contaminated_rows = [(1, ITEM), (None, ITEM), (3, f"{ITEM} {SHORT_ITEM}")]
    docs = documents(spark, clean_rows + contaminated_rows)
    assert collect_sorted_rows(
        flag_contaminated(docs, build_benchmark_df(spark))
    ) == sort_rows(
        [(doc_id, False, 0, None) for doc_id, _ in clean_rows]
        + [(1, True, 1, 1), (None, True, 1, 1), (3, True, 2, 1)]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, build_benchmark_df(spark))
    ) == collect_sorted_rows(documents(spark, clean_rows))


def test_short_items_require_full_exact_match(spark):
    items = [(size, generate_text(size, size)) for size in (7, 8, 10)]
    texts = [item for _, item in items] + [f"ka {item} lo" for _, item in items]
    texts += [replace_words(items[2][1], (1,)), items[2][1].rpartition(" ")[0]]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), build_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == [
        (1, 8),
        (2, 10),
        (4, 8),
        (5, 10),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(masks=("######",))


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, ITEM)]), build_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(documents(spark, []), build_benchmark_df(spark)).collect()
        == []
    )
