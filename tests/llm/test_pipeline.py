"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text, replace_words
from tests.support import collect_sorted_rows
from touchline.llm.corpus import save
from touchline.llm.token_store import TokenStore

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_stages_end_to_end(spark, folder):
    clean = {
        **{i: generate_text(i, 120) for i in range(60)},
        60: generate_text(60, 20_000),
        None: generate_text(61, 99),
    }
    # Simulate low-quality text by deliberately corrupting prose.
    low_quality = {
        100: None,
        101: "",
        **{i: generate_text(i, 90).replace(" ", "### ") for i in range(102, 110)},
    }
    duplicates = {200: clean[1], 201: replace_words(clean[60], (5,))}
    contaminated = {
        300: f"{generate_text(300, 90)} {replace_words(BENCHMARK_ITEM, (9, 19))}"
    }
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (2, clean[2])]
    rows = [
        (i, text, None, ("a", "b", None)[n % 3], None)
        for n, (i, text) in enumerate(texts)
    ]
    docs = documents(spark, rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, save(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
    assert set(ids_by_stage["quality"]) == {*clean, *duplicates, *contaminated}
    assert ids_by_stage["near_dedup"] == [None, *range(61), 300]
    assert ids_by_stage["decontamination"] == [None, *range(61)]
    assert set(ids_by_stage["mixing"]) < set(clean) and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])

    checksums_df = corpus_pipeline.run(spark, folder, f"{folder}/tokens")
    assert [
        row.doc_id for row in checksums_df.orderBy("start").collect()
    ] == ids_by_stage["mixing"]
    assert collect_sorted_rows(TokenStore(spark, f"{folder}/tokens").count([0])) == [
        (0, len(ids_by_stage["mixing"]))
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [None, 3, 3, 4, 5]),
        ("near_dedup", [None, None, 1, 3, 5]),
        ("decontamination", [None, None, 1, 2, 3, 3, 4]),
        ("mixing", [None, None, 1, 2, 3, 3, 4, 5]),
        ("tokens", [None, None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, name, kept):
    text = generate_text(1, 80)
    texts = [
        (None, None),
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
    ]
    texts.append((5, f"{generate_text(5, 100_000)} {BENCHMARK_ITEM}"))
    docs = documents(spark, [(*row, None, None, None) for row in texts], SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert collect_sorted_rows(result_df, "doc_id") == list(zip(kept))


def test_empty_corpus(spark, folder):
    documents(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
