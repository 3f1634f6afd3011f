"""Test secret detection against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, get_physical_plan, generate_text
from tests.support import sort_rows, collect_sorted_rows
from touchline.llm import queries
from touchline.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
TEXTS = [
    None,
    "",
    "😀 é PassWord: 'abcdef' and api_key=abcde, APIKEY\" = \"abc.def\nsecret=\nabcdefg",
    "token:token:abcdefg token=token=abcdefg ſecret=abcdefg",
    f"token={'0a' * 12} secret=AKIA{'X' * 16} AKIA{'X' * 15} AKIA{'1' * 30}ab {'f' * 23}",
    "é passwd=123456 " * 3000 + generate_text(1, 100_000) + "b" * 5000,
]


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_randomness_model(
        generate_labelled_samples(queries.read(spark, str(data_root / "sf0.01")))
    )


def test_rule_spans_match_brute_force(spark, tmp_path):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, TEXTS[3])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.markov_secret_scan(spark, str(tmp_path))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    rule_matches = (
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in result_df.collect()
    )
    assert sort_rows(rule_matches) == sort_rows(brute_force(*row) for row in rows)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, "😀 Token = 'aaaaaa' token=aaaaa")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.markov_secret_scan(spark, str(tmp_path))
    digest = hashlib.sha256(b"assign:2:17").hexdigest()
    assert collect_sorted_rows(result_df) == [(1, 1, 0, 0, digest, "assign:2:17")]


def test_model_detects_random_keys_with_or_without_rule_match(spark, model):
    key = "xK9fQ2mZ7vLp0Rb4TqW8"
    placeholder = "the_other_internal_handler"
    text = f"é {key} token={placeholder} secret={key} internationalisation"
    (row,) = find_secrets(documents(spark, [(1, text)]), model).collect()
    assert [(text[start:end], kind) for start, end, kind in row.secrets] == [
        (key, "random"),
        (placeholder, "assign"),
        (key, "assign"),
        (key, "random"),
    ]


def test_held_out_accuracy(spark, model):
    rng = random.Random(0)
    words = "read user table index parse handler default session request total name time".split()
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(500)
    ]
    identifiers = ["_".join(rng.sample(words, 4)) for _ in range(250)]
    identifiers += ["".join(map(str.title, rng.sample(words, 4))) for _ in range(250)]
    docs = documents(
        spark, [*((1, key) for key in keys), *((0, name) for name in identifiers)]
    )
    per_label = find_secrets(docs, model).groupBy("doc_id")
    detection_rates = dict(per_label.agg(F.avg(F.size("secrets"))).collect())
    assert detection_rates[1] > 0.98 and detection_rates[0] < 0.02


def test_model_without_valid_training_samples_detects_nothing(spark):
    rows = [(None, True), ("", True), ("é", False), ("abc", None)]
    empty_model = train_randomness_model(
        spark.createDataFrame(rows, "text string, is_random boolean")
    )
    assert empty_model == train_randomness_model(
        generate_labelled_samples(documents(spark, []))
    )
    assert collect_sorted_rows(
        find_secrets(documents(spark, [(1, "xK9fQ2mZ7vLp0Rb4")]), empty_model)
    ) == [(1, [])]
    assert find_secrets(documents(spark, []), empty_model).collect() == []
