"""Small test corpora. All texts, including credentials, are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "version",
    "start",
    "shard",
    "size",
    "tokens",
    "copies",
    "odd.name",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sé", "tö", "an", "ib", "ost", "ße", "th")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if position % 9 == 0 else word
        return word + "." * (position % 9 == 8 or position == num_words - 1)

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, indices: tuple[int, ...] | range) -> str:
    return " ".join(
        f"swap{i}" if i in indices else word for i, word in enumerate(text.split(" "))
    )


def rows_with_duplicates() -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, a passage shared by most texts, and edge cases."""
    base_text = generate_text(1, 150)
    passage = generate_text(2, 45)
    long_text = generate_text(3, 30_000)
    texts = [
        base_text,
        base_text,
        replace_words(base_text, (40, 41, 90)),
        replace_words(base_text, (40, 120)),
    ]
    texts += [
        f"{generate_text(10 + i, i)} {passage}\n{generate_text(100 + i, 30)}"
        for i in range(40)
    ]
    texts += [
        None,
        "",
        " \n\t",
        "short",
        "short",
        "a" * 3000,
        "a" * 49,
        "a" * 50,
        "b " * 200,
    ]
    texts += [
        "😀 é" * 40,
        "😀 é" * 25,
        passage.replace(" ", "\x0b \n"),
        f"{generate_text(4, 25)} " * 3,
    ]
    texts += [long_text, long_text[50_000:120_000] + passage, "\0" * 60, "\0" * 70]
    rows = list(enumerate(texts, -2))
    rows += [
        rows[0],
        rows[3],
        (5, generate_text(5, 60) + base_text[:400]),
        (2**40, generate_text(5, 60)),
    ]
    rows += [
        (None, base_text),
        (None, generate_text(6, 40)),
        (2**41, generate_text(6, 40)),
        (None, None),
    ]
    random.Random(0).shuffle(rows)
    return rows


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame from `rows`, adding columns that collide with internal column names."""
    extra_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(list(rows), schema).coalesce(3).select("*", *extra_cols)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
