"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous stage and processes texts without truncation.
All stages but the last preserve the input columns, regardless of name, including null values.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.execution import make_materializer
from touchline.llm import decontamination, mixing, quality, queries, simhash
from touchline.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and filter out those it rejects.

    Null, empty and wordless texts are dropped. Duplicate rows are all kept or all dropped,
    whether or not doc_id is null.
    """
    return quality.drop_low_quality(docs, quality.train_quality_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest doc_id in each group.

    Identical rows collapse to one, and texts with no words form a single group. Rows with a null
    doc_id are always kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the `benchmark` table.

    Rows are checked independently, even if doc_id is null or duplicated. Null and short texts
    are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times.

    A null source is its own group, a null text has size zero, and duplicate rows count separately.
    """
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize all rows, including duplicates, into shards and return their offsets and checksums.

    A null or empty text encodes to just the end-of-text token. Rows with a null doc_id come first.
    """
    return queries.tokenize_to_store(docs, output_dir).checksums()


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = queries.read(spark, sf_dir)
    materialize = make_materializer(keep=1)
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token shards")
    args = parser.parse_args(argv)
    checksums_df = run(build_session(), args.data_dir, args.output_dir)
    checksums_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
