"""Queries that run the corpus operators with production parameters on the tables in `data_dir`.

The tables are `documents`, `benchmark` and `embeddings`, each stored as `<name>.parquet`. Where an
operator returns full texts, the query returns their digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.execution import new_checkpoint_path
from touchline.llm import (
    debruijn_dedup,
    decontamination,
    language_model,
    mixing,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    token_store,
    top_k,
)

SOURCE_WEIGHTS = mixing.cyclic_weights([5, 2, 1])
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduped = suffix_dedup.remove_repeated_bytes(read(spark, data_dir), min_bytes=50)
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _kept_text_digest()
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus and return each document's score and keep flag."""
    docs = read(spark, data_dir)
    return quality.score_quality(docs, quality.train_quality_model(docs))


def debruijn_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and return per-document statistics."""
    deduped = debruijn_dedup.remove_repeated_spans(
        read(spark, data_dir), window_words=20
    )
    return deduped.select("doc_id", "n_words", "n_removed", _kept_text_digest())


def interpolated_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(read(spark, data_dir), held_out)


def markov_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-matched secrets, plus all secret spans."""
    docs = read(spark, data_dir)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        parts = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def spaced_seed_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents sharing a 13-token window with a benchmark item, allowing two mismatches."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read(spark, data_dir), benchmark)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def cover_tree_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches for every 50th embedding, by inner product of quantized vectors."""
    vector = top_k.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into wavelet matrices and return checksums of the stored documents."""
    return tokenize_to_store(read(spark, data_dir)).checksums()


def systematic_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan = mixing.plan_mix(
        read(spark, data_dir), SOURCE_WEIGHTS, budget=1.0, max_copies=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def tokenize_to_store(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> token_store.TokenStore:
    """Write `docs` as tokens; by default under `spark.checkpoint.dir`, using `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = output_dir or new_checkpoint_path(docs.sparkSession, "tokens")
    return token_store.write_tokens(docs, path, tokenizer_file, end_id=0)


def _kept_text_digest() -> Column:
    return F.sha2("kept", 256).alias("kept_sha256")
