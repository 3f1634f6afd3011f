"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.execution import materialize, session_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, treating null text as empty."""
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(rows: DataFrame, total_size: float, per_bucket: int) -> int:
    """Return the number of buckets for `total_size`, with at most `per_bucket` in each.

    If partitions would be idle, use smaller buckets, down to about a quarter of `per_bucket`.
    The exchange is all-to-all, so with tiny buckets the overhead outweighs the added parallelism.
    """
    min_buckets = total_size / per_bucket
    return int(max(min_buckets, min(shuffle_partitions(rows) - 1, 4 * min_buckets))) + 1


def group_by_bucket(
    rows: DataFrame, num_buckets: int, column: str = "bucket"
) -> GroupedData:
    """Group rows by a bucket id below `num_buckets`, partitioning buckets evenly by round-robin."""
    return rows.repartitionById(
        min(num_buckets, shuffle_partitions(rows)), column
    ).groupBy(column)


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, clean up their shuffle files, and read them back.

    Checkpointing a job this way limits peak disk usage to that of its largest step, and
    recovery from a lost executor only recomputes from the last checkpoint.
    """
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)
