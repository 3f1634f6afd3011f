"""Test that the shuffle preserves records and that the bucket count scales with data size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.support import collect_sorted_rows
from touchline.llm.corpus import bucket_count
from touchline.llm.exchange import PARCELS, Exchange


def test_shuffle_preserves_records_and_assigns_buckets_round_robin(spark, shard_sizes):
    exchange = Exchange(11, rising=["value"], value="<i8")

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield exchange.pack(bucket=values % 11, value=values)

    def unpack_bucket(packed_table):
        records = pa.table(exchange.unpack(packed_table)).select(["value"])
        return records.append_column(
            "task", [[TaskContext.get().partitionId()] * len(records)]
        )

    packed_df = spark.range(-50, 500, numPartitions=4).mapInArrow(pack_batches, PARCELS)
    shuffled_df = exchange.deliver(packed_df).applyInArrow(
        unpack_bucket, "value bigint, task bigint"
    )
    assert collect_sorted_rows(shuffled_df) == [
        (value, value % 11 % 3) for value in range(-50, 500)
    ]


@pytest.mark.parametrize(
    "total, buckets", [(0, 1), (250, 11), (10_000, 200), (99_950, 1000)]
)
def test_high_partition_count_does_not_create_tiny_buckets(
    spark, settings, total, buckets
):
    settings({"spark.sql.shuffle.partitions": "200"})
    assert bucket_count(spark.range(0), total, per_bucket=100) == buckets
