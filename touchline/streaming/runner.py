"""Write a stream to a warehouse with exactly-once semantics for each micro-batch.

Late and duplicate rows are resolved by key with no time limit, so no job sets a watermark.
Per-match and per-request state is kept in warehouse tables, where it can grow beyond the
capacity of a state store.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from touchline.execution import scratch_scope, session_settings
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table

STATE_PARTITIONS = 4


def run_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    apply_batch: Callable[[Warehouse, DataFrame], object],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the last call, then return.

    Progress is checkpointed in the warehouse under `checkpoint_name`. Each batch has its own run
    ID, so when Spark replays it after a restart, the tables it already committed are skipped.
    `settings` apply only to this stream, which copies them when it starts.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            apply_batch(
                Warehouse(spark, warehouse.root, f"{query_id}.{batch_id}"), batch
            )

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
    )
    with session_settings(stream.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_streaming_aggregate(
    aggregated: DataFrame, warehouse: Warehouse, table: Table
) -> None:
    """Keep `table` in sync with a low-cardinality streaming aggregate.

    Uses few shuffle partitions: Spark opens a state store for each, and clusters set thousands.
    """

    def replace_table(run: Warehouse, batch: DataFrame) -> None:
        run.replace(table, batch)

    settings = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    run_available_batches(
        aggregated, warehouse, table.name, replace_table, "complete", settings
    )
