"""Batch and streaming readers for input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline.sources.filesystem import Folder
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    has_parquet = Folder(spark, data_dir).has(f"{table.name}.parquet")
    return has_parquet or Warehouse.at(spark, data_dir).exists(table)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder), falling back to a warehouse table.

    The fallback lets one job's warehouse output serve as the next job's input.
    """
    if not Folder(spark, data_dir).has(f"{table.name}.parquet"):
        warehouse = Warehouse.at(spark, data_dir)
        if warehouse.exists(table):
            return warehouse.read(table)
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. Spark's default limit is one week."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a file stream, oldest file first."""
    reader = file_stream(spark, table.ddl, files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def ensure_min_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan of JSON documents if it has fewer partitions than the cluster has cores.

    Documents compress so well that a single partition can take minutes to parse. A scan with
    enough partitions is returned unchanged, so large inputs avoid the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, id_column)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
