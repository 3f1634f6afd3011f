"""Incremental, exactly-once ingestion of files from a landing folder."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import filter_new_keys
from touchline.sources.landing import LandingFolder
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table

_FILE_VERSION = {"uri": "string", "length": "bigint", "modified_at": "timestamp"}
BATCH_FILES = Table("batch_files", _FILE_VERSION)
LOADED_FILES = Table(
    "loaded_files", {**_FILE_VERSION, "batch": "bigint"}, sorted_by="batch"
)


def take_in(
    warehouse: Warehouse,
    folder: LandingFolder,
    load: Callable[[Warehouse, DataFrame], object],
    files_per_batch: int | None = None,
) -> None:
    """Ingest pending files oldest first, calling `load` with each batch's named run and snapshots.

    Spark's file stream source tracks files by path alone, so it would miss rewritten or empty
    files. This job tracks path, length and modification time. Each batch records its files first
    and marks them as loaded last, so an interrupted batch resumes with the same files.
    """
    while True:
        batch_id = max(warehouse.writes(LOADED_FILES), default=0) + 1
        run = warehouse.for_run(
            f"landing-{zlib.crc32(folder.uri.encode()):08x}.{batch_id}"
        )
        is_resumed = run.finished(BATCH_FILES)
        pending_files = filter_new_keys(
            folder.listing(), run.read(LOADED_FILES), BATCH_FILES.columns
        )
        if not is_resumed and pending_files.isEmpty():
            return
        if files_per_batch:
            pending_files = pending_files.orderBy("modified_at", "uri").limit(
                files_per_batch
            )
        batch_files = run.replace(BATCH_FILES, pending_files)
        load(run, folder.snapshots(batch_files))
        run.append(LOADED_FILES, batch_files.withColumn("batch", F.lit(batch_id)))
        if not is_resumed and not files_per_batch:
            return
