"""Helpers for checkpointing intermediate results, concurrent writes and retries."""

from __future__ import annotations

import logging
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import Folder

log = logging.getLogger(__name__)

T = TypeVar("T")

_scoped_checkpoints: ContextVar[list[Folder] | None] = ContextVar(
    "saved_in_scope", default=None
)


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/touchline-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to the shared checkpoint directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Parquet also gives downstream steps
    column pruning and accurate size statistics, which Spark uses to decide whether a broadcast
    is safe. The files are deleted when the enclosing `scratch_scope` or the application exits.
    """
    return _write_checkpoint(df, partition_by)[0]


def make_materializer(keep: int) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loops that retains only its last `keep` checkpoints."""
    checkpoint_dirs: list[Folder] = []

    def materialize_and_prune(df: DataFrame) -> DataFrame:
        materialized_df, checkpoint_dir = _write_checkpoint(df)
        checkpoint_dirs.append(checkpoint_dir)
        if len(checkpoint_dirs) > keep:
            checkpoint_dirs.pop(0).remove()
        return materialized_df

    return materialize_and_prune


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete checkpoints materialized in this block on exit, so streams do not accumulate them."""
    checkpoint_dirs: list[Folder] = []
    token = _scoped_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All steps finish before the first failure is raised, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def run_with_retries(
    name: str, step: Callable[[], T], max_retries: int, delay_seconds: float
) -> T:
    """Run `step`, retrying up to `max_retries` times on failure."""
    for attempt in range(1, max_retries + 1):
        try:
            return step()
        except Exception:
            log.warning(
                "%s failed; retry %d of %d", name, attempt, max_retries, exc_info=True
            )
            time.sleep(delay_seconds)
    return step()


def _write_checkpoint(
    df: DataFrame, partition_by: tuple[str, ...] = ()
) -> tuple[DataFrame, Folder]:
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "scratch")
    checkpoint_dir = Folder(spark, path)
    if (scoped_dirs := _scoped_checkpoints.get()) is not None:
        scoped_dirs.append(checkpoint_dir)
    df.write.parquet(path, partitionBy=list(partition_by))
    checkpoint_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(path), checkpoint_dir
