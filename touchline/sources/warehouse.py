"""File-based tables, laid out so that an interrupted job cannot corrupt them.

Every write goes to a new folder, `<table>/write=<number>-<full|add>-<run id>`, and is committed by
a `_SUCCESS` marker. A table is its latest committed `full` write plus the committed `add` writes
after it. Nothing is overwritten or deleted, so a job can replace a table while reading it.

Commits use optimistic concurrency control: a write commits only if it is the first to claim the
table version it was computed from. When two jobs conflict, one fails and can safely be retried.
"""

from __future__ import annotations

import dataclasses
import logging
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.execution import new_checkpoint_path
from touchline.sources.filesystem import Folder
from touchline.tables import Table

log = logging.getLogger(__name__)

# A growing table is compacted when it reaches this many writes, to limit read amplification.
MAX_WRITES = 64

_RUN_ID = r"[\w.-]+"
_WRITE_NAME = re.compile(rf"write=(\d+)-(full|add)(?:-({_RUN_ID}))?")
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "ignoreNullFields": "false",
}


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table after this job read it. This write was not committed."""


class _Write(NamedTuple):
    path: str
    number: int
    kind: str
    run_id: str | None


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root folder."""

    spark: SparkSession
    root: str
    run_id: str | None = None
    _read_at: dict[str, int] = dataclasses.field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, or a new, empty one in the session's shared folder."""
        return cls(
            spark,
            str(root).rstrip("/") if root else new_checkpoint_path(spark, "warehouse"),
        )

    def for_run(self, run_id: str | None) -> Warehouse:
        """Return this warehouse scoped to a run, which writes each table at most once.

        Rerunning with the same ID skips the tables already committed. This lets an interrupted
        job resume and makes micro-batch replays idempotent.
        """
        if run_id is not None and not re.fullmatch(_RUN_ID, run_id):
            raise ValueError(
                f"A run id holds only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        return dataclasses.replace(self, run_id=run_id)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, table: Table) -> bool:
        return bool(self._current(table.name))

    def finished(self, table: Table) -> bool:
        """Return whether this run ID has already committed a write to `table`."""
        return self._own_write(self._writes(table.name)) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the current version; later writes are not visible. A missing table reads as empty."""
        active_writes = self._current(table.name)
        self._read_at[table.name] = _latest_version(active_writes)
        rows = self._scan(table, [write.path for write in active_writes])
        if table.key and len(active_writes) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*table.key).orderBy(F.desc("write"))
            )
            rows = rows.withColumn("_age", recency_rank).filter(F.col("_age") == 1)
        return rows.select(*table.columns)

    def written(self, table: Table) -> DataFrame:
        """Return the rows committed to `table` under this run ID, if any."""
        path = self._own_write(self._writes(table.name))
        return self._scan(table, [path] if path else []).select(*table.columns)

    def writes(self, table: Table) -> dict[int, str]:
        """Return the folder names of the table's active writes by write number, oldest first."""
        return {
            write.number: write.path.rpartition("/")[2]
            for write in self._current(table.name)
        }

    def read_writes(self, table: Table, write_numbers: list[int]) -> DataFrame:
        """Read the given writes, adding a `write` column that sorts in write order."""
        paths = [
            write.path
            for write in self._current(table.name)
            if write.number in write_numbers
        ]
        return self._scan(table, paths).select(*table.columns, "write")

    def create(self, table: Table, rows: DataFrame | None = None) -> None:
        """Create `table` if it does not exist, either empty or from `rows`."""
        if not self.exists(table):
            self._read_at[table.name] = 0
            self.for_run(None).replace(
                table, table.empty(self.spark) if rows is None else rows
            )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows`, creating the table if needed, and return them as stored."""
        stored = self._write(table, rows, "add")
        if table.sorted_by:
            self.compact(table, MAX_WRITES)
        return stored

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return them as stored."""
        return self._write(table, rows, "full")

    def compact(self, table: Table, min_writes: int) -> None:
        """Compact a sorted table into one write if it has at least `min_writes` active writes."""
        if len(self._current(table.name)) >= min_writes:
            self.for_run(None).replace(
                table, self.read(table).repartitionByRange(table.sorted_by)
            )

    def superseded(self) -> list[str]:
        """Return the paths of all replaced and abandoned writes. Deleting them is up to the caller."""
        paths = []
        for name in Folder(self.spark, self.root).names():
            if all(
                map(_WRITE_NAME.fullmatch, Folder(self.spark, self.path(name)).names())
            ):
                active_writes = self._current(name)
                candidates = (
                    write
                    for write in self._writes(name)
                    if write.number <= _latest_version(active_writes)
                )
                paths += [
                    write.path for write in candidates if write not in active_writes
                ]
        return paths

    def _write(self, table: Table, rows: DataFrame, kind: str) -> DataFrame:
        base_version = self._read_at.pop(
            table.name, _latest_version(self._current(table.name))
        )
        writes = self._writes(table.name)
        if self._own_write(writes):
            log.info("Run %s has already written %s", self.run_id, table.name)
            return self.written(table)

        number = max((write.number for write in writes), default=0) + 1
        name = f"write={number:08d}-{kind}-{self.run_id or uuid.uuid4().hex}"
        path = f"{self.path(table.name)}/{name}"
        rows = table.conform(rows)
        writer = (
            rows.sortWithinPartitions(table.sorted_by) if table.sorted_by else rows
        ).write
        writer.save(
            path,
            table.file_format,
            partitionBy=list(table.partition_by),
            **_WRITE_OPTIONS,
        )

        claim_owner = Folder(
            self.spark, self.path(f"{table.name}/_claims/{base_version}")
        ).claim(name)
        # Commit the owner's write even if it is another job's, in case that job died after claiming.
        Folder(self.spark, self.path(f"{table.name}/{claim_owner}")).touch("_SUCCESS")
        if claim_owner != name:
            raise ConcurrentWriteError(
                f"{table.name} has changed since it was read: {claim_owner}"
            )

        stored = self._scan(table, [path]).select(*table.columns)
        if log.isEnabledFor(logging.INFO):
            # Parquet row counts come from the footers; JSON would need a full scan.
            count = stored.count() if table.file_format == "parquet" else "the"
            log.info("Wrote %s rows to %s", count, path)
        return stored

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        physical_table = dataclasses.replace(
            table, types={**table.types, "write": "string"}
        )
        if table.partition_by:
            # Skip empty writes: they have no folders for Spark to infer partition columns from.
            paths = [path for path in paths if Folder(self.spark, path).names()]
        if not paths:
            return physical_table.empty(self.spark)
        reader = self.spark.read.format(table.file_format).schema(physical_table.ddl)
        return reader.options(basePath=self.path(table.name), mode="FAILFAST").load(
            paths
        )

    def _own_write(self, writes: list[_Write]) -> str | None:
        run_writes = (
            write for write in writes if self.run_id and write.run_id == self.run_id
        )
        return next(
            (write.path for write in run_writes if self._is_complete(write)), None
        )

    def _current(self, name: str) -> list[_Write]:
        active_writes = []
        for write in filter(self._is_complete, reversed(self._writes(name))):
            active_writes.insert(0, write)
            if write.kind == "full":
                break
        return active_writes

    def _is_complete(self, write: _Write) -> bool:
        return Folder(self.spark, write.path).has("_SUCCESS")

    def _writes(self, name: str) -> list[_Write]:
        """List all writes of a table, oldest first."""
        path, writes = self.path(name), []
        for entry in Folder(self.spark, path).names():
            # Fail on unrecognized files: treating the table as missing would load every row again.
            if not (match := _WRITE_NAME.fullmatch(entry)):
                raise ValueError(f"{path} is not a warehouse table: it holds {entry!r}")
            number, kind, run_id = match.groups()
            writes.append(_Write(f"{path}/{entry}", int(number), kind, run_id))
        return writes


def _latest_version(active_writes: list[_Write]) -> int:
    return active_writes[-1].number if active_writes else 0
