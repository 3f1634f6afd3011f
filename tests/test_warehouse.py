import os
import tempfile
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import match
from tests.support import collect_sorted_rows
from touchline import execution, tables
from touchline.plans import maintenance, reports
from touchline.tables import DIM_LEAGUES as LEAGUES


@pytest.fixture
def leagues(spark):
    return lambda *ids: spark.range(1).select(
        F.explode(F.lit(list(ids))).alias("league_id")
    )


def read_league_ids(warehouse) -> list[int]:
    return [league_id for (league_id,) in collect_sorted_rows(warehouse.read(LEAGUES))]


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_missing_table_reads_as_empty_with_schema(warehouse):
    assert not warehouse.exists(LEAGUES)
    assert warehouse.read(LEAGUES).dtypes == [("league_id", "bigint")]
    assert read_league_ids(warehouse) == []


def test_appends_accumulate_until_table_is_replaced(warehouse, leagues):
    warehouse.create(LEAGUES, leagues(1))
    warehouse.create(LEAGUES, leagues(9))
    assert collect_sorted_rows(warehouse.append(LEAGUES, leagues(2))) == [(2,)]
    original_df = warehouse.read(LEAGUES)
    warehouse.replace(
        LEAGUES, original_df.withColumn("league_id", F.col("league_id") * 10)
    )
    assert read_league_ids(warehouse) == [10, 20]
    assert collect_sorted_rows(original_df) == [(1,), (2,)]


def test_read_ignores_uncommitted_write(warehouse, leagues):
    warehouse.replace(LEAGUES, leagues(1))
    uncommitted_dir = Path(warehouse.path(LEAGUES.name), "write=00000002-full-night")
    uncommitted_dir.mkdir()
    # Simulate a truncated Parquet file.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert read_league_ids(warehouse) == [1]
    assert not warehouse.for_run("night").finished(LEAGUES)
    warehouse.for_run("night").replace(LEAGUES, leagues(2))
    assert read_league_ids(warehouse) == [2]


def test_failed_write_leaves_table_unchanged(warehouse, leagues):
    warehouse.replace(LEAGUES, leagues(1))
    failing_df = leagues(2).select(
        F.raise_error("lost").cast("bigint").alias("league_id")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(LEAGUES, failing_df)
    assert read_league_ids(warehouse) == [1]


def test_writes_are_idempotent_per_run_id(warehouse, leagues):
    warehouse.for_run("monday").append(LEAGUES, leagues(1))
    assert collect_sorted_rows(
        warehouse.for_run("monday").append(LEAGUES, leagues(2))
    ) == [(1,)]
    warehouse.for_run("tuesday").append(LEAGUES, leagues(3))
    assert read_league_ids(warehouse) == [1, 3]
    with pytest.raises(ValueError, match="run id"):
        warehouse.for_run("../elsewhere")


def test_unmanaged_files_are_not_treated_as_missing_table(warehouse, leagues):
    leagues(1).write.parquet(warehouse.path(LEAGUES.name))
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.read(LEAGUES)


def test_compaction_preserves_rows_and_deletes_no_files(spark, warehouse, leagues):
    for league_id in (3, 1, 2):
        warehouse.append(LEAGUES, leagues(league_id))
    obsolete_dirs = collect_sorted_rows(
        maintenance.compact_warehouse(spark, warehouse.root, min_writes=3)
    )
    assert read_league_ids(warehouse) == [1, 2, 3]
    assert [os.path.isdir(path) for (path,) in obsolete_dirs] == [True] * 3


def test_status_counts_missing_table_as_empty(spark, warehouse, leagues):
    warehouse.replace(LEAGUES, leagues(1, 2))
    status = maintenance.warehouse_status(spark, warehouse.root)
    assert collect_sorted_rows(status) == [(0, 0, 0, 0, 0, 0, 2, False)]


def test_warehouse_can_be_used_as_job_input(spark, data, warehouse):
    data.add(tables.RAW_MATCHES, [match(1, "Alder", "Birch", 1, 0)])
    warehouse.create(
        tables.RAW_MATCHES, spark.read.parquet(f"{data}/raw_matches.parquet")
    )
    totals = reports.team_totals(spark, warehouse.root)
    assert collect_sorted_rows(totals, "team", "pts") == [("Alder", 3), ("Birch", 0)]


def test_scratch_scope_deletes_only_its_own_checkpoints(spark, leagues):
    unscoped_dir = get_input_dir(execution.materialize(leagues(1)))
    with execution.scratch_scope():
        (materialized_df,) = execution.run_concurrently(
            spark, lambda: execution.materialize(leagues(2))
        )
        scoped_dir = get_input_dir(materialized_df)
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materializer_retains_only_latest_checkpoints(leagues):
    materialize = execution.make_materializer(keep=2)
    checkpoint_dirs = [get_input_dir(materialize(leagues(step))) for step in range(3)]
    assert [path.exists() for path in checkpoint_dirs] == [False, True, True]


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master: str, **conf: str) -> SimpleNamespace:
        sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    configured_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert execution.new_checkpoint_path(configured_session, "x").startswith(
        "hdfs:///shared/touchline-x-"
    )
    assert execution.new_checkpoint_path(make_fake_session("local[2]"), "x").startswith(
        tempfile.gettempdir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            execution.new_checkpoint_path(make_fake_session(master), "x")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failure_event = threading.Event()
    wait_results = []

    def fail():
        failure_event.set()
        raise OSError("first")

    with pytest.raises(OSError, match="first"):
        execution.run_concurrently(
            spark, fail, lambda: wait_results.append(failure_event.wait(10))
        )
    assert wait_results == [True]
