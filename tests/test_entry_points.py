import inspect
import json

import pytest

from tests.builders import INPUT_TABLES, DataFolder, match
from tests.support import collect_sorted_rows
from touchline import cli, tables


def needs_only_data(name: str) -> bool:
    parameters = inspect.signature(cli.entry_points()[name]).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> DataFolder:
    data = DataFolder(tmp_path_factory.mktemp("empty") / "data")
    for table in INPUT_TABLES:
        data.add(table, [])
    return data


@pytest.mark.parametrize("name", list(filter(needs_only_data, cli.entry_points())))
def test_entry_point_handles_empty_tables(spark, no_rows, name):
    fixed_row_counts = {
        "warehouse_summary": 1,
        "warehouse_refresh": 1,
        "tune_predictor_weights": 27,
    }
    assert len(
        cli.entry_points()[name](spark, no_rows).collect()
    ) == fixed_row_counts.get(name, 0)


def test_command_writes_result_to_parquet(spark, data, tmp_path):
    data.add(tables.RAW_MATCHES, [match(n, "A", "B", 1, 0, days=n) for n in range(3)])
    output_path = str(tmp_path / "latest")
    cli.main(
        ["recent_matches", "--data-dir", data, "--count", "2", "--output", output_path]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "pos", "match_id") == [
        (1, 2),
        (2, 1),
    ]


def test_command_prints_single_prediction(spark, data, capsys):
    data.add(
        tables.TEAM_RATINGS,
        [("A", 2.0, 1.0, 0.6, 0.1, 4), ("B", 1.0, 1.5, 0.1, 0.4, 5)],
    )
    cli.main(
        ["predict_match", "--data-dir", data, "--home", "A", "--away", "B", "--rated"]
    )
    cells = [
        cell.strip() for cell in capsys.readouterr().out.splitlines()[3].split("|")
    ]
    assert "A 1.8 — 1.6 B" in cells and json.loads(cells[-2])["confidence"] == 0.669


def test_missing_data_dir_raises_without_creating_tables(spark, warehouse, tmp_path):
    dir_args = ["--data-dir", str(tmp_path / "typo"), "--warehouse-dir", warehouse.root]
    with pytest.raises(FileNotFoundError, match="typo"):
        cli.main(["load_fixtures", *dir_args])
    assert not warehouse.exists(tables.RAW_MATCHES)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.entry_points()) <= set(capsys.readouterr().out.split())
