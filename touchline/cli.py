"""CLI exposing each `touchline.plans` entry point as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from touchline.functions.times import utc_now
from touchline.plans import (
    data_quality,
    feed_health,
    ingestion,
    learning,
    maintenance,
    predictions,
    reports,
    star_schema,
    streams,
    timelines,
)
from touchline.session import build_session

_MODULES = (
    ingestion,
    star_schema,
    reports,
    predictions,
    learning,
    timelines,
    data_quality,
    feed_health,
    streams,
    maintenance,
)


def json_file(path: str) -> dict:
    """Load a mapping option from a JSON file.

    Using a file accommodates long mappings and keeps passwords out of the process list.
    """
    return json.loads(Path(path).read_text(encoding="utf-8"))


_OPTION_KINDS = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "dict[str, str]": {"type": json_file, "metavar": "JSON_FILE"},
    "dict[str, int | None]": {"type": json_file, "metavar": "JSON_FILE"},
}
_OPTION_HELP = {
    "data_dir": "a folder of input tables, or a warehouse; default: the warehouse",
    "warehouse_dir": "the warehouse that the job keeps its tables in",
    "landing_dir": "a folder of JSON snapshots",
    "reports_dir": "the folder that the reports are published in",
    "league_id": "the league of landed files that lie in no folder league_id=<n>",
    "all_leagues": "one list over all leagues instead of one per league",
    "wide_keys": "move the warehouse to 64-bit team keys, for good",
    "folders": "an object that maps each flat landing folder to its league id",
    "loaded_at": "the load time to record; default: now, in UTC",
    "run_id": "a name for this run; give it again to resume after a stop",
    "files_per_batch": "the most files in one micro-batch; default: all that are new",
}


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if "data_dir" in options and not options["data_dir"]:
        options["data_dir"] = options.get("warehouse_dir") or parser.error(
            "--data-dir is required"
        )
    job_name, master, output_dir, file_format, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "format", "rows")
    )
    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)

    result = entry_points()[job_name](build_session(master), **options)
    if output_dir:
        result.write.format(file_format).option("header", True).save(output_dir)
    else:
        # Row order is not guaranteed, so sort ranked results for display.
        sort_cols = [
            column for column in ("league_id", "pos") if column in result.columns
        ]
        (result.orderBy(*sort_cols) if "pos" in sort_cols else result).show(
            num_rows, truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in entry_points().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is printed"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "csv")
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    default = {"data_dir": None, "loaded_at": utc_now()}.get(name, default)
    has_default = default not in (None, parameter.empty)
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        required=default is parameter.empty,
        default=default,
        help=_OPTION_HELP.get(name, f"default: {default}" if has_default else None),
        **_OPTION_KINDS[parameter.annotation.removesuffix(" | None")],
    )
