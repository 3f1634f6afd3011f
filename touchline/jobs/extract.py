"""Extract captured provider responses into daily snapshots in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.responses import (
    build_daily_snapshots,
    from_json_lines,
    to_json_lines,
)
from touchline.sources.warehouse import Warehouse
from touchline.tables import SNAPSHOTS


def land_snapshots(
    landing: Warehouse, responses: DataFrame, fallback: DataFrame | None = None
) -> DataFrame:
    """Write one snapshot per league, feed and day, and return them as read back from the folder.

    Each snapshot is one JSON line in the `feed=<feed>/snapshot_date=<day>/` partition, sorted by
    league; a file per league would create too many small files. A rerun supersedes only the
    snapshots it produces: see `landing.read_latest_snapshots`.
    """
    return from_json_lines(
        landing.append(
            SNAPSHOTS, to_json_lines(build_daily_snapshots(responses, fallback))
        )
    )
