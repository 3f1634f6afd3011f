"""End-to-end refresh pipeline: extract, load, dimensions and facts, in that order."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import run_with_retries
from touchline.jobs import backlog, extract, staging, star
from touchline.operators import feeds, quality
from touchline.operators.keyed import union_by_name
from touchline.sources.landing import LandingFolder
from touchline.sources.warehouse import Warehouse
from touchline.tables import RAW_MATCHES

log = logging.getLogger(__name__)

T = TypeVar("T")

STEPS = ("load", "dimensions", "facts")


@dataclass
class RefreshJob:
    """A single warehouse refresh. Steps run sequentially and are retried on failure.

    Restarting with the same `run_id` resumes an interrupted run. Using a new `run_id`
    is equally safe, but repeats completed work.
    """

    warehouse: Warehouse
    loaded_at: datetime
    run_id: str | None = None
    retries: int = 3
    retry_delay_seconds: float = 10.0

    def __post_init__(self) -> None:
        self.run_id = self.run_id or uuid.uuid4().hex

    def from_responses(
        self,
        responses: DataFrame,
        landing: Warehouse,
        fallback: DataFrame | None = None,
        league_id: int | None = None,
    ) -> DataFrame:
        """Land the responses as snapshots, then load all pending files in the landing folder.

        Returns each file's `league_id` and `file_name`, with `is_new` set if this run landed it.
        """
        landing_run = landing.for_run(self.run_id)
        landed = self._step(
            "extract", lambda: extract.land_snapshots(landing_run, responses, fallback)
        )
        folder = LandingFolder(landing.spark, landing.root, league_id)
        folder.require_leagues()
        file_dfs = [
            feeds.snapshots_from_extracts(landed).withColumn("is_new", F.lit(True))
        ]

        def load_batch(run: Warehouse, snapshots: DataFrame) -> None:
            order = staging.ORDER_BY_DATE_AND_LEAGUE
            file_dfs.append(
                staging.load_snapshots(run, snapshots, self.loaded_at, order)
            )

        self._load_and_transform(
            partial(backlog.take_in, self.warehouse, folder, load_batch), STEPS[-1]
        )
        is_new = F.count("is_new") > 0
        return (
            union_by_name(file_dfs)
            .groupBy("league_id", "file_name")
            .agg(is_new.alias("is_new"))
        )

    def from_snapshots(
        self,
        snapshots: DataFrame,
        order: Sequence[str] = staging.ORDER_BY_NAME,
        until: str = STEPS[-1],
    ) -> None:
        """Load snapshots into staging and update the star schema, stopping after step `until`."""
        run = self.warehouse.for_run(self.run_id)
        load = partial(staging.load_snapshots, run, snapshots, self.loaded_at, order)
        self._load_and_transform(load, until)

    def _load_and_transform(self, load: Callable[[], object], until: str) -> None:
        run = self.warehouse.for_run(self.run_id)

        def read_clean_matches() -> DataFrame:
            # The load step keeps match ids unique, so no deduplication shuffle is needed here.
            return quality.filter_clean(run.read(RAW_MATCHES))

        actions = {
            "load": load,
            "dimensions": lambda: star.replace_dimensions(run, read_clean_matches()),
            "facts": lambda: star.append_facts(run, read_clean_matches()),
        }
        for name in STEPS[: STEPS.index(until) + 1]:
            self._step(name, actions[name])

    def _step(self, name: str, action: Callable[[], T]) -> T:
        log.info("Run %s: %s", self.run_id, name)
        return run_with_retries(name, action, self.retries, self.retry_delay_seconds)
