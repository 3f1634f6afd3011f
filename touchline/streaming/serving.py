"""Predictions for streaming requests, and the table of hourly API call health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.models.formula import PROBABILITIES
from touchline.models.predictors import REFUSED, Predictor, deduplicate_requests
from touchline.operators.keyed import prune_by_key_ranges
from touchline.sources.warehouse import Warehouse
from touchline.tables import Table

STREAMED_ANSWERS = Table(
    "streamed_answers",
    {
        "request_id": "bigint",
        "outcome": "string",
        **dict.fromkeys(PROBABILITIES, "double"),
        "verdict": "string",
    },
    sorted_by="request_id",
)
FETCH_HEALTH = Table(
    "fetch_health",
    {
        "feed": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(
            ("calls", "no_answer", "http_errors", "delivered", "unusable", "records"),
            "bigint",
        ),
    },
)


def answer_requests(
    warehouse: Warehouse, matchups: DataFrame, predictor: Predictor
) -> None:
    """Append a prediction for each new request, skipping duplicates however late they arrive."""
    answered_df = prune_by_key_ranges(
        warehouse.read(STREAMED_ANSWERS), matchups, "request_id"
    )
    pending_df = deduplicate_requests(matchups).join(
        answered_df, "request_id", "left_anti"
    )
    warehouse.append(
        STREAMED_ANSWERS, predictor.answer(pending_df).fillna(REFUSED, "outcome")
    )
