"""Test that documents reach Python intact, with batch sizes independent of partition size."""

import pytest

from tests.builders import (
    api_response_row,
    fixture_json,
    build_dataframe,
    snapshot_file_row,
)
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.operators.documents import map_documents
from touchline.plans import feed_health, ingestion, star_schema, streams


def test_reassembles_bodies_split_mid_character_and_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    bodies = [
        None,
        "",
        "é😀\0" * 2000,
        *("x" * size for size in (1, 511, 512, 513, 1024, 1025)),
    ]
    documents_df = build_dataframe(
        spark, "id int, body string", [*enumerate(bodies), (None, "a")] * 2
    )
    result_df = map_documents(
        documents_df.coalesce(1), lambda batches: batches, documents_df.schema
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(documents_df)


@pytest.mark.parametrize(
    "job, count",
    [
        (feed_health.feed_field_census, 9),
        (ingestion.response_unwrap, 20),
        (star_schema.daily_refresh, 1),
        (streams.stream_refresh, 19),
        (ingestion.load_staging, 20),
        (ingestion.reject_malformed, 1),
        (ingestion.load_counts, 1),
        (streams.stream_fetch_health, 2),
        (feed_health.fetch_outages, 1),
        (ingestion.load_fixtures, 19),
        (star_schema.refresh_after_stop, 19),
    ],
)
def test_long_documents_do_not_produce_oversized_batches(
    spark, data, settings, monkeypatch, job, count
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    payloads = [
        [{**fixture_json(i or None), "notes": "n" * 100_000}] for i in range(20)
    ]
    files = [
        snapshot_file_row(i, "fixtures", 1, payload)
        for i, payload in enumerate(payloads)
    ]
    responses = [
        api_response_row(i, "fixtures", 1, payload)
        for i, payload in enumerate(payloads)
    ]
    data.add(tables.SNAPSHOT_FILES, files)
    data.add(
        tables.API_RESPONSES, [*responses, api_response_row(20, "fixtures", 2, [])]
    )
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 50_000:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    assert len(job(spark, data).collect()) == count


def test_reassembles_bodies_split_across_batch_slices(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000_000})
    bodies = [None, "é😀" * 300_000, "", *(str(i) * 200 for i in range(2000)), None]
    documents_df = build_dataframe(
        spark, "id int, body string", list(enumerate(bodies))
    )
    result_df = map_documents(
        documents_df.coalesce(1), lambda batches: batches, documents_df.schema
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(documents_df)


@pytest.mark.parametrize(
    "job, rows_per_document, other_rows",
    [
        (ingestion.load_staging, 1, 0),
        (ingestion.reject_malformed, 0, 1),
        (ingestion.load_counts, 0, 1),
        (streams.stream_fetch_health, 0, 2),
        (feed_health.fetch_outages, 0, 1),
        (ingestion.load_fixtures, 1, -1),
        (star_schema.refresh_after_stop, 1, -1),
    ],
)
def test_large_input_batch_produces_small_output_batches(
    spark, data, settings, monkeypatch, job, rows_per_document, other_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000_000})
    count = 10 * spark.sparkContext.defaultParallelism
    # Synthetic data: large records, the first with a null key.
    payloads = [
        [{**fixture_json(i or None), "notes": "n" * 100_000}] for i in range(count)
    ]
    files = [
        snapshot_file_row(i, "fixtures", 1, payload)
        for i, payload in enumerate(payloads)
    ]
    responses = [
        api_response_row(i, "fixtures", 1, payload)
        for i, payload in enumerate(payloads)
    ]
    data.add(tables.SNAPSHOT_FILES, files)
    data.add(
        tables.API_RESPONSES, [*responses, api_response_row(count, "fixtures", 2, [])]
    )
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    small_batch_rows = spark.sparkContext.accumulator(0)
    large_batch_rows = spark.sparkContext.accumulator(0)

    def count_batch_rows(batch):
        (small_batch_rows if batch.nbytes < 700_000 else large_batch_rows).add(
            batch.num_rows
        )
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: map(count_batch_rows, func(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    assert len(job(spark, data).collect()) == rows_per_document * count + other_rows
    assert large_batch_rows.value == 0
    assert small_batch_rows.value >= count
