"""Test that workers release documents after splitting, so memory does not grow with table size."""

import tracemalloc

import pytest

from tests.builders import api_response_row, fixture_json, snapshot_file_row
from touchline import tables
from touchline.plans import feed_health, ingestion, star_schema, streams

DOCUMENTS = 60
DOCUMENT_BYTES = 200_000


@pytest.mark.parametrize(
    "job, count",
    [
        (ingestion.reject_malformed, 1),
        (ingestion.load_counts, 1),
        (streams.stream_fetch_health, 2),
        (feed_health.fetch_outages, 1),
        (ingestion.load_fixtures, DOCUMENTS - 1),
        (star_schema.refresh_after_stop, DOCUMENTS - 1),
    ],
)
def test_split_documents_do_not_accumulate_in_worker_memory(
    spark, data, monkeypatch, job, count
):
    # Synthetic data: large records, the first with a null key.
    notes = "n" * DOCUMENT_BYTES
    payloads = [[{**fixture_json(i or None), "notes": notes}] for i in range(DOCUMENTS)]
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
        tables.API_RESPONSES,
        [*responses, api_response_row(DOCUMENTS, "fixtures", 2, [])],
    )
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    row_count = spark.sparkContext.accumulator(0)
    peak_bytes = spark.sparkContext.accumulator(0)

    def trace_memory(batches):
        try:
            for batch in batches:
                # Start after the first batch is produced to exclude a new worker's library imports.
                tracemalloc.start()
                row_count.add(batch.num_rows)
                yield batch
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()

    def map_in_single_partition(df, func, schema):
        # Materialize the input batches before tracing so that only the splitting is measured.
        return map_in_arrow(
            df.coalesce(1), lambda batches: trace_memory(func(list(batches))), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_single_partition)
    assert len(job(spark, data).collect()) == count
    assert row_count.value >= DOCUMENTS
    assert 0 < peak_bytes.value < DOCUMENTS * DOCUMENT_BYTES / 2
