"""Stream documents to Python workers in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.binding import evaluate_once

# At this size, Spark's default Arrow batch of 10,000 rows holds about 5 MB of text.
_CHUNK_BYTES = 512
# Processing copies each document several times, so batches are reassembled in slices.
_CHUNKS_PER_SLICE = 1024

Batches = Iterator[pa.RecordBatch]


def map_documents(
    documents: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with bounded memory to rows with a large text `body`.

    Spark puts thousands of rows in a batch, so worker memory would grow with partition size.
    Instead, bodies are exploded into small chunks and reassembled for `func`, which receives at
    most half a megabyte plus one document at a time, regardless of the session's batch size.
    """

    def split_into_chunks(body: Column) -> Column:
        size = F.greatest(F.length(body), F.lit(1))

        def build_chunk(start: Column) -> Column:
            is_last = (size - start < _CHUNK_BYTES).alias("is_last")
            return F.struct(
                F.substring(body, start, _CHUNK_BYTES).alias("bytes"), is_last
            )

        return F.transform(F.sequence(F.lit(1), size, F.lit(_CHUNK_BYTES)), build_chunk)

    chunks = documents.withColumn(
        "body",
        F.explode(evaluate_once(F.col("body").cast("binary"), split_into_chunks)),
    )
    return chunks.mapInArrow(
        lambda batches: func(_reassemble_documents(_slice_batches(batches))), schema
    )


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNKS_PER_SLICE):
            yield batch.slice(start, _CHUNKS_PER_SLICE)


def _reassemble_documents(batches: Batches) -> Batches:
    """Concatenate chunks and yield the documents completed in each batch."""
    pending: list[bytes] = []
    for batch in batches:
        chunks, last_chunk_mask = batch["body"].flatten()
        bodies = []
        for chunk, is_last in zip(chunks.to_pylist(), last_chunk_mask.to_pylist()):
            pending.append(chunk)
            if is_last:
                bodies.append(None if chunk is None else b"".join(pending))
                pending.clear()
        if bodies:
            body_index = batch.schema.get_field_index("body")
            bodies = pa.array(bodies, pa.string())
            yield batch.filter(last_chunk_mask).set_column(body_index, "body", bodies)
