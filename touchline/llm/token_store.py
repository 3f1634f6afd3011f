"""Store a tokenized corpus as a directory of wavelet matrices, searchable without decoding.

Each shard is a single-row, Zstandard-compressed Parquet file containing the shard id, token count,
document ids and end offsets, and the matrix. Spark writes and commits the files, so any file system
is supported and failed tasks leave no partial output.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import iter_text_batches
from touchline.llm.corpus import save, shuffle_partitions, utf8_texts, text_or_empty
from touchline.llm.tokenizing import Encoder
from touchline.llm.wavelet import WaveletMatrix
from touchline.operators.ordered import with_prior_totals

_MATRIX_COLUMNS = ("alphabet", "planes", "directories")
_SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "alphabet binary, planes binary, directories binary"
)
_BATCH_BYTES = 2**20
_POSITION_BATCH_SIZE = 2**16


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 2**22,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write to the new directory `path` in doc_id order.

    A shard is flushed once it reaches `shard_tokens` tokens, always at a document boundary. A null
    or empty text produces only `end_id`. Every row is written: duplicates are adjacent, different
    texts with the same doc_id are ordered by hash, and null doc_ids sort first. Other columns are
    ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        shard_id, buffer = TaskContext.get().partitionId() << 32, []
        for batch in iter_text_batches(batches, min(_BATCH_BYTES, shard_tokens)):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            buffer.append((terminated_ids, np.diff(offsets) + 1, batch["doc_id"]))
            if sum(len(tokens) for tokens, _, _ in buffer) >= shard_tokens:
                yield _build_shard_row(shard_id, *zip(*buffer))
                shard_id, buffer = shard_id + 1, []
        if buffer:
            yield _build_shard_row(shard_id, *zip(*buffer))

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = utf8_texts(docs.select("doc_id", text)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    partitioned = texts.repartitionByRange(
        shuffle_partitions(docs), "doc_id", "text_hash"
    )
    shards = partitioned.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        encode_partition, _SHARD_SCHEMA
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(path)
    return TokenStore(spark, path)


class _Shard(NamedTuple):
    number: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    bounds: np.ndarray

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> _Shard:
        matrix = WaveletMatrix.from_bytes(
            *(row[name].as_py() for name in ("n_tokens", *_MATRIX_COLUMNS))
        )
        bounds = np.append(0, row["doc_ends"].values)
        return cls(row["shard"].as_py(), matrix, row["doc_ids"].values, bounds)


@dataclass(frozen=True)
class TokenStore:
    """Reader for the output of `write_tokens`. `position` and `start` are global token offsets."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's doc_id, start and token `ids`."""

        def decode_shard(shard: _Shard) -> dict:
            ids = pa.ListArray.from_arrays(
                shard.bounds, shard.matrix.tokens().astype(np.int32)
            )
            return {"doc_id": shard.doc_ids, "start": shard.bounds[:-1], "ids": ids}

        decoded = self._map(decode_shard, "doc_id bigint, start bigint, ids array<int>")
        return self._placed(decoded, "start")

    def checksums(self) -> DataFrame:
        """Return each document's doc_id, start, n_tokens and CRC-32 of little-endian uint32 ids."""

        def compute_checksums(shard: _Shard) -> dict:
            documents = np.split(shard.matrix.tokens(), shard.bounds[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids_crc32": list(map(zlib.crc32, documents)),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        return self._placed(self._map(compute_checksums, schema), "start")

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count `occurrences` per token_id using rank queries. An empty store returns no rows."""
        unique_ids = sorted(set(token_ids))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [
                shard.matrix.rank(token, shard.bounds[-1:])[0] for token in unique_ids
            ]
            return {
                "token_id": np.array(unique_ids, np.int64),
                "n": np.array(counts, np.int64),
            }

        shard_counts = self._map(count_in_shard, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def find(self, token_id: int) -> DataFrame:
        """Find each occurrence's doc_id, in-document `offset` and `position` via select queries."""

        def find_in_shard(shard: _Shard) -> dict:
            ranks = np.arange(shard.matrix.rank(token_id, shard.bounds[-1:])[0])
            positions = np.hstack(
                [
                    shard.matrix.select(token_id, batch)
                    for batch in _split_into_batches(ranks)
                ]
            )
            doc_idx = np.searchsorted(shard.bounds, positions, "right") - 1
            offsets = positions - shard.bounds[doc_idx]
            return {
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": offsets,
                "position": positions,
            }

        occurrences = self._map(
            find_in_shard, "doc_id bigint, offset bigint, position bigint"
        )
        return self._placed(occurrences, "position")

    def window(self, start: int, length: int) -> DataFrame:
        """Return the `position` and token_id of `length` tokens from `start` via access queries.

        Only shards that overlap the range are read. Out-of-range positions are omitted.
        """
        shard_start, end = F.col("before"), start + length
        overlapping = self._starts().filter(
            (shard_start < end) & (shard_start + F.col("n_tokens") > start)
        )
        shard_offsets = dict(overlapping.select("shard", "before").collect())

        def read_window(shard: _Shard) -> dict:
            offset = shard_offsets[shard.number]
            positions = np.arange(
                max(start - offset, 0), min(end - offset, shard.bounds[-1])
            )
            tokens = np.concatenate(
                [shard.matrix.access(batch) for batch in _split_into_batches(positions)]
            )
            return {"position": offset + positions, "token_id": tokens.astype(np.int64)}

        predicate = F.col("shard").isin(*shard_offsets)
        return self._map(
            read_window, "position bigint, token_id bigint", predicate
        ).drop("shard")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(self.path)

    def _starts(self) -> DataFrame:
        sizes = save(self._files().select("shard", "n_tokens"))
        return with_prior_totals(sizes, [], ["shard"], {"before": F.col("n_tokens")})

    def _map(
        self,
        read_shard: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Apply `read_shard` to each selected shard and return its columns plus the shard id."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                result = pa.record_batch(read_shard(_Shard.from_row(row)))
                yield result.append_column(
                    "shard", pa.repeat(row["shard"], len(result))
                )

        shards = self._files() if predicate is None else self._files().filter(predicate)
        return shards.mapInArrow(read_partition, f"{schema}, shard bigint")

    def _placed(self, df: DataFrame, column: str) -> DataFrame:
        """Convert `column` from shard-local positions to global positions."""
        joined = df.join(save(self._starts().select("shard", "before")), "shard")
        return joined.withColumn(column, F.col(column) + F.col("before")).drop(
            "shard", "before"
        )


def _build_shard_row(
    shard_id: int, tokens: tuple, lengths: tuple, doc_ids: tuple
) -> pa.RecordBatch:
    ends = np.concatenate(lengths).cumsum()
    list_columns = {"doc_ids": pa.concat_arrays(doc_ids), "doc_ends": pa.array(ends)}
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": ends[-1:],
            **{
                name: pa.ListArray.from_arrays([0, len(ends)], v)
                for name, v in list_columns.items()
            },
            **{name: [blob] for name, blob in matrix.to_bytes().items()},
        }
    )


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, len(values) // _POSITION_BATCH_SIZE + 1)
