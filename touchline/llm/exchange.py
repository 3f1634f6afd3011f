"""Shuffle large numbers of small records as a few compressed rows.

With one Spark row per word or n-gram, row overhead would dominate both size and run time. Instead,
each task packs the records for a bucket into one compressed row, a *parcel*, which Spark shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.llm.arrays import lengths_to_offsets, find_runs
from touchline.llm.corpus import group_by_bucket

PARCELS = "bucket int, payload binary"
# Maximum number of parcels per batch. Larger bucket counts use several shuffles, one per digit
# of the bucket id, so that parcels stay large regardless of corpus size.
FAN_OUT = 2048

Records = dict[str, np.ndarray]


class Exchange:
    """Shuffles records with a `bucket` below `num_buckets` and fields of the given numpy dtypes.

    Fields listed in `rising` increase within a parcel and are delta-encoded to save space.
    """

    def __init__(self, num_buckets: int, rising: Sequence[str] = (), **fields: str):
        self.buckets, self._rising = num_buckets, rising
        self._fields = {
            name: np.dtype(dtype) for name, dtype in {"bucket": "<u4", **fields}.items()
        }
        self._width = sum(dtype.itemsize for dtype in self._fields.values())
        self._fan_out, self._strides = FAN_OUT, [1]
        while self._strides[0] * FAN_OUT < num_buckets:
            self._strides.insert(0, self._strides[0] * FAN_OUT)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its upper 32 bits."""
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def pack(self, **records: np.ndarray) -> pa.RecordBatch:
        return self._split(records, self._strides[0])

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels and group them by destination bucket."""
        for stride in self._strides[1:]:
            salt = F.pmod(F.xxhash64("payload"), F.lit(stride * self._fan_out))
            salted_groups = parcels.withColumn("share", salt).groupBy("bucket", "share")
            parcels = salted_groups.applyInArrow(self._relay(stride), PARCELS)
        return group_by_bucket(parcels, self.buckets)

    def unpack(self, parcels: pa.Table) -> Records:
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = [
            decompress(payload) for payload in parcels["payload"].to_pylist()
        ] or [b""]
        parts = [
            np.frombuffer(payload, np.uint8).reshape(self._width, -1)
            for payload in payloads
        ]
        byte_planes = iter(np.hstack(parts))
        records = {
            name: np.stack([next(byte_planes) for _ in range(dtype.itemsize)], 1)
            .view(dtype)
            .ravel()
            for name, dtype in self._fields.items()
        }
        split_offsets = lengths_to_offsets([part.shape[1] for part in parts])[1:-1]
        for name in self._rising:
            for deltas in np.split(records[name], split_offsets):
                deltas.cumsum(out=deltas)
        return records

    def _relay(self, stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda parcels: pa.table(self._split(self.unpack(parcels), stride))

    def _split(self, records: Records, stride: int) -> pa.RecordBatch:
        """Partition records into parcels, transposed into byte planes for better compression."""
        group = (records["bucket"] // stride).astype(np.int32)
        order = (group % self._fan_out).astype(np.uint16).argsort(kind="stable")
        starts, lengths = find_runs(group := group[order])
        byte_planes = np.empty((self._width, len(order)), np.uint8)
        row = 0
        for name, dtype in self._fields.items():
            values = records[name].astype(dtype, copy=False)[order]
            if name in self._rising:
                values[1:], values[starts] = np.diff(values), values[starts]
            byte_planes[row : row + dtype.itemsize] = (
                values.view(np.uint8).reshape(-1, dtype.itemsize).T
            )
            row += dtype.itemsize
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(byte_planes[:, start : start + n].tobytes())
            for start, n in zip(starts, lengths)
        ]
        return pa.record_batch(
            {"bucket": group[starts], "payload": pa.array(payloads, "binary")}
        )
