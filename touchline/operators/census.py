"""Profile the JSON paths and types in the feeds to detect schema drift early."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.documents import map_documents
from touchline.operators.json_arrays import Number, decode

_JSON_TYPES = {str: "string", Number: "number", bool: "boolean", type(None): "null"}
_COLUMNS = ["feed", "json_path", "json_type", "occurrences", "files"]
_SCHEMA = (
    "feed string, json_path string, json_type string, occurrences bigint, files bigint"
)


def profile_json_fields(snapshots: DataFrame) -> DataFrame:
    """Count scalar values and the files containing them, per feed, JSON path and type.

    Built-in functions can traverse only one nesting level per pass, so each file is walked once
    in Python. Each batch of files emits partial counts per path, which Spark then aggregates.
    """

    def count_scalars(body: str) -> Iterator[tuple[str, str, int]]:
        try:
            document = decode(body)
        except ValueError:
            return
        level = {"$[]": document} if isinstance(document, list) else {}
        while level:
            next_level: dict[str, list] = {}
            for path, values in level.items():
                for value_type, count in Counter(map(type, values)).items():
                    if value_type in _JSON_TYPES:
                        yield path, _JSON_TYPES[value_type], count
                for value in values:
                    if isinstance(value, dict):
                        for name, member in value.items():
                            next_level.setdefault(f"{path}.{name}", []).append(member)
                    elif isinstance(value, list):
                        next_level.setdefault(f"{path}[]", []).extend(value)
            level = next_level

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, file_counts = Counter(), Counter()
            for feed, body in zip(batch["feed"].to_pylist(), batch["body"]):
                occurrences_in_file = Counter()
                for path, json_type, count in count_scalars(body.as_py() or ""):
                    occurrences_in_file[feed, path, json_type] += count
                occurrences.update(occurrences_in_file)
                file_counts.update(occurrences_in_file.keys())
            if occurrences:
                feeds, paths, json_types = zip(*occurrences)
                # JSON allows unpaired surrogates, which UTF-8 cannot encode.
                paths = [path.encode(errors="replace").decode() for path in paths]
                counts = (
                    [counter[key] for key in occurrences]
                    for counter in (occurrences, file_counts)
                )
                yield pa.record_batch(
                    [feeds, paths, json_types, *counts], names=_COLUMNS
                )

    return (
        map_documents(snapshots.select("feed", "body"), profile_batches, _SCHEMA)
        .groupBy("feed", "json_path", "json_type")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("files").alias("files"))
    )
