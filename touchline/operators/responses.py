"""Parse logged API responses into records, daily snapshots and feed health metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.execution import materialize
from touchline.functions.file_names import FEED_NAMES
from touchline.functions.json_values import to_json_array, json_text
from touchline.functions.times import hour_start
from touchline.operators.json_arrays import with_elements
from touchline.operators.keyed import last_per_key
from touchline.operators.ordered import with_prior_totals

HTTP_OK = 200

_HEADER_SCHEMA = "league_id bigint, response_id bigint, called_at timestamp_ntz, origin string, size bigint"
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_RECORDS_MEMBER = ',"records":'


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per record, with its JSON string and position."""
    records = _with_records(responses).select(
        "*", F.posexplode("elements").alias("pos", "record")
    )
    return records.select("response_id", "pos", "league_id", "feed", "record")


def build_daily_snapshots(
    responses: DataFrame, fallback: DataFrame | None = None
) -> DataFrame:
    """Build one snapshot per league, feed and day from the latest call, even if it failed.

    `records` is a JSON array string with `size` elements. A call that returns no records yields
    an empty array, except that fixtures use the `fallback` records when provided. `origin` is
    'api', 'fallback' or 'empty'.

    Response bodies are shuffled once, by feed, date and league hash bucket (`share`). Each bucket
    colocates a league's calls and can be written as a single file.
    """
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_cols = ["feed", "snapshot_date", "share"]
    calls = responses.filter(F.col("feed").isin(*FEED_NAMES)).withColumns(
        {
            "snapshot_date": F.col("fetched_at").cast("date"),
            "share": F.pmod(F.hash("league_id"), F.lit(max(num_partitions // 8, 1))),
        }
    )
    repartitioned = calls.repartition(num_partitions, *partition_cols)
    latest_calls = last_per_key(
        repartitioned, [*partition_cols, "league_id"], ["fetched_at", "response_id"]
    )

    has_records = F.array_size("elements") > 0
    origin = F.when(has_records, "api")
    records = F.when(has_records, F.col("elements"))
    if fallback is not None:
        is_fixtures = F.col("feed") == "fixtures"
        origin = origin.when(is_fixtures, "fallback")
        records = records.when(is_fixtures, _fallback_records(fallback))
    snapshots = _with_records(latest_calls).withColumn(
        "chosen", records.otherwise(F.array())
    )
    return snapshots.select(
        "league_id",
        "feed",
        "snapshot_date",
        "response_id",
        F.col("fetched_at").alias("called_at"),
        origin.otherwise("empty").alias("origin"),
        F.array_size("chosen").cast("bigint").alias("size"),
        to_json_array(F.col("chosen")).alias("records"),
    )


def to_json_lines(snapshots: DataFrame) -> DataFrame:
    """Serialize each snapshot to single-line JSON in `line`, without reparsing its records."""
    header = F.to_json(
        F.struct(*StructType.fromDDL(_HEADER_SCHEMA).names), _TIMESTAMP_OPTIONS
    )
    # Line breaks are safe to strip because valid JSON only allows them between tokens.
    records = F.regexp_replace("records", r"[\r\n]\s*", "")
    line = F.concat(
        F.rtrim(header, F.lit("}")), F.lit(_RECORDS_MEMBER), records, F.lit("}")
    )
    return snapshots.withColumn("line", line)


def from_json_lines(lines: DataFrame) -> DataFrame:
    """Parse snapshots serialized by `to_json_lines`, leaving `records` as a JSON string."""
    split_pos = F.instr("line", _RECORDS_MEMBER)
    header = F.from_json(
        F.concat(F.left("line", split_pos - 1), F.lit("}")),
        _HEADER_SCHEMA,
        _TIMESTAMP_OPTIONS,
    )
    records_start = split_pos + len(_RECORDS_MEMBER)
    records = F.substr("line", records_start, F.length("line") - records_start)
    parsed = lines.withColumns({"header": header, "records": records})
    return parsed.select("*", "header.*").drop("line", "header")


def find_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive failed calls per league and feed, with their recovery times."""
    has_records = F.col("records") > 0
    key_cols = ["league_id", "feed"]
    # Gaps and islands: consecutive failures and their recovery call share a prior success count.
    calls = with_prior_totals(
        materialize(_count_records(responses).drop("http_status")),
        key_cols,
        ["fetched_at", "response_id"],
        {"run": has_records.cast("int")},
    )
    runs = calls.groupBy(*key_cols, "run").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("first"),
        F.max(F.when(~has_records, F.col("fetched_at"))).alias("ended_at"),
        F.count_if(~has_records).alias("calls"),
        F.max(F.when(has_records, F.col("fetched_at"))).alias("recovered_at"),
    )
    return runs.filter(F.col("calls") > 0).select(
        F.col("first.response_id").alias("first_response_id"),
        *key_cols,
        F.col("first.fetched_at").alias("started_at"),
        "ended_at",
        "calls",
        "recovered_at",
    )


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count calls by outcome for each feed and hour. Supports batch and streaming input."""
    status = F.col("http_status")
    record_count = F.col("records")
    return (
        _count_records(responses)
        .groupBy("feed", hour_start(F.col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(status.isNull()).alias("no_answer"),
            F.count_if(status != HTTP_OK).alias("http_errors"),
            F.count_if(record_count > 0).alias("delivered"),
            F.count_if((status == HTTP_OK) & (record_count == 0)).alias("unusable"),
            F.sum(record_count).alias("records"),
        )
    )


def _with_records(responses: DataFrame) -> DataFrame:
    """Extract the `response` array as `elements`; null if the call failed or has no such array."""
    success_body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    return with_elements(responses.withColumn("body", success_body), "response")


def _count_records(responses: DataFrame) -> DataFrame:
    count = F.coalesce(F.array_size("elements"), F.lit(0))
    return (
        _with_records(responses).withColumn("records", count).drop("body", "elements")
    )


def _fallback_records(fallback: DataFrame) -> Column:
    """Collect fallback records into an array, keeping invalid JSON as strings for the load to reject."""
    body = F.col("body")
    as_text = json_text(body.cast("variant"))
    as_array = to_json_array(F.array(body))
    parsed = with_elements(fallback.withColumns({"as_text": as_text, "body": as_array}))
    record = F.when(F.array_size("elements") == 1, F.get("elements", 0)).otherwise(
        F.col("as_text")
    )
    sorted_records = F.sort_array(
        F.collect_list(F.struct("record_no", record.alias("record")))
    )
    return parsed.agg(sorted_records["record"]).scalar()
