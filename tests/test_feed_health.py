"""Test feed profiling and approximate metrics against exact counts computed in plain Python."""

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.builders import march_date, snapshot_file_row
from tests.support import query_duckdb, collect_sorted_rows
from touchline import tables
from touchline.operators import archives, monitoring
from touchline.plans import feed_health
from touchline.sources.inputs import read_table

ARCHIVES = (tables.FIXTURE_FEED, tables.STANDINGS_FEED, tables.SCORER_FEED)


def iter_scalars(value, path="$"):
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_scalars(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_scalars(element, f"{path}[]")
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null"}.get(
            type(value), "number"
        )


def test_field_census_matches_recursive_traversal(spark, data, data_root):
    sample_files = query_duckdb("FROM snapshot_files", data_root / "sf0.001").fetchall()
    # Synthetic edge cases and malformed bodies.
    nested = [{"a.b": 1, "a": {"b": 2.5, "": [[True, "1", {}], []]}}, None]
    edge_cases = [nested, "[1] x", '{"a":1}', "[NaN]"]
    files = sample_files + [
        snapshot_file_row(-n, "fixtures", 1, body)
        for n, body in enumerate(edge_cases, 1)
    ]
    data.add(tables.SNAPSHOT_FILES, files)

    occurrences, file_counts = Counter(), Counter()
    for _, _, name, _, body in files[:-1]:
        feed = name.partition("_")[0]
        try:
            document = json.loads(body)
        except ValueError:
            continue
        is_snapshot = feed in ("fixtures", "standings", "topscorers") and name.endswith(
            ".json"
        )
        if is_snapshot and isinstance(document, list):
            fields = [(feed, *scalar) for scalar in iter_scalars(document)]
            occurrences.update(fields)
            file_counts.update(set(fields))
    expected = sorted(
        (*key, count, file_counts[key]) for key, count in occurrences.items()
    )
    assert collect_sorted_rows(feed_health.feed_field_census(spark, data)) == expected


def test_freshness_counts_duplicate_records_once(spark, data):
    on_time = datetime(2025, 3, 1, 23, 59)
    late = datetime(2025, 3, 9)
    rows = [
        (1, 1, march_date(1), on_time),
        (2, 1, march_date(5), late),
        (3, 1, march_date(6), late),
    ]
    rows.append((4, 2, march_date(9), late))
    for table, table_rows in zip(ARCHIVES, (rows * 2, rows[:1], [])):
        data.add(table, table_rows)
    assert collect_sorted_rows(feed_health.feed_freshness(spark, data)) == [
        ("fixtures", 1, 3, 3, march_date(6), 4, 3, 2),
        ("fixtures", 2, 1, 1, march_date(9), None, 0, 0),
        ("standings", 1, 1, 1, march_date(1), None, 0, 0),
    ]


def test_coverage_is_within_five_percent(spark, data):
    rng = random.Random(0)
    rows = [
        {
            "snapshot_date": date(2025, 1, 1)
            + timedelta(days=rng.choice([0, 1, 27, 28, 29, 70])),
            "match_id": rng.choice([None, rng.randrange(10**6)]),
            "teams": rng.choice(
                [None, {"home": "", "away": f"T{rng.randrange(20_000)}"}]
            ),
        }
        for _ in range(40_000)
    ]
    rows.append({"snapshot_date": date(2026, 1, 1), "match_id": None, "teams": None})
    data.add(tables.FIXTURE_FEED, rows)
    estimates = collect_sorted_rows(feed_health.approx_feed_coverage(spark, data))
    assert [row[0] for row in estimates] == sorted(
        {row["snapshot_date"] for row in rows}
    )
    for window_end, window_rows, matches, teams in estimates:
        window = [
            row for row in rows if 0 <= (window_end - row["snapshot_date"]).days < 28
        ]
        names = {name for row in window for name in (row["teams"] or {}).values()}
        assert window_rows == len(window)
        assert matches == pytest.approx(
            len({row["match_id"] for row in window} - {None}), rel=0.05
        )
        assert teams == pytest.approx(len(names), rel=0.05)


def test_coverage_is_independent_of_duplicates_and_row_order(spark, data_root):
    feed_df = read_table(spark, str(data_root / "sf0.01"), tables.FIXTURE_FEED)
    baseline, with_duplicates = [
        collect_sorted_rows(
            monitoring.estimate_rolling_coverage(archives.flatten_fixtures(df))
        )
        for df in (feed_df, feed_df.union(feed_df).repartition(5))
    ]
    assert with_duplicates == [
        (window_end, 2 * window_rows, *estimates)
        for window_end, window_rows, *estimates in baseline
    ]


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data):
    rng = random.Random(0)
    delays = [int(rng.expovariate(1e-5)) - 3600 for _ in range(30_000)]
    rows = [
        (1, 1, march_date(9), datetime(2025, 3, 9) + timedelta(seconds=delay))
        for delay in delays
    ]
    for part in range(3):
        data.add(tables.FIXTURE_FEED, rows[part::3])
    data.add(
        tables.STANDINGS_FEED, [(1, 1, march_date(9), datetime(2025, 3, 8, 23, 59))]
    )
    data.add(tables.SCORER_FEED, [])
    fixtures, standings = collect_sorted_rows(
        feed_health.approx_landing_delay(spark, data)
    )
    assert standings == ("standings", march_date(1), 1, -60, -60, -60)
    assert fixtures[:3] == ("fixtures", march_date(1), len(delays))
    for quantile, value in zip((0.5, 0.9, 0.99), fixtures[3:]):
        assert sorted(delays).index(value) / len(delays) == pytest.approx(
            quantile, abs=0.005
        )


def test_finds_popular_matchups_when_cardinality_exceeds_sketch_capacity(spark, data):
    counts = Counter({(f"T{n}", "Rare"): 1 for n in range(80_000)})
    counts.update(
        {('A "x", \\', "É"): 19_000, ("É", ""): 101, ("", "É"): 49, ("A", "a"): 850}
    )
    pairs = [*counts.elements(), *[("A", "A"), ("A", None)] * 500]
    random.Random(0).shuffle(pairs)
    for part in range(3):
        data.add(tables.MATCHUPS, [(1, None, *pair) for pair in pairs[part::3]])
    actual = collect_sorted_rows(feed_health.approx_popular_matchups(spark, data))
    assert {row[:2] for row in actual} == {
        pair for pair, count in counts.items() if count >= 100
    }
    for home, away, requests, total in actual:
        assert total == counts.total() == 100_000
        assert abs(requests - counts[home, away]) <= 50
