import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import build_dataframe
from touchline.functions import file_names, football, json_values, names, numbers, times


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function over a list of inputs."""

    def evaluate(func, dtypes: str, inputs) -> list:
        dtypes = dtypes.split()
        ddl = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
        df = build_dataframe(
            spark, ddl, [args if len(dtypes) > 1 else (args,) for args in inputs]
        )
        return [row[0] for row in df.select(func(*map(F.col, df.columns))).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(func, dtypes: str, cases: dict) -> None:
        assert dict(zip(cases, apply(func, dtypes, cases))) == cases

    return assert_cases


@pytest.mark.parametrize("places", [1, 3])
def test_round_float_matches_python_round(apply, places):
    midpoints = [(k + 0.5) / 10**places for k in range(-1500, 1500)]
    neighbours = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    values = (
        midpoints + neighbours + [random.Random(k).uniform(0, 9) for k in range(500)]
    )
    rounded = apply(lambda value: numbers.round_float(value, places), "double", values)
    assert rounded == [round(value, places) for value in values]


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(apply):
    pairs = [
        (total, count)
        for total in range(-40, 41)
        for count in (1, 3, 7, 32, 160, 20_000)
    ]
    pairs.append((10**15 + 1, 3 * 10**13))
    expected = [
        (Decimal(t) / c).quantize(Decimal("0.0001"), ROUND_HALF_UP) for t, c in pairs
    ]
    rounded = apply(lambda t, c: numbers.rounded_ratio(t, c, 4), "bigint bigint", pairs)
    assert rounded == list(map(float, expected))


def test_rounded_ratio_is_null_for_zero_denominator_or_null_numerator(check):
    check(
        lambda t, c: numbers.rounded_ratio(t, c, 3),
        "int int",
        {(1, 0): None, (None, 2): None},
    )


def test_number_helpers(check):
    check(numbers.signed_text, "int", {3: "+3", 0: "+0", -2: "-2", None: ""})
    check(
        lambda x: numbers.default_if_zero(x, 0.33),
        "double",
        {0.0: 0.33, None: 0.33, -1.0: -1},
    )
    check(
        lambda x: numbers.clamp(x, 0.1, 0.8),
        "double",
        {0: 0.1, 0.5: 0.5, 1: 0.8, None: None},
    )
    check(
        numbers.percent_text,
        "double",
        {k / 1000: f"{k / 10:.1f}%" for k in range(1001)},
    )


def test_match_points_is_zero_for_null_score(check):
    cases = {(2, 1): 3, (0, 0): 1, (0, 1): 0, (None, 0): 0, (None, None): 0, (0, -1): 3}
    check(football.match_points, "int int", cases)


def test_kickoff_time_drops_utc_offset_and_rejects_invalid_formats(check):
    valid = {
        "2024-09-21T00:30:00+01:00": datetime(2024, 9, 21, 0, 30),
        "2024-02-29T23:59:59.25Z": datetime(2024, 2, 29, 23, 59, 59, 250_000),
        "2025-03-09T02:30-0600": datetime(2025, 3, 9, 2, 30),
        "2025-03-01T15:00:00": datetime(2025, 3, 1, 15),
    }
    invalid = [
        *(None, "", "TBD", "15/03/2025 18h30", "2025-03-01", "2025-03-01 15:00:00"),
        *("2025-02-30T15:00:00Z", "2025-03-01T25:00:00Z", "2025-03-01T15:00:00+25:00"),
        *("2025-03-01T15:00:00Z\n", " 2025-03-01T15:00:00Z", "2025-03-01T15:00:00 CET"),
    ]
    check(times.kickoff_time, "string", {**valid, **dict.fromkeys(invalid)})


def test_time_functions_ignore_session_time_zone_dst(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    check(times.hour_start, "timestamp_ntz", {dst_gap_time: datetime(2025, 3, 9, 2)})
    check(times.date_key, "timestamp_ntz", {dst_gap_time: 20250309, None: None})
    check(
        times.date_text, "timestamp_ntz", {datetime(2025, 3, 9, 23, 59): "2025-03-09"}
    )
    cases = {
        (date(2025, 3, 9), dst_gap_time): 9000,
        (date(2025, 3, 10), dst_gap_time): -77400,
    }
    check(times.seconds_between, "date timestamp_ntz", cases)


def test_team_keys_are_stable(check):
    check(
        names.team_key,
        "string",
        {"Alder": 2141637979, "Birch": 194916515, "Cedar": 788428916},
    )


def test_folded_name_normalizes_only_case_accents_and_whitespace(check):
    cases = {
        " Étoile  DU  Nord ": "etoile du nord",
        "Straße": "strasse",
        "ΑΡΗΣ": "αρησ",
        "ﬁrst Ⅱ": "first ii",
        "Bodø d'Or": "bodø d'or",
        "": "",
        None: None,
    }
    check(names.folded_name, "string", cases)


def test_name_skeleton_preserves_numerals(check):
    cases = {
        "allder": "alder",
        "alder iii": "alder iii",
        "1900 bodø": "1900 bodo",
        "viila": "vila",
    }
    check(names.name_skeleton, "string", cases)


def test_json_numbers_may_be_quoted_but_must_be_32_bit_integers(check):
    invalid = [
        "1.5",
        "true",
        '"two"',
        '"1st"',
        '""',
        "[1]",
        "2147483648",
        "1" + "0" * 50,
        "null",
    ]
    cases = {"7": 7, '"-7"': -7, "2147483647": 2147483647, **dict.fromkeys(invalid)}
    cases |= dict.fromkeys(["2.0", '"2.0"', "2e0", '"0.2e1"'], 2)
    check(lambda text: json_values.as_number(F.parse_json(text)), "string", cases)


def test_json_names_must_be_strings_of_at_most_255_characters(check):
    longest = "\N{SOCCER BALL}" * 254 + "\N{TROPHY}"
    cases = {
        f'"{longest}"': longest,
        f'"{longest}x"': None,
        '"9"': "9",
        "9": None,
        "{}": None,
    }
    check(lambda text: json_values.as_name(F.parse_json(text)), "string", cases)


def test_parses_feed_and_snapshot_date_from_file_name(check):
    invalid_names = [
        "Fixtures_1.json",
        "fixtures_1.json.tmp",
        "lineups_1.json",
        "fixtures.json",
    ]
    feeds = {"standings_a_b.json": "standings", **dict.fromkeys(invalid_names)}
    check(file_names.feed_of, "string", feeds)
    undated_names = [
        "fixtures_2025-02-30.json",
        "fixtures_2025-3-1.json",
        "fixtures_2025-03-01_b.json",
    ]
    dates = {
        "fixtures_2025-03-01.json": date(2025, 3, 1),
        **dict.fromkeys(undated_names),
    }
    check(file_names.snapshot_date_of, "string", dates)
