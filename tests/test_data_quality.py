import itertools
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.builders import SEASON_START, match
from tests.support import query_duckdb, collect_sorted_rows
from touchline import tables
from touchline.plans import data_quality

FETCHED_AT = datetime(2024, 9, 3, 15)


def matches_with_team_counts(counts: dict[str, int]) -> list[tuple]:
    return [
        match(n, name, None, 0, 0) for n, name in enumerate(Counter(counts).elements())
    ]


def test_detects_duplicates_within_48_hours_inclusive(spark, data):
    offsets = [timedelta(hours=hours) for hours in (0, 0, 7, 48, 55, 96, 200)]
    offsets.append(timedelta(hours=248, microseconds=1))
    rows = [
        (n, 1, *"AB"[:: (-1) ** n], 0, 0, SEASON_START + offset)
        for n, offset in enumerate(offsets)
    ]
    non_duplicates = [match(20, "A", "B", 0, 0, league=2), match(21, "A", "b", 0, 0)]
    non_duplicates += [match(n, "A", None, 0, 0) for n in (22, 23)]
    non_duplicates += [match(n, "A", "B", 0, 0, league=None) for n in (24, 25)]
    data.add(tables.RAW_MATCHES, rows + non_duplicates)
    assert collect_sorted_rows(data_quality.duplicate_fixtures(spark, data)) == [
        (
            earlier[0],
            later[0],
            1,
            earlier[2] != later[2],
            (later[6] - earlier[6]).total_seconds(),
        )
        for earlier, later in itertools.combinations(rows, 2)
        if later[6] - earlier[6] <= timedelta(hours=48)
    ]


def test_fact_key_audit_reports_first_failed_check_per_id(spark, data):
    staged = [match(n, "A", "B", 1, 0) for n in (1, 2, 3)]
    data.add(tables.RAW_MATCHES, staged + [match(n, "A", "B", None, 0) for n in (4, 5)])
    data.add(tables.FACT_KEYS, zip([1, 2, 2, 4, 4, 6, 6]))
    assert collect_sorted_rows(data_quality.fact_key_audit(spark, data)) == [
        (2, "repeated", 2),
        (3, "not_loaded", 0),
        (4, "not_clean", 2),
        (6, "not_staged", 2),
    ]


def test_reports_team_key_hash_collisions(spark, data):
    team_a, team_b = "Club_0000512", "Club_0156510"
    data.add(
        tables.RAW_MATCHES,
        [match(1, team_a, team_a, 0, 0), match(2, team_b, "Alder", 0, 0)],
    )
    collisions = collect_sorted_rows(data_quality.team_key_collisions(spark, data))
    assert collisions == [(team_a, 1935322871, 2, 1), (team_b, 1935322871, 2, 1)]


def test_reconciliation_counts_only_matches_before_fetch_time(spark, data):
    rows = [
        match(1, "A", "B", 1, 0),
        match(2, "C", "B", 1, 1),
        match(3, "A", "D", 1, 0, days=2),
    ]
    data.add(tables.RAW_MATCHES, rows)
    official_standings = {
        "A": (1, 3, 1),
        "B": (None, 0, -1),
        "C": (1, None, 0),
        "D": (1, 0, -1),
    }
    data.add(
        tables.RAW_STANDINGS,
        [
            {"league_id": 1, "team_name": team, "fetched_at": FETCHED_AT}
            | dict(zip(("played", "points", "goal_diff"), stats))
            for team, stats in official_standings.items()
        ],
    )
    verdicts = collect_sorted_rows(
        data_quality.standings_reconciliation(spark, data), "team_name", "verdict"
    )
    assert verdicts == [
        ("A", "agrees"),
        ("B", "differs"),
        ("C", "incomplete"),
        ("D", "no_matches"),
    ]


def test_name_variants_match_python_reference(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    names = query_duckdb(
        "SELECT unnest([home_team, away_team]) FROM raw_matches", sample_dir
    )
    name_counts = Counter(name for (name,) in names.fetchall() if name is not None)
    variants_by_key = defaultdict(list)
    for name in sorted(name_counts, key=lambda name: (-name_counts[name], name)):
        decomposed = unicodedata.normalize("NFKD", name)
        base_chars = (char for char in decomposed if unicodedata.category(char) != "Mn")
        variants_by_key[tuple("".join(base_chars).casefold().split())].append(name)
    variant_groups = [
        variants for variants in variants_by_key.values() if len(variants) > 1
    ]
    expected = sorted(
        (name, group[0], name_counts[name], len(group))
        for group in variant_groups
        for name in group
    )
    assert (
        expected
        and collect_sorted_rows(data_quality.team_name_variants(spark, sample_dir))
        == expected
    )


def test_identity_resolution_links_typos_but_not_distinct_clubs(spark, data):
    name_counts = {
        "Étoile": 3,
        "etoile ": 9,
        "Étoille": 1,
        "Vila": 9,
        "Villa": 8,
        "Oak": 9,
        "Oakk": 1,
    }
    data.add(
        tables.RAW_MATCHES,
        matches_with_team_counts(name_counts | {"Oak II": 9, "Oak III": 1}),
    )
    data.add(tables.RAW_STANDINGS, [{"league_id": 1, "team_name": "OAK II"}])
    data.add(tables.RAW_TOPSCORERS, [{"team": "ettoile"}, {"team": None}])
    data.add(tables.TEAM_RATINGS, [("Étoile",), ("Oak",), ("Oakk",)])
    identities_df = data_quality.team_identity_resolution(spark, data)
    assert collect_sorted_rows(identities_df, "club", "team", "link") == [
        ("Oak", "Oak", "canonical"),
        ("Oak II", "OAK II", "folded"),
        ("Oak II", "Oak II", "canonical"),
        ("Oak III", "Oak III", "canonical"),
        ("Oakk", "Oakk", "canonical"),
        ("Vila", "Vila", "canonical"),
        ("Villa", "Villa", "canonical"),
        ("Étoile", "etoile ", "folded"),
        ("Étoile", "ettoile", "typo"),
        ("Étoile", "Étoile", "canonical"),
        ("Étoile", "Étoille", "typo"),
    ]
    assert identities_df.select("club_id").distinct().count() == 7


def test_identity_resolution_links_injected_typos_but_not_similarly_named_clubs(
    spark, data
):
    rng = random.Random(0)
    clubs = [
        "".join(rng.sample("abcdefghklmnoprstu", 7)).title() + " Rovers"
        for _ in range(50)
    ]
    expected = {club: club for club in clubs}
    for club in clubs:
        position = rng.randrange(1, 6)
        prefix, suffix = club[:position], club[position:]
        typos = [suffix[1:], f"z{suffix}", f"z{suffix[1:]}", suffix[1::-1] + suffix[2:]]
        expected |= {prefix + typo: club for typo in (*typos, suffix.replace(" ", "-"))}
    name_counts = {name: 9 if name in clubs else 1 for name in expected}
    distinct_clubs = {
        "Villa": 9,
        "Vila": 1,
        "Bolton Town": 9,
        "Balton Town": 1,
        "Elm 04": 9,
        "Elm 05": 1,
    }
    head_to_head = [
        match(-1, "Vila", "Villa", 0, 0),
        match(-2, "Bolton Town", "Balton Town", 0, 0),
    ]
    data.add(
        tables.RAW_MATCHES,
        [*matches_with_team_counts(name_counts | distinct_clubs), *head_to_head],
    )
    for table in (tables.RAW_STANDINGS, tables.RAW_TOPSCORERS, tables.TEAM_RATINGS):
        data.add(table, [])
    identities_df = data_quality.team_identity_resolution(spark, data)
    assert dict(collect_sorted_rows(identities_df, "team", "club")) == expected | {
        name: name for name in distinct_clubs
    }
