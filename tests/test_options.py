"""Tests for opt-in job options whose defaults preserve the standard behaviour."""

import json

from tests.builders import snapshot_file_row, match, scorer_json
from tests.support import collect_sorted_rows
from touchline import tables
from touchline.plans import ingestion, predictions, reports, star_schema

MATCHES = [
    match(1, "Alder", "Birch", 1, 0),
    match(2, "Birch", "Alder", 3, 0, days=1, league=2),
]


def test_reports_over_all_leagues(spark, data):
    data.add(tables.RAW_MATCHES, MATCHES)
    data.add(tables.RAW_STANDINGS, [])
    scorers = [(1, 1, "Ash", "Alder", 2, 0, 1), (2, 2, "Elm", "Birch", 3, 0, 1)]
    data.add(tables.RAW_TOPSCORERS, scorers)
    for report in (reports.league_table, reports.standings_report):
        rows = collect_sorted_rows(
            report(spark, data, all_leagues=True), "pos", "team", "p", "gd"
        )
        assert rows == [(1, "Birch", 2, "+2"), (2, "Alder", 2, "-2")]
    assert collect_sorted_rows(
        reports.recent_matches(spark, data, 1, all_leagues=True), "match_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        reports.top_scorers(spark, data, 1, all_leagues=True), "player_id"
    ) == [(2,)]
    data.add(tables.RAW_STANDINGS, [(1, "Alder", 1)])
    official_df = reports.standings_report(spark, data, all_leagues=True)
    assert collect_sorted_rows(official_df, "team", "origin") == [("Alder", "official")]


def test_publishes_json_with_per_report_schema_and_overwrites_on_rerun(
    spark, data, tmp_path
):
    data.add(tables.RAW_MATCHES, [match(1, "Étoile", None, 1, 0, days=None)])
    data.add(tables.RAW_TOPSCORERS, [(1, 1, "Ash", "Alder", 2, 0, 1)])
    reports.publish_overall_reports(spark, data, str(tmp_path / "reports"))
    (report_file,) = (tmp_path / "reports" / "matches").rglob("*.json")
    values = [1, 1, 1, None, "Étoile", None, 1, 0]
    assert json.loads(report_file.read_text("utf-8")) == dict(
        zip(tables.MATCHES_REPORT.columns, values)
    )

    data.add(tables.RAW_MATCHES, [match(2, "Birch", "Étoile", 3, 0, league=2)])
    published_df = reports.publish_overall_reports(
        spark, data, str(tmp_path / "reports")
    )
    assert collect_sorted_rows(
        published_df, "report", "pos", "match_id", "team", "gd"
    ) == [
        ("matches", 1, 1, None, None),
        ("matches", 2, 2, None, None),
        ("scorers", 1, None, "Alder", None),
        ("table", 1, None, "Birch", "+3"),
        ("table", 2, None, "Étoile", "-2"),
        ("table", 3, None, None, "-1"),
    ]


def test_wide_team_keys_resolve_in_team_dimension(spark, data, warehouse):
    data.add(tables.RAW_MATCHES, MATCHES)
    facts_df = star_schema.build_star_schema(
        spark, data, warehouse.root, wide_keys=True
    )
    team_name_by_id = dict(
        collect_sorted_rows(warehouse.read(tables.DIM_TEAMS), "team_id", "team_name")
    )
    assert min(map(abs, team_name_by_id)) > 2**32
    home_team_rows = collect_sorted_rows(facts_df, "match_id", "home_team_id")
    assert [team_name_by_id[team_id] for _, team_id in home_team_rows] == [
        "Alder",
        "Birch",
    ]


def test_load_scorers_optionally_updates_club_or_name(spark, data):
    records = [scorer_json(1, "Ash", "Alder"), scorer_json(1, "Ash Jr.", "Birch")]
    data.add(tables.SNAPSHOT_FILES, [snapshot_file_row(1, "topscorers", 1, records)])
    updated_club_df = ingestion.load_scorers(spark, data, update_clubs=True)
    updated_name_df = ingestion.load_scorers(spark, data, update_names=True)
    assert collect_sorted_rows(updated_club_df, "player_name", "team") == [
        ("Ash", "Birch")
    ]
    assert collect_sorted_rows(updated_name_df, "player_name", "team") == [
        ("Ash Jr.", "Alder")
    ]


def test_warehouse_summary_is_read_only_with_explicit_path(spark, data, tmp_path):
    data.add(tables.RAW_MATCHES, MATCHES)
    summary_df = star_schema.warehouse_summary(spark, data, str(tmp_path / "given"))
    assert collect_sorted_rows(summary_df) == [(0, 0, 0, 0, 0, 0, 0, False)]
    assert not (tmp_path / "given").exists()


def test_formats_large_expected_goals_with_one_decimal(spark, data):
    data.add(
        tables.TEAM_RATINGS,
        [("A", 2e7, 0.0, 0.5, 0.5, 0), ("B", 0.0, 0.0, 0.5, 0.5, 0)],
    )
    data.add(tables.MATCHUPS, [(1, None, "A", "B")])
    report_df = predictions.prediction_report(spark, data)
    assert collect_sorted_rows(report_df, "goals_line") == [
        ("A 14000000.0 — 5100000.0 B",)
    ]
