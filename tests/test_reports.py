import re
from datetime import date, datetime

from tests.builders import build_dataframe, match, generate_random_season
from tests.support import assert_matches_sql, collect_sorted_rows
from touchline import tables
from touchline.operators import scorers, standings, summaries
from touchline.plans import reports, sql

FETCHED_AT = datetime(2025, 3, 1)


def scorer_row(
    league_id, player_id, goals, assists=0, team="A", appearances=2
) -> tuple:
    return league_id, player_id, "Ash", team, goals, assists, appearances, FETCHED_AT


def test_tiebreakers_sort_null_goal_difference_first_and_null_team_last(
    spark, data, tiny_blocks
):
    rows = [
        match(1, "b", "Z", 0, 0),
        match(2, None, "a", 1, 1),
        match(3, "y", "x", None, None),
    ]
    rows += [match(4, "w", "w", 2, 0), match(5, "v", "u", -1, 0)]
    data.add(tables.RAW_MATCHES, [(row[0], None, *row[2:]) for row in rows])
    assert collect_sorted_rows(
        reports.league_table(spark, data), "pos", "team", "p", "l", "gd", "pts"
    ) == [
        (1, "u", 1, 0, "+1", 3),
        (2, "w", 2, 1, "+0", 3),
        (3, "Z", 1, 0, "+0", 1),
        (4, "a", 1, 0, "+0", 1),
        (5, "b", 1, 0, "+0", 1),
        (6, None, 1, 0, "+0", 1),
        (7, "x", 1, 1, "", 0),
        (8, "y", 1, 1, "", 0),
        (9, "v", 1, 1, "-1", 0),
    ]


def test_single_official_row_overrides_computed_league_standings(spark, data):
    data.add(
        tables.RAW_MATCHES,
        [match(1, "A", "B", 1, 0), match(2, "A", "B", 0, 1, league=None)],
    )
    data.add(
        tables.RAW_STANDINGS,
        [{"league_id": 1, "team_name": "C", "fetched_at": FETCHED_AT}],
    )
    assert collect_sorted_rows(
        reports.standings_report(spark, data), "league_id", "team", "origin", "pos"
    ) == [
        (None, "A", "computed", 2),
        (None, "B", "computed", 1),
        (1, "C", "official", None),
    ]


def test_reports_rank_across_leagues_without_grouping_keys(spark):
    match_rows = [
        match(1, "A", "B", 1, 0, days=1),
        match(2, "B", "A", 5, 0, days=2, league=2),
    ]
    matches_df = build_dataframe(spark, tables.RAW_MATCHES, match_rows)
    scorer_rows = [scorer_row(2, 1, 5), scorer_row(1, 1, 5), scorer_row(1, 2, 4)]
    scorers_df = build_dataframe(spark, tables.RAW_TOPSCORERS, scorer_rows)
    assert collect_sorted_rows(
        standings.compute_standings(matches_df, by=()), "pos", "team"
    ) == [(1, "B"), (2, "A")]
    assert collect_sorted_rows(
        summaries.recent_matches(matches_df, 1, by=()), "match_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        scorers.get_top_scorers(scorers_df, 2, by=()), "pos", "league_id"
    ) == [(1, 1), (2, 2)]


def test_top_scorers_break_ties_by_assists_before_limit(spark, data):
    data.add(
        tables.RAW_TOPSCORERS,
        [scorer_row(1, 1, 5), scorer_row(1, 3, 5, 1), scorer_row(1, 2, 5, 1)],
    )
    assert collect_sorted_rows(
        reports.top_scorers(spark, data, 2), "pos", "player_id"
    ) == [(1, 2), (2, 3)]


def test_scorer_ratios_are_null_when_denominator_is_zero_or_null(spark, data):
    data.add(tables.RAW_MATCHES, [match(1, "A", "B", 2, 0)])
    scorer_rows = [
        scorer_row(1, 1, 3),
        scorer_row(1, 2, 1, team="B", appearances=0),
        scorer_row(2, 1, 3),
    ]
    data.add(tables.RAW_TOPSCORERS, scorer_rows)
    shares = collect_sorted_rows(reports.scorer_goal_share(spark, data))
    assert [row[4:] for row in shares] == [
        (2, 1.5, 1.5),
        (0, None, None),
        (None, None, 1.5),
    ]


def test_month_end_standings_keep_inactive_teams_and_skip_months_without_matches(
    spark, data
):
    data.add(
        tables.RAW_MATCHES,
        [match(1, "A", "B", 1, 0), match(2, "B", "C", 3, 0, days=70)],
    )
    september = date(2024, 9, 1)
    november = date(2024, 11, 1)
    month_end_df = reports.month_end_tables(spark, data)
    assert collect_sorted_rows(
        month_end_df, "month_start", "pos", "team", "played"
    ) == [
        (september, 1, "A", 1),
        (september, 2, "B", 1),
        (november, 1, "B", 2),
        (november, 2, "A", 1),
        (november, 3, "C", 1),
    ]


def test_form_and_streaks_skip_invalid_matches_without_resetting_streak(spark, data):
    scores = {"W": (2, 0), "D": (1, 1), "L": (0, 1), "?": (None, 1)}
    rows = [
        match(n, "A", "B", *scores[outcome], days=n // 2)
        for n, outcome in enumerate("LWW?WDWLLDD")
    ]
    data.add(tables.RAW_MATCHES, [*rows, match(99, "A", "A", 0, 1, days=1)])
    assert collect_sorted_rows(reports.team_streaks(spark, data)) == [
        ("A", 3, 5, 2, "D", 2),
        ("B", 2, 4, 3, "D", 2),
    ]
    form = collect_sorted_rows(reports.team_form(spark, data), "team", "form", "points")
    assert form == [("A", "WLLDD", 5), ("B", "LWWDD", 8)]


def test_streaks_span_block_boundaries(spark, data, tiny_blocks):
    data.add(tables.RAW_MATCHES, generate_random_season(400, teams=4, days=30))
    assert_matches_sql(
        reports.team_streaks(spark, data), sql.get_statement("team_streaks"), data
    )


def test_large_scores_do_not_overflow(spark, data):
    max_int32 = 2**31 - 1
    data.add(
        tables.RAW_MATCHES, [match(1, "A", "B", max_int32, max_int32, league=None)]
    )
    assert collect_sorted_rows(
        reports.goals_rollup(spark, data), "grain", "league_id", "goals"
    ) == [
        (grain, None, 2 * max_int32)
        for grain in ("league", "league_month", "month", "total", "weekday")
    ]
    assert collect_sorted_rows(reports.home_advantage(spark, data)) == [
        (None, 1, 0.0, 1.0, 0.0, 0.0, None)
    ]


def test_team_form_uses_single_scan_with_predicate_pushdown_and_column_pruning(
    spark, data, capsys
):
    data.add(tables.RAW_MATCHES, [])
    reports.team_form(spark, data).explain("formatted")
    plan = capsys.readouterr().out
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert (
        "GreaterThanOrEqual(home_goals,0)" in pushed_filters
        and "IsNotNull(match_date)" in pushed_filters
    )
    assert "league_id" not in read_schema
