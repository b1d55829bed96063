"""Tests for reports, using a synthetic league small enough to verify by hand."""

from datetime import UTC, date, datetime

import pytest

from hoopline.analytics import audits, players, teams
from hoopline.session import create_small_dataframe
from tests.comparing import collect_sorted_rows

# (day of January, home team, away team, home points, away points)
GAMES = [
    (1, 1, 2, 100, 90),
    (2, 1, 3, 80, 70),
    (5, 2, 1, 95, 85),
    (6, 3, 2, 60, 60),
    (20, 1, 2, 99, 96),
]
EARLY, LATE = (datetime(2026, 3, day, tzinfo=UTC) for day in (1, 2))


def january_date(day):
    return date(2026, 1, day)


@pytest.fixture(scope="module")
def team_stats(spark):
    rows = [
        (
            f"g{day:02d}",
            team,
            "00",
            2025,
            january_date(day),
            int(team == home_team),
            points,
        )
        for day, home_team, away_team, *scores in GAMES
        for team, points in zip((home_team, away_team), scores)
    ]
    schema = """game_id string, team_id bigint, league_id string, season_year int, game_date date,
        home int, points bigint"""
    return create_small_dataframe(spark, [*rows, rows[0]], schema)


def make_loads_df(spark, extra_schema, *rows):
    df = create_small_dataframe(
        spark, rows, f"game_id string, loaded_at timestamp, {extra_schema}"
    )
    return df.selectExpr("*", "'00' AS league_id", "1L AS team_id")


def test_standings(team_stats):
    assert collect_sorted_rows(
        teams.compute_standings(team_stats).drop("league_id", "season_year")
    ) == [
        (1, 4, 3, 1, 0, 0.75, 3, 364, 351, 1),
        (2, 4, 1, 2, 1, 0.25, 1, 341, 344, 2),
        (3, 2, 0, 1, 1, 0.0, 0, 130, 140, 3),
    ]


def test_head_to_head(team_stats):
    assert collect_sorted_rows(
        teams.compute_head_to_head(team_stats).filter("team_id = 2")
    ) == [
        (2, 1, 3, 1, 2, -1.0, "g20", january_date(20), -3),
        (2, 3, 1, 0, 0, 0.0, "g06", january_date(6), 0),
    ]


def test_streaks_count_ties_as_non_wins(team_stats):
    assert collect_sorted_rows(teams.compute_streaks(team_stats)) == [
        (1, 2, january_date(1), january_date(2), 1, 1),
        (2, 1, january_date(5), january_date(5), 2, -2),
        (3, 0, None, None, 2, -2),
    ]


def test_rest_effect_requires_prior_game_for_both_teams(team_stats):
    assert collect_sorted_rows(
        teams.compute_rest_effect(team_stats).filter("home = 1")
    ) == [
        (1, 3, 0, 1, 0, 0.0, 0.0),
        (1, 3, 2, 1, 1, 1.0, 10.0),
        (1, 3, 3, 1, 1, 1.0, 3.0),
    ]


def test_efficiency_weights_games_by_possessions(spark):
    games = [
        ("a", 1, 120, 90, 90, 50),
        ("b", 1, 100, 110, 110, 150),
        ("c", 1, 999, 999, 999, 0),
    ]
    games += [("a", 2, 95, 99, 90, 200), ("b", 2, float("nan"), 1, 1, 100)]
    schema = """game_id string, team_id bigint, offensive_rating double, defensive_rating double,
        pace double, possessions double"""
    stats_df = create_small_dataframe(spark, games, schema).selectExpr(
        "*", "'00' league_id", "2025 season_year"
    )
    assert collect_sorted_rows(
        teams.compute_efficiency(stats_df).drop("league_id", "season_year")
    ) == [
        (1, 2, 105, 105, 105, 0, 5, 3),
        (2, 1, 95, 99, 90, -4, -5, -3),
    ]


def test_leaders_require_min_games_and_break_ties_by_total(spark):
    lines = [
        ("a", 1, 10),
        ("b", 1, 20),
        *[(game, 2, 15) for game in "abc"],
        ("a", 3, 50),
    ]
    rows = [*((game, LATE, *line) for game, *line in lines), ("b", EARLY, 3, 50)]
    box_df = make_loads_df(spark, "player_id bigint, pts bigint", *rows).selectExpr(
        "*", "0L reb", "0L ast"
    )
    leaders_df = players.rank_league_leaders(box_df, min_games=2).filter(
        "statistic = 'pts'"
    )
    assert [row[2:] for row in collect_sorted_rows(leaders_df)] == [
        (1, 2, 3, 45, 15),
        (2, 1, 2, 30, 15),
    ]


def test_absence_impact(spark):
    results_df = make_loads_df(
        spark, "wl string", *[(game, LATE, wl) for game, wl in zip("abcd", "WWLW")]
    )
    lines = [
        *[(game, LATE, 1, 5) for game in "abc"],
        ("a", LATE, 2, 0),
        ("b", LATE, 2, None),
    ]
    impact_df = players.compute_absence_impact(
        make_loads_df(spark, "player_id bigint, pts bigint", *lines), results_df
    )
    assert [row[2:] for row in collect_sorted_rows(impact_df)] == [
        (1, 3, 2, 0, 0, 2 / 3, None),
        (2, 1, 1, 2, 1, 1.0, 0.5),
    ]


def test_reconciliation_reports_first_failed_check(spark):
    log_rows = [("a", EARLY, 3), *[(game, LATE, 10) for game in "acdef"]]
    team_rows = [*[(game, LATE, 10) for game in "abdf"], ("e", LATE, None)]
    player_rows = [*[(game, LATE, 1, 4) for game in "abcef"], ("a", LATE, 2, 6)]
    discrepancies_df = audits.reconcile_points(
        make_loads_df(spark, "pts bigint", *log_rows),
        make_loads_df(spark, "pts bigint", *team_rows),
        make_loads_df(spark, "player_id bigint, pts bigint", *player_rows),
    )
    assert collect_sorted_rows(discrepancies_df.drop("team_id")) == [
        ("b", None, 10, 4, "no_log_row"),
        ("c", 10, None, 4, "no_team_box"),
        ("d", 10, 10, None, "no_player_lines"),
        ("e", 10, None, 4, "null_points"),
        ("f", 10, 10, 4, "points_differ"),
    ]
