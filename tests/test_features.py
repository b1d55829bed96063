from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hoopline.features import form, splits
from hoopline.features.inputs import (
    ADVANCED_FEATURES,
    BASIC_FEATURES,
    ServingForm,
    advanced_inputs,
    basic_inputs,
)
from hoopline.operators.matchups import build_matchups
from hoopline.schemas import LANDING_SCHEMAS, METRICS
from hoopline.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows

SEASON_START = date(2025, 11, 1)
A, B, C = 1, 2, 3


@pytest.fixture
def history(spark):
    def build(*games):
        """Build one game per day from {team: points}, home team first. All metrics equal the points."""
        rows = [
            (
                f"{day:03d}",
                team,
                "00",
                2025,
                SEASON_START + timedelta(days=day),
                int(position == 0),
            )
            + ("240:00", points, 40, 20, *[points] * len(METRICS))
            for day, game in enumerate(games)
            for position, (team, points) in enumerate(game.items())
        ]
        return create_small_dataframe(spark, rows, LANDING_SCHEMAS["stored_team_stats"])

    return build


def test_matchup_outcomes_for_wins_ties_null_scores_and_one_or_three_teams(history):
    games_df = history(
        {A: 100, B: 90}, {A: 7, B: 7}, {A: None, B: 1}, {A: 1}, {A: 3, B: 2, C: 1}
    )
    outcomes = collect_sorted_rows(
        build_matchups(games_df.unionAll(games_df)), "game_id", "win", "point_diff"
    )
    assert outcomes == [
        *[("000", 0, -10), ("000", 1, 10), ("001", 0, 0), ("001", 0, 0)],
        *[("002", 0, None)] * 2,
        *[("004", int(margin > 0), margin) for margin in (-2, -1, -1, 1, 1, 2)],
    ]


def test_rolling_form_matches_hand_computed_values(history):
    games_df = history(
        *[{A: points, B: 99} for points in (100, 110, 90, 120, 80, 105, 95)]
    )
    matchups_df = form.select_basic_matchups(games_df)
    timeline = form.build_team_timeline(games_df)
    team_rows = sorted(
        form.with_form(matchups_df, timeline, 25, ["points"])
        .filter(f"team_id = {A}")
        .collect()
    )
    means = [None, 100, 105, 100, 105, 100, 100.8333]
    stddevs = [0, 0, 7.0711, 10, 12.9099, 15.8114, 14.2887]
    assert [row.points_rolling for row in team_rows] == pytest.approx(means, abs=1e-4)
    assert [row.points_std for row in team_rows] == pytest.approx(stddevs, abs=1e-4)
    assert [row.history_wins for row in team_rows] == [0, 1, 2, 2, 3, 3, 4]
    season_rows = sorted(
        form.with_season_form(matchups_df, timeline).filter(f"team_id = {A}").collect()
    )
    assert [row.points_rolling for row in season_rows] == [0, 0, 0, 0, 0, 100, 101]


@pytest.mark.parametrize(
    ("opponent", "expected"), [("conceded", (110, -10)), ("own", (85, 15))]
)
def test_opponent_form_modes(spark, history, opponent, expected):
    serving = ServingForm.as_of(
        history({A: 100, B: 90}, {C: 120, B: 80}), date.max, opponent
    )
    fixtures_df = create_small_dataframe(
        spark, [(A, B), (9, B)], "home_team_id bigint, away_team_id bigint"
    )
    actual = collect_sorted_rows(
        serving.inputs(fixtures_df), "pace_team", "pace_opp", "pace_diff"
    )
    assert actual == [(0, expected[0], 0), (100, *expected)]


def test_serving_features_match_training_features(spark, history):
    prior_games = [
        {1 + day % 3: 80 + day * 7 % 31, 1 + (day + 1) % 3: 95} for day in range(50)
    ]
    games_df = history(*prior_games, {A: 1, B: 2})
    game_date = SEASON_START + timedelta(days=50)
    fixture_df = create_small_dataframe(
        spark, [(A, B)], "home_team_id bigint, away_team_id bigint"
    )
    training_df = advanced_inputs(games_df).filter(
        (F.col("game_date") == game_date) & (F.col("team_id") == A)
    )
    serving_df = ServingForm.as_of(games_df, game_date).inputs(fixture_df)
    assert_same_rows(
        serving_df.select(*ADVANCED_FEATURES), training_df.select(*ADVANCED_FEATURES)
    )


@pytest.mark.parametrize("build", [basic_inputs, advanced_inputs])
def test_features_do_not_leak_current_or_future_games(history, build):
    original_games = [{A: 100 + day, B: 103} for day in range(8)]
    modified_games = original_games[:5] + [{A: 0, B: 500}] * 3
    original_df, modified_df = (
        build(history(*games)).filter("game_id <= '005'").drop("win", "point_diff")
        for games in (original_games, modified_games)
    )
    assert_same_rows(modified_df, original_df)


def test_feature_counts():
    assert (len(BASIC_FEATURES), len(ADVANCED_FEATURES)) == (11, 43)


@pytest.mark.parametrize(("total", "training"), [(10, 8), (7, 5), (1, 0), (0, 0)])
def test_training_split_size_is_rounded_down(history, total, training):
    games_df = history(*[{A: 1, B: 2}] * 5)
    matchups_df = build_matchups(games_df).orderBy("game_id", "team_id").limit(total)
    assert (
        matchups_df.filter(
            splits.build_training_filter(
                matchups_df, splits.build_global_timeline(games_df)
            )
        ).count()
        == training
    )


def test_split_filters_and_fold_column_match_row_numbering(odd):
    matchups_df = build_matchups(odd.stored_team_stats)
    timeline = splits.build_global_timeline(odd.stored_team_stats)
    training_df, test_df = splits.Holdout.of(matchups_df, odd.stored_team_stats)
    assert_same_rows(
        training_df, splits.part(splits.with_split(matchups_df, timeline), splits.TRAIN)
    )
    assert_same_rows(
        test_df, splits.part(splits.with_split(matchups_df, timeline), splits.TEST)
    )
    folds_df = training_df.withColumn("fold", splits.build_fold_column(training_df))
    assert_same_rows(folds_df, splits.with_folds(training_df, timeline))
