"""Compare ratings with Python and NumPy reference implementations on the same games."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.analytics import ratings
from hoopline.sources.landed import LandingZone


@pytest.fixture(scope="module")
def histories(spark, data_dir, odd):
    sample_df = LandingZone(spark, data_dir).stored_team_stats
    return {
        "sample": sample_df,
        "odd": odd.stored_team_stats,
        "no upsets": odd.stored_team_stats.withColumn("points", F.col("team_id") % 100),
        "empty": sample_df.limit(0),
    }


def get_game_pairs(team_stats):
    """Return a pair of rows for each game with two teams and non-null points, ordered by date."""
    teams_by_game = defaultdict(dict)
    for row in team_stats.collect():
        teams_by_game[row.game_date, row.game_id, row.league_id, row.season_year][
            row.team_id
        ] = row
    games = [list(teams.values()) for _, teams in sorted(teams_by_game.items())]
    return [
        game
        for game in games
        if len(game) == 2 and all(s.points is not None for s in game)
    ]


def outcome_score(team, opponent):
    return (1 + np.sign(team.points - opponent.points)) / 2


def assert_elo_matches_reference(actual_df, team_stats):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    played = Counter()
    for _, daily_games in groupby(
        get_game_pairs(team_stats), key=lambda game: game[0].game_date
    ):
        deltas = Counter()
        for game in daily_games:
            for team, opponent in (game, game[::-1]):
                key = team.league_id, team.team_id
                diff = rating[team.league_id, opponent.team_id] - rating[key]
                deltas[key] += 20 * (
                    outcome_score(team, opponent) - 1 / (1 + 10 ** (diff / 400))
                )
                played[key] += 1
        for key, delta in deltas.items():
            rating[key] += delta
            peak[key] = max(peak[key], rating[key])
    rows = actual_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(played)
    for row in rows:
        assert row[2:] == pytest.approx(
            (played[row[:2]], rating[row[:2]], peak[row[:2]]), abs=1e-8
        )


@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
def test_elo(histories, name):
    assert_elo_matches_reference(
        ratings.compute_elo_ratings(histories[name]), histories[name]
    )


def test_elo_with_league_too_large_for_one_task(histories):
    """The league's middle day also exceeds the limit; the other days form about twenty batches."""
    game_num = F.col("game_id").cast("int")
    day = F.date_add(
        F.lit("2026-01-01"), F.when(game_num.between(60, 200), 100).otherwise(game_num)
    )
    league = F.when(game_num < 5, "small").otherwise("large")
    history_df = histories["odd"].withColumns({"game_date": day, "league_id": league})
    assert_elo_matches_reference(
        ratings.compute_elo_ratings(history_df, max_league_pairs=4), history_df
    )


def assert_ridge_matches_reference(actual_df, team_stats):
    games_by_season = defaultdict(list)
    for game in get_game_pairs(team_stats):
        games_by_season[game[0].league_id, game[0].season_year].append(game)
    expected = {}
    for season, games in games_by_season.items():
        teams = sorted({side.team_id for game in games for side in game})
        design = np.array(
            [[(a.team_id == t) - (b.team_id == t) for t in teams] for a, b in games]
        )
        margins = design.T @ [a.points - b.points for a, b in games]
        gram = design.T @ design
        coefs = np.linalg.solve(gram + np.eye(len(teams)), margins)
        played = np.diag(gram)
        schedule_strength = (np.diag(played) - gram) @ coefs / played
        for team, *values in zip(
            teams, played, margins / played, coefs, schedule_strength
        ):
            expected[(*season, team)] = tuple(values)
    rows = actual_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        assert row[3:] == pytest.approx(expected[row[:3]], abs=1e-6)


@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
def test_schedule_adjusted_ratings(histories, name):
    assert_ridge_matches_reference(
        ratings.compute_schedule_adjusted_ratings(histories[name]), histories[name]
    )


def test_schedule_adjusted_ratings_with_league_split_across_tasks(histories):
    history_df = histories["odd"].filter("game_id < '0060'")
    assert_ridge_matches_reference(
        ratings.compute_schedule_adjusted_ratings(history_df, max_league_pairs=3),
        history_df,
    )


@pytest.mark.parametrize("name", ["sample", "odd", "no upsets", "empty"])
def test_cross_league_strength(histories, name):
    """Leagues share one team in the sample data and every team in the ``odd`` fixture."""
    pairs = [
        pair for game in get_game_pairs(histories[name]) for pair in (game, game[::-1])
    ]
    teams = sorted({(team.season_year, team.team_id) for team, _ in pairs})
    index_by_team = {team: index for index, team in enumerate(teams)}
    team_idx, opp_idx = (
        np.array(
            [
                index_by_team[pair[side].season_year, pair[side].team_id]
                for pair in pairs
            ],
            dtype=int,
        )
        for side in (0, 1)
    )
    win_credits = np.bincount(team_idx, [outcome_score(*pair) for pair in pairs])
    strength = np.ones(len(teams))
    for _ in range(3000):
        denominator = np.bincount(
            team_idx, 1 / (strength[team_idx] + strength[opp_idx])
        ) + 2 / (strength + 1)
        strength = (win_credits + 1) / denominator

    rows = sorted(ratings.compute_cross_league_ratings(histories[name]).collect())
    assert [row[:2] for row in rows] == teams
    assert [(row.games, row.win_credit) for row in rows] == list(
        zip(np.bincount(team_idx), win_credits)
    )
    assert [row.strength for row in rows] == pytest.approx(strength, rel=1e-4)
