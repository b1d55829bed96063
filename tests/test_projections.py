import itertools
import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.analytics.projections import simulate_final_standings
from hoopline.defaults import AS_OF
from hoopline.models.in_game import InGameModel, get_live_entries
from hoopline.queries import sql_parts as sql
from hoopline.queries import streams, teams
from hoopline.schemas import LANDING_SCHEMAS
from hoopline.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

PLAYED_GAMES = [(1, 2), (1, 3), (2, 3), (3, 4), (1, 2)]
REMAINING_GAMES = [(1, 4), (2, 3), (3, 2), (2, 4), (4, 3)]


def compute_exact_odds():
    """Compute finish probabilities and expected wins by enumerating all remaining game outcomes."""
    wins, losses = (Counter(game[side] for game in PLAYED_GAMES) for side in (0, 1))
    game_counts = Counter(itertools.chain(*PLAYED_GAMES, *REMAINING_GAMES))
    strength = {team: (wins[team] + 1) / (losses[team] + 1) for team in game_counts}
    odds, expected_wins = Counter(), Counter()
    for results in itertools.product(*[(game, game[::-1]) for game in REMAINING_GAMES]):
        probability = math.prod(
            1 / (1 + strength[loser] / strength[winner]) for winner, loser in results
        )
        final_wins = wins + Counter(winner for winner, _ in results)
        win_rates = {
            team: Fraction(final_wins[team], game_counts[team]) for team in game_counts
        }
        standings = sorted(win_rates.values(), reverse=True)
        for team, win_rate in win_rates.items():
            expected_wins[team] += probability * final_wins[team]
            for tie_offset in range(standings.count(win_rate)):
                odds[
                    team, standings.index(win_rate) + tie_offset + 1
                ] += probability / standings.count(win_rate)
    return odds, expected_wins


def test_simulated_finish_odds_match_exact_enumeration(spark):
    past_date = AS_OF - timedelta(days=1)
    games = [(team_ids, "aa", past_date, "WL") for team_ids in PLAYED_GAMES]
    games += [(team_ids, "aa", AS_OF, (None, None)) for team_ids in REMAINING_GAMES]
    games += [((1, 5), "aa", past_date, (None, None)), ((1, 5), "aa", past_date, "WW")]
    games += [
        ((1, 5), "ab", past_date, "WL"),
        ((1, 5, 6), "aaa", past_date, ("W", "L", None)),
    ]
    rows = [
        (str(game_id), *team_fields, game_date)
        for game_id, (team_ids, leagues, game_date, results) in enumerate(games)
        for team_fields in zip(team_ids, leagues, results)
    ]
    schema = (
        "game_id string, team_id bigint, league_id string, wl string, game_date date"
    )
    team_games_df = create_small_dataframe(spark, rows, schema)
    actual_df, (odds, expected_wins) = (
        simulate_final_standings(team_games_df, AS_OF),
        compute_exact_odds(),
    )
    assert actual_df.count() == 16
    for row in actual_df.collect():
        assert row.expected_wins == pytest.approx(expected_wins[row.team_id])
        assert row.place_probability == pytest.approx(
            odds[row.team_id, row.final_place], abs=0.02
        )
    assert collect_sorted_rows(
        actual_df.where("team_id = 2"), "played", "wins", "remaining"
    )[0] == (3, 1, 3)
    assert_same_rows(
        simulate_final_standings(team_games_df.repartition(3), AS_OF), actual_df
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_finish_odds_sum_to_one_per_team_and_per_place(spark, request, folder):
    odds = teams.season_finish_odds(spark, request.getfixturevalue(folder)).toPandas()
    assert len(odds)
    for key in ("team_id", "final_place"):
        assert np.allclose(odds.groupby(["league_id", key]).place_probability.sum(), 1)


def test_game_clock_is_parsed_and_model_without_history_favours_leading_team(spark):
    clocks = {"Q1 12:00": 2880, " q3 8:16 ": 1216, "HALFTIME": 1440, "Q4 0:00": 0}
    ignored_statuses = ["Q5 1:00", "Q2 1:5", "7:30 pm", "Final", "Q1 1:00\n", None]
    games = [
        (str(status), status, (1, "", 9), (2, "", 4))
        for status in [*clocks, *ignored_statuses]
    ]
    poll = (
        1,
        "00",
        AS_OF,
        streams.IN_GAME_TRAINING_END,
        [*games, ("x", "Q1 1:00", None, None)],
    )
    polls_df = create_small_dataframe(
        spark, [poll], LANDING_SCHEMAS["scoreboard_polls"]
    )
    live_df = get_live_entries(polls_df)
    assert dict(collect_sorted_rows(live_df, "game_id", "seconds_left")) == clocks
    assert (
        live_df.agg(F.min(InGameModel.fit(polls_df).home_probability())).first()[0]
        > 0.5
    )


def test_in_game_probabilities_increase_with_lead_and_beat_baseline_brier_score(
    spark, data_dir
):
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    predictions = streams.stream_in_game_win_probability(spark, data_dir).toPandas()
    assert not predictions.duplicated(["poll_id", "game_id"]).any()
    by_lead = (
        predictions.sort_values("home_lead").groupby("seconds_left").home_probability
    )
    assert (
        by_lead.is_monotonic_increasing.all()
        and predictions.home_probability.between(0, 1).all()
    )
    outcomes_sql = f"""WITH {sql.POLLS}
        SELECT game_id, arg_max(home_score > away_score, (fetched_at, poll_id))::INT AS won
        FROM entries WHERE contains(status, 'Final') AND home_score - away_score IS NOT NULL
        GROUP BY game_id"""
    labelled = predictions.merge(run_sql(outcomes_sql, data_dir).to_pandas())
    assert len(labelled) >= 500
    assert np.mean(
        (labelled.home_probability - labelled.won) ** 2
    ) < 0.8 * labelled.won.var(ddof=0)
