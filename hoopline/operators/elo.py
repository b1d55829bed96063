"""Computing Elo ratings by replaying games day by day.

Days must be processed in order, but leagues are independent, as are games on the same day. Each
task replays a block of leagues. A league too large for one task is processed in day ranges that
do fit, and a single oversized day is distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.blocks import assign_blocks, index_teams
from hoopline.operators.matchups import unpivot_team_pairs
from hoopline.scratch import materialize
from hoopline.session import collect_at_most, register_module_by_value

register_module_by_value(__name__)

# The starting rating, the maximum change per game, and the rating difference for 10:1 odds.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0
MAX_GAME_DAYS = 100_000

_TEAM_KEY = ("league_id", "team_id")
_REPLAY_SCHEMA = """league_id string, team_id bigint, games bigint, rating double, peak_rating double,
    change double"""

Numbers = TypeVar("Numbers", np.ndarray, Column)


def _compute_rating_delta(
    result: Numbers, games: Numbers, rating_diff: Numbers, tanh: Callable
) -> Numbers:
    """Compute ``team_a``'s rating change from one day's ``games``, for arrays or columns."""
    expected_above_half = tanh(rating_diff * (math.log(10) / RATING_SCALE / 2)) / 2
    return K_FACTOR * (result - games * expected_above_half)


def _replay_block(pairs: pd.DataFrame) -> pd.DataFrame:
    """Replay all leagues in a block together, starting from ratings ``start_a`` and ``start_b``."""
    teams, pairs = index_teams(pairs, ["league_id"])
    a, b, games, result = (
        pairs[name].to_numpy() for name in ("a", "b", "games", "result")
    )
    start_rating = np.empty(len(teams))
    start_rating[a], start_rating[b] = pairs["start_a"], pairs["start_b"]
    rating = start_rating.copy()
    peak = start_rating.copy()
    for _, day_rows in sorted(pairs.groupby("day").indices.items()):
        delta = _compute_rating_delta(
            result[day_rows],
            games[day_rows],
            rating[a[day_rows]] - rating[b[day_rows]],
            np.tanh,
        )
        active_teams = np.concatenate([a[day_rows], b[day_rows]])
        np.add.at(rating, active_teams, np.concatenate([delta, -delta]))
        peak[active_teams] = np.maximum(peak[active_teams], rating[active_teams])
    games_played = np.bincount(np.concatenate([a, b]), np.tile(games, 2)).astype(
        "int64"
    )
    return teams.assign(
        games=games_played,
        rating=rating,
        peak_rating=peak,
        change=rating - start_rating,
    )


def _split_day_ranges(pairs: DataFrame, max_pairs: int) -> list[tuple[int, int]]:
    """Return inclusive day ranges that span one day or hold at most ``max_pairs`` per league."""
    daily_max_counts = (
        pairs.groupBy("day", "league_id").count().groupBy("day").agg(F.max("count"))
    )
    day_ranges, remaining_capacity = [], 0
    for day, size in sorted(
        collect_at_most(daily_max_counts, MAX_GAME_DAYS, "game days")
    ):
        if size <= remaining_capacity:
            day_ranges[-1], remaining_capacity = (
                day_ranges[-1][0],
                day,
            ), remaining_capacity - size
        else:
            day_ranges.append((day, day))
            remaining_capacity = max_pairs - size
    return day_ranges


def _compute_range_deltas(
    pairs: DataFrame, ratings: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Compute each team's ``games`` and ``rating`` deltas, plus its peak for a multi-day range."""
    range_pairs = pairs.where(F.col("day").between(first_day, last_day))
    for side in ("a", "b"):
        team_col = f"team_{side}"
        start_col = f"start_{side}"
        start_ratings = ratings.selectExpr(
            "league_id", f"team_id AS {team_col}", f"rating AS {start_col}"
        )
        range_pairs = range_pairs.join(start_ratings, ["league_id", team_col])
    if first_day < last_day:
        replayed = range_pairs.groupBy("league_id").applyInPandas(
            _replay_block, _REPLAY_SCHEMA
        )
        return replayed.selectExpr(
            *_TEAM_KEY, "games", "change AS rating", "peak_rating"
        )
    delta = _compute_rating_delta(
        F.col("result"), F.col("games"), F.expr("start_a - start_b"), F.tanh
    )
    team_deltas = unpivot_team_pairs(range_pairs.withColumn("result", delta))
    return team_deltas.selectExpr(*_TEAM_KEY, "games", "own_result AS rating")


def _replay_by_day_range(pairs: DataFrame, max_pairs: int) -> DataFrame:
    pairs = materialize(pairs.orderBy("day", "block"))
    initial_state = {
        "games": F.lit(0),
        "rating": F.lit(INITIAL_RATING),
        "peak_rating": F.lit(INITIAL_RATING),
    }
    ratings = (
        unpivot_team_pairs(pairs)
        .select(*_TEAM_KEY)
        .distinct()
        .withColumns(initial_state)
    )
    for first_day, last_day in _split_day_ranges(pairs, max_pairs):
        deltas = _compute_range_deltas(pairs, ratings, first_day, last_day)
        ratings = materialize(
            ratings.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*_TEAM_KEY)
            .agg(
                F.sum("games").alias("games"),
                F.sum("rating").alias("rating"),
                F.greatest(F.max("peak_rating"), F.sum("rating")).alias("peak_rating"),
            )
        )
    return ratings


def replay_elo(pairs: DataFrame, max_league_pairs: int) -> DataFrame:
    """Compute ``games``, final ``rating`` and ``peak_rating`` over all days per league and team.

    ``pairs`` must be materialized, with one row per ``league_id``, ``day``, ``team_a`` and
    ``team_b``, holding the number of ``games`` and ``team_a``'s ``result``: (wins - losses) / 2.
    """
    pairs, any_split = assign_blocks(pairs, ["league_id"], max_league_pairs)
    ratings = (
        pairs.where("pieces = 1")
        .withColumns(
            {"start_a": F.lit(INITIAL_RATING), "start_b": F.lit(INITIAL_RATING)}
        )
        .groupBy("block")
        .applyInPandas(_replay_block, _REPLAY_SCHEMA)
        .drop("change")
    )
    if not any_split:
        return ratings
    return ratings.unionByName(
        _replay_by_day_range(pairs.where("pieces > 1"), max_league_pairs)
    )
