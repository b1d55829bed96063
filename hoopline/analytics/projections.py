"""Rest-of-season projections: expected wins and final standings probabilities."""

from __future__ import annotations

import zlib
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import not_matching
from hoopline.operators.latest import latest_loads
from hoopline.session import register_module_by_value, get_shuffle_partitions
from hoopline.sources.game_log import get_latest_game_log

register_module_by_value(__name__)

# Simulating 10,000 seasons keeps the standard error of every probability at or below 0.005.
BATCHES, SEASONS_PER_BATCH = 4, 2_500
MAX_DRAWS_PER_BATCH = 2_000_000

_RECORD_COLUMNS = ("played", "wins", "remaining", "expected_wins")
_SIMULATION_SCHEMA = """league_id string, team_id bigint, played bigint, wins bigint, remaining bigint,
    expected_wins double, finishes array<bigint>"""


def get_season_games(
    game_log: DataFrame, stored_team_games: DataFrame, season: str
) -> DataFrame:
    """Return the season's rows from the latest log, plus stored rows for games not among them."""
    columns = ["game_id", "team_id", "league_id", "game_date", "wl"]
    log_df = (
        get_latest_game_log(game_log).where(F.col("season") == season).select(*columns)
    )
    stored_df = latest_loads(stored_team_games, *columns[1:]).select(*columns)
    return log_df.unionByName(not_matching(stored_df, log_df, ["game_id"]))


def simulate_final_standings(
    team_games: DataFrame, as_of: date, seed: int = 42
) -> DataFrame:
    """Return the record and ``place_probability`` per league, team and ``final_place``.

    A game between two teams in the same league counts as played if it has a winner and a loser,
    and as remaining if it has no result and is dated ``as_of`` or later. Team strength is
    (wins + 1) / (losses + 1), and strength a beats b with probability a / (a + b). Teams are ranked
    by final win rate, with ties broken randomly. ``expected_wins`` is exact; the probabilities come
    from a Monte Carlo simulation of the remaining games. Batches run in parallel and are seeded,
    so results are deterministic for the same input.
    """

    def simulate_batch(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        return _simulate_seasons(pairs_pdf.sort_values(["team_a", "team_b"]), seed)

    batches_df = _aggregate_team_pairs(team_games, as_of).withColumn(
        "batch", F.explode(F.lit([*range(BATCHES)]))
    )
    return (
        batches_df.repartition(
            get_shuffle_partitions(team_games.sparkSession), "league_id", "batch"
        )
        .groupBy("league_id", "batch")
        .applyInPandas(simulate_batch, _SIMULATION_SCHEMA)
        .select("*", F.posexplode("finishes").alias("place", "seasons"))
        .groupBy("league_id", "team_id", (F.col("place") + 1).alias("final_place"))
        .agg(
            *[F.max(name).alias(name) for name in _RECORD_COLUMNS],
            (F.sum("seasons") / (BATCHES * SEASONS_PER_BATCH)).alias(
                "place_probability"
            ),
        )
    )


def _aggregate_team_pairs(team_games: DataFrame, as_of: date) -> DataFrame:
    """Count head-to-head wins and remaining games per league and team pair."""
    games_df = team_games.groupBy("game_id").agg(
        F.min("league_id").alias("league_id"),
        F.min("team_id").alias("team_a"),
        F.max("team_id").alias("team_b"),
        F.expr("count(*) = 2 AND min(league_id) = max(league_id) AS paired"),
        F.expr(
            "if(count_if(wl = 'L') = 1, max(team_id) FILTER (WHERE wl = 'W'), NULL) AS winner"
        ),
        ((F.count("wl") == 0) & (F.min("game_date") >= as_of)).alias("open"),
    )
    return (
        games_df.where("paired AND (open OR winner IS NOT NULL)")
        .groupBy("league_id", "team_a", "team_b")
        .agg(
            F.expr("count_if(winner = team_a) AS wins_a"),
            F.expr("count_if(winner = team_b) AS wins_b"),
            F.expr("count_if(open) AS remaining"),
        )
    )


def _simulate_seasons(pairs_pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Simulate one batch for a league, returning team records and rank counts (``finishes``)."""
    league_id = pairs_pdf["league_id"].iloc[0]
    batch = pairs_pdf["batch"].iloc[0]
    team_ids, team_indices = np.unique(
        pairs_pdf[["team_a", "team_b"]].to_numpy(), return_inverse=True
    )
    idx_a, idx_b = team_indices.reshape(-1, 2).T

    def sum_by_team(values_a: np.ndarray, values_b: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(team_ids), *values_a.shape[1:]), values_a.dtype)
        np.add.at(totals, idx_a, values_a)
        np.add.at(totals, idx_b, values_b)
        return totals

    wins_a, wins_b, pair_remaining = (
        pairs_pdf[name].to_numpy() for name in ("wins_a", "wins_b", "remaining")
    )
    wins = sum_by_team(wins_a, wins_b)
    losses = sum_by_team(wins_b, wins_a)
    team_remaining = sum_by_team(pair_remaining, pair_remaining)
    strength = (wins + 1) / (losses + 1)
    idx_a, idx_b, pair_remaining = (
        idx_a[pair_remaining > 0],
        idx_b[pair_remaining > 0],
        pair_remaining[pair_remaining > 0],
    )
    win_prob = strength[idx_a] / (strength[idx_a] + strength[idx_b])

    rng = np.random.default_rng([seed, zlib.crc32(league_id.encode()), batch])
    rank_counts = np.zeros((len(team_ids), len(team_ids)), np.int64)
    chunk_size = max(1, MAX_DRAWS_PER_BATCH // (len(pair_remaining) + len(team_ids)))
    for offset in range(0, SEASONS_PER_BATCH, chunk_size):
        shape = (len(pair_remaining), min(chunk_size, SEASONS_PER_BATCH - offset))
        sampled_wins = rng.binomial(pair_remaining[:, None], win_prob[:, None], shape)
        final_wins = (
            wins + sum_by_team(sampled_wins, pair_remaining[:, None] - sampled_wins).T
        )
        win_rates = final_wins / (wins + losses + team_remaining)
        standings = np.lexsort((rng.random(win_rates.shape), -win_rates))
        np.add.at(rank_counts, (standings, np.arange(len(team_ids))), 1)
    expected_wins = wins + sum_by_team(
        pair_remaining * win_prob, pair_remaining * (1 - win_prob)
    )
    record = dict(
        zip(_RECORD_COLUMNS, (wins + losses, wins, team_remaining, expected_wins))
    )
    return pd.DataFrame(
        {
            "league_id": league_id,
            "team_id": team_ids,
            **record,
            "finishes": [*rank_counts],
        }
    )
