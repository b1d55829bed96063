"""Team ratings adjusted for opponent strength."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.blocks import MAX_LEAGUE_PAIRS
from hoopline.operators.elo import replay_elo
from hoopline.operators.matchups import unpivot_team_pairs, build_two_team_games
from hoopline.operators.paired_ratings import RatingModel, fit_ratings
from hoopline.scratch import checkpointed

RIDGE_ON_MARGINS = RatingModel(logistic=False, prior_games=1, tolerance=1e-7)
BRADLEY_TERRY = RatingModel(logistic=True, prior_games=2, tolerance=1e-5)


def _aggregate_team_pairs(
    team_stats: DataFrame, extra_keys: Sequence[str], result: Column
) -> DataFrame:
    """Count games and sum the ``result`` of ``team_a`` by league, ``extra_keys`` and team pair."""
    return (
        build_two_team_games(team_stats)
        .groupBy("league_id", *extra_keys, "team_a", "team_b")
        .agg(F.count("*").alias("games"), F.sum(result).cast("double").alias("result"))
    )


def _centered_win_indicator() -> Column:
    return F.signum("margin") / 2


def compute_schedule_adjusted_ratings(
    team_stats: DataFrame, max_league_pairs: int = MAX_LEAGUE_PAIRS
) -> DataFrame:
    """Compute the expected margin against an average opponent per league, season and team."""
    group_keys = ["league_id", "season_year"]
    pairs_df = checkpointed(
        _aggregate_team_pairs(team_stats, ["season_year"], F.col("margin"))
    )
    ratings_df = fit_ratings(pairs_df, group_keys, RIDGE_ON_MARGINS, max_league_pairs)
    team_totals_df = (
        unpivot_team_pairs(pairs_df)
        .groupBy(*group_keys, "team_id")
        .agg(F.sum("games").alias("games"), F.sum("own_result").alias("margin"))
    )
    # At convergence, rating * (games + prior) = margin + sum of opponent ratings.
    opponent_rating_sum = F.col("rating") * (
        F.col("games") + RIDGE_ON_MARGINS.prior_games
    ) - F.col("margin")
    return team_totals_df.join(ratings_df, [*group_keys, "team_id"]).select(
        *group_keys,
        "team_id",
        "games",
        (F.col("margin") / F.col("games")).alias("mean_margin"),
        "rating",
        (opponent_rating_sum / F.col("games")).alias("schedule_strength"),
    )


def compute_cross_league_ratings(
    team_stats: DataFrame, max_league_pairs: int = MAX_LEAGUE_PAIRS
) -> DataFrame:
    """Compute Bradley-Terry strength per season and team, on a common scale across leagues.

    A team of strength s beats one of strength t with probability s / (s + t).
    """
    pairs_df = checkpointed(
        _aggregate_team_pairs(team_stats, ["season_year"], _centered_win_indicator())
    )
    ratings_df = fit_ratings(pairs_df, ["season_year"], BRADLEY_TERRY, max_league_pairs)
    team_totals_df = (
        unpivot_team_pairs(pairs_df)
        .groupBy("season_year", "team_id")
        .agg(
            F.sum("games").alias("games"),
            F.sum(F.col("own_result") + F.col("games") / 2).alias("win_credit"),
        )
    )
    strengths_df = ratings_df.select(
        "season_year", "team_id", F.exp("rating").alias("strength")
    )
    return team_totals_df.join(strengths_df, ["season_year", "team_id"])


def compute_elo_ratings(
    team_stats: DataFrame, max_league_pairs: int = MAX_LEAGUE_PAIRS
) -> DataFrame:
    """Compute final and peak Elo ratings per league and team. Updates are batched by day."""
    pairs_df = _aggregate_team_pairs(
        team_stats, ["game_date"], _centered_win_indicator()
    )
    daily_pairs_df = checkpointed(
        pairs_df.withColumn("day", F.unix_date("game_date")).drop("game_date")
    )
    return replay_elo(daily_pairs_df, max_league_pairs)
