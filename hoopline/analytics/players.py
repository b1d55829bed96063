"""Player reports built from stored box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.features.players import (
    HEADLINE_STATISTICS,
    QUALIFYING_GAMES,
    get_appearances,
    build_standardized_profiles,
)
from hoopline.functions.numbers import parsed_minutes, readable_minutes
from hoopline.operators.joins import prepare_skew_lookup, semi_join
from hoopline.operators.latest import latest_loads, get_first_n_per_key
from hoopline.operators.neighbours import find_nearest_neighbours
from hoopline.sources.people import rename_roster_columns

DOUBLE_DOUBLE_STATISTICS = ("pts", "reb", "ast", "stl", "blk")


def parse_player_minutes(player_box: DataFrame) -> DataFrame:
    """Parse each player row's minutes as a number. ``readable`` flags whether parsing succeeded."""
    minutes = readable_minutes(F.col("minutes_played"))
    return latest_loads(player_box, "player_id", "minutes_played").select(
        "game_id",
        "player_id",
        "minutes_played",
        F.coalesce(minutes, F.lit(0.0)).alias("minutes_value"),
        minutes.isNotNull().alias("readable"),
    )


def compute_player_averages(player_box: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each player's per-game averages, points per 36 minutes and double-doubles."""
    double_digit_count_expr = " + ".join(
        f"if({name} >= 10, 1, 0)" for name in DOUBLE_DOUBLE_STATISTICS
    )
    summary_df = (
        get_appearances(player_box, "minutes_played", *DOUBLE_DOUBLE_STATISTICS)
        .withColumn("minutes", parsed_minutes(F.col("minutes_played")))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            F.sum("minutes").alias("total_minutes"),
            *[F.avg(name).alias(f"{name}_per_game") for name in HEADLINE_STATISTICS],
            F.expr(
                "try_divide(36 * sum(if(minutes > 0, pts, 0)), sum(minutes)) AS pts_per_36"
            ),
            F.expr(f"count_if({double_digit_count_expr} >= 2) AS double_doubles"),
        )
    )
    return (
        rename_roster_columns(roster)
        .drop("league_id")
        .join(summary_df, "player_id", "right")
    )


def rank_league_leaders(
    player_box: DataFrame, top_n: int = 10, min_games: int = QUALIFYING_GAMES
) -> DataFrame:
    """Rank each league's top qualifying players in points, rebounds and assists per game."""
    stat_structs = [
        F.struct(
            F.lit(name).alias("statistic"),
            F.count(name).alias("games"),
            F.sum(name).alias("stat_total"),
        )
        for name in HEADLINE_STATISTICS
    ]
    qualified_df = (
        latest_loads(player_box, "player_id", "league_id", *HEADLINE_STATISTICS)
        .groupBy("league_id", "player_id")
        .agg(F.array(*stat_structs).alias("totals"))
        .select("league_id", "player_id", F.inline("totals"))
        .filter(F.col("games") >= min_games)
        .withColumn("per_game", F.col("stat_total") / F.col("games"))
    )
    rank_order = [F.desc("per_game"), F.desc("stat_total"), "player_id"]
    leaders_df = get_first_n_per_key(
        qualified_df, ["league_id", "statistic"], rank_order, top_n, "leader_rank"
    )
    return leaders_df.select(
        "league_id",
        "statistic",
        "leader_rank",
        "player_id",
        "games",
        "stat_total",
        "per_game",
    )


def compute_absence_impact(player_box: DataFrame, team_games: DataFrame) -> DataFrame:
    """Compute each team's record with and without each of its players.

    The record without a player is the team total minus the record with them, which avoids joining
    players to the games they missed.
    """
    team_game_keys = ["game_id", "team_id"]
    team_keys = ["league_id", "team_id"]
    appearances_df = get_appearances(player_box, "team_id").select(
        *team_game_keys, "player_id"
    )
    results_df = latest_loads(team_games, *team_keys, "wl").filter(
        F.col("wl").isin("W", "L")
    )
    game_count = F.count("*")
    win_count = F.count_if(F.col("wl") == "W")
    team_totals_df = (
        semi_join(results_df, appearances_df, team_game_keys)
        .groupBy(*team_keys)
        .agg(game_count.alias("games"), win_count.alias("wins"))
    )
    return (
        results_df.join(appearances_df, team_game_keys)
        .groupBy(*team_keys, "player_id")
        .agg(game_count.alias("games_with"), win_count.alias("wins_with"))
        .join(prepare_skew_lookup(team_totals_df), team_keys)
        .selectExpr(
            "* EXCEPT (games, wins)",
            "games - games_with AS games_without",
            "wins - wins_with AS wins_without",
            "wins_with / games_with AS win_rate_with",
            "try_divide(wins_without, games_without) AS win_rate_without",
        )
    )


def find_similar_players(player_box: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each qualifying player's nearest neighbours by per-game profile, across all leagues."""
    return find_nearest_neighbours(
        build_standardized_profiles(player_box), "player_id", "profile", num_neighbours
    )
