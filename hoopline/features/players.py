"""Features derived from player box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.numbers import parsed_minutes
from hoopline.operators.latest import latest_loads
from hoopline.operators.timeline import Timeline
from hoopline.scratch import checkpointed

PLAYER_FORM_GAMES = 5
QUALIFYING_GAMES = 10
HEADLINE_STATISTICS = ("pts", "reb", "ast")
PROFILE_STATISTICS = (*HEADLINE_STATISTICS, "stl", "blk", "tov")


def get_appearances(player_boxscores: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the records of players who played, taken from each game's latest load.

    The result includes ``player_id``, ``pts`` and ``extra_cols``.
    """
    latest_df = latest_loads(
        player_boxscores, *dict.fromkeys(["player_id", "pts", *extra_cols])
    )
    return latest_df.filter(F.col("pts").isNotNull())


def _build_player_timeline(player_boxscores: DataFrame) -> Timeline:
    return Timeline.of(player_boxscores, ["player_id"], ["game_date", "game_id"])


def compute_lineup_form(
    player_boxscores: DataFrame, window_size: int = PLAYER_FORM_GAMES
) -> DataFrame:
    """Sum the form of the players who played, grouped by game and team.

    A player's form is the mean over up to ``window_size`` prior appearances for any team.
    """
    appearances_df = get_appearances(
        player_boxscores, "team_id", "game_date", *HEADLINE_STATISTICS
    ).fillna(0)
    form_aggs = {f"{name}_form": ("avg", name) for name in HEADLINE_STATISTICS}
    player_form_df = _build_player_timeline(player_boxscores).trailing(
        appearances_df, window_size, {"earlier": ("count", "pts"), **form_aggs}
    )
    return (
        player_form_df.fillna(0, list(form_aggs))
        .groupBy("game_id", "team_id")
        .agg(
            F.count("*").alias("players"),
            F.count_if(F.col("earlier") == 0).alias("newcomers"),
            *[F.sum(form_col).alias(form_col) for form_col in form_aggs],
            F.max("pts_form").alias("top_pts_form"),
        )
    )


def compute_scoring_history(
    player_boxscores: DataFrame, window_size: int = PLAYER_FORM_GAMES
) -> DataFrame:
    """Return each appearance with cumulative and rolling means over the player's prior games.

    Each player's first appearance is excluded.
    """
    timeline = _build_player_timeline(player_boxscores)
    appearances_df = get_appearances(
        player_boxscores, "game_date", "minutes_played"
    ).select(
        "game_id",
        "player_id",
        "game_date",
        "pts",
        parsed_minutes(F.col("minutes_played")).alias("minutes"),
    )
    rolling_df = timeline.trailing(
        appearances_df,
        window_size,
        {"recent_mean": ("avg", "pts"), "recent_minutes": ("avg", "minutes")},
    )
    cumulative_df = timeline.running(
        rolling_df, {"games": F.lit(1), "scored": F.col("pts")}
    )
    return cumulative_df.filter("games > 1").selectExpr(
        *rolling_df.drop("minutes").columns,
        "games - 1 AS prior_games",
        "(scored - pts) / (games - 1) AS prior_mean",
    )


def build_standardized_profiles(
    player_boxscores: DataFrame, min_games: int = QUALIFYING_GAMES
) -> DataFrame:
    """Return ``games`` and a ``profile`` array of z-scored per-game means per qualifying player."""
    means_df = checkpointed(
        get_appearances(player_boxscores, *PROFILE_STATISTICS)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            *[F.avg(s).alias(s) for s in PROFILE_STATISTICS],
        )
        .filter(F.col("games") >= min_games)
        .fillna(0)
    )
    moments = means_df.agg(
        *[F.array(F.avg(s), F.stddev_pop(s)) for s in PROFILE_STATISTICS]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_STATISTICS, moments)
    ]
    return means_df.select("player_id", "games", F.array(*z_scores).alias("profile"))
