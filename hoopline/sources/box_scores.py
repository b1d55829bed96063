"""Build typed player and team rows from box-score replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.dates import season_year
from hoopline.functions.nested import deduplicate_by_id, flatten_columns
from hoopline.schemas import METRICS
from hoopline.sources import box_layouts as layouts
from hoopline.sources.box_replies import (
    decode_valid_replies,
    get_latest_content,
    get_latest_replies,
    validate_replies,
)

NESTED_ENDPOINTS = ("traditional", "advanced")


def explode_players(box_scores: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each ``players`` array into one row per non-null player ID, keeping ``columns``."""
    return box_scores.select(
        *columns, F.inline(deduplicate_by_id(F.col("players"), "player_id"))
    )


def explode_teams(box_scores: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each ``teams`` array into one row per non-null team ID, keeping ``columns``."""
    return box_scores.select(
        *columns, F.inline(deduplicate_by_id(F.col("teams"), "team_id"))
    )


def build_line_columns(endpoints: Sequence[str]) -> dict[str, Column]:
    """Build the columns that ``explode_players`` and ``explode_teams`` need from ``endpoints``."""
    return {
        "players": layouts.player_lines(endpoints),
        "teams": layouts.team_lines(endpoints),
    }


def build_unified_player_lines(replies: DataFrame) -> DataFrame:
    """Return player stat lines from the latest valid reply per game and layout, in one schema."""
    endpoints = layouts.LINE_ENDPOINTS
    box_scores = get_latest_replies(
        decode_valid_replies(
            replies, endpoints, players=layouts.player_lines(endpoints)
        )
    )
    return explode_players(box_scores, "game_id", "endpoint")


def build_unified_team_lines(replies: DataFrame) -> DataFrame:
    """Return team stat lines from the latest valid reply per game and layout, in one schema."""
    endpoints = layouts.LINE_ENDPOINTS
    box_scores = get_latest_replies(
        decode_valid_replies(replies, endpoints, teams=layouts.team_lines(endpoints))
    )
    return explode_teams(box_scores, "game_id", "endpoint")


def side_content() -> dict[str, Column]:
    """Build the columns that ``build_side_rows`` needs from nested replies."""
    return {
        "traditional": layouts.extract_nested_teams(
            "traditional", layouts.TEAM_STATISTICS
        ),
        "advanced": layouts.extract_nested_teams(
            "advanced", layouts.ADVANCED_STATISTICS
        ),
    }


def build_side_rows(valid_replies: DataFrame) -> DataFrame:
    """Build home and away rows from the latest replies of each game that has a traditional reply.

    Advanced metrics are matched by side, because the team IDs in advanced replies can be wrong.
    """
    games = valid_replies.groupBy("game_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        *[get_latest_content(name, name).alias(name) for name in NESTED_ENDPOINTS],
        *[
            get_latest_content(name, "reply_id").alias(f"{name}_reply_id")
            for name in NESTED_ENDPOINTS
        ],
    )
    sides = games.select("*", F.posexplode("traditional").alias("position", "side"))
    return sides.selectExpr(
        *games.drop(*NESTED_ENDPOINTS).columns,
        "side.*",
        "advanced[position].minutes AS minutes_adv",
        *[f"advanced[position].{metric} AS {metric}" for metric in METRICS],
    ).withColumnRenamed("minutes", "minutes_played")


def select_game_calendar(games: DataFrame) -> DataFrame:
    """Select the league, season year and date of each completed game."""
    return games.select(
        "game_id",
        "league_id",
        season_year(F.col("season")).alias("season_year"),
        "game_date",
    )


def build_dated_team_stats(valid_replies: DataFrame, games: DataFrame) -> DataFrame:
    """Build home and away rows for completed ``games`` from replies decoded with ``side_content``."""
    return build_side_rows(valid_replies).join(select_game_calendar(games), "game_id")


def team_stats(replies: DataFrame, games: DataFrame) -> DataFrame:
    """Return counting stats and advanced metrics per side for ``games`` that have a box score."""
    return build_dated_team_stats(
        decode_valid_replies(replies, NESTED_ENDPOINTS, **side_content()), games
    )


def build_wide_player_columns() -> dict[str, Column]:
    """Build the columns that ``build_wide_player_rows`` needs from nested replies."""
    return {
        "players": layouts.extract_nested_players(
            "traditional", layouts.PLAYER_STATISTICS
        ),
        "advanced_players": layouts.extract_nested_players(
            "advanced", layouts.ADVANCED_STATISTICS
        ),
    }


def wide_content() -> dict[str, Column]:
    """Build the columns that the wide player and team tables need from nested replies."""
    return {**build_wide_player_columns(), "teams": layouts.extract_wide_teams()}


def validate_nested_replies(replies: DataFrame) -> DataFrame:
    """Validate nested replies and decode all columns needed by the wide and modelling tables."""
    return validate_replies(
        replies, NESTED_ENDPOINTS, **wide_content(), **side_content()
    )


def build_wide_player_rows(games: DataFrame) -> DataFrame:
    """Build one row per game and player, with ``statistics_*`` and ``statistics_adv_*`` columns.

    Both player arrays for a game are in the same row, so they are matched without a shuffle.
    """
    advanced_players = F.col("advanced_players")

    def add_advanced_stats(player: Column) -> Column:
        position = (
            F.array_position(advanced_players["player_id"], player["player_id"]).cast(
                "int"
            )
            - 1
        )
        return player.withField(
            "statistics_adv", F.get(advanced_players, position)["statistics"]
        )

    merged = games.select(
        "game_id", F.transform("players", add_advanced_stats).alias("players")
    )
    players = explode_players(merged, "game_id")
    return players.select(*flatten_columns(players.schema))
