"""Building matchup rows that pair each team with its opponent in a game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHUP_KEY = ("game_id", "team_id", "team_id_opp")
MATCHUP_ORDER = ("game_date", *MATCHUP_KEY)


def build_matchups(
    team_stats: DataFrame, *columns: Column | str, opponent: Sequence[str] = ()
) -> DataFrame:
    """Build one row per game, team and opponent, labelled with ``win`` and ``point_diff``.

    Rows contain the key, ``game_date``, ``points`` and ``points_opp``, the team's own ``columns``,
    and an ``_opp`` copy of those named in ``opponent``. A tie or a missing score sets ``win`` to 0,
    and teams without an opponent are dropped.

    A game's two or three distinct team rows are collected in a single shuffle, about twice as fast
    as deduplicating and then self-joining. Partial aggregation drops duplicates before the shuffle.
    """
    team_rows = team_stats.select("game_id", "team_id", "game_date", "points", *columns)
    teams_by_game = team_rows.groupBy("game_id").agg(
        F.collect_set(F.struct(*team_rows.columns[1:])).alias("sides")
    )
    return (
        teams_by_game.selectExpr("game_id", "sides", "explode(sides) AS own")
        .selectExpr("game_id", "own", "explode(sides) AS other")
        .filter("own.team_id != other.team_id")
        .selectExpr(
            "game_id",
            "own.*",
            *[
                f"other.{name} AS {name}_opp"
                for name in ("team_id", "points", *opponent)
            ],
            "if(own.points > other.points, 1, 0) AS win",
            "own.points - other.points AS point_diff",
        )
    )


def build_scored_matchups(team_stats: DataFrame, *columns: Column | str) -> DataFrame:
    """Build the matchup rows in which both teams have non-null points."""
    return build_matchups(team_stats.filter(F.col("points").isNotNull()), *columns)


def build_two_team_games(team_stats: DataFrame) -> DataFrame:
    """Build one row per game that has exactly two teams, both with non-null points.

    ``team_a`` is the lower team id, and ``margin`` is its points minus those of ``team_b``.
    """
    game_cols = ["game_id", "league_id", "season_year", "game_date"]
    margin = F.min_by("points", "team_id") - F.max_by("points", "team_id")
    return (
        team_stats.select(*game_cols, "team_id", "points")
        .distinct()
        .groupBy(*game_cols)
        .agg(
            F.count("*").alias("teams"),
            F.min("team_id").alias("team_a"),
            F.max("team_id").alias("team_b"),
            margin.alias("margin"),
        )
        .filter("teams = 2 AND margin IS NOT NULL")
        .drop("teams")
    )


def unpivot_team_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair to two (``team_id``, ``own_result``) rows, negating for ``team_b``."""
    return pairs.selectExpr(
        "*", "stack(2, team_a, result, team_b, -result) AS (team_id, own_result)"
    )
