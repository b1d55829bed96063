"""Prepare the roster, season statistics and player biographies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.dates import FIRST_FOUR_DIGITS, season_label, season_year
from hoopline.operators.latest import get_latest_player_fetches, get_first_n_per_key


def rename_roster_columns(roster: DataFrame) -> DataFrame:
    """Select and rename roster columns to match the other tables."""
    return roster.selectExpr(
        "person_id AS player_id", "display_first_last AS player_name", "league_id"
    )


def get_active_players(roster: DataFrame) -> DataFrame:
    return rename_roster_columns(roster.filter("is_active"))


def get_season_stats(
    career_lines: DataFrame, year_pattern: str = FIRST_FOUR_DIGITS
) -> DataFrame:
    """Return the stat lines from each player's latest fetch, adding the season year and label.

    Rows whose ``season_id`` has no parsable year are dropped.
    """
    return (
        get_latest_player_fetches(career_lines)
        .withColumn("season_year", season_year(F.col("season_id"), year_pattern))
        .filter(F.col("season_year").isNotNull())
        .withColumn("season_format", season_label(F.col("season_year")))
    )


def get_active_season_stats(roster: DataFrame, career_lines: DataFrame) -> DataFrame:
    """Return the ``get_season_stats`` rows for active players, with their names."""
    return get_season_stats(career_lines).join(
        get_active_players(roster).drop("league_id"), "player_id"
    )


def get_active_biographies(roster: DataFrame, player_bios: DataFrame) -> DataFrame:
    """Left join active players to their latest biography's first row and add ``has_biography``."""
    latest_bios = get_first_n_per_key(
        player_bios, ["player_id"], [F.desc("fetched_at"), F.abs("row_no")], 1, "rank"
    )
    biographies = latest_bios.filter("row_no = 0").drop("rank")
    return (
        get_active_players(roster)
        .join(biographies, "player_id", "left")
        .withColumn("has_biography", F.col("row_no").isNotNull())
    )
