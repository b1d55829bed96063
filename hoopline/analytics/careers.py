"""Career totals, season-by-season progression and player profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.numbers import (
    calendar_year,
    height_inches,
    plain_number,
    sum_or_zero,
    two_decimals,
)
from hoopline.sources.people import get_active_biographies, get_season_stats

# Team abbreviation that marks a traded player's season-total row.
SEASON_TOTAL_CODE = "TOT"


def compute_career_totals(
    season_stats: DataFrame, skip_total_lines: bool = False
) -> DataFrame:
    """Aggregate ``season_stats`` by player ID and name into career totals and points per game.

    All rows are included by default, so a traded player's season is double-counted: once in the
    per-team rows and once in the season-total row. ``skip_total_lines`` excludes the total rows.
    """
    if skip_total_lines:
        season_stats = season_stats.filter(
            ~F.col("team_abbreviation").eqNullSafe(SEASON_TOTAL_CODE)
        )
    return (
        season_stats.groupBy("player_id", "player_name")
        .agg(
            sum_or_zero("gp").alias("games_played"),
            *[sum_or_zero(name).alias(name) for name in ("pts", "reb", "ast")],
        )
        .withColumn("pts_per_game", two_decimals(F.try_divide("pts", "games_played")))
    )


def compute_career_progression(career_lines: DataFrame) -> DataFrame:
    """Compute games, points and their running totals per player and season.

    To avoid double-counting, a season-total row is used only if the season has no per-team rows.
    """
    is_total = F.col("team_abbreviation").eqNullSafe(SEASON_TOTAL_CODE)
    season_aggs = [
        F.coalesce(
            F.when(F.bool_and(is_total), F.min_by(name, "line_no")),
            sum_or_zero(F.when(~is_total, F.col(name))),
        ).alias(name)
        for name in ("gp", "pts")
    ]
    seasons_df = (
        get_season_stats(career_lines)
        .groupBy("player_id", "season_year")
        .agg(*season_aggs)
    )
    career_window = Window.partitionBy("player_id").orderBy("season_year")
    return seasons_df.select(
        "player_id",
        "season_year",
        F.row_number().over(career_window).alias("season_no"),
        "gp",
        "pts",
        F.try_divide("pts", "gp").alias("pts_per_game"),
        F.sum("gp").over(career_window).alias("career_gp"),
        F.sum("pts").over(career_window).alias("career_pts"),
    )


def _get_profiles_with_exclusion_reason(
    roster: DataFrame, player_bios: DataFrame
) -> DataFrame:
    tenure = calendar_year(F.col("to_year")) - calendar_year(F.col("from_year")) + 1
    reason = F.when(~F.col("has_biography"), "no_biography").when(
        tenure.isNull(), "unreadable_years"
    )
    return get_active_biographies(roster, player_bios).withColumns(
        {"years_in_league": tenure, "reason": reason}
    )


def build_player_profiles(roster: DataFrame, player_bios: DataFrame) -> DataFrame:
    """Build a profile for each active player whose years in the league are known.

    Height is prefixed with an apostrophe so spreadsheets do not parse ``6-9`` as a date.
    """
    return (
        _get_profiles_with_exclusion_reason(roster, player_bios)
        .filter("reason IS NULL")
        .select(
            "player_id",
            "player_name",
            "team_name",
            "player_position",
            F.concat(F.lit("'"), "height").alias("height"),
            "weight",
            "country",
            F.col("birthdate").alias("dob"),
            F.col("draft_year").alias("draft_class"),
            "years_in_league",
        )
    )


def find_players_without_profile(
    roster: DataFrame, player_bios: DataFrame
) -> DataFrame:
    """Return the active players excluded by ``build_player_profiles``, with the ``reason``."""
    excluded_df = _get_profiles_with_exclusion_reason(roster, player_bios).filter(
        "reason IS NOT NULL"
    )
    return excluded_df.select("player_id", "player_name", "reason")


def compute_size_by_position(roster: DataFrame, player_bios: DataFrame) -> DataFrame:
    """Compute the mean height and weight of active players by league and position."""
    position = F.coalesce(
        F.nullif(F.lower(F.trim("player_position")), F.lit("")), F.lit("unknown")
    )
    return (
        get_active_biographies(roster, player_bios)
        .filter("has_biography")
        .select(
            "league_id",
            position.alias("player_position"),
            height_inches(F.col("height")).alias("inches"),
            plain_number(F.col("weight")).alias("pounds"),
        )
        .groupBy("league_id", "player_position")
        .agg(
            F.count("*").alias("players"),
            F.count("inches").alias("heights"),
            F.avg("inches").alias("mean_height_inches"),
            F.count("pounds").alias("weights"),
            F.avg("pounds").alias("mean_weight"),
        )
    )
