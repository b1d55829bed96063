"""Jobs that write the career tables and export player profiles."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.analytics.careers import (
    compute_career_totals,
    find_players_without_profile,
    build_player_profiles,
)
from hoopline.functions.numbers import sum_or_zero
from hoopline.operators.latest import get_latest_player_fetches
from hoopline.scratch import materialize
from hoopline.session import run_concurrently
from hoopline.sources.exports import write_profiles
from hoopline.sources.landed import filter_by_league
from hoopline.sources.people import (
    get_active_players,
    get_active_season_stats,
    rename_roster_columns,
)
from hoopline.sources.tables import Table
from hoopline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _overwrite_or_upsert(
    table: Table, rows: DataFrame, roster: DataFrame, league: str | None
) -> None:
    if league is None:
        table.overwrite(rows)
    else:
        table.replace(rows, ["player_id"], rename_roster_columns(roster))


def refresh_careers(
    warehouse: Warehouse,
    roster: DataFrame,
    career_lines: DataFrame,
    league: str | None = None,
) -> int:
    """Rebuild active players' season stats and career totals, and return the active player count.

    If ``league`` is set, players in other leagues are left unchanged. If there are no season stats
    at all, the feed has probably failed, so both tables are left unchanged.
    """
    roster = filter_by_league(roster, league)
    seasons_table = warehouse.player_career_season_stats
    totals_table = warehouse.player_career_totals
    season_stats_df = materialize(get_active_season_stats(roster, career_lines))
    if (season_stats_df if league is None else career_lines).isEmpty():
        writes = [seasons_table.create, totals_table.create]
    else:
        totals_df = materialize(compute_career_totals(season_stats_df))
        totals_table.check_key(totals_df)
        writes = [
            partial(
                _overwrite_or_upsert, seasons_table, season_stats_df, roster, league
            ),
            partial(_overwrite_or_upsert, totals_table, totals_df, roster, league),
        ]
    run_concurrently(warehouse.spark, writes)
    active_count = get_active_players(roster).count()
    log.info("careers refreshed for %d active players", active_count)
    return active_count


def upsert_careers(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Replace all season stats and totals for the players in a fetched batch; return their IDs."""
    latest_df = materialize(get_latest_player_fetches(batch_df))
    totals_df = latest_df.groupBy("player_id").agg(
        F.count("*").alias("lines"),
        *[sum_or_zero(name).alias(name) for name in ("gp", "pts", "reb", "ast")],
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.career_lines.replace, latest_df, ["player_id"]),
            partial(warehouse.career_line_totals.replace, totals_df, ["player_id"]),
        ],
    )
    return totals_df.select("player_id")


def export_profiles(
    warehouse: Warehouse,
    roster: DataFrame,
    player_bios: DataFrame,
    league: str | None = None,
) -> None:
    """Export active players' profiles to CSV and record skipped players in ``skipped_profiles``.

    If ``league`` is set, players in other leagues are left unchanged. The CSV is generated from the
    ``exported_profiles`` table, so an interrupted export does not lose any profiles.
    """
    roster = filter_by_league(roster, league)
    profiles_table = warehouse.exported_profiles
    skipped_df = find_players_without_profile(roster, player_bios)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                _overwrite_or_upsert,
                profiles_table,
                build_player_profiles(roster, player_bios),
                roster,
                league,
            ),
            partial(
                _overwrite_or_upsert,
                warehouse.skipped_profiles,
                skipped_df,
                roster,
                league,
            ),
        ],
    )
    write_profiles(profiles_table.read(), warehouse.folder)
