"""Load games and their box scores into the warehouse, replacing existing rows by game."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import semi_join, not_matching
from hoopline.operators.latest import latest_loads
from hoopline.plans.quarantine import (
    list_failed_games,
    quarantine_log_rows,
    quarantine_replies,
    relist_failed_games,
)
from hoopline.scratch import materialize
from hoopline.session import run_concurrently
from hoopline.sources import box_layouts as layouts
from hoopline.sources import box_scores
from hoopline.sources.box_replies import (
    decode_valid_replies,
    get_latest_content,
    is_valid,
    get_latest_replies,
    validate_replies_for_games,
)
from hoopline.sources.game_log import get_latest_game_log
from hoopline.sources.landed import LandingZone, filter_by_league
from hoopline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GAME_KEY = ["game_id"]
# Game-level columns included in every stored box score row.
BOX_CONTEXT_COLUMNS = ("game_id", "league_id", "game_date", "loaded_at")


@dataclass(frozen=True)
class LoadReport:
    """Counts of games in scope, loaded and skipped (no valid box score), plus the loaded IDs."""

    found: int
    loaded: int
    skipped: int
    loaded_games: DataFrame


@dataclass(frozen=True)
class RepairReport:
    """Counts of rows retained, removed as duplicates, and superseded by a later load."""

    kept: int
    repeats: int
    superseded: int


def replace_box_lines(warehouse: Warehouse, boxes: DataFrame) -> None:
    """Replace the player and team rows of each game in ``boxes``, which must be materialized."""
    players = box_scores.explode_players(boxes, *BOX_CONTEXT_COLUMNS)
    teams = box_scores.explode_teams(boxes, *BOX_CONTEXT_COLUMNS)
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.player_boxscores.replace, players, GAME_KEY, boxes),
            partial(warehouse.team_boxscores.replace, teams, GAME_KEY, boxes),
        ],
    )


def import_stored_tables(
    warehouse: Warehouse, landing: LandingZone, only_latest: bool = False
) -> None:
    """Overwrite the three game tables from earlier loads, optionally only the latest per game."""
    filter_loads = latest_loads if only_latest else lambda df: df
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.team_games.overwrite, filter_loads(landing.stored_team_games)
            ),
            partial(
                warehouse.team_boxscores.overwrite,
                filter_loads(landing.stored_team_box),
            ),
            partial(
                warehouse.player_boxscores.overwrite,
                filter_loads(landing.stored_player_box),
            ),
        ],
    )


def _build_load_report(
    job: str, found_count: int, attempted_count: int, loaded_games: DataFrame
) -> LoadReport:
    loaded_count = loaded_games.count()
    log.info(
        "%s: %d games found, %d loaded, %d skipped",
        job,
        found_count,
        loaded_count,
        attempted_count - loaded_count,
    )
    return LoadReport(
        found_count,
        loaded_count,
        attempted_count - loaded_count,
        loaded_games.select(*GAME_KEY),
    )


def _aggregate_games(log_rows: DataFrame) -> DataFrame:
    """Return one row per game. ``loaded_at`` is the latest fetch time, so reloads are idempotent."""
    return log_rows.groupBy(*GAME_KEY).agg(
        *[F.min(name).alias(name) for name in ("league_id", "season", "game_date")],
        F.max("fetched_at").alias("loaded_at"),
    )


def _parse_tabular_box_scores(
    replies: DataFrame, games: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate tabular responses; return the results and each game's latest valid response."""
    line_columns = box_scores.build_line_columns(["tabular"])
    validated = materialize(
        validate_replies_for_games(games, replies, ["tabular"], **line_columns)
    )
    return validated, materialize(
        get_latest_replies(validated.filter(is_valid())).join(games, GAME_KEY)
    )


def _replace_log_rows(
    warehouse: Warehouse, log_rows: DataFrame, games: DataFrame
) -> None:
    warehouse.team_games.replace(
        log_rows.join(games.select(*GAME_KEY, "loaded_at"), GAME_KEY), GAME_KEY
    )


def backfill_season(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    season: str,
    keep_archived: bool = False,
) -> LoadReport:
    """Load a season's game log, including unplayed games, and all available tabular box scores.

    ``keep_archived`` preserves the archived box score rows of the games in ``game_results``.
    """
    log_rows = materialize(
        get_latest_game_log(game_log).filter(F.col("season") == season)
    )
    games = materialize(_aggregate_games(log_rows))
    validated, boxes = _parse_tabular_box_scores(replies, games)
    skipped_games = games.join(boxes, GAME_KEY, "left_anti")
    archived_games = warehouse.game_results.read().filter(F.lit(keep_archived))
    run_concurrently(
        warehouse.spark,
        [
            partial(
                replace_box_lines,
                warehouse,
                boxes.join(archived_games, GAME_KEY, "left_anti"),
            ),
            partial(quarantine_log_rows, warehouse, game_log),
            partial(quarantine_replies, warehouse, validated),
            partial(list_failed_games, warehouse, "backfill", [season], skipped_games),
        ],
    )
    _replace_log_rows(warehouse, log_rows, games)
    game_count = games.count()
    return _build_load_report("backfill", game_count, game_count, boxes)


def load_missing_games(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    season: str,
    cutoff: date,
) -> LoadReport:
    """Incrementally load missing games on or after ``cutoff`` that have a tabular box score.

    A game counts as loaded once it is in ``team_games``. That table is written last, so the next
    run retries any game that was skipped or only partially written.
    """
    in_scope = (F.col("season") == season) & (F.col("game_date") >= cutoff)
    log_rows = materialize(get_latest_game_log(game_log).filter(in_scope))
    games = _aggregate_games(log_rows)
    missing_games = materialize(
        not_matching(games, warehouse.team_games.read(), GAME_KEY)
    )
    _, boxes = _parse_tabular_box_scores(replies, missing_games)
    report = _build_load_report("catch-up", games.count(), missing_games.count(), boxes)
    if report.loaded:
        replace_box_lines(warehouse, boxes)
        _replace_log_rows(warehouse, log_rows, boxes)
    return report


def find_teams_missing_results(warehouse: Warehouse) -> DataFrame:
    """Return the ``team_id`` of each ``team_games`` row with a null result."""
    return warehouse.team_games.read().filter("wl IS NULL").select("team_id")


def reload_teams(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    season: str,
    teams: DataFrame,
) -> DataFrame:
    """Reload a season's games for each ``team_id`` in ``teams``; return the log rows written.

    Opponents' log rows are unchanged, but a valid box score replaces both teams' box score rows.
    ``team_games`` is written last, so ``teams`` can safely be derived from its bad rows.
    """
    season_log = materialize(
        get_latest_game_log(game_log).filter(F.col("season") == season)
    )
    log_rows = materialize(semi_join(season_log, teams, ["team_id"]))
    games = materialize(_aggregate_games(semi_join(season_log, log_rows, GAME_KEY)))
    validated, boxes = _parse_tabular_box_scores(replies, games)
    skipped_games = games.join(boxes, GAME_KEY, "left_anti")
    run_concurrently(
        warehouse.spark,
        [
            partial(replace_box_lines, warehouse, boxes),
            partial(quarantine_replies, warehouse, validated),
            partial(
                relist_failed_games, warehouse, "team_reload", games, skipped_games
            ),
        ],
    )
    timestamped_rows = log_rows.join(games.select(*GAME_KEY, "loaded_at"), GAME_KEY)
    warehouse.team_games.replace(timestamped_rows, warehouse.team_games.spec.key)
    return log_rows


def get_season_games(game_log: DataFrame, season: str) -> DataFrame:
    """Return every game ever logged in ``season``, with its minimum ``league_id``."""
    season_log = game_log.filter(F.col("season") == season)
    return season_log.groupBy(*GAME_KEY, "season").agg(
        F.min("league_id").alias("league_id")
    )


def load_advanced(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    season: str,
    league: str | None = None,
) -> LoadReport:
    """Load a season's wide player and team tables from the traditional and advanced responses.

    If ``league`` is given, games in other leagues are unchanged.
    """
    games = materialize(filter_by_league(get_season_games(game_log, season), league))
    content_columns = box_scores.wide_content()
    validated = materialize(
        validate_replies_for_games(
            games, replies, box_scores.NESTED_ENDPOINTS, **content_columns
        )
    )
    boxes = materialize(
        validated.filter(is_valid())
        .groupBy(*GAME_KEY)
        .agg(
            get_latest_content("traditional", "players").alias("players"),
            get_latest_content("traditional", "teams").alias("teams"),
            get_latest_content("advanced", "advanced_players").alias(
                "advanced_players"
            ),
        )
        .filter(F.col("teams").isNotNull())
    )
    players = box_scores.build_wide_player_rows(boxes).withColumn(
        "season", F.lit(season)
    )
    teams = boxes.select(*GAME_KEY, F.inline("teams")).withColumn(
        "season", F.lit(season)
    )
    failed_games = games.join(boxes, GAME_KEY, "left_anti")
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.player_boxscores_adv.replace, players, GAME_KEY, boxes),
            partial(warehouse.team_boxscores_wide.replace, teams, GAME_KEY),
            partial(quarantine_replies, warehouse, validated),
            partial(relist_failed_games, warehouse, "advanced", games, failed_games),
        ],
    )
    game_count = games.count()
    return _build_load_report("advanced", game_count, game_count, boxes)


def upsert_final_lines(warehouse: Warehouse, replies: DataFrame) -> DataFrame:
    """Replace the player rows of each game with a valid flat response; return the game IDs.

    Responses have no league or date, so any existing values for the game are preserved.
    """
    boxes = get_latest_replies(
        decode_valid_replies(replies, ["flat"], players=layouts.player_lines(["flat"]))
    )
    game_metadata = (
        warehouse.player_boxscores.read()
        .select(*GAME_KEY, "league_id", "game_date")
        .distinct()
        .groupBy(*GAME_KEY)
        .agg(
            F.min("league_id").alias("league_id"), F.min("game_date").alias("game_date")
        )
    )
    updates = boxes.withColumnRenamed("fetched_at", "loaded_at")
    boxes = materialize(updates.join(game_metadata, GAME_KEY, "left"))
    warehouse.player_boxscores.replace(
        box_scores.explode_players(boxes, *BOX_CONTEXT_COLUMNS), GAME_KEY, boxes
    )
    return boxes.select(*GAME_KEY)


def deduplicate_player_boxscores(warehouse: Warehouse) -> RepairReport:
    """Deduplicate ``player_boxscores`` after repeated appends, keeping each game's latest load."""
    table = warehouse.player_boxscores
    existing_rows = table.read()
    dedup_key = (*table.spec.key, "loaded_at")
    total_count, distinct_count = existing_rows.agg(
        F.count("*"), F.count_distinct(*dedup_key)
    ).first()
    table.overwrite(latest_loads(existing_rows))
    retained_count = table.read().count()
    report = RepairReport(
        retained_count,
        repeats=total_count - distinct_count,
        superseded=distinct_count - retained_count,
    )
    log.info("player_boxscores repaired: %s", report)
    return report
