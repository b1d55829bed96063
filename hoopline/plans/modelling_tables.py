"""Build and incrementally update the model training tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.features.form import (
    ADVANCED_FORM_GAMES,
    build_team_timeline,
    with_form,
    with_season_form,
)
from hoopline.features.inputs import STREAK_EXPRS
from hoopline.functions.numbers import missing_as_zero
from hoopline.operators.joins import semi_join, not_matching
from hoopline.operators.matchups import MATCHUP_KEY, build_matchups
from hoopline.operators.timeline import Timeline
from hoopline.plans.quarantine import list_failed_games, quarantine_replies
from hoopline.schemas import COUNTS
from hoopline.scratch import materialize
from hoopline.session import run_concurrently
from hoopline.sources import box_scores
from hoopline.sources.box_replies import (
    is_valid,
    validate_replies,
    validate_replies_for_games,
)
from hoopline.sources.game_log import get_completed_games
from hoopline.sources.warehouse import TEAM_STATISTIC_TYPES, Warehouse

log = logging.getLogger(__name__)

GAME_KEY = ["game_id"]


class EmptySeasonError(ValueError):
    """Raised when a requested season has no game with a valid box score."""


def _build_dataset_matchups(team_stats: DataFrame) -> DataFrame:
    team_columns = [
        "home",
        *(name for name in TEAM_STATISTIC_TYPES if name != "points"),
    ]
    return build_matchups(
        team_stats, "league_id", "season_year", *team_columns, opponent=team_columns
    )


def _build_dataset_rows(team_stats: DataFrame) -> DataFrame:
    """Build ``model_dataset`` rows from ``team_stats``.

    Nulls are filled with 0 last, because the label and form features must treat them as missing.
    """
    timeline = build_team_timeline(team_stats, "season_year")
    return with_season_form(
        timeline.reusable(_build_dataset_matchups(team_stats)), timeline
    ).fillna(0)


def _build_changed_dataset_rows(
    warehouse: Warehouse, new_rows: DataFrame, years: list[int]
) -> DataFrame:
    """Build dataset rows for new games and existing rows whose five-game window includes one.

    Only the affected teams' seasons are recomputed. Their counting stats are read from
    ``team_stats``, where missing values are still null.
    """
    join_keys = ["game_id", "team_id"]
    in_years = F.col("season_year").isin(*years)
    existing_dataset, team_stats = (
        semi_join(table.read().filter(in_years), new_rows, ["team_id", "season_year"])
        for table in (warehouse.model_dataset, warehouse.team_stats)
    )
    incoming = _build_dataset_matchups(new_rows)
    existing = (
        existing_dataset.drop(*COUNTS)
        .join(team_stats.select(*join_keys, *COUNTS), join_keys)
        .select(*incoming.columns)
    )
    matchups = materialize(
        existing.withColumn("new", F.lit(0)).unionByName(
            incoming.withColumn("new", F.lit(1))
        )
    )
    timeline = build_team_timeline(matchups, "season_year")
    form = with_season_form(matchups, timeline, also={"follows_new": ("max", "new")})
    return form.filter("new = 1 OR follows_new = 1").fillna(0)


def _drop_stored_unpairable_games(
    new_stats: DataFrame, existing_stats: DataFrame
) -> DataFrame:
    """Drop games that have fewer than two distinct team IDs and both team rows already stored.

    These games never reach ``model_dataset``, so every run would otherwise treat them as new.
    """
    team_counts = new_stats.groupBy(*GAME_KEY).agg(
        F.count_distinct("team_id").alias("teams")
    )
    unpairable = existing_stats.join(
        team_counts.filter("teams < 2"), GAME_KEY, "left_semi"
    )
    return new_stats.join(
        unpairable.groupBy(*GAME_KEY).count().filter("count > 1"), GAME_KEY, "left_anti"
    )


def import_history(warehouse: Warehouse, team_stats: DataFrame) -> None:
    """Overwrite both modelling tables from ``team_stats``, adding missing stat columns as null."""
    missing_columns = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in TEAM_STATISTIC_TYPES.items()
        if name not in team_stats.columns
    }
    aligned_stats = team_stats.withColumns(missing_columns)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.team_stats.overwrite(aligned_stats.distinct()),
            lambda: warehouse.model_dataset.overwrite(
                _build_dataset_rows(aligned_stats)
            ),
        ],
    )


def rebuild_modelling_tables(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    seasons: Sequence[str],
    as_of: date,
) -> None:
    """Overwrite ``team_stats`` and ``model_dataset`` with the completed games of ``seasons``.

    Raises ``EmptySeasonError`` before any write, to avoid publishing a table with a missing season.
    """
    games, validated = run_concurrently(
        warehouse.spark,
        [
            partial(materialize, get_completed_games(game_log, as_of, seasons)),
            partial(
                materialize,
                validate_replies(
                    replies, box_scores.NESTED_ENDPOINTS, **box_scores.side_content()
                ),
            ),
        ],
    )
    team_stats = materialize(
        box_scores.build_dated_team_stats(validated.filter(is_valid()), games)
    )
    (loaded_seasons,) = (
        games.join(team_stats, GAME_KEY, "left_semi")
        .agg(F.collect_set("season"))
        .first()
    )
    if empty_seasons := sorted(set(seasons) - set(loaded_seasons)):
        raise EmptySeasonError(f"no valid game in {', '.join(empty_seasons)}")
    failed_games = games.join(team_stats, GAME_KEY, "left_anti")
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.team_stats.overwrite, team_stats),
            partial(warehouse.model_dataset.overwrite, _build_dataset_rows(team_stats)),
            partial(quarantine_replies, warehouse, validated),
            partial(list_failed_games, warehouse, "rebuild", seasons, failed_games),
        ],
    )


def get_new_team_stats(
    game_log: DataFrame,
    replies: DataFrame,
    existing_games: DataFrame,
    seasons: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Return materialized team stats for completed games that are not in ``existing_games``."""
    games = materialize(
        not_matching(
            get_completed_games(game_log, as_of, seasons), existing_games, GAME_KEY
        )
    )
    validated = validate_replies_for_games(
        games, replies, box_scores.NESTED_ENDPOINTS, **box_scores.side_content()
    )
    return materialize(
        box_scores.build_dated_team_stats(validated.filter(is_valid()), games)
    )


def update(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    seasons: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Upsert games missing from ``model_dataset`` into both modelling tables; return their IDs.

    A late-arriving game updates the form features of its teams' later rows, and only the affected
    months are rewritten. ``model_dataset`` is written last, so a restart retries unfinished games.
    """
    new_stats = get_new_team_stats(
        game_log, replies, warehouse.model_dataset.read(), seasons, as_of
    )
    new_rows = materialize(
        _drop_stored_unpairable_games(new_stats, warehouse.team_stats.read())
    )
    new_game_count, years = new_rows.agg(
        F.count_distinct(*GAME_KEY), F.collect_set("season_year")
    ).first()
    log.info("model dataset: %d new games", new_game_count)
    if new_game_count:
        warehouse.team_stats.replace(new_rows, GAME_KEY)
        changed_rows = _build_changed_dataset_rows(warehouse, new_rows, years)
        warehouse.model_dataset.replace(changed_rows, MATCHUP_KEY)
    return new_rows.select(*GAME_KEY).distinct()


def _build_form_inputs(team_stats: DataFrame) -> DataFrame:
    matchups = build_matchups(
        team_stats, "season_year", missing_as_zero("pie").alias("pie")
    )
    return matchups.select(
        *MATCHUP_KEY, "season_year", "game_date", "points", "pie", "win"
    ).fillna(0)


def _compute_form_rows(
    matchups: DataFrame, timeline: Timeline, *extra_columns: str
) -> DataFrame:
    form = with_form(
        matchups, timeline, ADVANCED_FORM_GAMES, ["points", "pie", *extra_columns]
    )
    return form.withColumns({name: F.expr(expr) for name, expr in STREAK_EXPRS.items()})


def build_form(warehouse: Warehouse, team_stats: DataFrame) -> None:
    """Overwrite ``matchup_form`` with each matchup row's form over the preceding 20 games."""
    form = _compute_form_rows(
        _build_form_inputs(team_stats), build_team_timeline(team_stats)
    )
    warehouse.matchup_form.overwrite(form)


def refresh_form(warehouse: Warehouse, new_team_stats: DataFrame) -> DataFrame:
    """Upsert new games of any date into ``matchup_form`` and return the affected rows.

    Affected rows are the new rows (``is_new``) and those whose rolling window includes a new row.
    """
    table = warehouse.matchup_form
    incoming = materialize(_build_form_inputs(new_team_stats))
    team_history = semi_join(table.read(), incoming, ["team_id"])
    existing = team_history.join(incoming, list(MATCHUP_KEY), "left_anti").select(
        *incoming.columns
    )
    matchups = materialize(
        existing.withColumn("new", F.lit(0)).unionByName(
            incoming.withColumn("new", F.lit(1))
        )
    )
    form = _compute_form_rows(
        matchups, build_team_timeline(matchups), "new"
    ).withColumn("is_new", F.col("new") == 1)
    changed_rows = form.filter("is_new OR new_sum > 0")
    affected_rows = materialize(changed_rows.select(*table.schema.names, "is_new"))
    table.replace(affected_rows, MATCHUP_KEY)
    return affected_rows
