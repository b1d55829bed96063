"""Build modelling tables from any numeric team statistics in the feed, including new ones.

Statistics are selected by their source name, such as ``estimatedOffensiveRating`` or
``paint_made``. If both endpoints provide a statistic, qualify it to select one:
``advanced.points``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.features.form import (
    ADVANCED_FORM_GAMES,
    build_team_timeline,
    with_team_and_conceded_form,
)
from hoopline.features.inputs import FORM_FEATURE_TEMPLATES, KEY_AND_LABEL_COLUMNS
from hoopline.operators.matchups import build_matchups
from hoopline.scratch import materialize
from hoopline.session import collect_at_most, run_concurrently
from hoopline.sources import box_layouts as layouts
from hoopline.sources.box_replies import (
    get_latest_content,
    is_valid,
    validate_replies_for_games,
)
from hoopline.sources.box_scores import NESTED_ENDPOINTS, select_game_calendar
from hoopline.sources.game_log import get_completed_games
from hoopline.sources.open_statistics import leaves, extract_statistics_json
from hoopline.sources.warehouse import Warehouse

MAX_STATISTICS = 10_000


def rebuild_all_statistics(
    warehouse: Warehouse,
    game_log: DataFrame,
    replies: DataFrame,
    seasons: Sequence[str],
    as_of: date,
    statistics: Sequence[str] | None = None,
) -> None:
    """Overwrite ``team_stats_all`` and ``model_dataset_all`` with ``statistics`` (default: all).

    Both tables cover completed games between two distinct teams. The dataset has one row per game,
    team and included statistic, with missing values filled with 0.
    """
    games_df = materialize(get_completed_games(game_log, as_of, seasons))
    team_stats_df = materialize(_build_team_stats(replies, games_df, statistics))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.team_stats_all.overwrite, team_stats_df),
            lambda: warehouse.model_dataset_all.overwrite(
                _build_dataset_rows(team_stats_df)
            ),
        ],
    )


def build_statistic_features(
    df: DataFrame, statistics: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Pivot ``statistics`` into form features; return labelled matchups and the feature names."""
    selected_df = df.filter(
        _matches_statistic_names(F.col("endpoint"), F.col("statistic"), statistics)
    )
    available = selected_df.select("endpoint", "statistic").distinct()
    available = sorted(collect_at_most(available, MAX_STATISTICS, "statistics"))
    if missing := set(statistics) - {
        name for row in available for name in (row[1], ".".join(row))
    }:
        raise ValueError(f"not carried: {', '.join(sorted(missing))}")
    features = {
        re.sub(r"\W", "_", f"{endpoint}_{statistic}_{kind}", flags=re.ASCII): F.when(
            (F.col("endpoint") == endpoint) & (F.col("statistic") == statistic),
            F.col(f"form_{kind}"),
        )
        for endpoint, statistic in available
        for kind in FORM_FEATURE_TEMPLATES
    } | {"is_home": F.col("home")}
    agg_exprs = [F.max(value).alias(name) for name, value in features.items()]
    return selected_df.groupBy(*KEY_AND_LABEL_COLUMNS).agg(*agg_exprs), list(features)


def _matches_statistic_names(
    endpoint: Column, statistic: Column, names: Sequence[str] | None
) -> Column:
    if names is None:
        return F.lit(True)
    return statistic.isin(*names) | F.concat_ws(".", endpoint, statistic).isin(*names)


def _build_team_stats(
    replies: DataFrame, games_df: DataFrame, statistics: Sequence[str] | None
) -> DataFrame:
    def extract_numeric_stats(endpoint: str) -> Column:
        def to_map_entry(leaf: Column) -> Column:
            is_selected = _matches_statistic_names(
                F.lit(endpoint), leaf.statistic, statistics
            )
            key = F.concat(F.lit(f"{endpoint}."), leaf.statistic)
            return F.when(
                is_selected & leaf.number_value.isNotNull(),
                F.struct(key, leaf.number_value),
            )

        return F.array_compact(
            F.transform(leaves(F.get(endpoint, "position")), to_map_entry)
        )

    teams = layouts.extract_nested_teams("traditional", layouts.TEAM_STATISTICS)
    return (
        validate_replies_for_games(
            games_df,
            replies,
            NESTED_ENDPOINTS,
            teams=teams,
            texts=extract_statistics_json(),
        )
        .filter(is_valid())
        .groupBy("game_id")
        .agg(
            get_latest_content("traditional", "teams").alias("teams"),
            *[
                get_latest_content(name, "texts").alias(name)
                for name in NESTED_ENDPOINTS
            ],
        )
        .filter("teams[0].team_id != teams[1].team_id")
        .join(select_game_calendar(games_df), "game_id")
        .select("*", F.posexplode("teams").alias("position", "team"))
        .select(
            *select_game_calendar(games_df).columns,
            "team.*",
            F.map_from_entries(
                F.concat(*map(extract_numeric_stats, NESTED_ENDPOINTS))
            ).alias("statistics"),
        )
    )


def _build_dataset_rows(team_stats_df: DataFrame) -> DataFrame:
    stat_names_df = team_stats_df.select(F.explode(F.map_keys("statistics"))).distinct()
    names = [
        row[0] for row in collect_at_most(stat_names_df, MAX_STATISTICS, "statistics")
    ]
    context_cols = ("league_id", "season_year", "home")
    entries = F.map_entries("statistics").alias("entries")
    matchups_df = build_matchups(
        team_stats_df, *context_cols, entries, opponent=["entries"]
    ).selectExpr(
        "*",
        "map_from_entries(entries) AS own",
        "map_from_entries(entries_opp) AS other",
    )
    long_df = materialize(
        matchups_df.withColumn(
            "name", F.explode(F.lit(names).cast("array<string>"))
        ).selectExpr(
            *KEY_AND_LABEL_COLUMNS,
            *context_cols,
            "name",
            "coalesce(own[name], 0D) AS stat_value",
            "coalesce(other[name], 0D) AS stat_value_opp",
        )
    )
    form_df = with_team_and_conceded_form(
        long_df,
        build_team_timeline(long_df, "name"),
        ADVANCED_FORM_GAMES,
        ["stat_value"],
    )
    return form_df.selectExpr(
        *long_df.columns,
        "split(name, '[.]', 2)[0] AS endpoint",
        "split(name, '[.]', 2)[1] AS statistic",
        *[
            f"coalesce({formula.format('stat_value')}, 0) AS form_{kind}"
            for kind, formula in FORM_FEATURE_TEMPLATES.items()
        ],
    )
