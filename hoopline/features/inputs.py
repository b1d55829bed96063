"""Input features for the two win models, covering historical games and upcoming fixtures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.features.form import (
    ADVANCED_FORM_GAMES,
    BASIC_FORM_GAMES,
    BASIC_STATISTICS,
    select_advanced_matchups,
    select_basic_matchups,
    compute_current_form,
    build_team_timeline,
    with_team_and_conceded_form,
)
from hoopline.operators.joins import prepare_skew_lookup
from hoopline.operators.matchups import MATCHUP_KEY
from hoopline.schemas import METRICS
from hoopline.scratch import materialize

# Epsilon added to the opponent's mean to avoid division by zero.
RATIO_OFFSET = 1e-5

KEY_AND_LABEL_COLUMNS = (*MATCHUP_KEY, "game_date", "win")

# SQL expression for each feature over the form columns, in training order. The streak features
# count all wins and losses in the window, not just consecutive ones.
STREAK_EXPRS = {
    "win_streak": "history_wins",
    "loss_streak": "history_rows - history_wins",
}
_CONTEXT_FEATURE_EXPRS = {"is_home": "home", **STREAK_EXPRS}
_BASIC_FEATURE_EXPRS = {
    f"{name}_{suffix}": expr
    for name in BASIC_STATISTICS
    for suffix, expr in (
        ("diff", f"{name}_rolling - {name}_rolling_opp"),
        ("std_diff", f"{name}_std - {name}_std_opp"),
    )
} | _CONTEXT_FEATURE_EXPRS
FORM_FEATURE_TEMPLATES = {
    "diff": "{0}_rolling - {0}_rolling_opp",
    "team": "{0}_rolling",
    "opp": "{0}_rolling_opp",
    "ratio": f"try_divide({{0}}_rolling, {{0}}_rolling_opp + {RATIO_OFFSET}D)",
}
_ADVANCED_FEATURE_EXPRS = {
    f"{name}_{suffix}": template.format(name)
    for name in METRICS
    for suffix, template in FORM_FEATURE_TEMPLATES.items()
} | _CONTEXT_FEATURE_EXPRS

BASIC_FEATURES = tuple(_BASIC_FEATURE_EXPRS)
ADVANCED_FEATURES = tuple(_ADVANCED_FEATURE_EXPRS)


def _build_select_exprs(feature_exprs: dict[str, str]) -> list[str]:
    """Build aliased select expressions that replace null feature values with 0.

    Only the final value is coalesced, so a difference is 0 if either team has no history.
    """
    return [f"coalesce({expr}, 0) AS {name}" for name, expr in feature_exprs.items()]


def build_linear_features() -> Column:
    """Assemble the advanced features into an array column for a linear model.

    Ratios become very large when the denominator is near 0. Unlike tree models, linear models
    are sensitive to these outliers, so ratios are bounded with ``tanh``.
    """
    exprs = [
        f"tanh({name})" if name.endswith("_ratio") else name
        for name in ADVANCED_FEATURES
    ]
    return F.expr(f"array({', '.join(exprs)})")


def basic_inputs(team_stats: DataFrame, games: int = BASIC_FORM_GAMES) -> DataFrame:
    """Return each matchup row with its label and the 11 ``BASIC_FEATURES``."""
    matchups_df = select_basic_matchups(team_stats)
    form_df = with_team_and_conceded_form(
        matchups_df, build_team_timeline(team_stats), games, BASIC_STATISTICS
    )
    return form_df.selectExpr(
        *KEY_AND_LABEL_COLUMNS, *_build_select_exprs(_BASIC_FEATURE_EXPRS)
    )


def advanced_inputs(
    team_stats: DataFrame, *carried: str, games: int = ADVANCED_FORM_GAMES
) -> DataFrame:
    """Return each matchup row with its label, point differential and the 43 advanced features.

    ``carried`` lists additional columns to pass through.
    """
    matchups_df = select_advanced_matchups(team_stats, *carried)
    form_df = with_team_and_conceded_form(
        matchups_df, build_team_timeline(team_stats), games, METRICS
    )
    return form_df.selectExpr(
        *KEY_AND_LABEL_COLUMNS,
        "point_diff",
        *carried,
        *_build_select_exprs(_ADVANCED_FEATURE_EXPRS),
    )


def build_model_inputs(feature_cols: Sequence[str], team_stats: DataFrame) -> DataFrame:
    """Build the basic inputs if they cover ``feature_cols``, otherwise the advanced inputs."""
    build_inputs = (
        basic_inputs if set(feature_cols) <= set(BASIC_FEATURES) else advanced_inputs
    )
    return build_inputs(team_stats)


@dataclass(frozen=True)
class ServingForm:
    """Home and away lookup tables of current team form, joined to fixtures at serving time."""

    home: DataFrame
    away: DataFrame

    @classmethod
    def as_of(
        cls,
        team_stats: DataFrame,
        as_of_date: date,
        opponent_mode: Literal["conceded", "own"] = "conceded",
    ) -> ServingForm:
        """Compute team form from the games before ``as_of_date``.

        The models are trained on the statistics an opponent ``conceded``. Use ``own`` for a
        like-for-like comparison of two teams.
        """
        opponent_key = {"conceded": "team_id_opp", "own": "team_id"}[opponent_mode]
        home_df = compute_current_form(team_stats, as_of_date).withColumnRenamed(
            "team_id", "home_team_id"
        )
        away_df = compute_current_form(team_stats, as_of_date, opponent_key).selectExpr(
            "team_id AS away_team_id",
            *[f"{m}_rolling AS {m}_rolling_opp" for m in METRICS],
        )
        return cls(home_df, away_df)

    def materialized(self) -> ServingForm:
        """Return a materialized copy for reuse across batches."""
        return ServingForm(materialize(self.home), materialize(self.away))

    def inputs(self, fixtures: DataFrame) -> DataFrame:
        """Add the 43 advanced features for the home team, using the training expressions."""
        return (
            fixtures.selectExpr("*", "1 AS home")
            .join(prepare_skew_lookup(self.home), "home_team_id", "left")
            .join(prepare_skew_lookup(self.away), "away_team_id", "left")
            .selectExpr(
                *fixtures.columns, *_build_select_exprs(_ADVANCED_FEATURE_EXPRS)
            )
        )

    def comparison(self, fixtures: DataFrame) -> DataFrame:
        """Return ``home_form``, ``away_form`` and ``form_diff``, one row per fixture and metric."""
        stack_args = ", ".join(f"'{m}', {m}_team, {m}_opp, {m}_diff" for m in METRICS)
        return self.inputs(fixtures).selectExpr(
            *fixtures.columns,
            f"stack({len(METRICS)}, {stack_args}) AS (metric, home_form, away_form, form_diff)",
        )
