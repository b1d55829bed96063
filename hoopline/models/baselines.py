"""Baseline predictors based on recent form, used to benchmark fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.features.form import (
    ADVANCED_FORM_GAMES,
    select_advanced_matchups,
    build_team_timeline,
    with_team_and_conceded_form,
    with_form,
)
from hoopline.features.inputs import KEY_AND_LABEL_COLUMNS
from hoopline.models.win_model import fit_isotonic
from hoopline.operators.matchups import build_matchups
from hoopline.schemas import METRICS
from hoopline.scratch import checkpointed

# Relative tolerance below which variation in a rolling metric is treated as floating-point error.
_EPSILON = 1e-12


def compute_win_rate_baseline(
    team_stats: DataFrame, window_games: int = ADVANCED_FORM_GAMES
) -> DataFrame:
    """Estimate each matchup row's win ``probability`` from recent team wins and opponent losses.

    The estimate is ``favourable / possible``, with Laplace smoothing of one win and one loss.
    """
    form = with_team_and_conceded_form(
        build_matchups(team_stats, "home"),
        build_team_timeline(team_stats),
        window_games,
    )
    return form.selectExpr(
        *KEY_AND_LABEL_COLUMNS,
        "home",
        "history_wins + history_wins_opp + 1 AS favourable",
        "history_rows + history_rows_opp + 2 AS possible",
        "favourable / possible AS probability",
    )


def compute_margin_baseline(
    team_stats: DataFrame, window_games: int = ADVANCED_FORM_GAMES
) -> DataFrame:
    """Compute each matchup row's ``score``: recent team margins plus those the opponent conceded."""
    matchups = build_matchups(team_stats).fillna(0, ["point_diff"])
    form = with_team_and_conceded_form(
        matchups, build_team_timeline(team_stats), window_games, ["point_diff"]
    )
    return form.selectExpr(
        *KEY_AND_LABEL_COLUMNS,
        "coalesce(point_diff_sum, 0) + coalesce(point_diff_sum_opp, 0) AS score",
    )


def fit_isotonic_calibration(baseline: DataFrame) -> DataFrame:
    """Fit an isotonic map from ``compute_win_rate_baseline`` probabilities to observed win rates."""
    gcd_expr = "array_max(filter(sequence(1, favourable), d -> favourable % d + possible % d = 0))"
    outcome_counts = checkpointed(
        baseline.groupBy("probability")
        .agg(
            F.min("favourable").alias("favourable"),
            F.min("possible").alias("possible"),
            F.count("*").alias("row_count"),
            F.sum("win").alias("wins"),
        )
        .selectExpr(
            f"int(favourable DIV {gcd_expr}) AS p_numerator",
            f"int(possible DIV {gcd_expr}) AS p_denominator",
            "row_count",
            "wins",
            "probability",
        )
    )
    calibrator = fit_isotonic(outcome_counts, "probability").setPredictionCol(
        "calibrated"
    )
    return calibrator.transform(outcome_counts).drop("probability")


def rank_metrics_by_win_correlation(
    team_stats: DataFrame, window_games: int = ADVANCED_FORM_GAMES
) -> DataFrame:
    """Rank the ten metrics by the absolute correlation between pre-game form and winning."""
    form = with_form(
        select_advanced_matchups(team_stats),
        build_team_timeline(team_stats),
        window_games,
        METRICS,
    )

    def build_correlation_expr(metric: str) -> str:
        column = f"{metric}_rolling"
        has_variance = f"stddev_pop({column}) > {_EPSILON} * max(abs({column}))"
        pearson = f"try_divide(covar_pop({column}, win), stddev_pop({column}) * stddev_pop(win))"
        return f"struct('{metric}' AS metric, if({has_variance}, {pearson}, NULL) AS correlation)"

    correlations = form.filter("history_rows > 0").selectExpr(
        "count(*) AS row_count",
        f"array({', '.join(map(build_correlation_expr, METRICS))}) AS metrics",
    )
    ranked_metrics = F.sort_array(
        F.transform(
            "metrics",
            lambda m: F.struct(
                F.coalesce(-F.abs(m["correlation"]), F.lit(1.0)), m.alias("item")
            ),
        )
    )
    return correlations.select(
        "row_count", F.posexplode(ranked_metrics["item"])
    ).selectExpr("col.metric", "row_count", "col.correlation", "pos + 1 AS power_rank")
