"""Feature importance, hyperparameter tuning and walk-forward validation for the win model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.features.inputs import (
    ADVANCED_FEATURES,
    BASIC_FEATURES,
    advanced_inputs,
    basic_inputs,
)
from hoopline.features.splits import build_global_timeline, build_training_filter
from hoopline.models.evaluation import evaluate, evaluate_and_log
from hoopline.models.win_model import STUDY_BOOSTING, Boosting, WinModel, fit_boosted
from hoopline.operators.matchups import MATCHUP_KEY, build_matchups
from hoopline.schemas import METRICS
from hoopline.scratch import checkpointed
from hoopline.session import collect_at_most, run_concurrently, create_small_dataframe

MAX_SEASONS = 200


def rank_feature_importances(spark: SparkSession, model: WinModel) -> DataFrame:
    """Rank a model's features by descending importance, each with its source metric."""
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = []
    for rank, (feature, importance) in enumerate(ranked, start=1):
        prefix = feature.rpartition("_")[0]
        rows.append((feature, prefix if prefix in METRICS else None, importance, rank))
    schema = "feature string, metric string, importance double, importance_rank int"
    return create_small_dataframe(spark, rows, schema)


def run_walk_forward_validation(
    team_stats: DataFrame, boosting: Boosting = STUDY_BOOSTING
) -> DataFrame:
    """Score every season but the first with a model fitted on all seasons before it."""
    features_df = checkpointed(advanced_inputs(team_stats, "season_year"))
    season_counts = sorted(
        collect_at_most(
            features_df.groupBy("season_year").count(), MAX_SEASONS, "seasons"
        )
    )

    def predict_season(season: int, train_rows: int) -> DataFrame:
        model = fit_boosted(
            features_df.filter(F.col("season_year") < season),
            ADVANCED_FEATURES,
            boosting,
        )
        return model.score(features_df.filter(F.col("season_year") == season)).select(
            *MATCHUP_KEY,
            "season_year",
            "game_date",
            "win",
            F.lit(train_rows).cast("bigint").alias("train_rows"),
            "probability",
            "prediction",
        )

    if len(season_counts) < 2:
        # There is nothing to predict, so use an untrained model to get the output schema.
        return predict_season(season=0, train_rows=0).limit(0)
    cumulative_counts = accumulate(count for _, count in season_counts)
    tasks = [
        partial(predict_season, season, count)
        for (season, _), count in zip(season_counts[1:], cumulative_counts)
    ]
    scored = checkpointed(
        reduce(DataFrame.unionByName, run_concurrently(features_df.sparkSession, tasks))
    )
    evaluate_and_log(scored, "walk-forward season", ["season_year"])
    return scored


def tune_hyperparameters(
    team_stats: DataFrame,
    windows: Sequence[int] = (5, 20, 25),
    depths: Sequence[int] = (2, 4),
    boosting: Boosting = STUDY_BOOSTING,
) -> DataFrame:
    """Grid search form windows and tree depths, validating on the last 20% of the training rows.

    The test set is not used. The lowest log loss is best; ties go to the simpler configuration.
    """
    spark = team_stats.sparkSession
    timeline = build_global_timeline(team_stats)
    matchups = build_matchups(team_stats)
    train_filter = build_training_filter(matchups, timeline)
    fit_filter = build_training_filter(matchups.filter(train_filter), timeline)
    feature_tasks = [
        partial(checkpointed, basic_inputs(team_stats, w).filter(train_filter))
        for w in windows
    ]
    datasets = dict(zip(windows, run_concurrently(spark, feature_tasks)))

    def run_trial(window_games: int, depth: int) -> tuple:
        fit_df = datasets[window_games].filter(fit_filter)
        validation_df = datasets[window_games].filter(~fit_filter)
        model = fit_boosted(fit_df, BASIC_FEATURES, replace(boosting, depth=depth))
        metrics = (
            evaluate(model.score(validation_df))
            .select("accuracy", "roc_auc", "log_loss")
            .first()
        )
        return (window_games, depth, fit_df.count(), validation_df.count(), *metrics)

    param_grid = sorted(product(windows, depths))
    trials = run_concurrently(
        spark, [partial(run_trial, *params) for params in param_grid]
    )
    best_trial = min(trials, key=lambda trial: trial[-1] or 0.0)
    return create_small_dataframe(
        spark,
        [(*trial, trial is best_trial) for trial in trials],
        """window_games int, max_depth int, fit_rows bigint, validation_rows bigint,
        accuracy double, roc_auc double, log_loss double, is_best boolean""",
    )
