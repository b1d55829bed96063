"""Ridge regression forecasts of game margins and player points."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.features.inputs import build_linear_features
from hoopline.features.players import compute_scoring_history
from hoopline.features.splits import Holdout
from hoopline.scratch import checkpointed

log = logging.getLogger(__name__)

MARGIN_REG_PARAM = 0.5
POINTS_REG_PARAM = 0.01


def _fit_predict_ridge(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Column,
    label_col: str,
    reg_param: float,
) -> DataFrame:
    """Fit in one pass and add ``forecast`` to ``test_df``, using 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return test_df.withColumn("forecast", F.lit(0.0))
    vector_cols = {"features": array_to_vector(features)}
    regression = LinearRegression(
        labelCol=label_col, predictionCol="forecast", regParam=reg_param
    )
    model = regression.fit(train_df.withColumns(vector_cols))
    return model.transform(test_df.withColumns(vector_cols)).drop("features")


def forecast_margins(holdout: Holdout) -> DataFrame:
    """Add ``predicted_diff`` to the test rows with a known margin, using the advanced features."""
    train_df, test_df = (df.dropna(subset=["point_diff"]) for df in holdout)
    scored = _fit_predict_ridge(
        train_df, test_df, build_linear_features(), "point_diff", MARGIN_REG_PARAM
    )
    error = F.col("forecast") - F.col("point_diff")
    rmse, mae = scored.agg(F.sqrt(F.avg(error * error)), F.avg(F.abs(error))).first()
    log.info(
        "margin model: test root mean squared error %s, mean absolute error %s",
        rmse,
        mae,
    )
    return scored.withColumnRenamed("forecast", "predicted_diff")


def forecast_points(player_box: DataFrame, start_date: date) -> DataFrame:
    """Train on appearances before ``start_date`` and add ``predicted_pts`` to the rest.

    Small-sample means are noisy, so the last two features let the model apply shrinkage.
    """
    history = checkpointed(compute_scoring_history(player_box))
    features = F.expr(
        "array(prior_mean, recent_mean, recent_minutes,"
        " 1 / (prior_games + 1), prior_mean / (prior_games + 1))"
    )
    is_train = F.col("game_date") < start_date
    scored = _fit_predict_ridge(
        history.filter(is_train),
        history.filter(~is_train),
        features,
        "pts",
        POINTS_REG_PARAM,
    )
    return scored.withColumn("predicted_pts", F.greatest("forecast", F.lit(0.0))).drop(
        "forecast"
    )
