"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.analytics.teams import grain_labels
from hoopline.functions.numbers import nan_as_null
from hoopline.schemas import METRICS

# 2**14 buckets give distinct counts a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (5, 25, 50, 75, 95)


def estimate_distinct_players(player_box: DataFrame) -> DataFrame:
    """Estimate distinct player and game counts over a cube of league and month.

    The input is scanned once. Subtotals and the grand total merge the finest-grain HLL sketches.
    """
    id_columns = {"players": "player_id", "games": "game_id"}
    sketches_df = player_box.groupBy(
        "league_id", F.trunc("game_date", "month").alias("first_day")
    ).agg(
        *[
            F.hll_sketch_agg(key, HLL_LOG_BUCKETS).alias(name)
            for name, key in id_columns.items()
        ]
    )
    return (
        sketches_df.withColumn("game_month", F.date_format("first_day", "yyyy-MM"))
        .cube("league_id", "game_month")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ]
        )
        .select(*grain_labels("game_month", "month"), *id_columns)
    )


def estimate_metric_quantiles(
    team_stats: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each advanced metric per season, ignoring nulls and NaNs."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(metric, quantiles, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for metric in METRICS
    ]
    metric_columns = [nan_as_null(metric).alias(metric) for metric in METRICS]
    return (
        team_stats.select("game_id", "team_id", "season_year", *metric_columns)
        .distinct()
        .groupBy("season_year")
        .agg(F.array(*summary_structs).alias("summaries"))
        .select("season_year", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "place"))
        .select("season_year", "metric", "pct", "value_count", "estimate")
    )
