"""Queries that backtest and evaluate the simple form baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.features.inputs import KEY_AND_LABEL_COLUMNS
from hoopline.features.splits import (
    TEST,
    TRAIN,
    build_global_timeline,
    part,
    with_split,
)
from hoopline.functions.picks import confidence_label, percentages, pick
from hoopline.models import baselines, evaluation
from hoopline.queries import sql_parts as sql
from hoopline.schemas import METRICS
from hoopline.sources.landed import LandingZone

_BASELINE_CTES = f"""{sql.MATCHUPS},
counted AS (
    SELECT *, (coalesce(sum(win) OVER own, 0) + coalesce(sum(win) OVER against, 0) + 1)::INT AS a,
           (count(*) OVER own + count(*) OVER against + 2)::INT AS b,
           coalesce(sum(point_diff) OVER own, 0)
               + coalesce(sum(point_diff) OVER against, 0) AS score
    FROM matchups
    WINDOW own AS {sql.preceding_window("team_id", 20)}, against AS {sql.preceding_window("team_id_opp", 20)}),
baseline AS (SELECT *, a::DOUBLE / b AS p FROM counted)"""


def baseline_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form baseline's pick, win percentages and confidence for each past home team row."""
    baseline = baselines.compute_win_rate_baseline(
        LandingZone(spark, data_dir).stored_team_stats
    )
    probability = F.col("probability")
    return baseline.filter("home = 1").select(
        *KEY_AND_LABEL_COLUMNS,
        *percentages(probability),
        pick(probability, F.col("team_id"), F.col("team_id_opp")).alias(
            "picked_team_id"
        ),
        confidence_label(probability).alias("confidence"),
    )


BASELINE_PICKS_SQL = f"""
WITH {_BASELINE_CTES}
SELECT {sql.KEY}, game_date, win, round_even(1e4 * a / b, 0) / 100 AS home_prob,
       round_even(1e4 * (b - a) / b, 0) / 100 AS away_prob,
       CASE WHEN 2 * a > b THEN team_id ELSE team_id_opp END AS picked_team_id,
       CASE WHEN 100 * greatest(a, b - a) >= 85 * b THEN 'Very Strong Edge'
            WHEN 100 * greatest(a, b - a) >= 75 * b THEN 'Clear Edge'
            WHEN 100 * greatest(a, b - a) >= 60 * b THEN 'Slight Edge'
            ELSE 'Even Match' END AS confidence
FROM baseline WHERE home = 1"""


def baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the form baseline's confusion matrix, accuracy and exact ROC AUC for each split."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    scored = with_split(
        baselines.compute_win_rate_baseline(team_stats),
        build_global_timeline(team_stats),
    )
    return evaluation.evaluate(scored, ["split_name"]).drop("log_loss")


BASELINE_EVALUATION_SQL = f"""
WITH {_BASELINE_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY split_name ORDER BY p)
        + (count(*) OVER (PARTITION BY split_name, p) - 1) / 2 AS mid_rank
    FROM baseline)
SELECT split_name, count(*) FILTER (win = 0 AND p <= 0.5) AS tn,
       count(*) FILTER (win = 0 AND p > 0.5) AS fp, count(*) FILTER (win = 1 AND p <= 0.5) AS fn,
       count(*) FILTER (win = 1 AND p > 0.5) AS tp, avg(((p > 0.5) = (win = 1))::INT) AS accuracy,
       (sum(mid_rank * win) - sum(win) * (sum(win) + 1) / 2)
           / nullif(sum(win) * sum(1 - win), 0) AS roc_auc
FROM ranked GROUP BY split_name"""


def margin_form_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for recent scoring margin as a win predictor on the test split."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    scored = with_split(
        baselines.compute_margin_baseline(team_stats), build_global_timeline(team_stats)
    )
    return evaluation.compute_roc_curve(part(scored, TEST), "score")


MARGIN_FORM_ROC_CURVE_SQL = f"""
WITH {_BASELINE_CTES}
SELECT score::BIGINT AS threshold, (sum(sum(win)) OVER w)::BIGINT AS tp,
       (sum(sum(1 - win)) OVER w)::BIGINT AS fp,
       sum(sum(win)) OVER w / nullif(sum(sum(win)) OVER (), 0) AS tpr,
       sum(sum(1 - win)) OVER w / nullif(sum(sum(1 - win)) OVER (), 0) AS fpr
FROM baseline WHERE split_name = 'test' GROUP BY score WINDOW w AS (ORDER BY score DESC)"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from baseline probabilities to win rates on the training split."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    scored = with_split(
        baselines.compute_win_rate_baseline(team_stats),
        build_global_timeline(team_stats),
    )
    return baselines.fit_isotonic_calibration(part(scored, TRAIN))


# Max-min formula for isotonic regression: the fitted value at p is the maximum over start <= p
# of the minimum over end >= p of the mean on the interval [start, end].
ISOTONIC_CALIBRATION_SQL = f"""
WITH {_BASELINE_CTES},
steps AS (
    SELECT p, a // gcd(a, b) AS p_numerator, b // gcd(a, b) AS p_denominator,
           count(*) AS row_count, sum(win) AS wins
    FROM baseline WHERE split_name = 'train' GROUP BY ALL),
stretches AS (
    SELECT s.p AS start, e.p, sum(e.wins) OVER w / sum(e.row_count) OVER w AS mean
    FROM steps s JOIN steps e ON s.p <= e.p WINDOW w AS (PARTITION BY s.p ORDER BY e.p)),
floors AS (SELECT p, min(mean) OVER (PARTITION BY start ORDER BY p DESC) AS mean FROM stretches)
SELECT p_numerator::INT AS p_numerator, p_denominator::INT AS p_denominator, row_count,
       wins::BIGINT AS wins, max(mean) AS calibrated
FROM steps JOIN floors USING (p) GROUP BY ALL"""


def metric_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten metrics by how strongly a team's pre-game rolling mean correlates with winning."""
    return baselines.rank_metrics_by_win_correlation(
        LandingZone(spark, data_dir).stored_team_stats
    )


_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, count({metric}) AS row_count,
        nullif(corr({metric}, win), 'NaN'::DOUBLE) AS correlation FROM form"""
    for metric in METRICS
)

METRIC_PREDICTIVE_POWER_SQL = f"""
WITH {sql.MATCHUPS},
form AS (
    SELECT win, {sql.expand_template("avg(#) OVER w AS #")} FROM filled
    WINDOW w AS {sql.preceding_window("team_id", 20)})
SELECT *, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, metric))::INT AS power_rank
FROM ({_CORRELATIONS})"""
