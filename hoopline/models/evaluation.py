"""Exact evaluation metrics for scores that predict ``win``.

Rows are first aggregated by distinct score, so tied scores collapse to a single row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hoopline.functions.picks import CONFIDENCE_LABELS, confidence_label, predicts_win
from hoopline.operators.timeline import Timeline
from hoopline.scratch import checkpointed
from hoopline.session import collect_at_most

log = logging.getLogger(__name__)

# Probabilities are clipped this far from 0 and 1 to avoid log(0).
LOG_LOSS_EPSILON = 1e-15
MAX_REPORTED_GROUPS = 1000


def _count_outcomes_by_score(
    scored: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count wins and losses per score, with cumulative totals in ``won`` and ``lost``."""
    outcome_counts = checkpointed(
        scored.groupBy(*group_cols, score_col).agg(
            F.sum("win").alias("wins"), F.sum(1 - F.col("win")).alias("losses")
        )
    )
    return Timeline.of(outcome_counts, group_cols, [score_col]).running(
        outcome_counts, {"won": F.col("wins"), "lost": F.col("losses")}
    )


def evaluate(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, accuracy, ROC AUC and log loss of ``probability`` per group.

    Tied scores count half in the AUC, which is null unless there are both wins and losses.
    """
    probability = F.col("probability")
    wins = F.col("wins")
    losses = F.col("losses")
    predicted_win = predicts_win(probability).cast("int")
    epsilon = F.lit(LOG_LOSS_EPSILON)
    neg_log_likelihood = -(
        wins * F.log(F.greatest(probability, epsilon))
        + losses * F.log(F.greatest(1 - probability, epsilon))
    )
    row_count = F.sum(wins + losses)
    mann_whitney_u = F.sum(wins * (F.col("lost") - losses / 2))
    return (
        _count_outcomes_by_score(scored, "probability", group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(losses * (1 - predicted_win)).alias("tn"),
            F.sum(losses * predicted_win).alias("fp"),
            F.sum(wins * (1 - predicted_win)).alias("fn"),
            F.sum(wins * predicted_win).alias("tp"),
            (
                F.sum(wins * predicted_win + losses * (1 - predicted_win)) / row_count
            ).alias("accuracy"),
            F.try_divide(
                mann_whitney_u, F.sum(wins).cast("double") * F.sum(losses)
            ).alias("roc_auc"),
            (F.sum(neg_log_likelihood) / row_count).alias("log_loss"),
        )
    )


def evaluate_and_log(
    scored: DataFrame, title: str, group_cols: Sequence[str] = ()
) -> list[Row]:
    """Compute, log and return the evaluation metrics for each group."""
    results = sorted(
        collect_at_most(evaluate(scored, group_cols), MAX_REPORTED_GROUPS, "groups")
    )
    for result in results:
        log.info("%s: %s", title, result.asDict())
    return results


def compute_roc_curve(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute true and false positive counts and rates at or above each distinct score."""
    return _count_outcomes_by_score(scored, score_col, ()).selectExpr(
        f"{score_col} AS threshold",
        "won_total - won + wins AS tp",
        "lost_total - lost + losses AS fp",
        "try_divide(tp, won_total) AS tpr",
        "try_divide(fp, lost_total) AS fpr",
    )


def compute_label_reliability(scored: DataFrame) -> DataFrame:
    """Compute the mean confidence and hit rate of the picks for each confidence label."""
    probability = F.col("probability")
    picks = scored.select(
        confidence_label(probability).alias("label"),
        (predicts_win(probability) == (F.col("win") == 1)).cast("int").alias("hit"),
        F.greatest(probability, 1 - probability).alias("sureness"),
    )
    label_aggregates = [
        F.expr(f"""struct('{label}' AS confidence,
                count(*) AS total_picks,
                count_if(label = '{label}') AS picks,
                count_if(label = '{label}' AND hit = 1) AS hits,
                avg(hit) FILTER (WHERE label = '{label}') AS hit_rate,
                avg(sureness) FILTER (WHERE label = '{label}') AS mean_confidence)""")
        for label in CONFIDENCE_LABELS
    ]
    return picks.agg(F.array(*label_aggregates).alias("labels")).select(
        F.inline("labels")
    )
