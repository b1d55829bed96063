"""Chronological splits, so a model is never evaluated on games that precede its training data."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoopline.operators.matchups import MATCHUP_ORDER, build_matchups
from hoopline.operators.timeline import Timeline
from hoopline.scratch import checkpointed
from hoopline.session import collect_at_most, run_concurrently

TRAINING_FRACTION = Fraction(4, 5)
CALIBRATION_FOLDS = 3
TRAIN, TEST = "train", "test"


def build_global_timeline(df: DataFrame) -> Timeline:
    """Build a single timeline over all matchup rows. ``df`` supplies their dates and game ids."""
    return Timeline.of(df, (), ("game_date", "game_id")).over((), MATCHUP_ORDER)


def with_split(
    df: DataFrame, timeline: Timeline, train_fraction: Fraction = TRAINING_FRACTION
) -> DataFrame:
    """Add the ``row_no`` and ``split_name`` columns.

    The first floor(train_fraction * n) rows are assigned to ``TRAIN`` and the rest to ``TEST``.
    """
    is_train = (
        F.col("row_no") * train_fraction.denominator
        <= F.col("row_no_total") * train_fraction.numerator
    )
    split_name = F.when(is_train, TRAIN).otherwise(TEST)
    return (
        timeline.numbered(df, "row_no")
        .withColumn("split_name", split_name)
        .drop("row_no_total")
    )


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Filter to the ``TRAIN`` or ``TEST`` split and drop the split columns."""
    return df.filter(F.col("split_name") == split_name).drop("row_no", "split_name")


def _is_at_or_before(boundary: Row | None) -> Column:
    """Return whether a row sorts at or before ``boundary``, a struct of ``MATCHUP_ORDER``."""
    if boundary is None:
        return F.lit(False)
    return F.struct(*MATCHUP_ORDER) <= F.struct(
        *[F.lit(boundary[c]).alias(c) for c in MATCHUP_ORDER]
    )


def build_training_filter(df: DataFrame, timeline: Timeline) -> Column:
    """Build a predicate that selects the training split of the matchup rows in ``df``.

    Only the keys are sorted to find the split boundary, so the wide rows just need a filter.
    """
    train_keys_df = part(with_split(df.select(*MATCHUP_ORDER), timeline), TRAIN)
    return _is_at_or_before(train_keys_df.orderBy(*map(F.desc, MATCHUP_ORDER)).first())


class Holdout(NamedTuple):
    """Chronological train/test split of model inputs, materialized so both are cheap to reuse."""

    training: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, inputs: DataFrame, team_stats: DataFrame) -> Holdout:
        """Split ``inputs``, which must have one row per matchup row of ``team_stats``."""
        checkpointed_df, is_train = run_concurrently(
            inputs.sparkSession,
            [
                lambda: checkpointed(inputs),
                lambda: build_training_filter(
                    build_matchups(team_stats), build_global_timeline(team_stats)
                ),
            ],
        )
        return cls(checkpointed_df.filter(is_train), checkpointed_df.filter(~is_train))


def with_folds(
    df: DataFrame, timeline: Timeline, num_folds: int = CALIBRATION_FOLDS
) -> DataFrame:
    """Add a zero-based, stratified ``fold`` column.

    Wins and losses are each divided into contiguous folds of equal size.
    """
    cumulative_df = timeline.running(
        df, {"_wins": F.col("win"), "_losses": 1 - F.col("win")}
    )
    index_in_class = "if(win = 1, _wins, _losses) - 1"
    class_size = "if(win = 1, _wins_total, _losses_total)"
    return cumulative_df.selectExpr(
        *df.columns, f"int({num_folds} * ({index_in_class}) DIV {class_size}) AS fold"
    )


def build_fold_column(df: DataFrame, num_folds: int = CALIBRATION_FOLDS) -> Column:
    """Build an expression for the ``fold`` that ``with_folds`` assigns to a materialized ``df``."""
    keys_df = checkpointed(df.select(*MATCHUP_ORDER, "win"))
    boundaries_df = (
        with_folds(keys_df, build_global_timeline(keys_df), num_folds)
        .groupBy("fold", "win")
        .agg(F.max(F.struct(*MATCHUP_ORDER)))
    )
    fold_cases = [
        F.when((F.col("win") == win) & _is_at_or_before(boundary), fold)
        for fold, win, boundary in sorted(
            collect_at_most(boundaries_df, 2 * num_folds, "fold ends")
        )
    ]
    return F.coalesce(*fold_cases, F.lit(0))


def find_split_date(
    team_stats: DataFrame, train_fraction: Fraction = TRAINING_FRACTION
) -> DataFrame:
    """Find the first date on which the cumulative share of matchup rows reaches ``train_fraction``.

    Returns one row with that date and the total, training and test row counts.
    """
    daily_counts_df = build_matchups(team_stats).groupBy("game_date").count()
    # There is one row per date regardless of data volume, so no range partitioning is needed.
    cumulative_df = Timeline((), ("game_date",)).running(
        daily_counts_df, {"played": F.col("count")}
    )
    running_count = F.col("played")
    total_count = F.col("played_total")
    threshold = total_count * train_fraction.numerator
    threshold_reached = running_count * train_fraction.denominator >= threshold
    already_reached = (
        running_count - F.col("count")
    ) * train_fraction.denominator >= threshold
    return cumulative_df.filter(threshold_reached & ~already_reached).select(
        total_count.alias("total_rows"),
        F.col("game_date").alias("cut_date"),
        running_count.alias("train_rows"),
        (total_count - running_count).alias("test_rows"),
    )
