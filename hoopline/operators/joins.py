"""Join helpers that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def prepare_skew_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a join on potentially skewed keys.

    AQE splits a skewed partition only when both join sides read directly from a shuffle, which an
    aggregate on the join key does not. This small extra shuffle also provides the actual size of
    ``lookup_df``, so it is broadcast exactly when it is small enough.
    """
    return lookup_df.hint("rebalance")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    keys = prepare_skew_lookup(other_df.select(*on).distinct())
    return df.join(keys, list(on), how).select(*df.columns)


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key ``on`` has a match in ``other_df``."""
    return _filter_by_keys(df, other_df, on, "left_semi")


def not_matching(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key ``on`` has no match in ``other_df``."""
    return _filter_by_keys(df, other_df, on, "left_anti")
