"""Selecting the latest rows per key. Hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.scratch import materialize


def get_first_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition first, so at most ``n`` rows per key and
    partition are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_last_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str = "recency",
) -> DataFrame:
    """Return each key's last ``n`` rows by ``order``; ``rank_col`` is 1 for the last row."""
    return get_first_n_per_key(
        rows, keys, [F.desc(column) for column in order], n, rank_col
    )


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``."""
    return get_last_n_per_key(rows, keys, order, 1, "_recency").drop("_recency")


def newest_of_wide(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``newest``, but materialize wide rows and sort only their key and ordering columns."""
    materialized = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    latest_row_ids = newest(
        materialized.select(*keys, *order, "_row"), keys, order
    ).select("_row")
    return materialized.join(
        latest_row_ids.hint("shuffle_hash"), "_row", "left_semi"
    ).drop("_row")


def latest_batch(rows: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Return the distinct rows with the latest ``timestamp_col`` for each key."""
    latest_timestamps = rows.groupBy(key).agg(F.max(timestamp_col).alias(timestamp_col))
    return (
        rows.distinct()
        .join(latest_timestamps, [key, timestamp_col], "left_semi")
        .select(*rows.columns)
    )


def latest_loads(table: DataFrame, *columns: str) -> DataFrame:
    """Return each game's latest load from an append-only table.

    Pass ``columns`` to project the rows before the shuffle. They must uniquely identify rows
    within a load, so include the team or player id.
    """
    projected = table.select("game_id", "loaded_at", *columns) if columns else table
    return latest_batch(projected, "game_id", "loaded_at")


def get_latest_player_fetches(rows: DataFrame) -> DataFrame:
    """Return the rows from each player's latest fetch."""
    return latest_batch(rows, "player_id", "fetched_at")
