"""Derive the current game log from its fetch history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.dates import leading_date
from hoopline.operators.latest import newest


def _get_latest_rows(game_log: DataFrame) -> DataFrame:
    return newest(game_log, ["game_id", "team_id"], ["fetched_at"])


def get_latest_game_log(game_log: DataFrame) -> DataFrame:
    """Return the latest row per game and team, with ``game_date`` parsed as a date.

    Rows with a missing or unparsable date are dropped. There is no fallback to an older row,
    since it would show the date from before a postponement.
    """
    parsed = _get_latest_rows(game_log).withColumn(
        "game_date", leading_date(F.col("game_date"))
    )
    return parsed.filter(F.col("game_date").isNotNull())


def get_invalid_date_rows(game_log: DataFrame) -> DataFrame:
    """Return the raw rows that ``get_latest_game_log`` drops for invalid dates, with a ``reason``."""
    raw_date = F.col("game_date")
    reason = F.when(F.trim(raw_date) != "", "unreadable_date").otherwise("missing_date")
    return (
        _get_latest_rows(game_log)
        .filter(leading_date(raw_date).isNull())
        .withColumn("reason", reason)
    )


def get_completed_games(
    game_log: DataFrame, as_of: date, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per game completed on or before ``as_of``, optionally limited to ``seasons``.

    If a game's team rows disagree on league, season or date, the minimum value is used.
    """
    rows = get_latest_game_log(game_log).filter(
        F.col("wl").isNotNull() & (F.col("game_date") <= as_of)
    )
    if seasons is not None:
        rows = rows.filter(F.col("season").isin(*seasons))
    return rows.groupBy("game_id").agg(
        *[F.min(name).alias(name) for name in ("league_id", "season", "game_date")],
        F.count("*").alias("team_rows"),
    )
