"""Team form: rolling aggregates of the statistics a team recorded or conceded in prior games.

Windows are measured in games rather than days and always exclude the current game.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.numbers import missing_as_zero, parsed_minutes
from hoopline.operators.latest import get_last_n_per_key
from hoopline.operators.matchups import MATCHUP_ORDER, build_matchups
from hoopline.operators.timeline import Timeline
from hoopline.schemas import COUNTS, METRICS

# Rolling window sizes, in games.
SEASON_FORM_GAMES = 5
ADVANCED_FORM_GAMES = 20
BASIC_FORM_GAMES = 25

BASIC_STATISTICS = (*COUNTS, "minutes")


def build_team_timeline(team_stats: DataFrame, *partition_cols: str) -> Timeline:
    """Build a timeline of matchup rows, partitioned by team and ``partition_cols``."""
    keys = ("team_id", *partition_cols)
    return Timeline.of(team_stats, keys, ("game_date", "game_id")).over(
        keys, MATCHUP_ORDER
    )


def select_basic_matchups(team_stats: DataFrame) -> DataFrame:
    """Return matchup rows with the basic statistics, filling missing values with 0."""
    minutes = parsed_minutes(F.col("minutes_played")).alias("minutes")
    matchups_df = build_matchups(
        team_stats, "home", "rebounds_total", "assists", minutes
    )
    return matchups_df.fillna(0, list(COUNTS))


def select_advanced_matchups(
    team_stats: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return matchup rows with the ten advanced metrics, filling missing metrics with 0."""
    metrics = [missing_as_zero(metric).alias(metric) for metric in METRICS]
    return build_matchups(team_stats, "home", *metrics, *extra_cols)


def _stddev_from_sums(count_col: str, sum_col: str, sum_squares_col: str) -> str:
    """Build SQL for the sample standard deviation from a count, sum and sum of squares.

    Much cheaper than ``stddev_samp`` over a sliding window, and equally accurate for integers.
    """
    numerator = (
        f"greatest({count_col} * {sum_squares_col} - double({sum_col}) * {sum_col}, 0)"
    )
    return f"if({count_col} > 1, sqrt({numerator} / ({count_col} * ({count_col} - 1))), 0D)"


def with_form(
    df: DataFrame,
    timeline: Timeline,
    window_size: int,
    stat_cols: Sequence[str],
    suffix: str = "",
    history: DataFrame | None = None,
) -> DataFrame:
    """Add rolling aggregates over up to ``window_size`` preceding matchup rows.

    ``stat_cols`` must not contain nulls. Adds ``history_rows``, ``history_wins`` and, for each
    statistic, ``_sum``, the mean ``_rolling`` (both null without history) and the sample standard
    deviation ``_std`` (0 with fewer than two rows). ``suffix`` is appended to each new column
    name. Spark prunes unused aggregates.
    """
    count_col = f"history_rows{suffix}"
    dtypes = dict(df.dtypes)
    aggregates = {count_col: ("count", "win"), f"history_wins{suffix}": ("sum", "win")}
    output_exprs = {name: f"int(coalesce({name}, 0))" for name in aggregates}
    squared_cols = {}
    for name in stat_cols:
        sum_col = f"{name}_sum{suffix}"
        std_col = f"{name}_std{suffix}"
        aggregates[sum_col] = ("sum", name)
        output_exprs[f"{name}_rolling{suffix}"] = f"{sum_col} / {count_col}"
        if dtypes[name] == "bigint":
            squared_cols[f"_{name}_squared"] = F.expr(f"double({name}) * {name}")
            aggregates[std_col] = ("sum", f"_{name}_squared")
            output_exprs[std_col] = _stddev_from_sums(count_col, sum_col, std_col)
        else:
            aggregates[std_col] = ("stddev_samp", name)
            output_exprs[std_col] = f"coalesce({std_col}, 0D)"
    history = (df if history is None else history).withColumns(squared_cols)
    windowed_df = timeline.trailing(
        df.withColumns(squared_cols), window_size, aggregates, history
    )
    return windowed_df.drop(*squared_cols).withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    )


def with_conceded_form(
    df: DataFrame,
    timeline: Timeline,
    window_size: int,
    stat_cols: Sequence[str],
    history: DataFrame | None = None,
) -> DataFrame:
    """Add rolling aggregates of the statistics each row's opponent conceded, suffixed ``_opp``.

    ``timeline`` is the per-team timeline. Its range boundaries can be reused because each team
    appears as an opponent once for every game it plays.
    """
    opponent_timeline = timeline.over(
        ["team_id_opp", *timeline.keys[1:]], MATCHUP_ORDER
    )
    return with_form(df, opponent_timeline, window_size, stat_cols, "_opp", history)


def with_team_and_conceded_form(
    df: DataFrame, timeline: Timeline, window_size: int, stat_cols: Sequence[str] = ()
) -> DataFrame:
    """Add rolling aggregates of the team's statistics and those its opponent conceded."""
    df = timeline.reusable(df)
    team_form_df = with_form(df, timeline, window_size, stat_cols)
    return with_conceded_form(
        team_form_df, timeline, window_size, stat_cols, history=df
    )


def with_season_form(
    df: DataFrame,
    timeline: Timeline,
    window_size: int = SEASON_FORM_GAMES,
    also: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add a ``_rolling`` mean over the preceding ``window_size`` rows for each of ``COUNTS``.

    The mean is 0 unless the window is full and has no nulls. ``also`` specifies additional
    aggregates over the same window, in the format accepted by ``Timeline.trailing``.
    """
    also = dict(also or {})
    aggregates = also | {
        f"_{name}_{agg_func}": (agg_func, name)
        for name in COUNTS
        for agg_func in ("sum", "count")
    }
    mean_exprs = [
        f"if(_{name}_count = {window_size}, _{name}_sum / {window_size}, 0D) AS {name}_rolling"
        for name in COUNTS
    ]
    return timeline.trailing(df, window_size, aggregates).selectExpr(
        *df.columns, *also, *mean_exprs
    )


def compute_current_form(
    team_stats: DataFrame,
    as_of: date,
    key_col: str = "team_id",
    window_size: int = ADVANCED_FORM_GAMES,
) -> DataFrame:
    """Aggregate each team's metrics over its last ``window_size`` matchup rows before ``as_of``.

    Column names match ``with_form``. Set ``key_col`` to ``team_id_opp`` for conceded metrics.
    """
    history_df = select_advanced_matchups(team_stats).filter(F.col("game_date") < as_of)
    return (
        get_last_n_per_key(history_df, [key_col], MATCHUP_ORDER, window_size)
        .groupBy(F.col(key_col).alias("team_id"))
        .agg(
            F.count("*").cast("int").alias("history_rows"),
            F.sum("win").cast("int").alias("history_wins"),
            F.max("game_date").alias("last_game_date"),
            *[F.expr(f"avg({metric}) AS {metric}_rolling") for metric in METRICS],
        )
    )
