"""Team reports built from tables with one row per game and team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.features.form import ADVANCED_FORM_GAMES, build_team_timeline
from hoopline.operators.latest import get_last_n_per_key, latest_loads
from hoopline.operators.matchups import (
    MATCHUP_ORDER,
    build_matchups,
    build_scored_matchups,
)
from hoopline.operators.timeline import Timeline

MAX_REST_DAYS = 3
FINAL_STATUS = "Final"
TOTAL_LABEL = "all"


def grain_labels(period_column: str, period_label: str) -> list[Column]:
    """Return the ``grain`` and key columns for a league/period cube, labelling totals as 'all'."""
    grain = F.concat_ws(
        "_",
        F.when(F.col("league_id").isNotNull(), "league"),
        F.when(F.col(period_column).isNotNull(), period_label),
    )
    return [
        F.when(grain == "", TOTAL_LABEL).otherwise(grain).alias("grain"),
        *[
            F.coalesce(key, F.lit(TOTAL_LABEL)).alias(key)
            for key in ("league_id", period_column)
        ],
    ]


def get_recent_games(
    team_stats: DataFrame, num_games: int = ADVANCED_FORM_GAMES
) -> DataFrame:
    """Return each team's most recent matchup rows, ranked by ``recency`` starting at 1."""
    return get_last_n_per_key(
        build_matchups(team_stats, "home"), ["team_id"], MATCHUP_ORDER, num_games
    )


def compute_standings(team_stats: DataFrame) -> DataFrame:
    """Compute each team's record and rank per league and season. Point differential breaks ties.

    Games are aggregated before ranking, so window partitions stay small, with one row per team.
    """
    records_df = (
        build_scored_matchups(team_stats, "league_id", "season_year", "home")
        .groupBy("league_id", "season_year", "team_id")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(win) AS wins"),
            F.expr("count_if(point_diff < 0) AS losses"),
            F.expr("count_if(point_diff = 0) AS ties"),
            F.expr("avg(win) AS win_pct"),
            F.expr("count_if(win = 1 AND home = 1) AS home_wins"),
            F.expr("sum(points) AS points_for"),
            F.expr("sum(points_opp) AS points_against"),
        )
    )
    rank_window = Window.partitionBy("league_id", "season_year").orderBy(
        F.desc("win_pct"), F.expr("points_for - points_against").desc(), "team_id"
    )
    return records_df.withColumn("standing", F.row_number().over(rank_window))


def compute_head_to_head(team_stats: DataFrame) -> DataFrame:
    """Compute each team's all-time record against each opponent, with their last meeting."""
    records_df = (
        build_scored_matchups(team_stats)
        .groupBy("team_id", "team_id_opp")
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("sum(win) AS wins"),
            F.expr("count_if(point_diff < 0) AS losses"),
            F.expr("avg(point_diff) AS mean_margin"),
            F.expr("max(struct(game_date, game_id, point_diff)) AS latest"),
        )
    )
    return records_df.selectExpr(
        "* EXCEPT (latest)",
        "latest.game_id AS last_game_id",
        "latest.game_date AS last_game_date",
        "latest.point_diff AS last_margin",
    )


def compute_home_advantage(team_stats: DataFrame) -> DataFrame:
    """Compute home win rate and margin by league and season, with subtotals and a grand total."""
    season = F.col("season_year").cast("string").alias("season")
    measures = {
        "games": F.count("*"),
        "home_wins": F.sum("win"),
        "home_win_rate": F.avg("win"),
        "mean_margin": F.avg("point_diff"),
        "std_margin": F.stddev_samp("point_diff"),
    }
    return (
        build_scored_matchups(team_stats, "league_id", season, "home")
        .filter("home = 1")
        .cube("league_id", "season")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(*grain_labels("season", "season"), *measures)
    )


def compute_streaks(team_stats: DataFrame) -> DataFrame:
    """Compute each team's longest win and loss streaks and current streak (negative for losses).

    Uses gaps and islands: the running count of opposite results is constant within a streak, so it
    serves as the streak ID.
    """
    running_counts_df = build_team_timeline(team_stats).running(
        build_matchups(team_stats), {"won": F.col("win"), "lost": 1 - F.col("win")}
    )
    streaks_df = running_counts_df.groupBy(
        "team_id", "win", F.expr("if(win = 1, lost, won) AS run")
    ).agg(
        F.expr("count(*) AS length"),
        F.expr("max(won + lost) AS ends_at"),
        F.expr("min(game_date) AS first_date"),
        F.expr("max(game_date) AS last_date"),
    )
    streak_sort_key = "struct(length, -ends_at AS earliness, first_date, last_date)"
    return (
        streaks_df.groupBy("team_id")
        .agg(
            F.expr(f"max({streak_sort_key}) FILTER (WHERE win = 1) AS best"),
            F.expr("max(length * (1 - win)) AS longest_losses"),
            F.expr("max_by(if(win = 1, length, -length), ends_at) AS current_run"),
        )
        .selectExpr(
            "team_id",
            "coalesce(best.length, 0) AS longest_wins",
            "best.first_date AS longest_wins_from",
            "best.last_date AS longest_wins_to",
            "longest_losses",
            "current_run",
        )
    )


def compute_rest_effect(team_stats: DataFrame) -> DataFrame:
    """Compute win rate and margin by venue and both teams' rest days since their previous game."""
    timeline = Timeline.of(
        team_stats, ["team_id", "season_year"], ["game_date", "game_id"]
    )
    games_df = team_stats.select(
        *timeline.keys, *timeline.order, "home", "points"
    ).distinct()
    lagged_df = timeline.trailing(
        games_df, 1, {"previous_date": ("max", "game_date")}
    ).dropna()
    days_between = F.datediff("game_date", "previous_date") - 1
    rest_days = F.least(F.greatest(days_between, F.lit(0)), F.lit(MAX_REST_DAYS)).alias(
        "rest_days"
    )
    return (
        build_matchups(lagged_df, "home", rest_days, opponent=["rest_days"])
        .groupBy("home", "rest_days", "rest_days_opp")
        .agg(
            F.count("*").alias("games"),
            F.sum("win").alias("wins"),
            F.avg("win").alias("win_rate"),
            F.avg("point_diff").alias("mean_margin"),
        )
    )


def compute_efficiency(team_stats: DataFrame) -> DataFrame:
    """Compute possession-weighted ratings and pace per team and season, with league comparisons."""
    team_season_keys = ["league_id", "season_year", "team_id"]
    metrics = ["offensive_rating", "defensive_rating", "pace"]
    weighted_sums_df = (
        team_stats.select("game_id", *team_season_keys, *metrics, "possessions")
        .dropna()
        .filter("possessions > 0")
        .distinct()
        .groupBy(*team_season_keys)
        .agg(
            F.count("*").alias("games"),
            F.sum("possessions").alias("weight"),
            *[
                F.sum(F.col(metric) * F.col("possessions")).alias(metric)
                for metric in metrics
            ],
        )
    )
    league_window = Window.partitionBy("league_id", "season_year")
    team_avg = {metric: F.col(metric) / F.col("weight") for metric in metrics}
    league_avg = {
        metric: F.sum(metric).over(league_window) / F.sum("weight").over(league_window)
        for metric in metrics
    }
    return weighted_sums_df.select(
        *team_season_keys,
        "games",
        *[team_avg[metric].alias(metric) for metric in metrics],
        (team_avg["offensive_rating"] - team_avg["defensive_rating"]).alias(
            "net_rating"
        ),
        (team_avg["offensive_rating"] - league_avg["offensive_rating"]).alias(
            "offence_vs_league"
        ),
        (team_avg["defensive_rating"] - league_avg["defensive_rating"]).alias(
            "defence_vs_league"
        ),
    )


def _pair_home_and_visitor(team_games: DataFrame) -> DataFrame:
    """Pair each game's ``home`` and ``visitor`` rows, with any validation error in ``problem``."""
    columns = ("team_id", "league_id", "game_date", "team_name", "pts")
    is_home = F.col("matchup").contains(" vs. ")
    is_visitor = ~is_home & F.col("matchup").contains(" @ ")
    problem_expr = (
        F.when(F.col("team_rows") != 2, "not_two_rows")
        .when(F.col("home").isNull() | F.col("visitor").isNull(), "sides_unclear")
        .when(F.col("results") != 2, "no_result")
    )
    return (
        latest_loads(team_games, *columns, "matchup", "wl")
        .groupBy("game_id")
        .agg(
            F.count("*").alias("team_rows"),
            F.count("wl").alias("results"),
            F.max(F.when(is_home, F.struct(*columns))).alias("home"),
            F.max(F.when(is_visitor, F.struct(*columns))).alias("visitor"),
        )
        .withColumn("problem", problem_expr)
    )


def game_results(team_games: DataFrame) -> DataFrame:
    """Combine each finished game's home and visitor rows from the stored log into one row."""
    return (
        _pair_home_and_visitor(team_games)
        .filter("problem IS NULL")
        .selectExpr(
            "game_id",
            "home.league_id",
            "home.game_date",
            f"'{FINAL_STATUS}' AS game_status_text",
            "home.team_id AS home_team_id",
            "home.team_name AS home_team_name",
            "visitor.team_id AS visitor_team_id",
            "visitor.team_name AS visitor_team_name",
            "home.pts AS home_team_score",
            "visitor.pts AS visitor_team_score",
        )
    )


def unpaired_games(team_games: DataFrame) -> DataFrame:
    """Return the games excluded by ``game_results``, each with its ``problem``."""
    unpaired_df = _pair_home_and_visitor(team_games).filter("problem IS NOT NULL")
    return unpaired_df.select("game_id", "team_rows", "problem")
