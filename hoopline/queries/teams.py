"""Team analytics and rating queries."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.analytics import projections, ratings, sketches, teams
from hoopline.defaults import AS_OF, CURRENT_SEASON
from hoopline.queries import sql_parts as sql
from hoopline.sources.landed import LandingZone
from hoopline.sources.warehouse import Warehouse


def team_last_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's 20 most recent games."""
    game_columns = (
        "game_id",
        "team_id_opp",
        "game_date",
        "home",
        "points",
        "points_opp",
        "win",
    )
    recent_games = teams.get_recent_games(
        LandingZone(spark, data_dir).stored_team_stats
    )
    return recent_games.select("team_id", "recency", *game_columns)


TEAM_LAST_GAMES_SQL = f"""
WITH {sql.MATCHUPS}
SELECT team_id,
       (row_number() OVER (PARTITION BY team_id ORDER BY {sql.REVERSE_ORDER}))::INT AS recency,
       game_id, team_id_opp, game_date, home, points, points_opp, win
FROM matchups QUALIFY recency <= 20"""


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by their record within each league and season."""
    return teams.compute_standings(LandingZone(spark, data_dir).stored_team_stats)


SEASON_STANDINGS_SQL = f"""
WITH {sql.MATCHUPS}
SELECT league_id, season_year, team_id, count(*) AS games, count(*) FILTER (point_diff > 0) AS wins,
       count(*) FILTER (point_diff < 0) AS losses, count(*) FILTER (point_diff = 0) AS ties,
       sum(win) / count(*) AS win_pct, count(*) FILTER (win = 1 AND home = 1) AS home_wins,
       sum(points)::BIGINT AS points_for, sum(points_opp)::BIGINT AS points_against,
       (row_number() OVER (PARTITION BY league_id, season_year
           ORDER BY sum(win) / count(*) DESC, sum(point_diff) DESC, team_id))::INT AS standing
FROM matchups WHERE point_diff IS NOT NULL GROUP BY league_id, season_year, team_id"""


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's all-time record against each opponent, with their latest meeting."""
    return teams.compute_head_to_head(LandingZone(spark, data_dir).stored_team_stats)


HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {sql.MATCHUPS}
SELECT team_id, team_id_opp, count(*) AS meetings, count(*) FILTER (point_diff > 0) AS wins,
       count(*) FILTER (point_diff < 0) AS losses, avg(point_diff) AS mean_margin,
       arg_max(game_id, row_no) AS last_game_id, max(game_date) AS last_game_date,
       arg_max(point_diff, row_no) AS last_margin
FROM matchups WHERE point_diff IS NOT NULL GROUP BY team_id, team_id_opp"""


def home_advantage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home advantage by league and season, by league, by season and overall."""
    return teams.compute_home_advantage(LandingZone(spark, data_dir).stored_team_stats)


HOME_ADVANTAGE_ROLLUP_SQL = f"""
WITH {sql.MATCHUPS}
SELECT ['league_season', 'league', 'season', 'all'][grouping(m.league_id, season_year) + 1]
           AS grain,
       coalesce(m.league_id, 'all') AS league_id, coalesce(season_year::VARCHAR, 'all') AS season,
       count(*) AS games, sum(win)::BIGINT AS home_wins, avg(win) AS home_win_rate,
       avg(point_diff) AS mean_margin, stddev_samp(point_diff) AS std_margin
FROM matchups m WHERE home = 1 AND point_diff IS NOT NULL
GROUP BY CUBE (m.league_id, season_year) HAVING count(*) > 0"""


def consecutive_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its current streak."""
    return teams.compute_streaks(LandingZone(spark, data_dir).stored_team_stats)


CONSECUTIVE_STREAKS_SQL = f"""
WITH {sql.MATCHUPS},
turns AS (
    SELECT *, (win IS DISTINCT FROM lag(win) OVER (PARTITION BY team_id ORDER BY row_no)) AS turn
    FROM matchups),
runs AS (
    SELECT team_id, run, win, count(*) AS size, min(game_date) AS began, max(game_date) AS ended,
           row_number() OVER (PARTITION BY team_id, win ORDER BY count(*) DESC, run) = 1 AS longest
    FROM (SELECT *, sum(turn::INT) OVER (PARTITION BY team_id ORDER BY row_no) AS run FROM turns)
    GROUP BY team_id, run, win)
SELECT team_id, coalesce(max(size) FILTER (win = 1), 0) AS longest_wins,
       max(began) FILTER (win = 1 AND longest) AS longest_wins_from,
       max(ended) FILTER (win = 1 AND longest) AS longest_wins_to,
       coalesce(max(size) FILTER (win = 0), 0) AS longest_losses,
       arg_max(size * (2 * win - 1), run) AS current_run
FROM runs GROUP BY team_id"""


def rest_days_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate win rate and scoring margin by team and opponent rest days."""
    return teams.compute_rest_effect(LandingZone(spark, data_dir).stored_team_stats)


REST_DAYS_EFFECT_SQL = """
WITH gaps AS (
    SELECT *, game_date - lag(game_date) OVER (
        PARTITION BY team_id, season_year ORDER BY game_date, game_id) - 1 AS gap
    FROM (SELECT DISTINCT * FROM stored_team_stats)),
rested AS (
    SELECT *, least(greatest(gap, 0), 3)::INT AS rest FROM gaps
    WHERE gap IS NOT NULL AND points IS NOT NULL)
SELECT a.home, a.rest AS rest_days, b.rest AS rest_days_opp, count(*) AS games,
       count(*) FILTER (a.points > b.points) AS wins, avg((a.points > b.points)::INT) AS win_rate,
       avg(a.points - b.points) AS mean_margin
FROM rested a JOIN rested b ON a.game_id = b.game_id AND a.team_id <> b.team_id GROUP BY ALL"""


def team_efficiency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's possession-weighted ratings and pace, with league comparisons."""
    return teams.compute_efficiency(LandingZone(spark, data_dir).stored_team_stats)


TEAM_EFFICIENCY_TABLE_SQL = """
WITH used AS (
    SELECT DISTINCT * FROM stored_team_stats
    WHERE NOT isnan(offensive_rating + defensive_rating + pace + possessions) AND possessions > 0),
means AS (
    SELECT league_id, season_year, team_id, count(*) AS games,
           weighted_avg(offensive_rating, possessions) AS offence,
           weighted_avg(defensive_rating, possessions) AS defence,
           weighted_avg(pace, possessions) AS pace
    FROM used GROUP BY league_id, season_year, ROLLUP (team_id))
SELECT league_id, season_year, t.team_id, t.games, t.offence AS offensive_rating,
       t.defence AS defensive_rating, t.pace, t.offence - t.defence AS net_rating,
       t.offence - l.offence AS offence_vs_league, t.defence - l.defence AS defence_vs_league
FROM means t JOIN means l USING (league_id, season_year)
WHERE t.team_id IS NOT NULL AND l.team_id IS NULL"""

_LOGGED_SIDES = f"""
logged AS (
    SELECT *, CASE WHEN contains(matchup, ' vs. ') THEN 'home'
                   WHEN contains(matchup, ' @ ') THEN 'visitor' END AS side,
           count(*) OVER (PARTITION BY game_id) AS team_rows
    FROM {sql.select_latest_batch("stored_team_games")})"""


def game_results_from_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine home and visitor rows into one row per game, and write unpaired games to a table."""
    team_games = LandingZone(spark, data_dir).stored_team_games
    Warehouse.fresh(spark).unpaired_games.overwrite(teams.unpaired_games(team_games))
    return teams.game_results(team_games)


GAME_RESULTS_FROM_TEAM_ROWS_SQL = f"""
WITH {_LOGGED_SIDES}
SELECT game_id, h.league_id, h.game_date, 'Final' AS game_status_text, h.team_id AS home_team_id,
       h.team_name AS home_team_name, v.team_id AS visitor_team_id,
       v.team_name AS visitor_team_name, h.pts AS home_team_score, v.pts AS visitor_team_score
FROM logged h JOIN logged v USING (game_id)
WHERE h.side = 'home' AND v.side = 'visitor' AND h.team_rows = 2
  AND h.wl IS NOT NULL AND v.wl IS NOT NULL"""


def unpaired_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored games that produce no result row, with the rejection reason for each."""
    return teams.unpaired_games(LandingZone(spark, data_dir).stored_team_games)


UNPAIRED_GAMES_SQL = f"""
WITH {_LOGGED_SIDES}
SELECT game_id, team_rows,
       CASE WHEN team_rows <> 2 THEN 'not_two_rows'
            WHEN count(DISTINCT side) < 2 THEN 'sides_unclear'
            WHEN count(wl) < 2 THEN 'no_result' END AS problem
FROM logged GROUP BY game_id, team_rows HAVING problem IS NOT NULL"""


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final and peak Elo rating of every team in each league."""
    return ratings.compute_elo_ratings(LandingZone(spark, data_dir).stored_team_stats)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring margins adjusted for strength of schedule, per league and season."""
    return ratings.compute_schedule_adjusted_ratings(
        LandingZone(spark, data_dir).stored_team_stats
    )


def cross_league_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams in a season on a common scale, linking leagues through shared opponents."""
    return ratings.compute_cross_league_ratings(
        LandingZone(spark, data_dir).stored_team_stats
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each advanced metric per season."""
    return sketches.estimate_metric_quantiles(
        LandingZone(spark, data_dir).stored_team_stats
    )


def season_finish_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate this season to estimate each team's wins and final league rank probabilities."""
    landing = LandingZone(spark, data_dir)
    season_games = projections.get_season_games(
        landing.game_log, landing.stored_team_games, CURRENT_SEASON
    )
    return projections.simulate_final_standings(season_games, AS_OF)
