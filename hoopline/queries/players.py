"""Player analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.analytics import players, sketches
from hoopline.features.players import HEADLINE_STATISTICS, compute_lineup_form
from hoopline.queries import sql_parts as sql
from hoopline.sources.landed import LandingZone

_LATEST_PLAYER_LINES = sql.select_latest_batch("stored_player_box")
_APPEARANCES = f"""(
    SELECT *, coalesce({sql.parse_minutes()}, 0) AS minutes FROM {_LATEST_PLAYER_LINES} WHERE pts IS NOT NULL)"""


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the minutes string of each player line into a number."""
    return players.parse_player_minutes(LandingZone(spark, data_dir).stored_player_box)


PLAYER_MINUTES_SQL = f"""
SELECT game_id, player_id, minutes_played, coalesce({sql.parse_minutes()}, 0) AS minutes_value,
       {sql.parse_minutes()} IS NOT NULL AS readable
FROM {_LATEST_PLAYER_LINES}"""


def player_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's per-game averages, points per 36 minutes and double-double count."""
    landing = LandingZone(spark, data_dir)
    return players.compute_player_averages(landing.stored_player_box, landing.roster)


PLAYER_AVERAGES_SQL = f"""
SELECT player_id, display_first_last AS player_name, count(*) AS games,
       sum(minutes) AS total_minutes, {sql.expand_template("avg(#) AS #_per_game", HEADLINE_STATISTICS)},
       36 * sum(pts) FILTER (minutes > 0) / nullif(sum(minutes), 0) AS pts_per_36,
       count(*) FILTER (list_sort([pts, reb, ast, stl, blk], 'DESC', 'NULLS LAST')[2] >= 10)
           AS double_doubles
FROM {_APPEARANCES} LEFT JOIN roster ON person_id = player_id GROUP BY 1, 2"""


def league_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's top ten players in points, rebounds and assists per game."""
    return players.rank_league_leaders(LandingZone(spark, data_dir).stored_player_box)


LEAGUE_LEADERS_SQL = f"""
SELECT league_id, statistic,
       (row_number() OVER (PARTITION BY league_id, statistic
           ORDER BY sum(amount) / count(amount) DESC, sum(amount) DESC, player_id))::INT
           AS leader_rank,
       player_id, count(amount) AS games, sum(amount)::BIGINT AS stat_total,
       sum(amount) / count(amount) AS per_game
FROM (SELECT *, unnest(['pts', 'reb', 'ast']) AS statistic, unnest([pts, reb, ast]) AS amount
      FROM {_LATEST_PLAYER_LINES})
GROUP BY league_id, statistic, player_id HAVING count(amount) >= 10 QUALIFY leader_rank <= 10"""


def lineup_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build team-level features from the prior form of the players who appeared in each game."""
    return compute_lineup_form(LandingZone(spark, data_dir).stored_player_box)


LINEUP_FORM_FEATURES_SQL = f"""
WITH forms AS (
    SELECT game_id, team_id, count(*) OVER w AS earlier,
           {sql.expand_template("coalesce(avg(coalesce(#, 0)) OVER w, 0) AS #", HEADLINE_STATISTICS)}
    FROM {_APPEARANCES} WINDOW w AS {sql.preceding_window("player_id", 5, "game_date, game_id")})
SELECT game_id, team_id, count(*) AS players, count(*) FILTER (earlier = 0) AS newcomers,
       {sql.expand_template("sum(#) AS #_form", HEADLINE_STATISTICS)}, max(pts) AS top_pts_form
FROM forms GROUP BY game_id, team_id"""


def player_absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's results with and without each of its players."""
    landing = LandingZone(spark, data_dir)
    return players.compute_absence_impact(
        landing.stored_player_box, landing.stored_team_games
    )


PLAYER_ABSENCE_IMPACT_SQL = f"""
WITH lineups AS (
    SELECT g.league_id, team_id, game_id, wl = 'W' AS won, list(player_id) AS lineup
    FROM {sql.select_latest_batch("stored_team_games")} g JOIN {_APPEARANCES} USING (game_id, team_id)
    WHERE wl IN ('W', 'L') GROUP BY ALL),
chances AS (
    SELECT *, list_contains(lineup, player_id) AS played
    FROM (SELECT DISTINCT league_id, team_id, unnest(lineup) AS player_id FROM lineups)
    JOIN lineups USING (league_id, team_id))
SELECT league_id, team_id, player_id, count(*) FILTER (played) AS games_with,
       count(*) FILTER (played AND won) AS wins_with, count(*) FILTER (NOT played) AS games_without,
       count(*) FILTER (NOT played AND won) AS wins_without,
       avg(won::INT) FILTER (played) AS win_rate_with,
       avg(won::INT) FILTER (NOT played) AS win_rate_without
FROM chances GROUP BY ALL"""


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbors by per-game statistics."""
    return players.find_similar_players(LandingZone(spark, data_dir).stored_player_box)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and game counts per league and month, with totals."""
    return sketches.estimate_distinct_players(
        LandingZone(spark, data_dir).stored_player_box
    )
