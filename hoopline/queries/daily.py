"""Query that runs the end-to-end daily pipeline."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.plans.daily import run_daily
from hoopline.queries import careers, features, feeds, loads, streams
from hoopline.queries import sql_parts as sql
from hoopline.sources.warehouse import Warehouse


def full_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on an empty warehouse and return each table's row count."""
    return run_daily(spark, data_dir, Warehouse.fresh(spark).folder)


_TABLE_ROWS = {
    "team_games": "FROM season_log",
    "team_boxscores": "FROM team_lines WHERE reply_id IN (FROM last_written)",
    "player_boxscores": "FROM player_lines WHERE reply_id IN (FROM last_written)",
    "player_boxscores_adv": loads.PLAYER_ADVANCED_LOAD_SQL,
    "team_boxscores_wide": f"""
        FROM sides JOIN newest USING (reply_id, endpoint) WHERE endpoint = 'traditional'
        AND game_id IN (SELECT game_id FROM game_log WHERE season = {sql.SEASON})""",
    "player_career_season_stats": careers.CAREER_SEASON_LINES_SQL,
    "player_career_totals": careers.CAREER_STATS_REFRESH_SQL,
    "live_games": streams.LIVE_SCOREBOARD_SNAPSHOT_SQL,
    "game_results": "FROM archived",
    "team_stats": feeds.TEAM_STATS_FROM_REPLIES_SQL,
    "model_dataset": loads.MODEL_DATASET_REBUILD_SQL,
    "predictions_today": features.NEXT_GAME_SLATE_SQL,
}

FULL_DAILY_RUN_SQL = f"""
WITH {sql.CURRENT_LOG}, {sql.REPLIES}, {sql.LINES}, {sql.POLLS}, {sql.ARCHIVED},
season_log AS (SELECT * FROM current_log WHERE season = {sql.SEASON}),
last_written AS (
    SELECT reply_id FROM archived
    UNION ALL
    SELECT reply_id FROM newest
    WHERE endpoint = 'tabular' AND game_id IN (SELECT game_id FROM season_log)
      AND game_id NOT IN (SELECT game_id FROM archived))
""" + " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, count(*) AS row_count FROM ({query})"
    for table_name, query in _TABLE_ROWS.items()
)
