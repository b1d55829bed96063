"""Streaming queries that process all available landing data and return the final output table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.defaults import AS_OF
from hoopline.features.inputs import ADVANCED_FEATURES
from hoopline.models.in_game import InGameModel
from hoopline.models.win_model import STUDY_BOOSTING, fit_boosted
from hoopline.plans.predictions import IN_GAME_MODEL, advanced_holdout
from hoopline.queries import sql_parts as sql
from hoopline.schemas import COUNTS
from hoopline.sources.landed import LandingZone
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming import finals, scoreboards, statistics
from hoopline.streaming.runner import await_all

IN_GAME_TRAINING_END = datetime(2026, 3, 14, tzinfo=UTC)


def live_scoreboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's latest scoreboard from the poll stream."""
    polls = LandingZone(spark, data_dir).stream("scoreboard_polls")
    warehouse = Warehouse.fresh(spark)
    await_all([scoreboards.keep_live_games(warehouse, polls)])
    return warehouse.live_games.read()


LIVE_SCOREBOARD_SNAPSHOT_SQL = f"""
WITH {sql.POLLS},
shown AS (
    SELECT poll_id FROM polls
    WHERE board_date = make_timestamp(epoch_us(fetched_at))::DATE AND len(games) > 0
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, poll_id DESC) = 1)
SELECT league_id, game_id, board_date AS game_date, status AS game_status_text, home_team_id,
       home_name AS home_team_name, away_team_id AS visitor_team_id, away_name AS visitor_team_name,
       coalesce(home_score, 0) AS home_team_score, coalesce(away_score, 0) AS visitor_team_score,
       fetched_at AS last_updated
FROM entries JOIN shown USING (poll_id)"""


def final_games_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive finished games from both streams and return results with box score line counts."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    polls = landing.stream("scoreboard_polls")
    responses = landing.stream("box_replies")
    await_all(finals.archive_finals(warehouse, polls, responses))
    box_score_tables = {
        "player_lines": warehouse.player_boxscores,
        "team_lines": warehouse.team_boxscores,
    }
    results = warehouse.game_results.read()
    for count_col, table in box_score_tables.items():
        line_counts = table.read().groupBy("game_id").agg(F.count("*").alias(count_col))
        results = results.join(line_counts, "game_id", "left")
    return results.fillna(0, list(box_score_tables))


FINAL_GAMES_ARCHIVE_SQL = f"""
WITH {sql.POLLS}, {sql.REPLIES}, {sql.LINES}, {sql.ARCHIVED}
SELECT game_id, game_date, 'Final' AS game_status_text, h.team_id AS home_team_id,
       v.team_id AS visitor_team_id, h.pts AS home_team_score, v.pts AS visitor_team_score,
       (SELECT count(*) FROM player_lines l WHERE l.reply_id = a.reply_id) AS player_lines,
       (SELECT count(*) FROM team_lines l WHERE l.reply_id = a.reply_id) AS team_lines
FROM archived a JOIN team_entries h ON h.reply_id = a.reply_id AND h.place = 1
JOIN team_entries v ON v.reply_id = a.reply_id AND v.place = 2"""


def stream_late_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report box score latency and the number of failed fetch attempts for each finished game."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    polls = landing.stream("scoreboard_polls")
    responses = landing.stream("box_replies")
    await_all([finals.track_late_box_scores(warehouse, polls, responses)])
    return warehouse.box_score_delays.read()


STREAM_LATE_BOXSCORES_SQL = f"""
WITH {sql.POLLS}, {sql.REPLIES},
finals AS (
    SELECT game_id, min(fetched_at) AS final_at FROM entries WHERE contains(status, 'Final')
    GROUP BY game_id),
tries AS (
    SELECT *, min(fetched_at) FILTER (verdict = 'valid') OVER (PARTITION BY game_id) AS box_at
    FROM replies WHERE endpoint IN ('flat', 'traditional'))
SELECT game_id, final_at, box_at,
       (floor(epoch(box_at)) - floor(epoch(final_at)))::BIGINT AS lag_seconds,
       count(reply_id) FILTER (box_at IS NULL OR fetched_at < box_at) AS failed_tries,
       CASE WHEN box_at IS NOT NULL THEN 'ready' WHEN failed_tries >= 3 THEN 'deferred'
            ELSE 'waiting' END AS box_state
FROM finals LEFT JOIN tries USING (game_id) GROUP BY game_id, final_at, box_at"""


def stream_team_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert team statistics from each game's latest traditional and advanced responses."""
    responses = LandingZone(spark, data_dir).stream("box_replies")
    warehouse = Warehouse.fresh(spark)
    await_all([statistics.keep_team_stats(warehouse, responses)])
    return warehouse.live_team_stats.read().drop("fetched_at")


STREAM_TEAM_STATS_UPSERT_SQL = f"""
WITH {sql.REPLIES}, {sql.DECODED_SIDES}
SELECT game_id, home, team_id, traditional_reply_id, advanced_reply_id, {sql.expand_template("#", COUNTS)},
       {sql.expand_template("#")}
FROM decoded_sides"""


def stream_game_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's latest status, lead changes and largest lead from the poll stream."""
    polls = LandingZone(spark, data_dir).stream("scoreboard_polls")
    warehouse = Warehouse.fresh(spark)
    await_all([scoreboards.follow_games(warehouse, polls)])
    return warehouse.game_progress.read()


STREAM_GAME_PROGRESS_SQL = f"""
WITH {sql.POLLS},
leads AS (
    SELECT *, sign(home_score - away_score) AS leader, row_number() OVER w AS seen,
           lag(nullif(sign(home_score - away_score), 0) IGNORE NULLS) OVER w AS previous
    FROM entries WINDOW w AS (PARTITION BY game_id ORDER BY fetched_at, poll_id))
SELECT game_id, count(*) AS polls, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       last(status ORDER BY seen) AS last_status,
       count(*) FILTER (leader * previous = -1) AS lead_changes,
       max(abs(home_score - away_score)) AS largest_lead
FROM leads GROUP BY game_id"""


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win-loss records from final scores in the poll stream, deduplicated by game."""
    polls = LandingZone(spark, data_dir).stream("scoreboard_polls")
    warehouse = Warehouse.fresh(spark)
    await_all([scoreboards.keep_standings(warehouse, polls)])
    return warehouse.live_standings.read()


STREAM_LIVE_STANDINGS_SQL = f"""
WITH {sql.POLLS},
results AS (
    SELECT * FROM entries
    WHERE contains(status, 'Final') AND home_team_id <> away_team_id
      AND home_score IS NOT NULL AND away_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, game_id ORDER BY fetched_at DESC, poll_id DESC) = 1),
played(league_id, team_id, own, other) AS (
    SELECT league_id, home_team_id, home_score, away_score FROM results
    UNION ALL SELECT league_id, away_team_id, away_score, home_score FROM results)
SELECT league_id, team_id, count(*) AS games, count(*) FILTER (own > other) AS wins,
       count(*) FILTER (own < other) AS losses, sum(own)::BIGINT AS points_for,
       sum(other)::BIGINT AS points_against
FROM played GROUP BY league_id, team_id"""


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's averages over its last 20 games from the team statistics stream."""
    team_stats = LandingZone(spark, data_dir).stream("stored_team_stats")
    warehouse = Warehouse.fresh(spark)
    await_all([statistics.keep_team_form(warehouse, team_stats)])
    return warehouse.live_team_form.read().drop("recent")


STREAM_TEAM_FORM_SQL = f"""
SELECT team_id, count(*)::INT AS games, min(game_date) AS first_game_date,
       max(game_date) AS last_game_date, last(game_id ORDER BY game_date, game_id) AS last_game_id,
       {sql.expand_template(f"avg({sql.zero_if_missing('#')}) AS #_mean", statistics.FORM_STATISTICS)}
FROM (SELECT * FROM (SELECT DISTINCT * FROM stored_team_stats)
      QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) <= 20)
GROUP BY team_id"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly response volume and failure rate for each box score endpoint."""
    responses = LandingZone(spark, data_dir).stream("box_replies")
    warehouse = Warehouse.fresh(spark)
    await_all([statistics.monitor_feeds(warehouse, responses)])
    return warehouse.feed_health.read()


STREAM_FEED_HEALTH_SQL = f"""
WITH {sql.REPLIES}
SELECT endpoint, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
       count(*) AS replies, count(*) FILTER (verdict <> 'valid') AS invalid_replies,
       avg((verdict <> 'valid')::INT) AS failure_rate,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM replies GROUP BY 1, 2"""


def stream_fixture_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a win model, then score the fixtures in the poll stream."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    team_stats = landing.stored_team_stats
    model_dir = warehouse.model_folder("fixtures")
    train_df, _ = advanced_holdout(team_stats)
    fit_boosted(train_df, ADVANCED_FEATURES, STUDY_BOOSTING).save(spark, model_dir)
    polls = landing.stream("scoreboard_polls")
    await_all(
        [
            scoreboards.score_fixtures(
                warehouse, polls, lambda: team_stats, model_dir, AS_OF
            )
        ]
    )
    return warehouse.fixture_predictions.read()


def stream_in_game_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on polls before the cutoff, then predict home win probability for later live polls."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    is_before_cutoff = F.col("fetched_at") < IN_GAME_TRAINING_END
    model_dir = warehouse.model_folder(IN_GAME_MODEL)
    InGameModel.fit(landing.scoreboard_polls.filter(is_before_cutoff)).save(
        spark, model_dir
    )
    polls_to_score = landing.stream("scoreboard_polls").filter(~is_before_cutoff)
    await_all(
        [scoreboards.score_games_in_progress(warehouse, polls_to_score, model_dir)]
    )
    return warehouse.in_game_probabilities.read().drop("fetched_at")
