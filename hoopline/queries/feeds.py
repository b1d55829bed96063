"""Queries that parse, validate and audit the feeds in the landing zone."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.analytics import feeds
from hoopline.defaults import AS_OF, SEASONS
from hoopline.plans.quarantine import quarantine_log_rows, validate_and_route_replies
from hoopline.plans.raw_landing import FeedLanding
from hoopline.queries import sql_parts as sql
from hoopline.scratch import allocate_scratch_folder
from hoopline.sources import box_scores, exports, game_log, scoreboard
from hoopline.sources.box_replies import VALID
from hoopline.sources.landed import LandingZone
from hoopline.sources.open_statistics import (
    flatten_player_statistics,
    flatten_team_statistics,
)
from hoopline.sources.warehouse import TEAM_STATISTIC_TYPES, Warehouse

FIRST_ARCHIVE_LOAD = datetime(2026, 3, 10, tzinfo=UTC)


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated completed games for five seasons.

    Log rows without a parsable date are quarantined.
    """
    raw_log = LandingZone(spark, data_dir).game_log
    quarantine_log_rows(Warehouse.fresh(spark), raw_log)
    return game_log.get_completed_games(raw_log, AS_OF, SEASONS)


COMPLETED_GAMES_SQL = (
    f"WITH {sql.CURRENT_LOG} SELECT * FROM {sql.select_completed_games(sql.IN_SEASONS)}"
)


def box_reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route replies to the accepted or quarantine table and return each validation result."""
    warehouse = Warehouse.fresh(spark)
    validate_and_route_replies(warehouse, LandingZone(spark, data_dir).box_replies)
    accepted = warehouse.accepted_replies.read().withColumn("reason", F.lit(VALID))
    return accepted.unionByName(warehouse.quarantined_replies.read()).selectExpr(
        "reply_id", "endpoint", "request_key", "reason AS verdict"
    )


BOX_REPLY_VALIDATION_SQL = f"""
WITH {sql.REPLIES} SELECT reply_id, endpoint, request_key, verdict FROM replies"""


def team_stats_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game date, counting stats and advanced metrics per completed game and team."""
    landing = LandingZone(spark, data_dir)
    games = game_log.get_completed_games(landing.game_log, AS_OF, SEASONS)
    return box_scores.team_stats(landing.box_replies, games).select(
        "game_id",
        "home",
        "team_id",
        "league_id",
        "season_year",
        "game_date",
        *TEAM_STATISTIC_TYPES,
    )


TEAM_STATS_FROM_REPLIES_SQL = f"WITH {sql.LANDED_STATS} SELECT * FROM landed_stats"


def player_lines_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise player lines from traditional, tabular and flat box scores to one schema."""
    return box_scores.build_unified_player_lines(
        LandingZone(spark, data_dir).box_replies
    )


PLAYER_LINES_UNIFIED_SQL = f"""
WITH {sql.REPLIES}, {sql.LINES}
SELECT game_id, endpoint, l.* EXCLUDE (reply_id) FROM newest JOIN player_lines l USING (reply_id)"""


def team_lines_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise team lines from traditional, tabular and flat box scores to one schema."""
    team_lines = box_scores.build_unified_team_lines(
        LandingZone(spark, data_dir).box_replies
    )
    leading_columns = ("game_id", "endpoint", "team_id", "home")
    return team_lines.select(
        *leading_columns, *team_lines.drop(*leading_columns).columns
    )


TEAM_LINES_UNIFIED_SQL = f"""
WITH {sql.REPLIES}, {sql.LINES}
SELECT game_id, endpoint, l.* EXCLUDE (reply_id) FROM newest JOIN team_lines l USING (reply_id)"""


def team_statistics_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested replies to one row per team statistic, including unknown fields."""
    return flatten_team_statistics(LandingZone(spark, data_dir).box_replies)


TEAM_STATISTICS_FLATTEN_SQL = (
    f"WITH RECURSIVE {sql.REPLIES}, {sql.TEAM_LEAVES} FROM leaves"
)


def player_statistics_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per player statistic or tabular column, including unknown fields."""
    table = Warehouse.fresh(spark).player_statistics
    table.overwrite(flatten_player_statistics(LandingZone(spark, data_dir).box_replies))
    return table.read()


PLAYER_STATISTICS_FLATTEN_SQL = f"""
WITH RECURSIVE {sql.REPLIES}, {sql.LINES},
tabular_players AS (
    SELECT *, {sql.extract_cell("PLAYER_ID")} AS player_id FROM {sql.unnest_result_set(0)} WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, player_id ORDER BY place) = 1),
roots(reply_id, player_id, names, places, node) AS (
    SELECT reply_id, player_id, []::VARCHAR[], []::BIGINT[], stat
    FROM nested_players WHERE json_type(stat) = 'OBJECT'
    UNION ALL
    SELECT reply_id, player_id, [header], [list_position(headers, header)],
           coalesce(json_extract(item, '$[*]')[list_position(headers, header)], 'null'::JSON)
    FROM (SELECT *, unnest(list_distinct(headers)) AS header FROM tabular_players)
    WHERE header NOT IN ('PLAYER_ID', 'TEAM_ID', 'GAME_ID', 'PLAYER_NAME')),
{sql.leaves("reply_id, player_id", "FROM roots SEMI JOIN newest USING (reply_id)")}
SELECT game_id, endpoint, l.* EXCLUDE (reply_id) FROM newest JOIN leaves l USING (reply_id)"""


def raw_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw replies from five feeds into typed tables and return an audit row per reply."""
    feed_landing = FeedLanding(spark, allocate_scratch_folder(spark).path)
    feed_landing.land(LandingZone(spark, data_dir).feed_replies)
    return feed_landing.account()


_LISTED_ROWS = sql.unnest_with_position(
    "reply_id, endpoint, texts, integers, headers",
    "json_extract(items, '$[*]')",
    "judged WHERE verdict = 'valid'",
)
RAW_FEED_LANDING_SQL = rf"""
WITH feeds(endpoint, texts, integers) AS (VALUES
    ('game_log', ['GAME_ID', 'GAME_DATE', 'TEAM_NAME', 'MATCHUP', 'WL'], ['TEAM_ID', 'PTS']),
    ('roster', ['DISPLAY_FIRST_LAST'], ['PERSON_ID']),
    ('career', ['SEASON_ID', 'TEAM_ABBREVIATION'], ['TEAM_ID', 'GP', 'PTS', 'REB', 'AST']),
    ('biography', ['TEAM_NAME', 'POSITION', 'HEIGHT', 'WEIGHT', 'COUNTRY', 'BIRTHDATE',
                   'DRAFT_YEAR', 'FROM_YEAR', 'TO_YEAR'], []),
    ('scoreboard', ['gameId', 'gameStatusText', 'homeTeam.teamName', 'awayTeam.teamName'],
     ['homeTeam.teamId', 'awayTeam.teamId', 'homeTeam.score', 'awayTeam.score'])),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           json_extract(doc, '$.resultSets[0].headers') AS headers,
           json_extract(doc, if(endpoint = 'scoreboard', '$.scoreboard.games',
                                '$.resultSets[0].rowSet')) AS items
    FROM (SELECT DISTINCT * FROM feed_replies) LEFT JOIN feeds USING (endpoint)),
judged AS (
    SELECT *, CASE
        WHEN texts IS NULL THEN 'unknown_endpoint'
        WHEN NOT CASE
            WHEN endpoint IN ('game_log', 'roster')
            THEN regexp_full_match(request_key, '\d{{4}}-\d\d')
            WHEN endpoint = 'scoreboard'
            THEN regexp_full_match(request_key, '\d{{4}}-\d\d-\d\d')
                AND try_cast(request_key AS DATE) IS NOT NULL
            ELSE regexp_full_match(request_key, '\d+')
                AND try_cast(request_key AS BIGINT) IS NOT NULL END
        THEN 'bad_key'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
        WHEN json_type(items) IS DISTINCT FROM 'ARRAY'
            OR endpoint <> 'scoreboard' AND json_type(headers) IS DISTINCT FROM 'ARRAY'
        THEN 'bad_shape' ELSE 'valid' END AS verdict
    FROM parsed),
cells AS (
    SELECT *, CASE WHEN endpoint = 'scoreboard' THEN json_extract(item, '$.' || field)
        ELSE json_extract(item, '$[*]')[list_position(headers ->> '$[*]', field)] END AS cell
    FROM (SELECT *, unnest(texts || integers) AS field FROM {_LISTED_ROWS})),
fields AS (
    SELECT *, CASE WHEN json_type(cell) IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN NULL
        WHEN field IN texts THEN cell ->> '$'
        WHEN try_cast(cell ->> '$' AS DECIMAL(38, 10)) % 1 = 0
        THEN try_cast(cell ->> '$' AS BIGINT)::VARCHAR END AS value
    FROM cells),
lines AS (
    SELECT reply_id, place, count(*) - count(value) AS nulls,
           sum(try_cast(value AS BIGINT)) FILTER (field = 'PTS' OR field LIKE '%.score') AS pts,
           CASE endpoint WHEN 'roster' THEN max(value) FILTER (field = 'PERSON_ID')
               WHEN 'game_log' THEN max(value) FILTER (field = 'TEAM_ID') || ' '
                   || max(value) FILTER (field = 'GAME_ID')
               ELSE place::VARCHAR END AS key
    FROM fields GROUP BY reply_id, endpoint, place),
landed AS (
    FROM lines WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, key ORDER BY place) = 1)
SELECT reply_id, endpoint, verdict, count(place) AS rows_landed,
       if(verdict = 'valid', any_value(json_array_length(items))::BIGINT, 0) - rows_landed
           AS rows_dropped,
       coalesce(sum(nulls), 0)::BIGINT AS null_values, coalesce(sum(pts), 0)::BIGINT AS pts
FROM judged LEFT JOIN landed USING (reply_id) GROUP BY reply_id, endpoint, verdict"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and first/last seen times of each team-level field per endpoint."""
    return feeds.detect_schema_drift(LandingZone(spark, data_dir).box_replies)


FEED_SCHEMA_DRIFT_SQL = f"""
WITH {sql.REPLIES},
fields AS (
    SELECT reply_id, unnest(json_keys(stat)) AS field_name FROM sides
    UNION SELECT reply_id, unnest(flatten(json_keys(root, '$.teamStats[*]')))
          FROM valid WHERE endpoint = 'flat'
    UNION SELECT reply_id, unnest(root ->> '$[1].headers[*]') FROM valid WHERE endpoint = 'tabular')
SELECT endpoint, field_name, count(*) AS replies, count(*) / any_value(total) AS reply_share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields JOIN (SELECT *, count(*) OVER (PARTITION BY endpoint) AS total FROM valid)
    USING (reply_id)
WHERE field_name IS NOT NULL GROUP BY endpoint, field_name"""


def scoreboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and score of each game in every scoreboard poll."""
    history = feeds.get_scoreboard_history(
        LandingZone(spark, data_dir).scoreboard_polls
    )
    leading_columns = ("poll_id", "game_id", "entry_no")
    trailing_columns = ("last_updated", "is_final")
    return history.select(
        *leading_columns,
        *history.drop(*leading_columns, *trailing_columns).columns,
        *trailing_columns,
    )


SCOREBOARD_HISTORY_SQL = f"""
WITH {sql.POLLS}
SELECT poll_id, game_id, entry_no, league_id, board_date AS game_date, status AS game_status_text,
       home_team_id, home_name AS home_team_name, away_team_id AS visitor_team_id,
       away_name AS visitor_team_name, coalesce(home_score, 0) AS home_team_score,
       coalesce(away_score, 0) AS visitor_team_score,
       strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S') AS last_updated,
       coalesce(contains(status, 'Final'), false) AS is_final
FROM entries"""


def upcoming_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule for the next ten days, with one row per game and team."""
    scoreboards = scoreboard.get_upcoming_scoreboards(
        LandingZone(spark, data_dir).scoreboard_polls, AS_OF
    )
    return scoreboard.explode_teams(scoreboards).drop(*scoreboard.POLL_ORDER)


UPCOMING_TEAM_GAMES_SQL = f"""
WITH {sql.POLLS},
coming AS (SELECT * FROM entries WHERE poll_id IN (SELECT poll_id FROM boards))
SELECT league_id, board_date, game_id, 1 AS home, home_team_id AS team_id, home_name AS team_name,
       home_score AS score
FROM coming
UNION ALL SELECT league_id, board_date, game_id, 0, away_team_id, away_name, away_score
FROM coming"""


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count found, already stored, loadable and failed games per league and season."""
    landing = LandingZone(spark, data_dir)
    return feeds.count_games_by_ingest_status(
        landing.game_log, landing.box_replies, landing.stored_team_stats, AS_OF
    )


INGEST_REPORT_SQL = f"""
WITH {sql.CURRENT_LOG}, {sql.REPLIES},
games AS (
    SELECT *, game_id IN (SELECT game_id FROM stored_team_stats) AS is_stored,
           game_id IN (SELECT game_id FROM valid WHERE endpoint = 'traditional') AS has_box,
           game_id IN (SELECT game_id FROM valid WHERE endpoint = 'advanced') AS has_advanced
    FROM {sql.select_completed_games()})
SELECT league_id, season, count(*) AS games_found, count(*) FILTER (is_stored) AS games_stored,
       count(*) FILTER (NOT is_stored AND has_box) AS games_loadable,
       count(*) FILTER (NOT is_stored AND NOT has_box) AS games_failed,
       count(*) FILTER (NOT is_stored AND has_box AND NOT has_advanced) AS without_advanced
FROM games GROUP BY league_id, season"""


def failed_games_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refetch queue of completed games missing a valid reply from an endpoint."""
    landing = LandingZone(spark, data_dir)
    return feeds.build_refetch_queue(landing.game_log, landing.box_replies, AS_OF)


FAILED_GAMES_QUEUE_SQL = f"""
WITH {sql.CURRENT_LOG}, {sql.REPLIES}
SELECT game_id, endpoint, game_date, count(reply_id) AS attempts,
       max(fetched_at) AS last_attempt_at
FROM (SELECT *, unnest(['traditional', 'advanced', 'tabular']) AS endpoint FROM {sql.select_completed_games()})
LEFT JOIN replies USING (game_id, endpoint)
GROUP BY game_id, endpoint, game_date HAVING count(*) FILTER (verdict = 'valid') = 0"""


def box_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the player lines of each refetched final box score against the previous version."""
    return feeds.detect_stat_corrections(LandingZone(spark, data_dir).box_replies)


BOX_SCORE_CORRECTIONS_SQL = f"""
WITH {sql.REPLIES}, {sql.LINES},
steps AS (
    SELECT reply_id, game_id,
           lag(reply_id) OVER (PARTITION BY game_id ORDER BY fetched_at, reply_id) AS previous_id
    FROM valid WHERE endpoint = 'flat' QUALIFY previous_id IS NOT NULL),
earlier AS (
    SELECT s.reply_id, game_id, player_id, pts, reb, ast, true AS is_listed
    FROM steps s JOIN player_lines l ON l.reply_id = previous_id),
later AS (
    SELECT reply_id, game_id, player_id, pts, reb, ast, true AS is_listed
    FROM steps JOIN player_lines USING (reply_id))
SELECT reply_id, player_id, game_id,
       CASE WHEN o.is_listed IS NULL THEN 'added' WHEN n.is_listed IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       {sql.expand_template("o.# AS old_#, n.# AS new_#", ("pts", "reb", "ast"))}
FROM earlier o FULL JOIN later n USING (reply_id, game_id, player_id)
WHERE o.is_listed IS DISTINCT FROM n.is_listed OR o.pts IS DISTINCT FROM n.pts
   OR o.reb IS DISTINCT FROM n.reb OR o.ast IS DISTINCT FROM n.ast"""


def reply_archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the replies as JSON Lines in two overlapping loads and summarise the archive."""
    replies = LandingZone(spark, data_dir).read("box_replies")
    folder = Warehouse.fresh(spark).folder
    exports.append_to_archive(
        replies.filter(F.col("fetched_at") < FIRST_ARCHIVE_LOAD), folder
    )
    exports.append_to_archive(replies, folder)
    return feeds.compute_daily_volume(exports.read_archive(spark, folder))


REPLY_ARCHIVE_ROUNDTRIP_SQL = """
SELECT endpoint, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS replies,
       count(DISTINCT request_key) AS games, min(request_key) AS least_key,
       count(*) - count(body) AS null_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM box_replies) GROUP BY 1, 2"""
