"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from hoopline import defaults
from hoopline.schemas import METRIC_KEYS, METRICS

AS_OF = f"DATE '{defaults.AS_OF}'"
SEASON = f"'{defaults.CURRENT_SEASON}'"
IN_SEASONS = f"season IN {defaults.SEASONS}"
KEY = "game_id, team_id, team_id_opp"
ORDER = f"game_date, {KEY}"
REVERSE_ORDER = "game_date DESC, game_id DESC, team_id DESC, team_id_opp DESC"


def expand_template(template: str, names: Iterable[str] = METRICS) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in names)


def preceding_window(partition_by: str, num_rows: int, order_by: str = ORDER) -> str:
    return f"(PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING)"


def parse_minutes(column: str = "minutes_played") -> str:
    """Return SQL that parses a minutes string into a number, or null if it is malformed."""
    return rf"""CASE
        WHEN regexp_full_match(trim({column}, ' '), '\d+(\.\d+)?') THEN try_cast({column} AS DOUBLE)
        WHEN regexp_full_match(trim({column}, ' '), '\d+(\.\d+)?:\d+(\.\d+)?')
        THEN try_cast(split_part({column}, ':', 1) AS DOUBLE)
            + try_cast(split_part({column}, ':', 2) AS DOUBLE) / 60 END"""


def extract_bigint(json_expr: str, key: str) -> str:
    return f"try_cast({json_expr} ->> '$.{key}' AS BIGINT)"


def extract_double(json_expr: str, key: str) -> str:
    return f"try_cast({json_expr} ->> '$.{key}' AS DOUBLE)"


def extract_metrics(json_expr: str, prefix: str = "") -> str:
    """Return SQL that extracts the ten advanced metrics from the JSON object ``json_expr``."""
    return ", ".join(
        f"{extract_double(json_expr, key)} AS {prefix}{name}"
        for name, key in METRIC_KEYS.items()
    )


def select_latest_batch(
    table: str, partition_by: str = "game_id", timestamp_col: str = "loaded_at"
) -> str:
    return f"""(SELECT DISTINCT * FROM {table}
        QUALIFY {timestamp_col} = max({timestamp_col}) OVER (PARTITION BY {partition_by}))"""


def select_completed_games(condition: str = "true") -> str:
    """Return a subquery that selects completed games. Requires ``CURRENT_LOG``."""
    return f"""(
        SELECT game_id, min(league_id) AS league_id, min(season) AS season,
               min(game_date) AS game_date, count(*) AS team_rows
        FROM current_log WHERE wl IS NOT NULL AND game_date <= {AS_OF} AND {condition}
        GROUP BY game_id)"""


def zero_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0 ELSE {expr} END"


def select_matchups(table: str) -> str:
    """Return a subquery that self-joins ``table`` to pair each team row with its opponent."""
    return f"""(
        SELECT a.*, b.team_id AS team_id_opp,
               {expand_template("b.# AS #_opp", ("home", "points", "rebounds_total", "assists"))},
               b.net_rating AS net_rating_opp, b.pie AS pie_opp,
               CASE WHEN a.points > b.points THEN 1 ELSE 0 END AS win,
               a.points - b.points AS point_diff
        FROM {table} a JOIN {table} b ON a.game_id = b.game_id AND a.team_id <> b.team_id)"""


def season_form() -> str:
    """Return SQL for five-game rolling means of points, rebounds and assists over matchup rows."""
    window = preceding_window("team_id, season_year", 5)
    return expand_template(
        f"CASE WHEN count(#) OVER {window} = 5 THEN avg(#) OVER {window} ELSE 0 END AS #_rolling",
        ("points", "rebounds_total", "assists"),
    )


def leaves(key_columns: str, anchor_query: str) -> str:
    """Return CTEs that flatten nested JSON into a ``leaves`` table. Requires WITH RECURSIVE.

    ``anchor_query`` must select ``key_columns``, the path to a JSON value as a list of keys and a
    list of positions, and the value itself.
    """
    return rf"""
    tree({key_columns}, names, places, node) AS (
        {anchor_query}
        UNION ALL
        SELECT {key_columns}, list_append(names, unnest(json_keys(node))),
               list_append(places, generate_subscripts(json_keys(node), 1)),
               coalesce(unnest(json_extract(node, '$.*')), 'null'::JSON)
        FROM tree WHERE json_type(node) = 'OBJECT'),
    leaves AS (
        SELECT {key_columns}, statistic,
               CASE WHEN NOT is_text THEN try_cast(written AS DOUBLE) END AS number_value,
               CASE WHEN is_text THEN written END AS text_value
        FROM (SELECT *, array_to_string(names, '_') AS statistic, node ->> '$' AS written,
                     json_type(node) = 'VARCHAR'
                         AND NOT regexp_full_match(node ->> '$', '-?\d+(\.\d+)?') AS is_text
              FROM tree WHERE json_type(node) <> 'OBJECT')
        QUALIFY row_number() OVER (PARTITION BY {key_columns}, statistic ORDER BY places) = 1)"""


# Flattened home and away team statistics from the latest responses. Requires REPLIES.
TEAM_LEAVES = leaves(
    "game_id, endpoint, home",
    """SELECT game_id, s.endpoint, home, []::VARCHAR[], []::BIGINT[], stat
    FROM sides s JOIN newest USING (reply_id) WHERE json_type(stat) = 'OBJECT'""",
)

MATCHUPS = f"""
stats AS (SELECT DISTINCT * FROM stored_team_stats),
matchups AS (
    SELECT *, row_number() OVER (ORDER BY {ORDER}) AS row_no,
           CASE WHEN row_number() OVER (ORDER BY {ORDER}) <= floor(0.8 * count(*) OVER ())
                THEN 'train' ELSE 'test' END AS split_name
    FROM {select_matchups("stats")}),
filled AS (SELECT * REPLACE ({expand_template(zero_if_missing("#") + " AS #")}) FROM matchups)"""

CURRENT_LOG = r"""
newest_log AS (
    SELECT * FROM game_log
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) = 1),
current_log AS (
    SELECT * REPLACE (try_cast(left(game_date, 10) AS DATE) AS game_date) FROM newest_log l
    WHERE regexp_matches(l.game_date, '^\d{4}-\d\d-\d\d')
      AND try_cast(left(l.game_date, 10) AS DATE) IS NOT NULL)"""

REPLIES = """
documents AS (
    SELECT *, request_key AS game_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM box_replies)),
rooted AS (
    SELECT *, json_extract(doc, CASE endpoint WHEN 'advanced' THEN '$.boxScoreAdvanced'
        WHEN 'tabular' THEN '$.resultSets' ELSE '$.boxScoreTraditional' END) AS root
    FROM documents),
replies AS (
    SELECT *, CASE
        WHEN endpoint NOT IN ('traditional', 'advanced', 'tabular', 'flat') THEN 'unknown_endpoint'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
        WHEN coalesce(json_type(root), 'NULL') = 'NULL' THEN 'no_root'
        WHEN endpoint = 'traditional'
            AND (json_type(root, '$.homeTeam') IS DISTINCT FROM 'OBJECT'
              OR json_type(root, '$.awayTeam') IS DISTINCT FROM 'OBJECT') THEN 'missing_side'
        WHEN endpoint = 'traditional'
            AND (coalesce(len(json_keys(root, '$.homeTeam.statistics')), 0) = 0
              OR coalesce(len(json_keys(root, '$.awayTeam.statistics')), 0) = 0)
            THEN 'empty_statistics'
        WHEN endpoint = 'tabular' AND json_array_length(root) < 2 THEN 'too_few_sets'
        WHEN endpoint = 'flat' AND coalesce(json_array_length(root, '$.teamStats'), 0) < 2
            THEN 'too_few_teams'
        ELSE 'valid' END AS verdict
    FROM rooted),
valid AS (
    SELECT reply_id, game_id, endpoint, fetched_at, root FROM replies WHERE verdict = 'valid'),
newest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (
        PARTITION BY game_id, endpoint ORDER BY fetched_at DESC, reply_id DESC) = 1),
sides AS (
    SELECT *, side -> '$.statistics' AS stat FROM (
        SELECT reply_id, endpoint, 1 AS home, root -> '$.homeTeam' AS side FROM valid
        UNION ALL SELECT reply_id, endpoint, 0, root -> '$.awayTeam' FROM valid)
    WHERE endpoint IN ('traditional', 'advanced'))"""


def unnest_with_position(columns: str, array_expr: str, source: str) -> str:
    return f"""(SELECT {columns}, unnest({array_expr}) AS item, generate_subscripts({array_expr}, 1) AS place
        FROM {source})"""


def extract_cell(header: str, sql_type: str = "BIGINT") -> str:
    return (
        f"try_cast((item ->> '$[*]')[list_position(headers, '{header}')] AS {sql_type})"
    )


def unnest_result_set(index: int) -> str:
    return unnest_with_position(
        f"reply_id, root ->> '$[{index}].headers[*]' AS headers",
        f"json_extract(root, '$[{index}].rowSet[*]')",
        "valid WHERE endpoint = 'tabular'",
    )


def _unnest_flat_entries(key: str) -> str:
    return unnest_with_position(
        "reply_id", f"json_extract(root, '$.{key}[*]')", "valid WHERE endpoint = 'flat'"
    )


_PLAYER_KEYS = ("points", "reboundsTotal", "assists", "steals", "blocks", "turnovers")
_TEAM_KEYS = ("points", "reboundsTotal", "assists", "turnovers")

# Player and team box score lines from every valid response. Requires REPLIES.
LINES = f"""
nested_players AS (
    SELECT *, {extract_bigint("item", "personId")} AS player_id, {extract_bigint("side", "teamId")} AS team_id,
           item -> '$.statistics' AS stat
    FROM {unnest_with_position("reply_id, endpoint, home, side", "json_extract(side, '$.players[*]')", "sides")}
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, player_id ORDER BY home DESC, place) = 1),
player_entries(reply_id, place, player_id, team_id, player_name, minutes_played,
               pts, reb, ast, stl, blk, tov, fg_pct) AS (
    SELECT reply_id, place, player_id, team_id,
           (item ->> 'firstName') || ' ' || (item ->> 'familyName'), stat ->> 'minutes',
           {expand_template(extract_bigint("stat", "#"), _PLAYER_KEYS)}, NULL
    FROM nested_players WHERE endpoint = 'traditional'
    UNION ALL
    SELECT reply_id, place, {extract_bigint("item", "playerId")}, {extract_bigint("item", "teamId")},
           item ->> 'name', item ->> 'minutes', {expand_template(extract_bigint("item", "#"), _PLAYER_KEYS)}, NULL
    FROM {_unnest_flat_entries("playerStats")}
    UNION ALL
    SELECT reply_id, place, {extract_cell("PLAYER_ID")}, {extract_cell("TEAM_ID")},
           {extract_cell("PLAYER_NAME", "VARCHAR")}, {extract_cell("MIN", "VARCHAR")},
           {expand_template(extract_cell("#"), ("PTS", "REB", "AST"))}, NULL, NULL, NULL, {extract_cell("FG_PCT", "DOUBLE")}
    FROM {unnest_result_set(0)}),
player_lines AS (
    SELECT * EXCLUDE (place) FROM player_entries WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, player_id ORDER BY place) = 1),
team_entries(reply_id, place, team_id, home, team_name, pts, reb, ast, tov, fg_pct) AS (
    SELECT reply_id, 2 - home, {extract_bigint("side", "teamId")}, home, side ->> 'teamName',
           {expand_template(extract_bigint("stat", "#"), _TEAM_KEYS)}, {extract_double("stat", "fieldGoalsPercentage")}
    FROM sides WHERE endpoint = 'traditional'
    UNION ALL
    SELECT reply_id, place, {extract_bigint("item", "teamId")}, (place = 1)::INT, item ->> 'teamName',
           {expand_template(extract_bigint("item", "#"), _TEAM_KEYS)}, {extract_double("item", "fieldGoalsPercentage")}
    FROM {_unnest_flat_entries("teamStats")}
    UNION ALL
    SELECT reply_id, place, {extract_cell("TEAM_ID")}, NULL, {extract_cell("TEAM_NAME", "VARCHAR")},
           {expand_template(extract_cell("#"), ("PTS", "REB", "AST", "TURNOVERS"))}, {extract_cell("FG_PCT", "DOUBLE")}
    FROM {unnest_result_set(1)}),
team_lines AS (
    SELECT * EXCLUDE (place) FROM team_entries WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id, team_id ORDER BY place) = 1)"""

# Home and away team rows parsed from each game's latest nested responses. Requires REPLIES.
DECODED_SIDES = f"""
newest_sides AS (SELECT game_id, s.* FROM sides s JOIN newest USING (reply_id)),
decoded_sides AS (
    SELECT t.game_id, t.home, {extract_bigint("t.side", "teamId")} AS team_id,
           t.reply_id AS traditional_reply_id, a.reply_id AS advanced_reply_id,
           t.stat ->> 'minutes' AS minutes_played, {extract_bigint("t.stat", "points")} AS points,
           {extract_bigint("t.stat", "reboundsTotal")} AS rebounds_total,
           {extract_bigint("t.stat", "assists")} AS assists, {extract_bigint("t.stat", "turnovers")} AS turnovers,
           a.stat ->> 'minutes' AS minutes_adv, {extract_metrics("a.stat")}
    FROM newest_sides t LEFT JOIN newest_sides a
        ON a.endpoint = 'advanced' AND a.game_id = t.game_id AND a.home = t.home
    WHERE t.endpoint = 'traditional')"""

LANDED_STATS = f"""{CURRENT_LOG}, {REPLIES}, {DECODED_SIDES},
landed_stats AS (
    SELECT game_id, home, team_id, league_id, left(season, 4)::INT AS season_year, game_date,
           minutes_played, points, rebounds_total, assists, turnovers, minutes_adv, {expand_template("#")}
    FROM decoded_sides JOIN {select_completed_games(IN_SEASONS)} USING (game_id))"""

POLLS = f"""
polls AS (SELECT * FROM scoreboard_polls QUALIFY row_number() OVER (PARTITION BY poll_id) = 1),
listed AS (
    SELECT poll_id, league_id, board_date, fetched_at, (place - 1)::INT AS entry_no,
           item.game_id, item.game_status_text AS status,
           item.home_team.team_id AS home_team_id, item.home_team.team_name AS home_name,
           item.away_team.team_id AS away_team_id, item.away_team.team_name AS away_name,
           item.home_team.score AS home_score, item.away_team.score AS away_score
    FROM {unnest_with_position("poll_id, league_id, board_date, fetched_at", "games", "polls")}
    WHERE item.game_id IS NOT NULL),
entries AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY poll_id, game_id ORDER BY entry_no) = 1),
boards AS (
    SELECT * FROM polls WHERE games IS NOT NULL AND board_date BETWEEN {AS_OF} AND {AS_OF} + 9
    QUALIFY row_number() OVER (
        PARTITION BY league_id, board_date ORDER BY fetched_at DESC, poll_id DESC) = 1),
fixtures AS (
    SELECT * FROM listed WHERE poll_id IN (SELECT poll_id FROM boards)
    QUALIFY count(*) OVER (PARTITION BY poll_id, game_id) = 1
        AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL)"""

# The response used to archive each finished game. Requires POLLS and REPLIES.
ARCHIVED = """
archived AS (
    SELECT game_id, game_date, reply_id FROM valid JOIN (
        SELECT game_id, min(board_date) AS game_date FROM entries
        WHERE contains(status, 'Final') GROUP BY game_id) USING (game_id)
    WHERE endpoint IN ('flat', 'traditional')
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, reply_id DESC) = 1)"""
